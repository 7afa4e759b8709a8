"""Floating-point comparisons with tolerance, returned as composable SQL conditions.

Means of the same values can differ by rounding error, depending on summation order. To keep labels
stable, values within a relative tolerance of `FLOAT_TOLERANCE` are treated as equal.
"""

FLOAT_TOLERANCE = 1e-9


def exceeds(left: str, right: str) -> str:
    """Build a SQL condition for `left > right` by more than the tolerance. NaN exceeds every number."""
    return f"({left} > {right} AND NOT {left} - {right} < {FLOAT_TOLERANCE} * greatest(abs({left}), abs({right})))"


def at_least(value: str, threshold: float) -> str:
    """Build a SQL condition for `value >= threshold`, within tolerance."""
    return f"({value} >= {threshold - FLOAT_TOLERANCE * abs(threshold)!r}D)"


def at_most(value: str, threshold: float) -> str:
    """Build a SQL condition for `value <= threshold`, within tolerance."""
    return f"({value} <= {threshold + FLOAT_TOLERANCE * abs(threshold)!r}D)"

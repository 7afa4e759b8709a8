"""Rule-based row labeling. Each rule maps a label to a SQL condition."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr


def first_matching_label(
    rules: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, falling back to `otherwise` (null by default)."""
    branches = [
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    ]
    if otherwise is not None:
        branches.append(f"ELSE '{otherwise}'")
    return expr(f"CASE {' '.join(branches)} END")


def all_matching_labels(rules: Mapping[str, str]) -> Column:
    """Return all matching labels, comma-separated in rule order, or an empty string if none match."""
    return concat_ws(
        ",",
        *(
            first_matching_label({label: condition})
            for label, condition in rules.items()
        ),
    )

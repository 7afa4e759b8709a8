"""Reference SQL for validating query results against a second engine.

Each package stores its DuckDB SQL statements in a `sql` directory next to its code. Within a
statement, `$name` expands to the parenthesized contents of `name.sql`, a subquery or an expression.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def statement(name: str) -> str:
    """Return the named SQL statement with all includes expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{statement(match.group(1))})", template
    )

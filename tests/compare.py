"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.sources.tables import SCHEMAS, table_path


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`.

    The tables are loaded first because filters pushed down to Parquet statistics would miss NaN values.
    """
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE TABLE {name} AS FROM '{table_path(data_dir, name)}'"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so that rounding errors don't affect the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _get_match_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    left_null = left.is_null().to_numpy()
    right_null = right.is_null().to_numpy()
    if pa.types.is_floating(left.type):
        is_equal = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    else:
        is_equal = pc.equal(left, right).fill_null(True).to_numpy()
    return is_equal & (left_null == right_null)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats use a 1e-9 tolerance; null and NaN are distinct."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for column in actual.column_names:
        mismatches = np.flatnonzero(~_get_match_mask(actual[column], expected[column]))[
            :2
        ]
        assert not len(
            mismatches
        ), f"{column}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"

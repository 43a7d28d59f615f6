"""Helpers for comparing query results regardless of row order."""

import math
import os
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftally.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from rooftally.sources.tables import TABLE_TYPES

# Disable broadcast joins and lower the hot key threshold to 20 rows.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "20",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(scale: str) -> str:
    """Return the directory of the provided test tables at the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `tables_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = f"{tables_dir}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot misalign rows."""
    return [repr(value) for value in row if not isinstance(value, float)], [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(
        zip(*(table[name].to_pylist() for name in columns), strict=True), key=_sort_key
    )


def _normalized_types(table: pa.Table) -> dict[str, str]:
    """Return each column's type with Arrow-specific layout details removed."""
    return {
        field.name: re.sub(r"large_| not null|(?<=list<)\w+: ", "", str(field.type))
        for field in table.schema
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring order but counting duplicates."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    columns = actual.column_names
    actual_types = _normalized_types(actual)
    expected_types = _normalized_types(expected)
    assert (
        actual_types == expected_types
    ), f"{actual_types.items() - expected_types.items()} instead of {expected_types.items() - actual_types.items()}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    ):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, row, expected_row, strict=True)
            if not _values_match(a, b)
        }
        assert not differences, f"{differences} in {row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that `actual` matches the result of running `sql` in DuckDB."""
    assert_same_rows(actual, run_sql(sql, tables_dir))

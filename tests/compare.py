"""Test helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyframe.sources.tables import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type))
            for sql_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    if isinstance(expected, DataFrame):
        assert df.dtypes == expected.dtypes
        expected = expected.collect()
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual, wanted in zip(actual_rows, expected_rows):
        assert len(actual) == len(wanted) and all(map(_values_equal, actual, wanted)), (
            actual,
            wanted,
        )
    assert len(actual_rows) == len(expected_rows)


def column_values(df: DataFrame, name: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [row[name] for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as printed by `explain`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding error cannot reorder keyed rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row]
    return non_floats, floats


def _values_equal(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted

"""Helpers for comparing query results against independent reference SQL."""

import math
from pathlib import Path

import duckdb

# Map DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet dataset in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types, column order and rows match the SQL, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql)
        dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in expected.description
        ]
        assert result_df.dtypes == [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets. Only doubles are compared with a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, got, wanted)), f"{tuple(got)} != {tuple(wanted)}"


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted

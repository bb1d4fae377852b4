"""Helpers for comparing job output with expected rows and running SQL definitions in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from zonetrail.definitions import load_sql_definition

TABLES = (
    "geo_events new_geo_events watched_events account_reviews cities city_lines".split()
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).to_view(table)
    return connection


@lru_cache(maxsize=8)
def defined_rows(name: str, data_dir: str) -> list[Row]:
    """Run a SQL definition in DuckDB and return the result as Spark rows."""
    with create_duckdb_connection(data_dir) as connection:
        result = connection.sql(load_sql_definition(name))
        row_factory = Row(*result.columns)
        return [row_factory(*values) for values in result.fetchall()]


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL definition, and return the row count."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(load_sql_definition(name))
        types = [_SPARK_TYPES[str(column_type)] for column_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
    assert_same_rows(result, rows)
    return len(rows)


def assert_same_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual, reference = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for got, want in zip(actual, reference):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} is not {want}"
    assert len(actual) == len(
        reference
    ), f"{len(actual)} rows instead of {len(reference)}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want

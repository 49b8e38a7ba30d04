"""Test helpers for comparing Spark results with DuckDB results and expected rows."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_definition_sql
from tallyhouse.sources.schemas import TABLE_SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str | Path):
    """Open an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    connection.execute("SET threads = 2")
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def run_reference_sql(data_dir: str | Path, name: str):
    """Run a named SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return connect(data_dir).sql(build_definition_sql(name)).df()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame matches the SQL query's schema and rows, ignoring row order."""
    expected = connect(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicates, in any order and within a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def read_csv_rows(csv_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and records from a directory of CSV part files using Python's CSV reader."""
    records = []
    for part_file in sorted(csv_dir.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        records += rows
    return header, records


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return (
        repr([None if isinstance(value, float) else value for value in row]),
        rounded_floats,
    )

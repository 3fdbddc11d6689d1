"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hazecast.plans import sql
from hazecast.schemas import INPUT_SCHEMAS
from hazecast.sinks.versions import VersionLog

NOW = datetime(2025, 4, 1, tzinfo=timezone.utc)


def time_at(hours: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from ``NOW``."""
    return NOW + timedelta(hours=hours, **offset)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@cache
def _arrow_schema(table: str) -> pa.Schema:
    ddl = (
        INPUT_SCHEMAS[table]
        .replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace("array<", "")
    )
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.execute(
            f"CREATE TABLE layout ({ddl.replace('>', '[]').replace('timestamp', 'timestamptz')})"
        )
        return connection.sql("FROM layout").to_arrow_table().schema


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Missing columns are null, and unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        table = pa.Table.from_pylist(list(tables.get(name, ())), _arrow_schema(name))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), _arrow_schema(table)))


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_records(df, *order_by)]


def run_reference_sql(query: str, folder: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql.build_statement(query)).to_arrow_table()


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    exact_keys = [
        repr(normalized)
        for normalized, value in zip(values, row.values())
        if not isinstance(value, float | list | None)
    ]
    return exact_keys, [
        f"{value:.4f}" for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-8
) -> None:
    """Assert that rows and columns match, ignoring row order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"


@contextmanager
def stopped_before_publishing(table: str):
    """Inject and expect a failure after data files are written but before they are committed to ``table``."""
    original_publish = VersionLog.publish

    def publish_or_fail(log: VersionLog, *args):
        if log.folder.path.endswith(f"/{table}"):
            raise RuntimeError("stopped on purpose")
        original_publish(log, *args)

    with mock.patch.object(VersionLog, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield

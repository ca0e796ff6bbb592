"""Helpers for converting and comparing rows across Python, Parquet, DuckDB and Spark."""

import io
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from assaylake.session import (
    AUTO_BROADCAST_THRESHOLD_KEY,
    BROADCAST_LIMIT_KEY,
    ROWS_PER_TASK_KEY,
)
from assaylake.sources.tables import SCHEMAS

# Config that forces small tables to use the query plans intended for large ones.
LARGE_DATA_CONF = {
    AUTO_BROADCAST_THRESHOLD_KEY: -1,
    BROADCAST_LIMIT_KEY: -1,
    ROWS_PER_TASK_KEY: 24,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table_name: str, rows) -> None:
    """Write tuples or dicts as one Parquet file with the schema of an input table."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(str(path)).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def _sort_key(row: tuple) -> list:
    return [
        (cell is None, round(cell, 7) if isinstance(cell, float) else cell)
        for cell in row
    ]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(c, rel=1e-11) if isinstance(c, float) else c
                for c in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, list[str], dict[str, int]]]:
    """Execute `df` with AQE disabled and return each plan node's name, columns and metrics."""

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def walk_plan(node):
        metrics = {
            pair._1(): pair._2().value() for pair in to_list(node.metrics().toSeq())
        }
        yield node.nodeName(), list(node.schema().fieldNames()), metrics
        for child in to_list(node.children()):
            yield from walk_plan(child)

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return list(walk_plan(plan))


def measure_shuffle(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute `df` and sum a shuffle metric: records written by default, or `dataSize`."""
    return sum(
        metrics[metric]
        for name, _, metrics in collect_plan_metrics(df)
        if name == "Exchange"
    )


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interrupted(Exception):
    """Raised to simulate a failure partway through a job."""


def fail_once(target, method_name: str, after: bool = False):
    """Patch a method so its next call raises `Interrupted`, running it first if `after` is set."""
    original, calls = getattr(target, method_name), []

    def fail_first_call(*args, **kwargs):
        calls.append(method_name)
        if len(calls) > 1:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interrupted(method_name)

    return mock.patch.object(target, method_name, fail_first_call)

"""DataFrames with measured sizes, for choosing query plans without relying on Spark's estimates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from assaylake.session import (
    get_rows_per_task,
    ensure_checkpoint_dir,
    get_shuffle_partitions,
)
from assaylake.sources.files import scratch_folder

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_FIELD_BYTES = 8

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to re-read, with upper bounds on its row count and byte size."""

    frame: DataFrame
    rows: int
    bytes: int

    def derive(self, transform: Callable[[DataFrame], DataFrame]) -> SizedFrame:
        """Apply a transformation and keep the size bounds. It must not add rows or string data."""
        return replace(self, frame=transform(self.frame))

    def tasks(self, rows_per_task: int) -> int:
        """Return a row-based partition count for expensive rows, which AQE would size by bytes."""
        return min(
            self.rows // rows_per_task + 1,
            get_shuffle_partitions(self.frame.sparkSession),
        )

    def large_groups(self, keys: Sequence[str]) -> SizedFrame | None:
        """Return the `group_hash` (as `_group`) of each group too large for one task, or None."""
        max_rows = get_rows_per_task(self.frame.sparkSession)
        if self.rows <= max_rows:
            return None
        group_counts = self.frame.groupBy(group_hash(keys).alias("_group")).count()
        skewed_groups = materialize(
            group_counts.filter(F.col("count") > max_rows).drop("count")
        )
        return skewed_groups if skewed_groups.rows else None


def group_hash(keys: Sequence[str]) -> Column:
    """Hash any number of keys to a fixed-width value. Collisions only overestimate group sizes."""
    return F.xxhash64(F.lit(0), *keys)


def _struct_bytes_sql(prefix: str, schema: StructType) -> str:
    size_exprs = [
        _variable_bytes_sql(f"{prefix}`{field.name}`", field.dataType)
        for field in schema
    ]
    return " + ".join(
        [f"{_FIELD_BYTES * (len(schema) + 1)}L", *filter(None, size_exprs)]
    )


def _variable_bytes_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL for a value's variable-length size in bytes, excluding its fixed slot in the row."""
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return None
    if isinstance(data_type, StructType):
        return _struct_bytes_sql(f"{expr}.", data_type)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        return f"{_FIELD_BYTES}L * (coalesce(array_size({expr}), 0) + 2)"
    return f"coalesce(octet_length(string({expr})), 0)"


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for each row's in-memory size in bytes."""
    return F.expr(_struct_bytes_sql("", df.schema))


def size_metrics(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for a DataFrame's row count (`rows`) and size (`bytes`)."""
    return [
        F.count("*").alias("rows"),
        F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes"),
    ]


def materialize(
    df: DataFrame | SizedFrame, staging_dir: str | None = None
) -> SizedFrame:
    """Checkpoint a DataFrame to the shared directory and measure its size in the same pass.

    The checkpoint survives executor loss and truncates lineage. A SizedFrame is returned unchanged.

    If `staging_dir` is given, write Parquet there instead. Iterative jobs need this: a checkpoint
    retains Spark's size estimate, which joins multiply on every iteration until the estimate itself
    takes minutes to compute.
    """
    if isinstance(df, SizedFrame):
        return df
    spark = df.sparkSession
    observation = Observation()
    observed = df.observe(observation, *size_metrics(df))
    if staging_dir := staging_dir or _scratch_dir.get():
        path = f"{staging_dir}/{uuid.uuid4().hex}"
        observed.write.parquet(path)
        return SizedFrame(spark.read.schema(df.schema).parquet(path), **observation.get)
    ensure_checkpoint_dir(spark)
    return SizedFrame(observed.checkpoint(), **observation.get)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block when it exits, even on error.

    Use this for patient-identifying data: regular checkpoints remain until garbage collection.
    """
    with scratch_folder(spark) as temp_dir:
        token = _scratch_dir.set(temp_dir)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def measure_size(df: DataFrame) -> SizedFrame:
    """Measure a DataFrame that is already in storage, without copying it."""
    return SizedFrame(df, **df.agg(*size_metrics(df)).first().asDict())


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few input splits so expensive per-row work uses every core.

    Large tables already have enough splits and are not shuffled. Streams are also returned
    unchanged, since their splits are not known in advance.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, key)


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive columns.

    Catalyst inlines a column's expression into each filter that it pushes below the projection,
    but it cannot push a filter below the generator that produces the column.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )

"""Shared DataFrame helpers for corpus operators: id filters, seeded ranking and group batching."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.operators.ordering import with_bucketed_running_totals
from assaylake.operators.sizing import SizedFrame, materialize
from assaylake.session import (
    BROADCAST_LIMIT_KEY,
    get_broadcast_limit,
    get_shuffle_partitions,
)

# Two million ids. The limit is high because broadcasting the ids avoids shuffling document text.
MAX_BROADCAST_ID_BYTES = 32 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_SIZE = "8m"

_ROWS_PER_SLICE = 64
_MAX_SLICES = 65_536


def _join_ids(df: DataFrame, ids: SizedFrame, key: str, how: str) -> DataFrame:
    spark = df.sparkSession
    limit = (
        get_broadcast_limit(spark)
        if spark.conf.get(BROADCAST_LIMIT_KEY, None)
        else MAX_BROADCAST_ID_BYTES
    )
    ids_df = ids.frame.select(key)
    joined_df = df.join(
        F.broadcast(ids_df) if 16 * ids.rows <= limit else ids_df, key, how
    )
    return joined_df.select(*map(quoted, df.columns))


def filter_by_ids(df: DataFrame, ids: SizedFrame, key: str = "doc_id") -> DataFrame:
    """Keep rows whose key is in `ids` using a semi join, broadcasting `ids` if small enough."""
    return _join_ids(df, ids, key, "left_semi")


def without(df: DataFrame, ids: SizedFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows whose key is in `ids` using an anti join."""
    return _join_ids(df, ids, key, "left_anti")


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per id, for operators whose results reference rows by id.

    Rows with null ids are dropped. Among duplicates, the row with the greatest `content_col` is
    kept. Only the ids are shuffled to detect duplicates.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    duplicate_ids = materialize(non_null_df.groupBy(key).count().where("count > 1"))
    if not duplicate_ids.rows:
        return non_null_df
    row = F.struct(*map(quoted, df.columns))
    max_row = F.max_by(row, F.struct(content_col, F.to_json(row))).alias("row")
    deduplicated_df = (
        filter_by_ids(non_null_df, duplicate_ids, key)
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return without(non_null_df, duplicate_ids, key).union(deduplicated_df)


def hash_slice_id(row_hash: Column, group_size: Column | int) -> Column:
    """Hash-partition a group into slices so that its ranking is distributed across tasks."""
    num_slices = F.least(
        F.floor(F.lit(group_size) / _ROWS_PER_SLICE) + 1, F.lit(_MAX_SLICES)
    )
    return F.pmod(row_hash, num_slices)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    slice_id: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a 0-based `rank` within each group of non-null `keys`, ordered by slice, then `order_by`.

    The input is read twice and should be materialized.
    """
    sliced_df = df.withColumns({"_slice": slice_id, "_one": F.lit(1)})
    counted_df = with_bucketed_running_totals(
        sliced_df, keys, "_slice", order_by, ["_one"]
    )
    return counted_df.select(*df.columns, (F.col("_one_running") - 1).alias("rank"))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless the session already configures it.

    Tasks process a few megabytes at a time; larger batches only fill JVM and Python buffers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None):
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _TEXT_BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_schema: str,
    rows_at_once: int,
) -> DataFrame:
    """Apply `func` to batches of complete groups. Intended for many groups of bounded size.

    Groups are contiguous in a batch, which ends with the group that brings it to `rows_at_once`.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while buffer.num_rows > rows_at_once:
                keys = buffer[key].to_numpy()
                split_index = int(
                    np.searchsorted(keys, keys[rows_at_once - 1], side="right")
                )
                if split_index == buffer.num_rows:
                    break
                yield func(buffer[:split_index])
                buffer = buffer[split_index:]
        if buffer is not None and buffer.num_rows:
            yield func(buffer)

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)
    return partitioned_df.mapInArrow(process_partition, output_schema)


def group_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]

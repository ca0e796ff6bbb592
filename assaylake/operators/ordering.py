"""Running totals and row numbers that avoid single-partition windows on large inputs."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.operators.sizing import SizedFrame, materialize
from assaylake.session import get_rows_per_task, get_shuffle_partitions

SortOrder = Sequence[Column | str]


def _sums(
    weight_cols: Sequence[str], suffix: str, window: WindowSpec
) -> dict[str, Column]:
    return {f"{name}_{suffix}": F.sum(name).over(window) for name in weight_cols}


def _cumulative_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_totals(
    df: DataFrame | SizedFrame, order_by: SortOrder, weight_cols: Sequence[str]
) -> DataFrame:
    """For each weight column `w`, add `w_running` (including the current row) and `w_total`.

    Inputs that fit in one task use a single window. Larger inputs are range-partitioned and then
    checkpointed, because range boundaries are sampled and could change on recomputation.
    """
    df = materialize(df)
    spark = df.frame.sparkSession
    if df.rows <= get_rows_per_task(spark):
        running_sums = _sums(weight_cols, "running", _cumulative_window([], order_by))
        return df.frame.withColumns(
            running_sums | _sums(weight_cols, "total", Window.partitionBy())
        )
    num_partitions = get_shuffle_partitions(spark)
    range_partitioned = df.frame.repartitionByRange(num_partitions, *order_by)
    bucketed = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    ).frame
    offsets = F.broadcast(_compute_bucket_offsets(bucketed, [], "_slice", weight_cols))
    partitioned_by_bucket = bucketed.repartitionById(num_partitions, "_slice")
    with_totals = _apply_bucket_offsets(
        offsets, partitioned_by_bucket, ["_slice"], order_by, weight_cols
    )
    return with_totals.drop("_slice")


def with_bucketed_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_by: SortOrder,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add running totals per group of `keys` to rows already assigned to ordered buckets."""
    offsets = _compute_bucket_offsets(df, keys, bucket_col, weight_cols)
    return _apply_bucket_offsets(
        offsets, df, [*keys, bucket_col], order_by, weight_cols
    )


def _compute_bucket_offsets(
    df: DataFrame, keys: Sequence[str], bucket_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's starting offset and group total, windowing only over bucket sums."""
    window = _cumulative_window(keys, [bucket_col])
    offsets = {
        f"{name}_start": F.sum(name).over(window) - F.col(name) for name in weight_cols
    }
    return (
        df.groupBy(*keys, bucket_col)
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .withColumns(offsets | _sums(weight_cols, "total", Window.partitionBy(*keys)))
        .drop(*weight_cols)
    )


def _apply_bucket_offsets(
    offsets: DataFrame,
    df: DataFrame,
    bucket_keys: list[str],
    order_by: SortOrder,
    weight_cols: Sequence[str],
) -> DataFrame:
    with_bucket_sums = df.withColumns(
        _sums(weight_cols, "inside", _cumulative_window(bucket_keys, order_by))
    )
    running_exprs = [
        f"{name}_start + {name}_inside AS {name}_running" for name in weight_cols
    ]
    total_cols = [f"{name}_total" for name in weight_cols]
    return with_bucket_sums.join(offsets, bucket_keys).selectExpr(
        *df.columns, *running_exprs, *total_cols
    )


def sort_before_joins(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort within partitions while rows are narrow. Broadcast joins keep the order for the write.

    Catalyst eliminates a sort below a join unless the sorted DataFrame is observed.
    """
    return df.sortWithinPartitions(*order_by).observe(
        f"sorted_{uuid.uuid4().hex}", F.count("*")
    )


def with_row_numbers(
    df: DataFrame | SizedFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`. The sort order must have no ties."""
    with_ones = materialize(df).derive(lambda frame: frame.withColumn("_one", F.lit(1)))
    with_totals = with_running_totals(with_ones, order_by, ["_one"])
    numbered = with_totals.withColumn(output_col, F.col("_one_running") + after)
    return numbered.drop("_one", "_one_running", "_one_total")

"""Exact percentiles and moments from value counts.

Laboratory values have few digits, so pre-aggregating them into counts shrinks a table by orders of
magnitude before the shuffle. Groups that still have too many distinct values for one task, where
`percentile` would run out of memory, are compacted to the values that determine the result.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup, split_large_groups
from assaylake.operators.sizing import SizedFrame, materialize

# Increasingly fine log-scale resolutions, in buckets per power of two. At the finest, a bucket
# holds only a few hundred distinct doubles.
_RESOLUTIONS = (2**8, 2**20, 2**32, 2**44)
_MIN_EXPONENT_SENTINEL = -1100


def count_values(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct combination of `columns` with its row count as `n`."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's inclusive running count (`n_running`) and total count (`n_total`)."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return counts.withColumns(
        {
            "n_running": F.sum("n").over(running_window),
            "n_total": F.sum("n").over(group_window),
        }
    )


def _quantile_position_sql(quantile: float) -> str:
    return f"{quantile}D * (n_total - 1)"


def _percentile_sql(quantile: float) -> str:
    lower = f"min(value) FILTER (WHERE n_running > floor({_quantile_position_sql(quantile)}))"
    upper = f"min(value) FILTER (WHERE n_running > ceil({_quantile_position_sql(quantile)}))"
    return f"{lower} + ({upper} - {lower}) * ({quantile}D * (sum(n) - 1) % 1)"


def _merge_buckets(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Collection[float],
    resolution: int,
) -> DataFrame:
    """Keep buckets that contain a target rank and merge each consecutive run of other buckets.

    Merged rows retain the count, `mean` and sum of squared deviations (`squares`) to stay exact.
    """
    magnitude = f"floor(log2(abs(value)) * {resolution}) - {_MIN_EXPONENT_SENTINEL * resolution}"
    bucket_index = F.expr(
        f"if(value = 0, 0, bigint(sign(value)) * ({magnitude})) AS step"
    )
    bucketed = counts.withColumn("cell", F.struct(*keys, bucket_index))
    buckets = bucketed.groupBy(*keys, "cell").agg(
        F.min("value").alias("value"),
        F.sum("n").alias("n"),
        F.expr("sum(n * mean) AS mass"),
    )
    has_target_rank = " OR ".join(
        f"n_running > floor({_quantile_position_sql(q)}) AND n_running - n <= ceil({_quantile_position_sql(q)})"
        for q in quantiles
    )
    ranks_passed = " + ".join(
        f"int(n_running > {_quantile_position_sql(q)})" for q in quantiles
    )
    gap_window = Window.partitionBy(*keys, F.expr(ranks_passed))
    mergeable = _with_cumulative_counts(buckets, keys).filter(
        f"NOT ({has_target_rank})"
    )
    mergeable = mergeable.select(
        "cell",
        F.min("value").over(gap_window).alias("gap_value"),
        (F.sum("mass").over(gap_window) / F.sum("n").over(gap_window)).alias(
            "gap_mean"
        ),
    )
    remapped = lookup(bucketed, mergeable, "cell", scatter=["value"]).selectExpr(
        *keys,
        "coalesce(gap_value, value) AS value",
        "coalesce(gap_mean, mean) AS mean",
        "n",
        "squares + n * pow(zeroifnull(mean - gap_mean), 2) AS squares",
    )
    sums = [F.sum(name).alias(name) for name in ("n", "squares")]
    return remapped.groupBy(*keys, "value", "mean").agg(*sums)


def _compact_large_groups(
    counts: DataFrame, keys: Sequence[str], quantiles: Collection[float]
) -> DataFrame:
    for resolution in _RESOLUTIONS:
        merged = materialize(_merge_buckets(counts, keys, quantiles, resolution))
        counts = merged.frame
        if merged.large_groups(keys) is None:
            break
    return counts


def compute_distribution_stats(
    counts: DataFrame | SizedFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute percentiles, `moyenne`, `ecart_type` and `nb_mesures` per group from value counts.

    `quantiles` maps output column names to quantiles from 0 to 1, which are linearly interpolated.
    `ecart_type` is the sample standard deviation, null for a single value. Null values are
    ignored, and the same value may appear in several rows of `counts`.
    """
    non_null_counts = materialize(counts).derive(
        lambda df: df.filter(F.isnotnull(value_col)).selectExpr(
            *keys, f"{value_col} AS value", f"{value_col} AS mean", "n", "0D AS squares"
        )
    )
    value_counts, large_groups = split_large_groups(non_null_counts, keys)
    if large_groups is not None:
        value_counts = value_counts.unionByName(
            _compact_large_groups(large_groups, keys, quantiles.values())
        )

    group_mean = F.expr("sum(n * mean)").over(Window.partitionBy(*keys)) / F.col(
        "n_total"
    )
    ranked = _with_cumulative_counts(value_counts, keys).withColumn(
        "offset", F.col("mean") - group_mean
    )
    sum_of_squares = (
        "if(min(value) < max(value), sum(squares + n * offset * offset), 0)"
    )
    return ranked.groupBy(*keys).agg(
        *[F.expr(f"{_percentile_sql(q)} AS {name}") for name, q in quantiles.items()],
        F.expr("sum(n * mean) / sum(n) AS moyenne"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS ecart_type"),
        F.expr("sum(n) AS nb_mesures"),
    )


def compute_medians(
    counts: DataFrame | SizedFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact median (`mediane`) of each group from value counts."""
    return compute_distribution_stats(counts, keys, value_col, {"mediane": 0.5}).select(
        *keys, "mediane"
    )

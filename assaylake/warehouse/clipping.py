"""Per-test mean and standard deviation, with outliers removed by iterative sigma clipping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup, split_large_groups
from assaylake.operators.sizing import materialize
from assaylake.warehouse.thresholds import value_counts

DEFAULT_CLIP_SIGMA = 3.0
_TOLERANCE = 1e-9
_VALUES_PER_TASK = 20_000

_SCHEMA = (
    "nom_test string, nb_mesures bigint, nb_retenues bigint, nb_tours int, moyenne double, "
    "ecart_type double, valeur_min double, valeur_max double"
)


def compute_clipped_statistics(
    results: DataFrame, sigma: float = DEFAULT_CLIP_SIGMA
) -> DataFrame:
    """Compute per-test statistics, clipping at `sigma` standard deviations until convergence.

    `nb_tours` counts the iterations that removed values. A test whose distinct values fit in one
    task is clipped within that task; larger tests are clipped together by distributed aggregations.
    """
    counts = value_counts(results)
    small_groups, large_groups = split_large_groups(counts, ["nom_test"])
    by_test = small_groups.repartition(counts.tasks(_VALUES_PER_TASK), "nom_test")
    clipped = _clip_per_group(by_test, sigma)
    if large_groups is None:
        return clipped
    return clipped.unionByName(
        _clip_distributed(materialize(large_groups).frame, sigma)
    )


def _clip_per_group(counts: DataFrame, sigma: float) -> DataFrame:
    def clip_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        values = group["valeur"].to_numpy()
        weights = group["n"].to_numpy()
        total_count, iterations = weights.sum(), 0
        while True:
            retained_count = weights.sum()
            mean = np.average(values, weights=weights)
            stddev = np.sqrt(
                weights @ (values - mean) ** 2 / max(retained_count - 1, 1)
            )
            in_bounds = np.abs(values - mean) <= sigma * stddev + _TOLERANCE
            if in_bounds.all():
                break
            values = values[in_bounds]
            weights = weights[in_bounds]
            iterations = iterations + 1
        return pa.table(
            {
                "nom_test": [key[0].as_py()],
                "nb_mesures": [total_count],
                "nb_retenues": [retained_count],
                "nb_tours": pa.array([iterations], pa.int32()),
                "moyenne": [mean],
                "ecart_type": pa.array(
                    [stddev if retained_count > 1 else None], pa.float64()
                ),
                "valeur_min": [values.min()],
                "valeur_max": [values.max()],
            }
        )

    return counts.groupBy("nom_test").applyInArrow(clip_group, _SCHEMA)


def _clip_distributed(counts: DataFrame, sigma: float) -> DataFrame:
    """Apply sigma clipping with one distributed aggregation per iteration.

    A test's retained values form an interval, so the state between iterations is one row per test.
    Squares are summed around the previous mean to keep the one-pass variance numerically stable.
    """
    initial_state = counts.groupBy("nom_test").agg(
        F.sum("n").alias("nb_mesures"),
        F.sum("n").alias("nb_retenues"),
        F.lit(0).alias("nb_tours"),
        F.expr("sum(n * valeur) / sum(n) AS moyenne"),
        F.min("valeur").alias("low"),
        F.max("valeur").alias("high"),
    )
    max_deviation = sigma * F.zeroifnull("ecart_type") + _TOLERANCE
    next_bounds = {
        "low": F.greatest("valeur_min", F.col("moyenne") - max_deviation),
        "high": F.least("valeur_max", F.col("moyenne") + max_deviation),
    }
    state = materialize(initial_state)
    while True:
        inliers = lookup(counts, state, "nom_test").filter(
            "valeur BETWEEN low AND high"
        )
        sums = inliers.groupBy(*initial_state.columns).agg(
            F.sum("n").alias("kept"),
            F.expr("sum(n * (valeur - moyenne)) AS shift"),
            F.expr("sum(n * pow(valeur - moyenne, 2)) AS squares"),
            F.min("valeur").alias("valeur_min"),
            F.max("valeur").alias("valeur_max"),
        )
        stats = sums.selectExpr(
            "nom_test",
            "nb_mesures",
            "kept AS nb_retenues",
            "nb_tours + int(kept < nb_retenues) AS nb_tours",
            "moyenne + shift / kept AS moyenne",
            "sqrt(try_divide(greatest(squares - shift * shift / kept, 0), kept - 1)) AS ecart_type",
            "valeur_min",
            "valeur_max",
        )
        state = materialize(stats.withColumns(next_bounds))
        if state.frame.filter("low > valeur_min OR high < valeur_max").isEmpty():
            return state.frame.drop(*next_bounds)

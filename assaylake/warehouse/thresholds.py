"""Compute per-test thresholds from the results, and grade results against them.

The thresholds are statistical cutoffs for laboratory operations, not clinical reference ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.arithmetic import round_half_up
from assaylake.functions.clinical import clinical_status, z_score
from assaylake.operators.distributions import compute_distribution_stats, count_values
from assaylake.operators.joins import lookup, lookup_frequent_first
from assaylake.operators.sizing import SizedFrame, materialize
from assaylake.sources.tables import RESULT_SALT_COLUMNS

# The percentiles computed for every test, and the decimal places to which thresholds are rounded.
PERCENTILE_LEVELS = {
    "p5": 0.05,
    "p10": 0.10,
    "q1": 0.25,
    "mediane": 0.5,
    "q3": 0.75,
    "p90": 0.90,
    "p95": 0.95,
}
DECIMALS = 4

_STAT_COLUMNS = (*PERCENTILE_LEVELS, "moyenne", "ecart_type")
THRESHOLD_SCHEMA = ", ".join(
    [
        "nom_test string",
        *[f"{name} double" for name in _STAT_COLUMNS],
        "nb_mesures bigint",
    ]
)


def value_counts(results: DataFrame) -> SizedFrame:
    """Count the occurrences of each value per test and materialize the result."""
    return materialize(count_values(results, "nom_test", "valeur"))


def compute_thresholds_from_counts(counts: DataFrame | SizedFrame) -> DataFrame:
    """Compute and round each test's exact percentiles, mean and stddev from `value_counts`."""
    stats = compute_distribution_stats(
        counts, ["nom_test"], "valeur", PERCENTILE_LEVELS
    )
    return stats.withColumns(
        {name: round_half_up(name, DECIMALS) for name in _STAT_COLUMNS}
    )


def compute_exact_thresholds(results: DataFrame) -> DataFrame:
    """Compute one row of thresholds per test in a single scan of two columns."""
    return compute_thresholds_from_counts(value_counts(results))


def compute_approximate_thresholds(
    results: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate per-test percentiles with a relative rank error of at most `rank_error`.

    Uses mergeable sketches, whose size stays bounded even for high-cardinality values.
    """
    percentiles = F.percentile_approx(
        "valeur", list(PERCENTILE_LEVELS.values()), round(1 / rank_error)
    )
    per_test = results.groupBy("nom_test").agg(
        percentiles.alias("at"), F.count("*").alias("nb_mesures")
    )
    estimates = [
        F.col("at")[index].alias(name) for index, name in enumerate(PERCENTILE_LEVELS)
    ]
    return per_test.select("nom_test", *estimates, "nb_mesures")


def grade(
    df: DataFrame, thresholds: DataFrame | SizedFrame, stored: bool = False
) -> DataFrame:
    """Join each row to its test's thresholds and add `statut_clinique` and `z_score`.

    Set `stored` if `df` can be scanned twice. Rows of frequent tests then avoid a shuffle, even if
    the full thresholds table is too large to broadcast.
    """
    thresholds = materialize(thresholds)
    if stored:
        with_counts = thresholds.derive(
            lambda tests: tests.withColumn("count", F.col("nb_mesures"))
        )
        joined = lookup_frequent_first(df, with_counts, "nom_test")
    else:
        key_counts = thresholds.frame.selectExpr(
            "nom_test", "nb_mesures AS count"
        ).dropna()
        joined = lookup(
            df, thresholds, "nom_test", scatter=RESULT_SALT_COLUMNS, counts=key_counts
        )
    return joined.withColumns(
        {"statut_clinique": clinical_status(), "z_score": z_score()}
    )


def grade_results(results: DataFrame) -> DataFrame:
    """Grade results against thresholds computed from the same results."""
    return grade(results, compute_exact_thresholds(results))


def grade_value_counts(results: DataFrame) -> DataFrame:
    """Grade `value_counts`, so that reports by test and status avoid rescanning the results."""
    counts = value_counts(results)
    return grade(counts.frame, compute_thresholds_from_counts(counts))

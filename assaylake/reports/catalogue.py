"""Coverage, threshold and drift reports for the test catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.arithmetic import percent, percent_of_total
from assaylake.functions.calendar import sampling_periods
from assaylake.functions.clinical import is_severe
from assaylake.operators.distributions import compute_distribution_stats, count_values
from assaylake.operators.joins import lookup
from assaylake.operators.ordering import with_running_totals
from assaylake.operators.sizing import measure_size, materialize
from assaylake.sources.tables import RESULT_SALT_COLUMNS
from assaylake.warehouse.thresholds import (
    PERCENTILE_LEVELS,
    compute_exact_thresholds,
    grade,
    compute_thresholds_from_counts,
)
from assaylake.warehouse.views import CATALOGUED, UNCATALOGUED, with_catalogue

_SUMMARY_LEVELS = {name: PERCENTILE_LEVELS[name] for name in ("p5", "mediane", "p95")}


def _join_catalogue_thresholds(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join catalogue entries to their thresholds, dropping entries that have no results."""
    sized_catalogue = measure_size(catalogue)
    catalogued = lookup(
        results, sized_catalogue, "nom_test", "left_semi", scatter=RESULT_SALT_COLUMNS
    )
    return compute_exact_thresholds(catalogued).join(sized_catalogue.frame, "nom_test")


def get_catalogue_thresholds(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the thresholds of catalogued tests, ordered by category."""
    thresholds = _join_catalogue_thresholds(results, catalogue).selectExpr(
        "nom_test",
        "categorie",
        "p5 AS p5_anomalie_bas",
        "p10 AS p10_limite_bas",
        "mediane",
        "p90 AS p90_limite_haut",
        "p95 AS p95_anomalie_haut",
        "nb_mesures",
    )
    return thresholds.orderBy("categorie", "nom_test")


def compute_coverage(
    results: DataFrame, catalogue: DataFrame, decimals: int = 1
) -> DataFrame:
    """Compute the count and percentage of results for catalogued and uncatalogued tests."""
    per_test = with_catalogue(count_values(results, "nom_test"), catalogue)
    coverage_counts = per_test.groupBy("couverture_catalogue").agg(
        F.sum("n").alias("nb_cas")
    )
    coverage = coverage_counts.withColumn("pct", percent_of_total("nb_cas", decimals))
    return coverage.orderBy(F.desc("nb_cas"), "couverture_catalogue")


def compute_documentation_metrics(
    results: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute per-test ranges and the uncatalogued percentage for the catalogue documentation."""
    uncatalogued = compute_coverage(results, catalogue).filter(
        F.col("couverture_catalogue") == UNCATALOGUED
    )
    metrics = _join_catalogue_thresholds(results, catalogue).select(
        "nom_test",
        "categorie",
        "unite",
        *[F.round(name, 2).alias(name) for name in _SUMMARY_LEVELS],
        "nb_mesures",
        F.zeroifnull(uncatalogued.select("pct").scalar()).alias("pct_hors_catalogue"),
    )
    return metrics.orderBy("categorie", "nom_test")


def build_quarterly_audit(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each test's quarterly percentiles and its severe rate against all-time thresholds.

    A rate far from 10% indicates drift; the first and last quarter flags identify new and
    discontinued tests. All metrics derive from a single count of values per test and quarter.
    """
    keys = ["nom_test", "annee", "trimestre"]
    counts = materialize(
        count_values(
            results, "nom_test", *sampling_periods("annee", "trimestre"), "valeur"
        )
    )
    severe_count = F.sum(F.when(is_severe(), F.col("n")).otherwise(0))
    graded = grade(counts.frame, compute_thresholds_from_counts(counts))
    rates = graded.groupBy(*keys).agg(
        percent(severe_count, F.sum("n")).alias("pct_anomalies")
    )
    quarterly_stats = compute_distribution_stats(
        counts, keys, "valeur", _SUMMARY_LEVELS
    ).join(rates, keys)

    quarter_index = F.expr("4 * annee + trimestre")
    test_window = Window.partitionBy("nom_test")
    return with_catalogue(quarterly_stats, catalogue, census=counts.frame).select(
        *keys,
        "nb_mesures",
        *_SUMMARY_LEVELS,
        "pct_anomalies",
        (F.col("couverture_catalogue") == CATALOGUED).alias("au_catalogue"),
        (quarter_index == F.min(quarter_index).over(test_window)).alias("est_premier"),
        (quarter_index == F.max(quarter_index).over(test_window)).alias("est_dernier"),
    )


def rank_uncatalogued_tests(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank uncatalogued tests by volume, with the cumulative coverage from adding them in order."""
    uncatalogued = lookup(
        results, measure_size(catalogue), "nom_test", "left_anti", RESULT_SALT_COLUMNS
    )
    per_test = uncatalogued.groupBy("nom_test").agg(
        F.lit(1).alias("test"),
        F.count("*").alias("volume"),
        F.count_distinct("id_patient").alias("nb_patients"),
        F.count_distinct("service").alias("nb_services"),
    )
    ranked = with_running_totals(
        per_test, [F.desc("volume"), "nom_test"], ["test", "volume"]
    )
    total_count = F.lit(results.count())
    covered_count = total_count - F.col("volume_total") + F.col("volume_running")
    return ranked.select(
        "nom_test",
        F.col("test_running").alias("rang"),
        "volume",
        "nb_patients",
        "nb_services",
        percent(covered_count, total_count).alias("couverture_cumulee_pct"),
    )

"""Laboratory volume reports by test, service and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.arithmetic import mean_score, percent, round_half_up
from assaylake.functions.calendar import in_year, month_name, sampling_periods
from assaylake.operators.distributions import compute_distribution_stats, count_values
from assaylake.operators.ordering import with_row_numbers
from assaylake.operators.sizing import materialize
from assaylake.warehouse.views import with_catalogue

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def _volume() -> Column:
    return F.count("*").alias("volume")


def get_top_tests(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most requested tests."""
    volumes = results.groupBy("nom_test").agg(_volume())
    return volumes.orderBy(F.desc("volume"), "nom_test").limit(limit)


def get_top_tests_with_stats(results: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most requested tests with the mean and standard deviation of their results."""
    test_stats = results.groupBy("nom_test").agg(
        _volume(),
        round_half_up(F.avg("valeur"), 2).alias("moyenne"),
        round_half_up(F.stddev_samp("valeur"), 2).alias("ecart_type"),
    )
    return test_stats.orderBy(F.desc("volume"), "nom_test").limit(limit)


def compute_monthly_test_stats(results: DataFrame) -> DataFrame:
    """Compute volume, mean and exact median per test and month."""
    keys = ["nom_test", "annee", "mois"]
    counts = count_values(
        results, "nom_test", *sampling_periods("annee", "mois"), "valeur"
    )
    return compute_distribution_stats(
        counts, keys, "valeur", {"valeur_mediane": 0.5}
    ).select(
        *keys,
        F.col("nb_mesures").alias("volume"),
        round_half_up("moyenne", 3).alias("valeur_moyenne"),
        "valeur_mediane",
    )


def count_by_service(results: DataFrame, year: int | None = None) -> DataFrame:
    """Count analyses per service, highest volume first, optionally filtered by sampling year."""
    filtered = (
        results if year is None else results.filter(in_year("date_prelevement", year))
    )
    return (
        filtered.groupBy("service").agg(_volume()).orderBy(F.desc("volume"), "service")
    )


def rank_services(results: DataFrame) -> DataFrame:
    """Rank services by volume and by mean quality score."""
    ranked = results.groupBy("service").agg(
        _volume(), mean_score(2).alias("score_moyen")
    )
    for rank_col, metric_col in (
        ("rang_volume", "volume"),
        ("rang_qualite", "score_moyen"),
    ):
        ranked = with_row_numbers(ranked, [F.desc(metric_col), "service"], rank_col)
        ranked = ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    return ranked


def count_by_month(results: DataFrame, service: str | None = None) -> DataFrame:
    """Count analyses per month of the year across all years, optionally filtered by service."""
    filtered = (
        results if service is None else results.filter(F.col("service") == service)
    )
    monthly_counts = filtered.groupBy(*sampling_periods("mois")).agg(_volume())
    return monthly_counts.select(
        month_name("mois").alias("nom_mois"), "mois", "volume"
    ).orderBy("mois")


def count_by_quarter(results: DataFrame) -> DataFrame:
    """Count analyses and distinct patients per quarter across all years."""
    patient_count = F.count_distinct("id_patient").alias("nb_patients")
    quarterly_counts = results.groupBy(*sampling_periods("trimestre")).agg(
        _volume(), patient_count
    )
    return quarterly_counts.orderBy("trimestre")


def count_by_category_and_month(results: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count analyses per test category and month of the year."""
    counts = with_catalogue(
        count_values(results, "nom_test", *sampling_periods("mois")), catalogue
    )
    grouped = counts.groupBy("categorie", month_name("mois").alias("nom_mois"), "mois")
    return grouped.agg(F.sum("n").alias("volume")).orderBy("categorie", "mois")


def compute_month_over_month(results: DataFrame) -> DataFrame:
    """Compare each service's monthly volume with the previous calendar month's (0 if missing)."""
    grouped = results.groupBy("service", *sampling_periods("annee", "mois"))
    month_window = Window.partitionBy("service").orderBy(F.expr("12 * annee + mois"))
    previous_volume = F.zeroifnull(
        F.sum("nb_analyses").over(month_window.rangeBetween(-1, -1))
    )
    change_pct = percent(
        F.expr("nb_analyses - nb_mois_precedent"), F.col("nb_mois_precedent")
    )
    return (
        grouped.agg(F.count("*").alias("nb_analyses"))
        .withColumn("nb_mois_precedent", previous_volume)
        .withColumn("evolution_pct", F.zeroifnull(change_pct))
    )


def estimate_distinct_patients(results: DataFrame) -> DataFrame:
    """Estimate distinct patients per service and year, with null keys marking total rows.

    One HyperLogLog sketch is built per service and year; the totals are unions of the sketches.
    A cube returns no rows for empty input, so the grand total is computed separately in that case.
    """
    sketches = results.groupBy("service", *sampling_periods("annee")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64("id_patient"), _HLL_PRECISION).alias("sketch"),
    )
    aggregations = (
        F.zeroifnull(F.sum("n")).alias("nb_analyses"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("nb_patients"),
    )
    materialized = materialize(sketches)
    if not materialized.rows:
        return materialized.frame.agg(*aggregations).selectExpr(
            "string(NULL) service", "int(NULL) annee", "*"
        )
    return materialized.frame.cube("service", "annee").agg(*aggregations)

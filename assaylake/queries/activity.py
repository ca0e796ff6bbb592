"""Reports on the laboratory's workload."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.queries.sql_parts import (
    ENRICHED_RESULTS_CTE,
    RESULTS_CTE,
    mean_score_sql,
    round_sql,
)
from assaylake.reports import activity
from assaylake.sources.tables import read_history, read_table


def top_tests_by_volume(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most requested tests."""
    return activity.get_top_tests(read_history(spark, data_dir), limit)


TOP_TESTS_BY_VOLUME_SQL = """
SELECT nom_test, count(*) AS volume FROM lab_history GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10"""


def top_tests_value_stats(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most requested tests with the mean and standard deviation of their results."""
    return activity.get_top_tests_with_stats(read_history(spark, data_dir), limit)


TOP_TESTS_VALUE_STATS_SQL = f"""
SELECT nom_test, count(*) AS volume, {round_sql("avg(valeur)", 2)} AS moyenne,
    {round_sql("stddev_samp(valeur)", 2)} AS ecart_type
FROM lab_history GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 5"""


def per_test_value_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume, mean and median per test, year and month."""
    return activity.compute_monthly_test_stats(read_history(spark, data_dir))


PER_TEST_VALUE_MEASURES_SQL = f"""WITH {RESULTS_CTE}
SELECT nom_test, annee, mois, count(*) AS volume, {round_sql("avg(valeur)", 3)} AS valeur_moyenne,
    median(valeur) AS valeur_mediane
FROM results GROUP BY ALL"""


def service_volume_in_year(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Count the analyses requested by each service in the given year."""
    return activity.count_by_service(read_history(spark, data_dir), year)


SERVICE_VOLUME_IN_YEAR_SQL = """
SELECT service, count(*) AS volume FROM lab_history WHERE year(date_prelevement) = 2024
GROUP BY ALL ORDER BY 2 DESC, 1"""


def top_services_by_volume(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the services that requested the most analyses across all years."""
    return activity.count_by_service(read_history(spark, data_dir)).limit(limit)


TOP_SERVICES_BY_VOLUME_SQL = """
SELECT service, count(*) AS volume FROM lab_history GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 5"""


def service_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all services by volume and by mean quality score."""
    return activity.rank_services(read_history(spark, data_dir))


SERVICE_QUALITY_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY volume DESC, service)::INT AS rang_volume,
    row_number() OVER (ORDER BY score_moyen DESC, service)::INT AS rang_qualite
FROM (
    SELECT service, count(*) AS volume, {mean_score_sql(2)} AS score_moyen
    FROM lab_history GROUP BY ALL
)"""


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analyses per month of the year."""
    return activity.count_by_month(read_history(spark, data_dir))


MONTHLY_SEASONALITY_SQL = f"""WITH {RESULTS_CTE}
SELECT nom_mois, mois, count(*) AS volume FROM results GROUP BY ALL ORDER BY mois"""


def service_monthly_activity(
    spark: SparkSession, data_dir: str, service: str = "URGENCE"
) -> DataFrame:
    """Count one service's analyses per month of the year."""
    return activity.count_by_month(read_history(spark, data_dir), service)


SERVICE_MONTHLY_ACTIVITY_SQL = f"""WITH {RESULTS_CTE}
SELECT nom_mois, mois, count(*) AS volume FROM results WHERE service = 'URGENCE'
GROUP BY ALL ORDER BY mois"""


def quarterly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analyses and distinct patients per quarter of the year."""
    return activity.count_by_quarter(read_history(spark, data_dir))


QUARTERLY_ACTIVITY_SQL = f"""WITH {RESULTS_CTE}
SELECT trimestre, count(*) AS volume, count(DISTINCT id_patient) AS nb_patients
FROM results GROUP BY ALL ORDER BY 1"""


def category_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analyses per test category and month of the year."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    return activity.count_by_category_and_month(
        read_history(spark, data_dir), catalogue
    )


CATEGORY_MONTHLY_VOLUME_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT categorie, nom_mois, mois, count(*) AS volume FROM described GROUP BY ALL ORDER BY 1, 3"""


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's monthly volume with the previous calendar month."""
    return activity.compute_month_over_month(read_history(spark, data_dir))


MONTH_OVER_MONTH_CHANGE_SQL = """
WITH volumes AS (
    SELECT service, date_trunc('month', date_prelevement) AS start, count(*) AS n
    FROM lab_history GROUP BY ALL
)
SELECT v.service, year(v.start)::INT AS annee, month(v.start)::INT AS mois, v.n AS nb_analyses,
    coalesce(earlier.n, 0) AS nb_mois_precedent,
    coalesce(100 * (v.n - earlier.n) / earlier.n, 0) AS evolution_pct
FROM volumes v LEFT JOIN volumes earlier
    ON earlier.service = v.service AND earlier.start + INTERVAL 1 MONTH = v.start"""


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per service and year, with totals, for very large histories."""
    return activity.estimate_distinct_patients(read_history(spark, data_dir))

"""Anomaly reports that compare results with per-test thresholds."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.functions.clinical import STATUS_ORDER
from assaylake.queries.sql_parts import (
    ENRICHED_RESULTS_CTE,
    RESULTS_CTE,
    mean_score_sql,
    round_sql,
    percent_of_total_sql,
)
from assaylake.reports import anomalies
from assaylake.sources.tables import read_history, read_table

_STATUS_SHARES_SELECT = f"""
SELECT statut_clinique, list_position({list(STATUS_ORDER)}, statut_clinique)::INT AS rang,
    count(*) AS nb_cas, {percent_of_total_sql(1)} AS pct"""


def status_split(spark: SparkSession, data_dir: str, decimals: int = 1) -> DataFrame:
    """Return the clinical status distribution of all results, in business order."""
    return anomalies.compute_status_distribution(
        read_history(spark, data_dir), decimals=decimals
    )


STATUS_SPLIT_SQL = (
    f"WITH {RESULTS_CTE} {_STATUS_SHARES_SELECT} FROM results GROUP BY 1 ORDER BY rang"
)


def catalogue_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinical status distribution of results for catalogued tests."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    return anomalies.compute_status_distribution(
        read_history(spark, data_dir), catalogue
    )


CATALOGUE_STATUS_SPLIT_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
{_STATUS_SHARES_SELECT} FROM described WHERE listed GROUP BY 1 ORDER BY rang"""


def category_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return severe, borderline and normal counts and the severe rate per catalogue category."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    return anomalies.compute_rates_by_category(read_history(spark, data_dir), catalogue)


CATEGORY_ANOMALY_RATES_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT categorie, count(*) FILTER (severe) AS anomalies_severes,
    count(*) FILTER (starts_with(statut_clinique, 'Limite')) AS limites,
    count(*) - anomalies_severes - limites AS normal,
    {round_sql("100 * anomalies_severes / count(*)", 1)} AS taux_anomalie_pct
FROM described WHERE listed GROUP BY 1 ORDER BY 5 DESC, 1"""


def category_quality_and_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, mean quality score and severe result count for every test category."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    return anomalies.compute_quality_by_category(
        read_history(spark, data_dir), catalogue
    )


CATEGORY_QUALITY_AND_ANOMALIES_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT categorie, count(*) AS nb_analyses, {mean_score_sql(2)} AS score_moyen,
    count(*) FILTER (severe) AS nb_anomalies
FROM described GROUP BY ALL ORDER BY 3 DESC, 1"""


def anomaly_rate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and rates of severe and normal results per service."""
    return anomalies.compute_rates_by_service(read_history(spark, data_dir))


ANOMALY_RATE_MEASURES_SQL = f"""WITH {RESULTS_CTE}
SELECT service, count(*) AS nb_analyses, count(*) FILTER (severe) AS nb_anomalies,
    count(*) FILTER (valeur > p95) AS nb_anomalies_hautes,
    count(*) FILTER (valeur < p5) AS nb_anomalies_basses,
    count(*) FILTER (valeur BETWEEN p10 AND p90) AS nb_normaux,
    100 * nb_anomalies / nb_analyses AS taux_anomalie_pct,
    100 * nb_normaux / nb_analyses AS taux_normal_pct
FROM results GROUP BY service"""


def tests_with_most_anomalies(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the tests with the highest number of severe results."""
    return anomalies.get_most_anomalous_tests(read_history(spark, data_dir), limit)


TESTS_WITH_MOST_ANOMALIES_SQL = f"""WITH {RESULTS_CTE}
SELECT nom_test, count(*) AS nb_anomalies FROM results WHERE severe
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10"""


def extreme_values_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 severe results by absolute z-score across all tests."""
    return anomalies.get_extreme_values(read_history(spark, data_dir), limit=10)


EXTREME_VALUES_TOP10_SQL = f"""WITH {RESULTS_CTE}
SELECT id_patient, nom_test, {round_sql("valeur", 2)} AS valeur, z_score, statut_clinique, date_full
FROM results WHERE severe
ORDER BY abs(z_score) DESC, id_patient, nom_test, date_full, results.valeur LIMIT 10"""


def severe_anomalies_of_test(
    spark: SparkSession, data_dir: str, test: str = "Glucose", limit: int | None = None
) -> DataFrame:
    """Return the severe results for one test, ordered by descending absolute z-score."""
    return anomalies.get_severe_results(read_history(spark, data_dir), test, limit)


SEVERE_ANOMALIES_OF_TEST_SQL = f"""WITH {RESULTS_CTE}
SELECT nom_test, valeur, statut_clinique, z_score FROM results
WHERE severe AND nom_test = 'Glucose' ORDER BY abs(z_score) DESC, valeur"""


def high_z_score_results(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top outliers more than three standard deviations from their test's mean."""
    return anomalies.get_z_score_outliers(read_history(spark, data_dir), limit=limit)


HIGH_Z_SCORE_RESULTS_SQL = f"""WITH {RESULTS_CTE}
SELECT nom_test, valeur, z_score, statut_clinique, service FROM results WHERE abs(z_score) > 3
ORDER BY abs(z_score) DESC, nom_test, valeur, service LIMIT 20"""

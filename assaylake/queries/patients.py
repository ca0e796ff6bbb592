"""Demographic and per-patient reports."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.queries.sql_parts import (
    ENRICHED_RESULTS_CTE,
    PATIENTS_CTE,
    RESULTS_CTE,
    mean_score_sql,
    round_sql,
)
from assaylake.reports import demographics, patients
from assaylake.sources.tables import read_history, read_table

_PATIENT_COUNT = "count(DISTINCT id_patient) AS nb_patients"


def sex_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients and analyses by sex."""
    return demographics.by_sex(read_history(spark, data_dir))


SEX_SPLIT_SQL = f"""WITH {RESULTS_CTE}
SELECT sexe, {_PATIENT_COUNT}, count(*) AS nb_analyses FROM results
GROUP BY ALL ORDER BY 2 DESC, 1"""


def age_band_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients and analyses by age band."""
    return demographics.count_by_age_band(read_history(spark, data_dir))


AGE_BAND_SPLIT_SQL = f"""WITH {RESULTS_CTE}
SELECT tranche_age, {_PATIENT_COUNT}, count(*) AS nb_analyses FROM results
GROUP BY ALL ORDER BY 2 DESC, 1"""


def age_band_activity_in_month(
    spark: SparkSession, data_dir: str, month: str = "Mars"
) -> DataFrame:
    """Count patients and analyses by age band for a calendar month, given by its French name."""
    return demographics.count_by_age_band(read_history(spark, data_dir), month=month)


AGE_BAND_ACTIVITY_IN_MONTH_SQL = f"""WITH {RESULTS_CTE}
SELECT tranche_age, {_PATIENT_COUNT}, count(*) AS nb_analyses FROM results WHERE mois = 3
GROUP BY ALL ORDER BY 2 DESC, 1"""


def service_age_bands(
    spark: SparkSession, data_dir: str, service: str = "PEDIATRIE"
) -> DataFrame:
    """Count patients by age band for one service."""
    age_band_counts = demographics.count_by_age_band(
        read_history(spark, data_dir), service=service
    )
    return age_band_counts.drop("nb_analyses")


SERVICE_AGE_BANDS_SQL = f"""WITH {RESULTS_CTE}
SELECT tranche_age, {_PATIENT_COUNT} FROM results WHERE service = 'PEDIATRIE'
GROUP BY ALL ORDER BY 2 DESC, 1"""


def service_age_band_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (service, age band) pairs by patient count."""
    return demographics.get_top_service_age_bands(
        read_history(spark, data_dir), limit=20
    )


SERVICE_AGE_BAND_TOP20_SQL = f"""WITH {RESULTS_CTE}
SELECT service, tranche_age, {_PATIENT_COUNT} FROM results
GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 20"""


def category_sex_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analyses for male and female patients in each test category."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    return demographics.count_by_category_and_sex(
        read_history(spark, data_dir), catalogue
    )


CATEGORY_SEX_VOLUME_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT categorie, sexe, count(*) AS nb_analyses FROM described
GROUP BY ALL HAVING sexe IN ('M', 'F') ORDER BY 1, 2"""


def demographic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return male and female patient counts and the mean age over patients, not analyses."""
    return demographics.summarize_population(read_history(spark, data_dir))


DEMOGRAPHIC_MEASURES_SQL = f"""WITH {PATIENTS_CTE}
SELECT count(*) FILTER (sexe = 'M') AS nb_patients_hommes,
    count(*) FILTER (sexe = 'F') AS nb_patients_femmes, {round_sql("avg(age)", 1)} AS age_moyen
FROM patients"""


def patient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each patient's activity and anomalies for the dashboard's patient page."""
    return patients.build_profiles(read_history(spark, data_dir))


PATIENT_PROFILES_SQL = f"""WITH {RESULTS_CTE}
SELECT id_patient, count(*) AS nb_analyses, count(DISTINCT nom_test) AS nb_tests,
    count(DISTINCT service) AS nb_services, count(DISTINCT jour) AS nb_jours,
    min(jour) AS premier_jour, max(jour) AS dernier_jour, count(*) FILTER (severe) AS nb_anomalies,
    {mean_score_sql(1)} AS score_moyen
FROM results GROUP BY ALL"""


def patient_result_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by patient, test and day, with thresholds and the previous daily mean."""
    return patients.build_timelines(read_history(spark, data_dir))


PATIENT_RESULT_TIMELINE_SQL = f"""WITH {RESULTS_CTE}, daily AS (
    SELECT id_patient, nom_test, jour, count(*) AS nb_mesures,
        count(*) FILTER (severe) AS nb_anomalies, avg(valeur) AS valeur_moyenne,
        p5 AS seuil_anomalie_bas, p95 AS seuil_anomalie_haut
    FROM results GROUP BY ALL
)
SELECT d.*, earlier.valeur_moyenne AS valeur_precedente, (d.jour - earlier.jour)::INT AS ecart_jours
FROM daily d ASOF LEFT JOIN daily earlier
    ON d.id_patient = earlier.id_patient AND d.nom_test = earlier.nom_test
    AND d.jour > earlier.jour"""

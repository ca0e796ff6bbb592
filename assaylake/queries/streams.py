"""Streaming jobs. Each processes all available input and returns its stored output.

When rerun with the same `out_dir`, a job processes only the files added since its last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.calendar import timestamp_ntz_literal
from assaylake.queries.sql_parts import PARSED_CTE, PATIENTS_CTE, thresholds_cte
from assaylake.session import create_workspace
from assaylake.sources.tables import read_history, read_table, stream_table
from assaylake.streaming import intake, monitors, results


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Ingest files as they arrive; a redelivered file replaces its earlier version."""
    deliveries = stream_table(spark, data_dir, "lab_files")
    return intake.ingest_files(
        deliveries, out_dir or create_workspace(spark, "raw")
    ).catch_up()


def stream_clean_results(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Validate, deduplicate and normalise incoming raw rows into a staging table."""
    return intake.stage_results(
        stream_table(spark, data_dir, "lab_raw"),
        read_table(spark, data_dir, "test_catalogue"),
        out_dir or create_workspace(spark, "staging"),
    ).catch_up()


def stream_pseudonym_map(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Assign pseudonyms to new patients as their results arrive."""
    return intake.assign_pseudonyms(
        stream_table(spark, data_dir, "lab_raw"),
        read_table(spark, data_dir, "patient_map"),
        out_dir or create_workspace(spark, "pseudonyms"),
    ).catch_up()


def stream_daily_service_activity(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Maintain daily counts per service, including late and out-of-order results."""
    raw_stream = stream_table(spark, data_dir, "lab_raw")
    return monitors.monitor_daily_service_activity(
        raw_stream, out_dir or create_workspace(spark, "daily")
    ).catch_up()


STREAM_DAILY_SERVICE_ACTIVITY_SQL = f"""WITH {PARSED_CTE}
SELECT date_prelevement::DATE AS jour, service_name AS service, count(*) AS nb_resultats,
    count(*) FILTER (recu_le > date_prelevement + INTERVAL 48 HOURS) AS nb_tardifs,
    max(recu_le) AS derniere_reception
FROM checked WHERE is_valid GROUP BY 1, 2"""


def stream_intake_quality(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Maintain data quality counters per arrival date."""
    raw_stream = stream_table(spark, data_dir, "lab_raw")
    return monitors.monitor_intake_quality(
        raw_stream, out_dir or create_workspace(spark, "intake")
    ).catch_up()


STREAM_INTAKE_QUALITY_SQL = f"""WITH {PARSED_CTE}
SELECT recu_le::DATE AS jour, count(*) AS nb_lignes, count(*) FILTER (NOT is_valid) AS nb_invalides,
    count(*) FILTER (valeur_textuelle) AS nb_valeurs_textuelles,
    count(*) - count(age) AS nb_ages_inconnus, count(*) - count(service) AS nb_services_absents,
    count(*) FILTER (date_prelevement > recu_le) AS nb_dates_futures,
    100 * count(*) FILTER (is_valid) / count(*) AS pct_valides
FROM checked GROUP BY 1"""


def stream_severe_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str = "",
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Alert on severe results loaded on or after `cutoff`, using thresholds from earlier loads."""
    before_cutoff = F.col("charge_le") < timestamp_ntz_literal(cutoff)
    return results.severe_alerts(
        stream_table(spark, data_dir, "lab_history").filter(~before_cutoff),
        read_history(spark, data_dir).filter(before_cutoff),
        out_dir or create_workspace(spark, "alerts"),
    ).catch_up()


STREAM_SEVERE_ALERTS_SQL = f"""WITH {thresholds_cte("lab_history WHERE charge_le < '2024-01-01'")}
SELECT id_patient, nom_test, service, date_prelevement, valeur,
    if(valeur < p5, 'Anomalie Severe (Bas)', 'Anomalie Severe (Haut)') AS statut_clinique,
    if(valeur < p5, p5, p95) AS seuil
FROM lab_history JOIN thresholds USING (nom_test)
WHERE charge_le >= '2024-01-01' AND valeur NOT BETWEEN p5 AND p95"""


def stream_patient_dimension_upsert(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Upsert the patient dimension, updating sex and age with each micro-batch of results."""
    results_stream = stream_table(spark, data_dir, "lab_history")
    job = results.stream_patient_dimension(
        results_stream, out_dir or create_workspace(spark, "patients")
    )
    return job.catch_up().drop("conflit_sexe")


STREAM_PATIENT_DIMENSION_UPSERT_SQL = (
    f"WITH {PATIENTS_CTE} SELECT * EXCLUDE conflit_sexe FROM patients"
)

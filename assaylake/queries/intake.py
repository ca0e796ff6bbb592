"""Queries for file ingestion and individual cleaning steps."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assaylake.cleaning import fields
from assaylake.cleaning.ages import compute_age_medians, impute_ages
from assaylake.cleaning.duplicates import deduplicate_measurements
from assaylake.cleaning.labels import resolve_labels
from assaylake.cleaning.scoring import score_rows
from assaylake.cleaning.services import summarize_service_spellings
from assaylake.cleaning.similarity import compute_similarity_scores
from assaylake.cleaning.spellings import cluster_spellings
from assaylake.cleaning.units import convert_units
from assaylake.functions.parsing import parse_number
from assaylake.functions.text import stripped
from assaylake.plans.clean import write_quarantine
from assaylake.plans.ingest import ingest, read_records
from assaylake.queries.sql_parts import PARSED_CTE
from assaylake.session import create_workspace
from assaylake.sources.deliveries import Deliveries, decode_deliveries
from assaylake.sources.delivery_folder import read_delivery_folder
from assaylake.sources.stores import read_complete_table
from assaylake.sources.tables import read_table

log = logging.getLogger(__name__)

# Default as-of date for cleaning the raw export.
EXPORT_DATE = date(2025, 12, 31)


def _read_renamed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.rename_raw_fields(read_table(spark, data_dir, "lab_raw"))


def _read_typed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.parse_fields(read_table(spark, data_dir, "lab_raw"))


def _read_deliveries(spark: SparkSession, data_dir: str, csv_dir: str) -> Deliveries:
    if csv_dir:
        return read_delivery_folder(spark, csv_dir)
    return decode_deliveries(read_table(spark, data_dir, "lab_files"))


def ingest_export_files(
    spark: SparkSession, data_dir: str, out_dir: str = "", csv_dir: str = ""
) -> DataFrame:
    """Ingest all valid delivered files into a single raw table and return it.

    Files are read from `csv_dir` if provided, otherwise from the `lab_files` table.
    """
    out_dir = out_dir or create_workspace(spark, "raw")
    ingest(_read_deliveries(spark, data_dir, csv_dir), out_dir)
    return read_records(spark, out_dir).drop("ligne_id")


def export_file_audit(
    spark: SparkSession, data_dir: str, csv_dir: str = ""
) -> DataFrame:
    """Return the encoding, validation status and record count of each delivered file."""
    return (
        _read_deliveries(spark, data_dir, csv_dir)
        .checked()
        .audit.drop("nom_fichier", "recu_le")
    )


def parse_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast raw fields to the business schema; unparseable values become null."""
    return _read_typed_raw(spark, data_dir).select(
        "ligne_id",
        "id_source",
        "sexe",
        "age",
        "nom_test",
        "valeur",
        "service",
        "date_prelevement",
        "valeur_originale",
        fields.is_non_numeric_result().alias("valeur_textuelle"),
    )


PARSE_RAW_FIELDS_SQL = f"""WITH {PARSED_CTE}
SELECT * EXCLUDE (recu_le, is_valid, service_name) FROM checked"""


def impute_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing raw ages with the median by sex, falling back to the overall median."""
    renamed = _read_renamed_raw(spark, data_dir)
    imputed = impute_ages(
        renamed.withColumn("age", parse_number("age")), compute_age_medians(renamed)
    )
    return imputed.select("ligne_id", "sexe", "age", "origine")


_IMPUTED_CTE = f"""{PARSED_CTE}, by_sex AS (
    SELECT *, CASE WHEN sexe IS NOT NULL THEN median(age) OVER (PARTITION BY sexe) END AS of_sex
    FROM checked
), imputed AS (
    SELECT * REPLACE (coalesce(age, of_sex, (
            SELECT median(coalesce(age, of_sex)) FROM by_sex WHERE sexe IS NOT NULL)) AS age),
        CASE WHEN age IS NOT NULL THEN 'connu' WHEN of_sex IS NOT NULL THEN 'sexe'
            ELSE 'global' END AS origine
    FROM by_sex
)"""
IMPUTE_MISSING_AGES_SQL = (
    f"WITH {_IMPUTED_CTE} SELECT ligne_id, sexe, age, origine FROM imputed"
)


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Quarantine and return raw rows missing a patient, test, numeric result or date."""
    path = f"{out_dir or create_workspace(spark, 'invalid')}/quarantine"
    invalid_count = write_quarantine(read_table(spark, data_dir, "lab_raw"), path)
    log.info("%d invalid rows were set aside in %s.", invalid_count, path)
    return read_complete_table(spark, path, fields.QUARANTINE_SCHEMA, "the quarantine")


QUARANTINE_INVALID_ROWS_SQL = f"""WITH {PARSED_CTE}
SELECT ligne_id, id_source IS NULL AS sans_patient, nom_test IS NULL AS sans_test,
    valeur IS NULL AS sans_valeur, date_prelevement IS NULL AS sans_date
FROM checked WHERE NOT is_valid"""


def score_row_quality(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Score each valid row for completeness, with a penalty if it was sampled after `as_of`."""
    renamed = _read_renamed_raw(spark, data_dir)
    valid = _read_typed_raw(spark, data_dir).filter(fields.is_valid())
    scored = score_rows(impute_ages(valid, compute_age_medians(renamed)), as_of)
    return scored.select("ligne_id", "nb_champs", "date_future", "score_qualite")


SCORE_ROW_QUALITY_SQL = f"""WITH {_IMPUTED_CTE}
SELECT ligne_id,
    2 + (sexe IS NOT NULL)::INT + (age IS NOT NULL)::INT + (service IS NOT NULL)::INT AS nb_champs,
    date_prelevement > '{EXPORT_DATE}' AS date_future,
    20 * (nb_champs - date_future::INT)::DOUBLE AS score_qualite
FROM imputed WHERE is_valid"""


def deduplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rows by patient, label, sample time and value, keeping the first."""
    valid = _read_typed_raw(spark, data_dir).filter(fields.is_valid())
    columns = (
        "ligne_id",
        "id_source",
        "nom_test",
        "date_prelevement",
        "valeur",
        "sexe",
        "service",
    )
    return deduplicate_measurements(valid.select(*columns)).select(
        *columns, "nb_doublons"
    )


DEDUPLICATE_RESULTS_SQL = f"""WITH {PARSED_CTE}
SELECT ligne_id, id_source, nom_test, date_prelevement, valeur, sexe, service,
    count(*) OVER copies - 1 AS nb_doublons
FROM checked WHERE is_valid
WINDOW copies AS (PARTITION BY id_source, nom_test, date_prelevement, valeur)
QUALIFY ligne_id = min(ligne_id) OVER copies"""


def label_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct raw label's similarity to every catalogue name, to inspect matches."""
    raw_labels = _read_renamed_raw(spark, data_dir).select("nom_test").distinct()
    labels = (
        raw_labels.select(stripped("nom_test").alias("libelle"))
        .filter("libelle != ''")
        .distinct()
    )
    return compute_similarity_scores(
        labels, read_table(spark, data_dir, "test_catalogue")
    ).drop("rang")


def normalize_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw label to the closest catalogue name, falling back to the title-cased label."""
    return resolve_labels(
        _read_renamed_raw(spark, data_dir),
        read_table(spark, data_dir, "test_catalogue"),
    )


def label_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw labels with near-identical spellings as candidates for the catalogue."""
    return cluster_spellings(_read_renamed_raw(spark, data_dir))


def normalize_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize service names to upper case and summarize the spelling variants of each."""
    return summarize_service_spellings(_read_renamed_raw(spark, data_dir))


NORMALIZE_SERVICES_SQL = f"""WITH {PARSED_CTE}
SELECT service_name AS service, count(*) AS nb_lignes,
    count(*) - count(checked.service) AS nb_manquants,
    count(DISTINCT checked.service) AS nb_graphies
FROM checked GROUP BY service_name"""


def textual_value_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-numeric values dropped by cleaning, with row and distinct label counts."""
    return fields.summarize_non_numeric_results(_read_renamed_raw(spark, data_dir))


TEXTUAL_VALUE_TRACE_SQL = f"""WITH {PARSED_CTE}
SELECT valeur_originale, count(*) AS nb_lignes, count(DISTINCT nom_test) AS nb_libelles,
    min(ligne_id) AS premiere_ligne
FROM checked WHERE valeur_textuelle GROUP BY valeur_originale"""


def convert_result_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert historical results recorded in a different unit to their test's catalogue unit.

    The source unit comes from the optional `unite_saisie` column. Values without a unit may be
    flagged but are never converted.
    """
    results = read_table(spark, data_dir, "lab_history", "unite_saisie string")
    return convert_units(results, read_table(spark, data_dir, "test_catalogue"))


def convert_archive_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived results, which use mixed units, to their test's catalogue unit."""
    results = read_table(spark, data_dir, "lab_archive")
    return convert_units(results, read_table(spark, data_dir, "test_catalogue"))

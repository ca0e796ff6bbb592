"""Queries for end-to-end cleaning runs, the pseudonym map and run logs."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.cleaning.fields import is_valid, parse_fields
from assaylake.cleaning.pseudonyms import (
    PseudonymMap,
    audit_map,
    get_max_serial,
    serial_number,
)
from assaylake.operators.sizing import materialize
from assaylake.plans.clean import CleaningRun, clean_results, get_log_dir, read_cleaned
from assaylake.queries.intake import EXPORT_DATE
from assaylake.queries.sql_parts import PARSED_CTE
from assaylake.reports import operations
from assaylake.session import run_concurrently, create_workspace
from assaylake.sources.run_logs import get_latest_lineage, read_log_folder
from assaylake.sources.tables import read_history, read_table
from assaylake.warehouse.thresholds import compute_exact_thresholds, grade


def _load_pseudonym_map(
    spark: SparkSession, data_dir: str, out_dir: str
) -> PseudonymMap:
    existing_map = read_table(spark, data_dir, "patient_map")
    return PseudonymMap(spark, f"{out_dir}/restricted/patient_map", existing_map)


def _clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: date,
    with_csv: bool = False,
) -> CleaningRun:
    raw, catalogue = (
        read_table(spark, data_dir, name) for name in ("lab_raw", "test_catalogue")
    )
    pseudonyms = _load_pseudonym_map(spark, data_dir, out_dir)
    return clean_results(raw, catalogue, pseudonyms, out_dir, as_of, with_csv)


def etl_clean_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str = "",
    as_of: date = EXPORT_DATE,
    with_csv: bool = False,
) -> DataFrame:
    """Run the nine cleaning steps on the raw export and return the stored results."""
    out_dir = out_dir or create_workspace(spark, "cleaned")
    _clean(spark, data_dir, out_dir, as_of, with_csv)
    return read_cleaned(spark, out_dir)


def etl_run_report(
    spark: SparkSession, data_dir: str, out_dir: str = "", as_of: date = EXPORT_DATE
) -> DataFrame:
    """Run the cleaning pipeline and return its JSON report counters as a single row."""
    run = _clean(spark, data_dir, out_dir or create_workspace(spark, "cleaned"), as_of)
    counters = [
        F.lit(value).cast("bigint" if isinstance(value, int) else "double").alias(name)
        for name, value in asdict(run.counters).items()
    ]
    return spark.range(1, numPartitions=1).select(*counters)


def etl_step_lineage(
    spark: SparkSession, data_dir: str, out_dir: str = "", as_of: date = EXPORT_DATE
) -> DataFrame:
    """Run the cleaning pipeline and return per-step row counts from its JSON lineage log."""
    out_dir = out_dir or create_workspace(spark, "cleaned")
    run = _clean(spark, data_dir, out_dir, as_of)
    logs = read_log_folder(spark, get_log_dir(out_dir))
    steps = get_latest_lineage(logs.filter(F.col("nom_fichier").contains(run.run_id)))
    return steps.drop("run_id", "details", "timestamp")


def classify_new_results(
    spark: SparkSession, data_dir: str, out_dir: str = "", as_of: date = EXPORT_DATE
) -> DataFrame:
    """Clean the raw export and classify it using thresholds computed from the history only."""
    cleaned, thresholds = run_concurrently(
        spark,
        lambda: etl_clean_results(spark, data_dir, out_dir, as_of),
        lambda: materialize(compute_exact_thresholds(read_history(spark, data_dir))),
    )
    return grade(cleaned, thresholds, stored=True).select(
        "ligne_id", "id_patient", "nom_test", "valeur", "statut_clinique", "z_score"
    )


def pseudonym_map_upsert(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Add the raw export's new patients to the stored pseudonym map and return the full map."""
    pseudonyms = _load_pseudonym_map(
        spark, data_dir, out_dir or create_workspace(spark, "pseudonyms")
    )
    previous_max_serial = get_max_serial(pseudonyms.entries())
    parsed = parse_fields(read_table(spark, data_dir, "lab_raw"))
    pseudonyms.admit(parsed.filter(is_valid()).select("id_source").distinct())
    return pseudonyms.entries().withColumn(
        "est_nouveau", serial_number() > previous_max_serial
    )


PSEUDONYM_MAP_UPSERT_SQL = f"""WITH {PARSED_CTE}, newcomers AS (
    SELECT id_source FROM checked WHERE is_valid EXCEPT SELECT id_source FROM patient_map
)
SELECT id_source, id_patient, false AS est_nouveau FROM patient_map
UNION ALL
SELECT id_source, printf('PAT_%05d', row_number() OVER (ORDER BY sha256(id_source))
    + (SELECT coalesce(max(id_patient[5:]::BIGINT), 0) FROM patient_map)), true
FROM newcomers"""


def pseudonym_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pseudonym collisions, gaps and mismatches with the history, exposing no patient IDs."""
    return audit_map(
        read_table(spark, data_dir, "patient_map"), read_history(spark, data_dir)
    )


PSEUDONYM_MAP_AUDIT_SQL = """
WITH unmapped AS (FROM lab_history ANTI JOIN patient_map USING (id_patient))
SELECT count(*) AS nb_entrees, count(DISTINCT id_patient) AS nb_pseudonymes,
    coalesce(max(id_patient[5:]::BIGINT), 0) AS numero_max,
    numero_max - count(DISTINCT id_patient[5:]::BIGINT) AS nb_trous,
    (SELECT count(*) FROM patient_map ANTI JOIN lab_history USING (id_patient))
        AS nb_entrees_inutilisees,
    (SELECT count(DISTINCT id_patient) FROM unmapped) AS nb_patients_sans_entree,
    (SELECT count(*) FROM unmapped) AS nb_lignes_sans_entree
FROM patient_map"""


def lineage_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lineage logs for malformed JSON, missing steps and count mismatches between steps."""
    return operations.audit_lineage(read_table(spark, data_dir, "run_logs"))


LINEAGE_FILES_SQL = """
SELECT nom_fichier, try_cast(contenu AS JSON) AS document,
    CASE WHEN json_type(document -> 'etapes') = 'ARRAY' THEN (document -> 'etapes')::JSON[] END
        AS steps
FROM run_logs WHERE nom_fichier GLOB 'lineage_*.json'"""

LINEAGE_CHAIN_AUDIT_SQL = f"""WITH files AS ({LINEAGE_FILES_SQL}), chained AS (
    SELECT nom_fichier, step ->> 'etape' AS etape, lag(step ->> 'lignes_sortie') OVER chain AS due,
        row_number() OVER chain > 1 AND ((step ->> 'lignes_entree') = due) IS NOT TRUE AS broken
    FROM (SELECT nom_fichier, unnest(steps) AS step, generate_subscripts(steps, 1) AS i FROM files)
    WINDOW chain AS (PARTITION BY nom_fichier ORDER BY step ->> 'etape' NULLS LAST, i)
)
SELECT nom_fichier, steps IS NOT NULL AS lisible, len(steps)::INT AS nb_etapes,
    CASE WHEN lisible THEN coalesce(breaks, 0)::INT END AS nb_ruptures,
    coalesce(nb_etapes = 9 AND named = 9 AND breaks = 0, false) AS conforme
FROM files LEFT JOIN (
    SELECT nom_fichier, count(DISTINCT etape) AS named, count(*) FILTER (broken) AS breaks
    FROM chained GROUP BY nom_fichier
) USING (nom_fichier)"""


def run_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine run reports of all schema versions to track row loss and quality across runs."""
    return operations.build_run_history(read_table(spark, data_dir, "run_logs"))


RUN_REPORT_HISTORY_SQL = """
WITH reports AS (
    SELECT nom_fichier, try_cast(contenu AS JSON) AS d
    FROM run_logs WHERE nom_fichier GLOB 'etl_log_*.json'
)
SELECT nom_fichier, coalesce(d ->> 'timestamp', d ->> 'date_traitement')::TIMESTAMP AS debut,
    coalesce(d ->> 'lignes_entree', d ->> 'lignes_initiales')::BIGINT AS lignes_entree,
    coalesce(d ->> 'lignes_sortie', d ->> 'lignes_finales')::BIGINT AS lignes_sortie,
    coalesce(d ->> '$.actions.lignes_invalides_supprimees',
        d ->> '$.problemes_detectes.lignes_invalides_supprimees')::BIGINT AS nb_invalides,
    coalesce(d ->> '$.actions.doublons_supprimes',
        d ->> '$.problemes_detectes.doublons_supprimes')::BIGINT AS nb_doublons,
    coalesce(d ->> '$.actions.patients_pseudonymises', d ->> 'patients_uniques')::BIGINT
        AS nb_patients,
    (d ->> '$.actions.score_qualite_moyen')::DOUBLE AS score_moyen,
    100 * (lignes_entree - lignes_sortie) / nullif(lignes_entree, 0) AS pct_perte
FROM reports WHERE json_type(d) = 'OBJECT'"""

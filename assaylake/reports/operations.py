"""Load monitoring reports: run logs, lineage and dimension coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.cleaning.run_log import CLEANING_STEPS
from assaylake.functions.arithmetic import percent
from assaylake.operators.distributions import count_values
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import measure_size, materialize
from assaylake.sources.run_logs import parse_lineage_documents, parse_report_documents
from assaylake.warehouse.store import (
    FACT_TABLE,
    MIN_COVERAGE_PCT,
    LoadReport,
    Warehouse,
)

# Sort each file's steps by name with nulls last, breaking ties by position in the file.
_ORDERED_STEPS_EXPR = """
    sort_array(transform(etapes, (step, position) -> struct(
        step.etape IS NULL, step.etape, position,
        step.lignes_entree AS received, step.lignes_sortie AS passed)))
"""
_CHAIN_BREAKS_EXPR = """
    array_size(filter(steps, (step, position) ->
        position > 0 AND (step.received = get(steps, position - 1).passed) IS NOT TRUE))
"""


def audit_lineage(logs: DataFrame) -> DataFrame:
    """Check that each lineage file is readable and complete, and row counts match between steps."""
    documents = parse_lineage_documents(logs).withColumn(
        "steps", F.expr(_ORDERED_STEPS_EXPR)
    )
    step_count = F.array_size("etapes")
    break_count = F.col("nb_ruptures")
    distinct_step_count = F.array_size(
        F.array_distinct(F.array_compact("etapes.etape"))
    )
    is_valid = (
        (step_count == len(CLEANING_STEPS))
        & (distinct_step_count == len(CLEANING_STEPS))
        & (break_count == 0)
    )
    return documents.withColumn("nb_ruptures", F.expr(_CHAIN_BREAKS_EXPR)).select(
        "nom_fichier",
        F.isnotnull("etapes").alias("lisible"),
        step_count.alias("nb_etapes"),
        break_count,
        is_valid.eqNullSafe(True).alias("conforme"),
    )


def build_run_history(logs: DataFrame) -> DataFrame:
    """Normalise all run report formats to one schema and add the percentage of rows dropped."""
    runs = parse_report_documents(logs).selectExpr(
        "nom_fichier",
        "try_cast(coalesce(timestamp, date_traitement) AS timestamp_ntz) AS debut",
        "coalesce(lignes_entree, lignes_initiales) AS lignes_entree",
        "coalesce(lignes_sortie, lignes_finales) AS lignes_sortie",
        "coalesce(actions.lignes_invalides_supprimees,"
        " problemes_detectes.lignes_invalides_supprimees) AS nb_invalides",
        "coalesce(actions.doublons_supprimes,"
        " problemes_detectes.doublons_supprimes) AS nb_doublons",
        "coalesce(actions.patients_pseudonymises, patients_uniques) AS nb_patients",
        "actions.score_qualite_moyen AS score_moyen",
    )
    dropped_pct = percent(
        F.expr("lignes_entree - lignes_sortie"), F.col("lignes_entree")
    )
    return runs.withColumn("pct_perte", dropped_pct)


def compute_lookup_coverage(results: DataFrame) -> DataFrame:
    """Count results per load month with no match in the dimensions built from earlier months."""
    load_month = F.trunc("charge_le", "month").alias("mois_charge")
    flagged = counts = materialize(
        count_values(results, load_month, "nom_test", "service")
    ).frame
    for join_key, flag_col in (("nom_test", "new_test"), ("service", "new_service")):
        first_seen = counts.groupBy(join_key).agg(F.min("mois_charge").alias("since"))
        flagged = lookup(flagged, first_seen, join_key, census=counts)
        flagged = flagged.withColumn(flag_col, F.expr("mois_charge = since")).drop(
            "since"
        )
    monthly_counts = flagged.groupBy("mois_charge").agg(
        F.expr("sum(n) AS nb_lignes"),
        F.expr("sum(if(new_test, n, 0)) AS nb_sans_test"),
        F.expr("sum(if(new_service, n, 0)) AS nb_sans_service"),
        F.expr("sum(if(new_test OR new_service, n, 0)) AS nb_orphelins"),
    )
    coverage_pct = F.round(
        percent(F.expr("nb_lignes - nb_orphelins"), F.col("nb_lignes")), 1
    )
    return monthly_counts.withColumns(
        {"couverture_pct": coverage_pct, "alerte": coverage_pct < MIN_COVERAGE_PCT}
    )


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return a one-row summary of table row counts and orphan rows dropped across all loads."""
    load_reports = warehouse.loads().values()
    totals = LoadReport(
        sum(report.results for report in load_reports),
        sum(report.orphans for report in load_reports),
    )
    tables = {
        "nb_faits": warehouse.read(FACT_TABLE),
        "nb_tests": warehouse.read("dim_test"),
        "nb_services": warehouse.read("dim_service"),
        "nb_jours": warehouse.read("dim_date"),
        "nb_patients": warehouse.read("dim_patient"),
        "nb_conflits_sexe": warehouse.read("dim_patient").filter("conflit_sexe"),
    }
    return warehouse.spark.range(1, numPartitions=1).select(
        *[
            table.agg(F.count("*")).scalar().alias(name)
            for name, table in tables.items()
        ],
        F.lit(totals.orphans).cast("bigint").alias("nb_orphelins"),
        F.lit(totals.coverage_pct).alias("couverture_pct"),
    )


def summarize_facts_by_test_and_service(warehouse: Warehouse) -> DataFrame:
    """Return the fact count, distinct patient count and date range per test and service."""
    facts = warehouse.read(FACT_TABLE)
    date_dim = measure_size(
        warehouse.read("dim_date").selectExpr("id_date", "date(date_full) AS day")
    )
    summary = (
        lookup(facts, date_dim, "id_date", scatter=["id_patient", "id_test"])
        .groupBy("id_test", "id_service")
        .agg(
            F.count("*").alias("nb_faits"),
            F.count_distinct("id_patient").alias("nb_patients"),
            F.min("day").alias("premier_jour"),
            F.max("day").alias("dernier_jour"),
        )
    )
    enriched = summary.join(warehouse.read("dim_test"), "id_test")
    enriched = enriched.join(warehouse.read("dim_service"), "id_service")
    return enriched.select(
        *summary.columns[:2], "nom_test", "service", *summary.columns[2:]
    )

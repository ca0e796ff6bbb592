"""Queries and jobs that build, store and export the star schema, its thresholds and views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.cleaning.pseudonyms import PseudonymMap
from assaylake.functions.calendar import in_year
from assaylake.operators.sizing import materialize
from assaylake.plans.catalogue import build_dashboard, store_dashboard
from assaylake.plans.export import export_views
from assaylake.plans.refresh import RefreshPipeline
from assaylake.plans.restatement import restate
from assaylake.plans.star import build_star_schema, load_lineage, merge_load
from assaylake.queries.intake import EXPORT_DATE
from assaylake.queries.runs import LINEAGE_FILES_SQL, etl_clean_results
from assaylake.queries.sql_parts import (
    ENRICHED_RESULTS_CTE,
    PATIENTS_CTE,
    RESULTS_CTE,
    mean_score_sql,
    round_sql,
)
from assaylake.reports import operations
from assaylake.session import run_concurrently, create_workspace
from assaylake.sources.deliveries import decode_deliveries
from assaylake.sources.run_logs import get_latest_lineage
from assaylake.sources.tables import read_history, read_table
from assaylake.warehouse import thresholds, views
from assaylake.warehouse.clipping import compute_clipped_statistics
from assaylake.warehouse.dimensions import date_members, label_members
from assaylake.warehouse.patients import build_patient_dimension, report_sex_conflicts
from assaylake.warehouse.store import FACT_TABLE, Warehouse


def _warehouse(spark: SparkSession, out_dir: str) -> Warehouse:
    return Warehouse(spark, out_dir or create_workspace(spark, "warehouse"))


def label_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test and service dimensions, with surrogate keys in order of first appearance."""
    results = read_history(spark, data_dir)
    tests, services = run_concurrently(
        spark,
        lambda: label_members(results, "nom_test", "id").selectExpr(
            "'test'", "nom_test", "id"
        ),
        lambda: label_members(results, "service", "id").selectExpr(
            "'service'", "service", "id"
        ),
    )
    return tests.union(services).toDF("dimension", "libelle", "id")


_DIMENSIONS_CTE = """tests AS (
    SELECT nom_test, row_number() OVER (ORDER BY min(charge_le), nom_test)::INT AS id_test
    FROM lab_history GROUP BY nom_test
), services AS (
    SELECT service, row_number() OVER (ORDER BY min(charge_le), service)::INT AS id_service
    FROM lab_history GROUP BY service
), facts AS (
    FROM lab_history JOIN tests USING (nom_test) JOIN services USING (service)
)"""
LABEL_DIMENSIONS_SQL = f"""WITH {_DIMENSIONS_CTE}
SELECT 'test' AS dimension, nom_test AS libelle, id_test AS id FROM tests
UNION ALL SELECT 'service', service, id_service FROM services"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from ordered sampling days, with French month names and ISO weeks."""
    return date_members(read_history(spark, data_dir))


DATE_DIMENSION_SQL = f"""WITH {RESULTS_CTE}
SELECT DISTINCT dense_rank() OVER (ORDER BY date_full)::INT AS id_date, date_full, annee, mois,
    nom_mois, trimestre, semaine, day(date_prelevement)::INT AS jour
FROM results"""


def patient_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sex and one age per patient; logs how many patients had conflicting sexes."""
    dimension = build_patient_dimension(read_history(spark, data_dir))
    patients = materialize(
        dimension.select("id_patient", "sexe", "age", "conflit_sexe")
    ).frame
    report_sex_conflicts(patients)
    return patients


PATIENT_DIMENSION_SQL = (
    f"WITH {PATIENTS_CTE} SELECT id_patient, sexe, age, conflit_sexe FROM patients"
)


def star_warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write the four dimensions and the fact table, publish their views, and return the facts."""
    warehouse = _warehouse(spark, out_dir)
    build_star_schema(warehouse, read_history(spark, data_dir))
    return warehouse.read(FACT_TABLE).drop("annee")


STAR_WAREHOUSE_BUILD_SQL = f"""WITH {_DIMENSIONS_CTE}
SELECT id_patient, id_test, id_service,
    dense_rank() OVER (ORDER BY date_prelevement::DATE)::INT AS id_date, valeur, score_qualite
FROM facts"""


def warehouse_build_report(
    spark: SparkSession, data_dir: str, out_dir: str = "", table: str = "lab_history"
) -> DataFrame:
    """Build the warehouse and report row counts, dropped orphans and conflicts for validation."""
    warehouse = _warehouse(spark, out_dir)
    build_star_schema(warehouse, read_table(spark, data_dir, table))
    return operations.summarize_warehouse(warehouse)


WAREHOUSE_BUILD_REPORT_SQL = f"""WITH {PATIENTS_CTE}, {_DIMENSIONS_CTE}
SELECT count(*) AS nb_faits, max(id_test)::BIGINT AS nb_tests,
    max(id_service)::BIGINT AS nb_services, count(DISTINCT date_prelevement::DATE) AS nb_jours,
    count(DISTINCT id_patient) AS nb_patients,
    (SELECT count(*) FROM patients WHERE conflit_sexe) AS nb_conflits_sexe,
    (SELECT count(*) FROM lab_history) - count(*) AS nb_orphelins,
    {round_sql("100 * count(*) / (SELECT count(*) FROM lab_history)", 1)} AS couverture_pct
FROM facts"""


def warehouse_incremental_merge(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Merge the history into a warehouse one load year at a time, and summarize the fact table."""
    warehouse = _warehouse(spark, out_dir)
    results = read_history(spark, data_dir)
    for year in sorted(results.agg(F.collect_set(F.year("charge_le"))).first()[0]):
        merge_load(warehouse, str(year), results.filter(in_year("charge_le", year)))
    return operations.summarize_facts_by_test_and_service(warehouse)


WAREHOUSE_INCREMENTAL_MERGE_SQL = f"""WITH {_DIMENSIONS_CTE}
SELECT id_test, id_service, nom_test, service, count(*) AS nb_faits,
    count(DISTINCT id_patient) AS nb_patients, min(date_prelevement)::DATE AS premier_jour,
    max(date_prelevement)::DATE AS dernier_jour
FROM facts GROUP BY ALL"""


def dimension_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per load month with no match in the dimensions built from earlier months."""
    return operations.compute_lookup_coverage(read_history(spark, data_dir))


DIMENSION_LOOKUP_COVERAGE_SQL = f"""WITH flagged AS (
    SELECT mois_charge, mois_charge = min(mois_charge) OVER (PARTITION BY nom_test) AS new_test,
        mois_charge = min(mois_charge) OVER (PARTITION BY service) AS new_service
    FROM (SELECT *, date_trunc('month', charge_le)::DATE AS mois_charge FROM lab_history)
)
SELECT mois_charge, count(*) AS nb_lignes, count(*) FILTER (new_test) AS nb_sans_test,
    count(*) FILTER (new_service) AS nb_sans_service,
    count(*) FILTER (new_test OR new_service) AS nb_orphelins,
    {round_sql("100 - 100 * nb_orphelins / nb_lignes", 1)} AS couverture_pct,
    couverture_pct < 95 AS alerte
FROM flagged GROUP BY mois_charge"""


def dashboard_base_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each result with calendar columns and the patient's sex, age and age band."""
    return views.base_view(read_history(spark, data_dir))


DASHBOARD_BASE_VIEW_SQL = (
    f"WITH {RESULTS_CTE} SELECT {', '.join(views.BASE_COLUMNS)} FROM results"
)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality scores and completeness of all results in one row."""
    return views.quality_view(read_history(spark, data_dir))


DATA_QUALITY_SUMMARY_SQL = f"""
SELECT {mean_score_sql(2)} AS score_moyen, {round_sql("min(score_qualite)", 2)} AS score_min,
    {round_sql("max(score_qualite)", 2)} AS score_max, count(*) AS total_faits,
    {round_sql("100 * count(valeur) / nullif(total_faits, 0)", 1)} AS pct_valeur_renseignee,
    {round_sql("100 * count(score_qualite) / nullif(total_faits, 0)", 1)} AS pct_score_renseigne,
    count_if(score_qualite = 100)::BIGINT AS nb_score_parfait,
    count_if(score_qualite >= 80)::BIGINT - nb_score_parfait AS nb_score_bon,
    total_faits - nb_score_parfait - nb_score_bon AS nb_score_faible,
    {round_sql("100 * nb_score_parfait / nullif(total_faits, 0)", 1)} AS pct_parfait,
    {round_sql("100 * nb_score_bon / nullif(total_faits, 0)", 1)} AS pct_bon,
    {round_sql("100 * nb_score_faible / nullif(total_faits, 0)", 1)} AS pct_faible
FROM lab_history"""


def per_test_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles, mean and standard deviation per test."""
    return thresholds.compute_exact_thresholds(read_history(spark, data_dir))


PER_TEST_THRESHOLDS_SQL = f"WITH {RESULTS_CTE} FROM thresholds"


def approx_test_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per test, with a relative rank error of at most 0.1%."""
    return thresholds.compute_approximate_thresholds(read_history(spark, data_dir))


def clipped_test_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's mean and standard deviation after iterative 3-sigma clipping."""
    return compute_clipped_statistics(read_history(spark, data_dir))


def catalogue_dashboard_build(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write the star schema, catalogue and thresholds, and return V_DASHBOARD built from them."""
    warehouse = _warehouse(spark, out_dir)
    build_star_schema(warehouse, read_history(spark, data_dir))
    return build_dashboard(warehouse, read_table(spark, data_dir, "test_catalogue"))


CATALOGUE_DASHBOARD_BUILD_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT {", ".join(views.DASHBOARD_COLUMNS)} FROM (
    SELECT *, {", ".join(map(" AS ".join, views.THRESHOLD_NAMES.items()))} FROM described)"""


def latest_lineage_load(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Store the steps of the latest readable lineage log, and return V_LINEAGE."""
    return load_lineage(
        _warehouse(spark, out_dir), read_table(spark, data_dir, "run_logs")
    )


LATEST_LINEAGE_LOAD_SQL = f"""WITH newest AS (
    FROM ({LINEAGE_FILES_SQL}) WHERE steps IS NOT NULL ORDER BY nom_fichier DESC LIMIT 1
)
SELECT document ->> 'run_id' AS run_id, step ->> 'etape' AS etape, step ->> 'regle' AS regle,
    (step ->> 'lignes_entree')::BIGINT AS lignes_entree,
    (step ->> 'lignes_sortie')::BIGINT AS lignes_sortie,
    (step ->> 'lignes_impactees')::BIGINT AS lignes_impactees,
    step ->> 'details' AS details, step ->> 'timestamp' AS "timestamp"
FROM (SELECT document, unnest(steps) AS step FROM newest)"""


def bi_csv_export(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Export the three views as CSV, and return control totals read back from the files."""
    results = read_history(spark, data_dir)
    return export_views(
        views.dashboard_view(results, read_table(spark, data_dir, "test_catalogue")),
        views.quality_view(results),
        get_latest_lineage(read_table(spark, data_dir, "run_logs")).orderBy("etape"),
        out_dir or create_workspace(spark, "exports"),
    )


def files_to_dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str = "", as_of: date = EXPORT_DATE
) -> DataFrame:
    """Run all stages from file ingestion to the BI exports, and return V_DASHBOARD."""
    out_dir = out_dir or create_workspace(spark, "refresh")
    pipeline = RefreshPipeline(
        spark,
        out_dir,
        deliveries=lambda: decode_deliveries(read_table(spark, data_dir, "lab_files")),
        catalogue=read_table(spark, data_dir, "test_catalogue"),
        pseudonyms=PseudonymMap(spark, f"{out_dir}/restricted/patient_map"),
        as_of=as_of,
    )
    pipeline.run()
    return pipeline.warehouse.dashboard_view()


def new_export_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str = "",
    load_name: str = "export",
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Merge the raw export into the live warehouse, and count the published statuses that changed.

    A missing warehouse is initialized from the history. Each export needs a unique `load_name`:
    reusing a name only returns the report of that earlier load.
    """
    out_dir = out_dir or create_workspace(spark, "restatement")
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    catalogue = read_table(spark, data_dir, "test_catalogue")

    def ensure_warehouse_exists() -> None:
        if not warehouse.has(FACT_TABLE):
            with warehouse.revision() as revision:
                build_star_schema(revision, read_history(spark, data_dir))
                store_dashboard(revision, catalogue)

    if load_name not in warehouse.loads():
        run_concurrently(
            spark,
            ensure_warehouse_exists,
            lambda: etl_clean_results(spark, data_dir, out_dir, as_of),
        )
    return restate(warehouse, load_name, out_dir, catalogue)

"""Queries for KPIs, narrative reports and guided search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assaylake.plans.documents import (
    store_metrics,
    write_recommendations,
    write_reports,
)
from assaylake.queries.sql_parts import (
    ENRICHED_RESULTS_CTE,
    RESULTS_CTE,
    mean_score_sql,
    percent_of_total_sql,
)
from assaylake.reports import overview
from assaylake.search.answers import (
    answer_questions,
    parse_proposals,
    materialize_dashboard,
)
from assaylake.search.questions import translate_questions
from assaylake.session import create_workspace
from assaylake.sources.tables import read_history, read_table
from assaylake.warehouse.views import dashboard_view


def global_kpi_cards(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 15)
) -> DataFrame:
    """Return the KPI cards: patients, analyses, tests, services, current month and quality."""
    return overview.compute_kpi_cards(read_history(spark, data_dir), as_of)


GLOBAL_KPI_CARDS_SQL = f"""
SELECT count(DISTINCT id_patient) AS nb_patients, count(*) AS nb_analyses,
    count(DISTINCT nom_test) AS nb_tests, count(DISTINCT service) AS nb_services,
    count(*) FILTER (strftime(date_prelevement, '%Y-%m') = '2024-12') AS analyses_ce_mois,
    {mean_score_sql(1)} AS score_moyen, min(score_qualite) AS score_min,
    max(score_qualite) AS score_max, count(*) FILTER (score_qualite = 100) AS nb_score_parfait,
    printf('%.1f / 100', score_moyen) AS score_texte
FROM lab_history"""


def dashboard_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the main measures for every combination of the four dashboard filters."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    return overview.build_measure_cube(read_history(spark, data_dir), catalogue)


DASHBOARD_MEASURE_CUBE_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT annee, service, categorie, sexe, count(*) AS nb_analyses,
    count(DISTINCT id_patient) AS nb_patients, count(*) FILTER (severe) AS nb_anomalies,
    {mean_score_sql(1)} AS score_moyen
FROM described GROUP BY CUBE (annee, service, categorie, sexe)"""


def executive_report_context(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write the six sections of executive report metrics as JSON and return them."""
    metrics = overview.compute_executive_metrics(read_history(spark, data_dir))
    return store_metrics(
        metrics, f"{out_dir or create_workspace(spark, 'figures')}/executive.json"
    )


EXECUTIVE_REPORT_CONTEXT_SQL = f"""WITH {RESULTS_CTE}
SELECT 'global' AS section, 'total' AS libelle, 'nb_analyses' AS mesure, count(*)::DOUBLE AS valeur
FROM results
UNION ALL SELECT 'global', 'total', 'nb_patients', count(*) FROM patients
UNION ALL SELECT 'global', 'total', 'nb_tests_distincts', count(*) FROM thresholds
UNION ALL SELECT 'global', 'total', 'score_qualite_moyen', {mean_score_sql(1)} FROM results
UNION ALL SELECT 'statut', statut_clinique, 'nb', count(*) FROM results GROUP BY 2
UNION ALL SELECT 'statut', statut_clinique, 'pct', {percent_of_total_sql(1)} FROM results GROUP BY 2
UNION ALL SELECT 'sexe', sexe, 'nb_patients', count(*) FROM patients GROUP BY 2
UNION ALL SELECT 'sexe', sexe, 'nb_analyses', count(*) FROM results GROUP BY 2
UNION ALL (SELECT 'service', service, 'volume', count(*) FROM results
    GROUP BY 2 ORDER BY 4 DESC, 2 LIMIT 5)
UNION ALL SELECT 'mois', nom_mois, 'volume', count(*) FROM results GROUP BY 2
UNION ALL SELECT 'tranche_age', tranche_age, 'nb_patients', count(DISTINCT id_patient)
    FROM results GROUP BY 2"""


def narrative_report_text(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write the executive report and catalogue documentation; return one row per section."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    out_dir = out_dir or create_workspace(spark, "reports")
    return write_reports(read_history(spark, data_dir), catalogue, out_dir)


def steering_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write both reports' recommendations; return one row per topic with its supporting metric."""
    catalogue = read_table(spark, data_dir, "test_catalogue")
    out_dir = out_dir or create_workspace(spark, "recommendations")
    return write_recommendations(read_history(spark, data_dir), catalogue, out_dir)


def _load_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue = read_table(spark, data_dir, "test_catalogue")
    return dashboard_view(read_history(spark, data_dir), catalogue)


def guided_search_execute(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Validate and run each question's proposed SQL; return one outcome row per question."""
    out_dir = out_dir or create_workspace(spark, "search")
    dashboard = materialize_dashboard(
        _load_dashboard(spark, data_dir), f"{out_dir}/dashboard"
    )
    proposals = parse_proposals(read_table(spark, data_dir, "guided_replies"))
    return answer_questions(proposals, dashboard, out_dir).selectExpr(
        "question_id", "issue", "zeroifnull(nb_resultats) AS nb_resultats", "motif"
    )


def question_to_sql(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Translate users' French questions into read-only SQL and run it, or report why it failed.

    Questions previously sent to the LLM are also answered and stored, without using the LLM.
    """
    out_dir = out_dir or create_workspace(spark, "questions")
    dashboard = materialize_dashboard(
        _load_dashboard(spark, data_dir), f"{out_dir}/dashboard"
    )
    view = spark.read.parquet(f"{out_dir}/dashboard")

    def translate_and_answer(table_name: str) -> DataFrame:
        proposals = translate_questions(read_table(spark, data_dir, table_name), view)
        return answer_questions(proposals, dashboard, f"{out_dir}/{table_name}")

    translate_and_answer("guided_replies")
    outcome_columns = (
        "issue",
        "interpretation",
        "requete",
        "motif",
        "nb_resultats",
        "somme_controle",
    )
    return translate_and_answer("user_questions").select(
        "question_id", *outcome_columns
    )

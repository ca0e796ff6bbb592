"""Reports for maintaining the test catalogue."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.plans.documents import store_metrics
from assaylake.queries.sql_parts import (
    ENRICHED_RESULTS_CTE,
    RESULTS_CTE,
    round_sql,
    percent_of_total_sql,
)
from assaylake.reports import catalogue
from assaylake.session import create_workspace
from assaylake.sources.tables import read_history, read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir), read_table(spark, data_dir, "test_catalogue")


def catalogue_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thresholds of catalogued tests that have results."""
    return catalogue.get_catalogue_thresholds(*_read_inputs(spark, data_dir))


CATALOGUE_THRESHOLDS_SQL = f"""WITH {RESULTS_CTE}
SELECT nom_test, categorie, p5 AS p5_anomalie_bas, p10 AS p10_limite_bas, mediane,
    p90 AS p90_limite_haut, p95 AS p95_anomalie_haut, nb_mesures
FROM thresholds JOIN test_catalogue USING (nom_test) ORDER BY 2, 1"""


def catalogue_coverage(
    spark: SparkSession, data_dir: str, decimals: int = 1
) -> DataFrame:
    """Return the percentage of results covered by the catalogue."""
    return catalogue.compute_coverage(*_read_inputs(spark, data_dir), decimals)


CATALOGUE_COVERAGE_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT couverture_catalogue, count(*) AS nb_cas, {percent_of_total_sql(1)} AS pct
FROM described GROUP BY 1 ORDER BY 2 DESC, 1"""


def catalogue_documentation_context(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write the catalogue documentation metrics as JSON and return them."""
    metrics = catalogue.compute_documentation_metrics(*_read_inputs(spark, data_dir))
    return store_metrics(
        metrics, f"{out_dir or create_workspace(spark, 'figures')}/catalogue.json"
    )


CATALOGUE_DOCUMENTATION_CONTEXT_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT nom_test, categorie, unite, {round_sql("p5", 2)} AS p5, {round_sql("mediane", 2)} AS mediane,
    {round_sql("p95", 2)} AS p95, nb_mesures,
    (SELECT {round_sql("avg(if(listed, 0, 100))", 1)} FROM described) AS pct_hors_catalogue
FROM thresholds JOIN test_catalogue USING (nom_test) ORDER BY 2, 1"""


def catalogue_quarterly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each test by quarter to detect threshold drift and new or discontinued tests."""
    return catalogue.build_quarterly_audit(*_read_inputs(spark, data_dir))


CATALOGUE_QUARTERLY_AUDIT_SQL = f"""WITH {ENRICHED_RESULTS_CTE}
SELECT nom_test, annee, trimestre, count(*) AS nb_mesures, quantile_cont(valeur, 0.05) AS p5,
    median(valeur) AS mediane, quantile_cont(valeur, 0.95) AS p95,
    100 * count(*) FILTER (severe) / count(*) AS pct_anomalies, listed AS au_catalogue,
    lag(annee) OVER life IS NULL AS est_premier, lead(annee) OVER life IS NULL AS est_dernier
FROM described GROUP BY nom_test, annee, trimestre, listed
WINDOW life AS (PARTITION BY nom_test ORDER BY annee, trimestre)"""


def uncatalogued_test_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uncatalogued tests by the coverage gained from adding them to the catalogue."""
    return catalogue.rank_uncatalogued_tests(*_read_inputs(spark, data_dir))


UNCATALOGUED_TEST_CANDIDATES_SQL = """
SELECT nom_test, row_number() OVER ranking AS rang, count(*) AS volume,
    count(DISTINCT id_patient) AS nb_patients, count(DISTINCT service) AS nb_services,
    100 * (sum(count(*)) OVER ranking
        + (SELECT count(*) FROM lab_history SEMI JOIN test_catalogue USING (nom_test)))
        / (SELECT count(*) FROM lab_history) AS couverture_cumulee_pct
FROM lab_history ANTI JOIN test_catalogue USING (nom_test) GROUP BY nom_test
WINDOW ranking AS (ORDER BY count(*) DESC, nom_test)"""

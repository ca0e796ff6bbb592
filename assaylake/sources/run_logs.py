"""Read the JSON logs written by cleaning runs: one report and one step lineage file per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.parsing import parse_json_object
from assaylake.operators.sizing import prevent_filter_pushdown
from assaylake.sources import files
from assaylake.sources.tables import SCHEMAS, create_local_dataframe

REPORT_PREFIX = "etl_log_"
LINEAGE_PREFIX = "lineage_"

STEP_SCHEMA = (
    "etape string, regle string, lignes_entree bigint, lignes_sortie bigint, "
    "lignes_impactees bigint, details string, timestamp string"
)
_LINEAGE_SCHEMA = f"run_id string, etapes array<struct<{STEP_SCHEMA}>>"

# Fields of the current report format, followed by those of the oldest format.
_REPORT_SCHEMA = """
    timestamp string, lignes_entree bigint, lignes_sortie bigint,
    actions struct<lignes_invalides_supprimees bigint, doublons_supprimes bigint,
                   patients_pseudonymises bigint, score_qualite_moyen double>,
    date_traitement string, lignes_initiales bigint, lignes_finales bigint,
    problemes_detectes struct<lignes_invalides_supprimees bigint, doublons_supprimes bigint>,
    patients_uniques bigint
"""


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a log folder with the `run_logs` schema. The result is empty before the first run."""
    if not files.exists(spark, folder):
        return create_local_dataframe(spark, SCHEMAS["run_logs"])
    raw_logs = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return raw_logs.selectExpr("_metadata.file_name AS nom_fichier", "value AS contenu")


def _parse_documents(logs: DataFrame, prefix: str, schema: str) -> DataFrame:
    file_name = F.col("nom_fichier")
    matching_logs = logs.filter(
        file_name.startswith(prefix) & file_name.endswith(".json")
    )
    document = parse_json_object(F.col("contenu"), schema).alias("document")
    return prevent_filter_pushdown(
        matching_logs.select(file_name, document), "document"
    )


def parse_lineage_documents(logs: DataFrame) -> DataFrame:
    """Parse `run_id` and `etapes` from each lineage file. `etapes` is null for malformed files."""
    return _parse_documents(logs, LINEAGE_PREFIX, _LINEAGE_SCHEMA).select(
        "nom_fichier", "document.*"
    )


def parse_report_documents(logs: DataFrame) -> DataFrame:
    """Parse run reports into a schema covering all report formats, skipping malformed files."""
    reports = _parse_documents(logs, REPORT_PREFIX, _REPORT_SCHEMA)
    return reports.filter("document IS NOT NULL").select("nom_fichier", "document.*")


def get_latest_lineage(logs: DataFrame) -> DataFrame:
    """Return the steps of the latest valid lineage file, or no rows if there is none."""
    valid_lineage = parse_lineage_documents(logs).filter("etapes IS NOT NULL")
    return (
        valid_lineage.orderBy(F.desc("nom_fichier"))
        .limit(1)
        .select("run_id", F.inline("etapes"))
    )

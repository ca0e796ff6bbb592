"""The laboratory's input tables, stored as `<data folder>/<name>.parquet`."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.sources import files

_RESULT_FIELDS = (
    "id_patient string, sexe string, age double, nom_test string, valeur double, "
    "service string, date_prelevement timestamp_ntz, valeur_originale string, "
    "score_qualite double, charge_le timestamp_ntz"
)
SCHEMAS = {
    "lab_raw": (
        "ligne_id bigint, numorden string, sexo string, edad string, nombre string, "
        "textores string, nombre2 string, date_texte string, recu_le timestamp_ntz"
    ),
    "lab_files": "fichier_id bigint, nom_fichier string, recu_le timestamp_ntz, contenu binary",
    "lab_history": _RESULT_FIELDS,
    "lab_archive": f"resultat_id bigint, {_RESULT_FIELDS}, unite_saisie string",
    "patient_map": "id_source string, id_patient string",
    "test_catalogue": "nom_test string, categorie string, unite string, rang bigint",
    "run_logs": "nom_fichier string, contenu string",
    "guided_replies": "question_id bigint, question string, reponse string",
    "user_questions": "question_id bigint, question string",
    "label_reviews": "revue_id bigint, libelle string, verdict string, revu_le timestamp_ntz",
}

# Columns used to salt joins. They distinguish the results of one test or patient in any result schema.
RESULT_SALT_COLUMNS = (
    "id_patient",
    "date_prelevement",
    "date_full",
    "id_date",
    "valeur",
)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return files.require_path(spark, f"{data_dir}/{name}.parquet", f"the table {name}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *optional_fields: str
) -> DataFrame:
    """Read an input table with its declared schema, excluding any partition columns.

    An optional field, such as "note string", is null in the files that lack it.
    """
    schema = ", ".join([SCHEMAS[name], *optional_fields])
    columns = [field.split()[0] for field in schema.split(",")]
    return (
        spark.read.schema(schema)
        .parquet(_require_table_path(spark, data_dir, name))
        .select(*columns)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned results of previous runs, which feed the warehouse and the reports."""
    return read_table(spark, data_dir, "lab_history")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    path = _require_table_path(spark, data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source accepts a folder or a glob pattern, but not a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame from local rows, empty by default.

    Passing the rows as Arrow embeds them in the query plan, so the optimizer knows their size and
    reading them starts no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

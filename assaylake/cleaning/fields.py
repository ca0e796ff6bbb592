"""Renaming, parsing and validation of raw fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.parsing import parse_number, parse_time
from assaylake.functions.text import null_if_missing
from assaylake.operators.sizing import prevent_filter_pushdown, repartition_small_scan
from assaylake.sources.export_format import EXPORT_COLUMNS

# Maps each required field to its missing-value flag in the quarantine table.
REQUIRED_FIELDS = {
    "id_source": "sans_patient",
    "nom_test": "sans_test",
    "valeur": "sans_valeur",
    "date_prelevement": "sans_date",
}
QUARANTINE_SCHEMA = "ligne_id bigint, " + ", ".join(
    f"{flag} boolean" for flag in REQUIRED_FIELDS.values()
)


def rename_raw_fields(raw_df: DataFrame) -> DataFrame:
    """Rename the seven text fields to business names and convert missing-value markers to null."""
    renamed_df = raw_df.withColumnsRenamed(EXPORT_COLUMNS)
    return renamed_df.withColumns(
        {name: null_if_missing(F.col(name)) for name in EXPORT_COLUMNS.values()}
    )


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Rename the fields and parse age, value and timestamp, preserving the raw result string."""
    parsed_df = rename_raw_fields(
        repartition_small_scan(raw_df, "ligne_id")
    ).withColumns(
        {
            "age": parse_number("age"),
            "valeur": parse_number("valeur"),
            "date_prelevement": parse_time("date_texte"),
            "valeur_originale": F.col("valeur"),
        }
    )
    return prevent_filter_pushdown(
        parsed_df.drop("date_texte"), "valeur", "date_prelevement"
    )


def is_non_numeric_result() -> Column:
    """Return a predicate for parsed rows whose result is present but non-numeric, e.g. '<0.5'."""
    return F.expr("valeur_originale IS NOT NULL AND valeur IS NULL")


def is_valid() -> Column:
    """Return a predicate for parsed rows whose required fields are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def find_invalid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the ID and missing-field flags of each invalid row, without patient identifiers."""
    flags = [F.isnull(name).alias(flag) for name, flag in REQUIRED_FIELDS.items()]
    return parsed_df.filter(~is_valid()).select("ligne_id", *flags)


def summarize_non_numeric_results(df: DataFrame) -> DataFrame:
    """Return the row count, distinct label count and first row ID for each non-numeric result."""
    raw_values_df = df.withColumnRenamed("valeur", "valeur_originale")
    parsed_df = raw_values_df.withColumn("valeur", parse_number("valeur_originale"))
    non_numeric_df = prevent_filter_pushdown(parsed_df, "valeur").filter(
        is_non_numeric_result()
    )
    return non_numeric_df.groupBy("valeur_originale").agg(
        F.count("*").alias("nb_lignes"),
        F.count_distinct("nom_test").alias("nb_libelles"),
        F.min("ligne_id").alias("premiere_ligne"),
    )

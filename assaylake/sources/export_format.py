"""Parse the laboratory's CSV exports, whose encoding and column order vary by file.

Spark's CSV reader assumes one encoding and one header for all files and cannot reject an entire
file, so records and fields are parsed with column expressions. Quotes may only enclose a field or
appear doubled inside a quoted field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import null_if_missing

# Maps export header names to business column names.
EXPORT_COLUMNS = {
    "numorden": "id_source",
    "sexo": "sexe",
    "edad": "age",
    "nombre": "nom_test",
    "textores": "valeur",
    "nombre2": "service",
    "Date": "date_texte",
}
RECORD_SCHEMA = "fichier_id bigint, rang bigint, " + ", ".join(
    f"{name} string" for name in EXPORT_COLUMNS.values()
)
AUDIT_SCHEMA = (
    "fichier_id bigint, nom_fichier string, recu_le timestamp_ntz, encodage string, "
    "statut string, nb_enregistrements bigint, nb_courts bigint"
)
ACCEPTED = "accepte"

_LINE_PATTERN = r'(?:[^"\n]+|"[^"]*"?)*+\n?'
_RECORD_PATTERN = r'(?:[^"\r\n]+|"[^"]*"?|\r(?!\n|\z))++'
_FIELD_PATTERN = r'((?:[^",]+|"[^"]*")*+),'
_QUOTED_PATTERN = r'"[^"]*"'


def decode_content(content: Column, is_utf8: Column) -> Column:
    """Decode bytes as UTF-8, falling back to Latin-1 for the whole file if any part is invalid."""
    return F.when(is_utf8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def strip_bom(text: Column) -> Column:
    """Strip a leading byte order mark. A BOM decoded as Latin-1 is three characters and is kept."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_chunks(text: Column, max_lines: int) -> Column:
    """Split text into chunks of up to `max_lines` lines, not counting line breaks inside quotes."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)(?:{_LINE_PATTERN}){{1,{max_lines}}}+"), 0
    )


def split_records(text: Column) -> Column:
    """Split text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a plain split."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    quoted_case = F.when(record.contains('"'), F.transform(raw_fields, unquote))
    return quoted_case.otherwise(F.split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields in a record without splitting it."""
    stripped = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED_PATTERN, "")
    ).otherwise(record)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def with_validation_status(files: DataFrame) -> DataFrame:
    """Add `statut` and column `positions` from each file's `header` and max field count (`widest`)."""
    required_columns = F.lit(list(EXPORT_COLUMNS))
    status = (
        F.when(F.isnull("header"), "vide")
        .when(F.size(F.array_except(required_columns, "header")) > 0, "colonne_absente")
        .when(F.col("widest") > F.size("header"), "champs_en_trop")
        .otherwise(ACCEPTED)
    )
    positions = F.transform(
        required_columns, lambda name: F.array_position("header", name)
    )
    return files.withColumns({"statut": status, "positions": positions})


def is_accepted_status() -> Column:
    """Return whether a file's `statut` marks it as accepted for loading."""
    return F.col("statut") == ACCEPTED


def get_export_columns() -> list[Column]:
    """Extract the seven export columns from a record's `fields` using its file's `positions`."""
    return [
        null_if_missing(
            F.expr(f"try_element_at(fields, int(positions[{index}]))")
        ).alias(name)
        for index, name in enumerate(EXPORT_COLUMNS.values())
    ]

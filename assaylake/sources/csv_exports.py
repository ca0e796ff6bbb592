"""CSV exports for downstream tools: UTF-8 with a header, doubled quotes and unaltered strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaylake.sources.stores import replacing

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files. Nulls become empty fields and empty strings become `""`."""
    replacing(df, path).save(
        format="csv", maxRecordsPerFile=_MAX_RECORDS_PER_FILE, **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output, failing on a malformed record or a header/schema mismatch.

    `nullValue` is a sentinel that never occurs in the data, so empty strings are not read as null.
    """
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": "\uffff",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def read_header(spark: SparkSession, path: str) -> str:
    """Return the raw header line of a CSV export."""
    return spark.read.text(path).first().value

"""Persistent mapping from source patient IDs to pseudonyms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.errors import AssayLakeError, PseudonymCollisionError
from assaylake.operators.distributions import count_values
from assaylake.operators.ordering import with_row_numbers
from assaylake.operators.sizing import materialize, temporary_pins
from assaylake.session import run_concurrently
from assaylake.sources import files
from assaylake.sources.stores import BatchedTable
from assaylake.sources.tables import SCHEMAS

# A pseudonym is this prefix followed by a serial number zero-padded to at least five digits.
PREFIX = "PAT_"
_PSEUDONYM_FORMAT = f"{PREFIX}%05d"


def serial_number() -> Column:
    """Extract the serial number from `id_patient`."""
    return F.substr("id_patient", F.lit(len(PREFIX) + 1)).cast("bigint")


def get_max_serial(mapping_df: DataFrame) -> int:
    """Return the highest assigned serial number, or 0 if the map is empty."""
    return mapping_df.agg(F.max(serial_number())).first()[0] or 0


def check_one_to_one(mapping_df: DataFrame) -> None:
    """Raise unless patient IDs and pseudonyms are both unique. The error exposes no identifiers."""
    row_count, patient_count, pseudonym_count = mapping_df.agg(
        F.count("*"), F.count_distinct("id_source"), F.count_distinct("id_patient")
    ).first()
    if not row_count == patient_count == pseudonym_count:
        raise PseudonymCollisionError(
            f"The map has {row_count} entries for {patient_count} patients and {pseudonym_count} pseudonyms."
        )


def read_seed_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a seed map from Parquet, or from a `.json` object mapping patient IDs to pseudonyms.

    The JSON file is read line by line across input splits, so a pair must not span multiple lines.
    """
    files.require_path(spark, path, "the earlier pseudonym map")
    if not path.endswith(".json"):
        return spark.read.schema(SCHEMAS["patient_map"]).parquet(path)
    lines_df = spark.read.text(path)
    if lines_df.filter(F.col("value").rlike(r"\}\s*$")).count() != 1:
        raise AssayLakeError(
            f"The pseudonym map at {path} is not one complete JSON object."
        )
    line_json = F.format_string("{%s}", F.btrim("value", F.lit("{}, \t")))
    pairs = F.from_json(line_json, "map<string, string>", {"mode": "FAILFAST"})
    return lines_df.select(F.explode(pairs).alias("id_source", "id_patient"))


class PseudonymMap:
    """The only table linking pseudonyms to patients. Store it separately and restrict access.

    The table is append-only. Each batch is named after its first serial number and is visible only
    once complete, so retries are idempotent and never assign a patient a second pseudonym.
    """

    def __init__(
        self, spark: SparkSession, path: str, earlier: DataFrame | None = None
    ):
        """Open the map, seeding it from `earlier` if it is empty."""
        self._spark = spark
        self._checked = False
        self._table = BatchedTable(spark, path, SCHEMAS["patient_map"])
        if earlier is not None and not self._table.batches():
            self._table.write(0, earlier.select("id_source", "id_patient"))

    def entries(self) -> DataFrame:
        """Return all (`id_source`, `id_patient`) pairs."""
        return self._table.read()

    def admit(self, patients_df: DataFrame) -> int:
        """Assign sequential pseudonyms to new patients. Input `id_source` values must be distinct.

        Patients are numbered in SHA-256 order, which neither depends on nor leaks the export's row
        order. Returns the number of new patients. The first call checks the whole map for
        collisions; later calls check only the new entries.
        """
        unmapped_df = patients_df.select("id_source").join(
            self.entries(), "id_source", "left_anti"
        )
        with temporary_pins(self._spark):
            new_patients, last_serial = run_concurrently(
                self._spark,
                lambda: materialize(
                    unmapped_df.withColumn("digest", F.unhex(F.sha2("id_source", 256)))
                ),
                self._checked_last_serial,
            )
            if new_patients.rows:
                numbered_df = with_row_numbers(
                    new_patients, ["digest"], "serial", after=last_serial
                )
                pseudonym = F.format_string(_PSEUDONYM_FORMAT, "serial").alias(
                    "id_patient"
                )
                new_entries_df = materialize(
                    numbered_df.select("id_source", pseudonym)
                ).frame
                check_one_to_one(new_entries_df)
                self._table.write(last_serial + 1, new_entries_df)
        return new_patients.rows

    def _checked_last_serial(self) -> int:
        if not self._checked:
            check_one_to_one(self.entries())
            self._checked = True
        latest_batch = sorted(self._table.batches(), key=int)[-1:]
        return get_max_serial(self._table.read(latest_batch))


def audit_map(mapping_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return a one-row audit of collisions, serial gaps, unused entries and unmapped patients."""
    entry_counts_df = count_values(mapping_df, "id_patient").withColumnRenamed(
        "n", "entries"
    )
    result_counts_df = count_values(results_df, "id_patient").withColumnRenamed(
        "n", "results"
    )
    joined_df = entry_counts_df.withColumn("serial", serial_number()).join(
        result_counts_df, "id_patient", "full"
    )
    return joined_df.selectExpr(
        "zeroifnull(sum(entries)) AS nb_entrees",
        "count(entries) AS nb_pseudonymes",
        "zeroifnull(max(serial)) AS numero_max",
        "zeroifnull(max(serial)) - count(DISTINCT serial) AS nb_trous",
        "zeroifnull(sum(entries) FILTER (WHERE results IS NULL)) AS nb_entrees_inutilisees",
        "count_if(entries IS NULL) AS nb_patients_sans_entree",
        "zeroifnull(sum(results) FILTER (WHERE entries IS NULL)) AS nb_lignes_sans_entree",
    )

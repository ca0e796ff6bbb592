"""Update the patient dimension incrementally, without scanning historical facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.sizing import materialize
from assaylake.warehouse.patients import count_demographics, resolve_patients
from assaylake.warehouse.store import PATIENT_TABLE, WarehouseTransaction

PATIENT_COUNTS = "dim_patient_counts"

# Loads append to both tables. Every Nth load compacts them to remove superseded rows.
COMPACT_EVERY = 32


def upsert_patients(txn: WarehouseTransaction, results: DataFrame) -> None:
    """Upsert a load's patients from their full history. Only compaction rewrites other patients."""
    counts = count_demographics(results)
    if len(txn.loads()) % COMPACT_EVERY == 0:
        if txn.has(PATIENT_COUNTS):
            counts = (
                counts.union(txn.read(PATIENT_COUNTS))
                .groupBy("id_patient", "sexe", "age")
                .agg(
                    F.sum("n").alias("n"),
                    F.max("dernier_prelevement").alias("dernier_prelevement"),
                )
            )
        txn.replace(PATIENT_COUNTS, counts)
        txn.replace(PATIENT_TABLE, resolve_patients(txn.sized(PATIENT_COUNTS)))
        return
    counts = materialize(counts).frame
    txn.append(PATIENT_COUNTS, counts)
    affected_patients = counts.select("id_patient").distinct()
    history = txn.read(PATIENT_COUNTS).join(
        affected_patients, "id_patient", "left_semi"
    )
    txn.append(PATIENT_TABLE, resolve_patients(history))

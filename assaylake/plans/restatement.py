"""The incremental load: merge a new export into the live warehouse and reclassify all results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.distributions import count_values
from assaylake.operators.joins import lookup_gathered
from assaylake.plans.catalogue import THRESHOLDS_TABLE, store_dashboard
from assaylake.plans.clean import get_log_dir, read_cleaned
from assaylake.plans.star import STATUS_CHANGES, load_lineage, merge_load
from assaylake.sources.run_logs import read_log_folder
from assaylake.warehouse.store import PATIENT_TABLE, Warehouse
from assaylake.warehouse.thresholds import grade

# Placeholder for the previous status of a newly loaded result.
NEW_RESULT = "Nouveau"

_TRANSITION_KEYS = ("nom_test", "statut_avant", "statut_apres")


def _count_status_transitions(
    classified_df: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count results and distinct patients per test and status transition.

    Few of a patient's results share a transition, so map-side aggregation would barely reduce the
    data and would spill heavily. Rows are repartitioned by patient first instead.
    """
    per_patient = lookup_gathered(
        classified_df.withColumnRenamed("statut_clinique", "statut_apres").select(
            "id_patient", *_TRANSITION_KEYS
        ),
        patients.selectExpr("id_patient", "nb_analyses AS count"),
        "id_patient",
        lambda df: count_values(df, "id_patient", *_TRANSITION_KEYS),
    )
    return per_patient.groupBy(*_TRANSITION_KEYS).agg(
        F.sum("n").alias("nb_analyses"), F.count("id_patient").alias("nb_patients")
    )


def restate(
    warehouse: Warehouse, load_name: str, cleaned_dir: str, catalogue: DataFrame
) -> DataFrame:
    """Merge a cleaning run's results as `load_name`, and return `summarize_status_changes` for it.

    Facts, dimensions, thresholds, lineage, V_DASHBOARD and the report are updated atomically.
    A load that has already been committed is skipped.
    """
    if load_name not in warehouse.loads():
        existing_df = warehouse.dashboard_view()
        new_df = read_cleaned(warehouse.spark, cleaned_dir)
        result_cols = "nom_test", "valeur", "id_patient"
        with_previous_status = existing_df.select(
            *result_cols, F.col("statut_clinique").alias("statut_avant")
        )
        with_previous_status = with_previous_status.union(
            new_df.select(*result_cols, F.lit(NEW_RESULT))
        )
        with warehouse.revision() as txn:
            merge_load(txn, load_name, new_df, appearance="ligne_id")
            load_lineage(txn, read_log_folder(txn.spark, get_log_dir(cleaned_dir)))
            store_dashboard(txn, catalogue)
            classified_df = grade(
                with_previous_status, txn.sized(THRESHOLDS_TABLE), stored=True
            )
            transitions = _count_status_transitions(
                classified_df, txn.read(PATIENT_TABLE)
            )
            txn.append(
                STATUS_CHANGES, transitions.withColumn("chargement", F.lit(load_name))
            )
    warehouse.publish()
    return summarize_status_changes(warehouse, load_name)


def summarize_status_changes(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Return a load's result and patient counts per test and status transition, including no change."""
    return (
        warehouse.read(STATUS_CHANGES)
        .filter(F.col("chargement") == load_name)
        .drop("chargement")
    )

"""Streaming jobs that consume cleaned results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.clinical import SEVERE_LOW, has_status, is_severe
from assaylake.operators.sizing import measure_size
from assaylake.plans.patients import upsert_patients
from assaylake.sources.stores import is_complete, read_complete_table, replacing
from assaylake.sources.tables import create_local_dataframe
from assaylake.streaming.job import StreamJob
from assaylake.warehouse.patients import build_patient_dimension
from assaylake.warehouse.store import PATIENT_TABLE, LoadReport, Warehouse
from assaylake.warehouse.thresholds import (
    THRESHOLD_SCHEMA,
    compute_exact_thresholds,
    grade,
)


def severe_alerts(results: DataFrame, history: DataFrame, out_dir: str) -> StreamJob:
    """Append an alert for each result outside the severe thresholds computed from `history`.

    The thresholds are persisted on the first run and reused after a restart. The query is
    stateless, and Spark's file sink writes each alert exactly once.
    """
    spark = results.sparkSession
    thresholds_path = f"{out_dir}/thresholds"
    if not is_complete(spark, thresholds_path):
        replacing(compute_exact_thresholds(history), thresholds_path).save()
    thresholds = read_complete_table(
        spark, thresholds_path, THRESHOLD_SCHEMA, "the alert thresholds"
    )
    graded = grade(results, measure_size(thresholds))
    breached_threshold = (
        F.when(has_status(SEVERE_LOW), F.col("p5"))
        .otherwise(F.col("p95"))
        .alias("seuil")
    )
    alert_cols = (
        "id_patient",
        "nom_test",
        "service",
        "date_prelevement",
        "valeur",
        "statut_clinique",
    )
    alerts = graded.filter(is_severe()).select(*alert_cols, breached_threshold)
    alerts_path = f"{out_dir}/alerts"
    return StreamJob(
        alerts.writeStream.format("parquet").option("path", alerts_path),
        out_dir,
        lambda: spark.read.schema(alerts.schema).parquet(alerts_path),
    )


def stream_patient_dimension(results: DataFrame, out_dir: str) -> StreamJob:
    """Upsert the sex, age and activity of each batch's patients into the patient dimension."""
    warehouse = Warehouse(results.sparkSession, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in warehouse.loads():
            with warehouse.revision() as revision:
                upsert_patients(revision, batch_df)
                revision.record_load(
                    str(batch_id), LoadReport(batch_df.count(), orphans=0)
                )

    def read_output() -> DataFrame:
        if warehouse.has(PATIENT_TABLE):
            return warehouse.read(PATIENT_TABLE)
        return build_patient_dimension(
            create_local_dataframe(warehouse.spark, results.schema.toDDL())
        )

    return StreamJob(
        results.writeStream.foreachBatch(process_batch), out_dir, read_output
    )

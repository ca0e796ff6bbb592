"""Streaming ingestion of delivered files, cleaned results and pseudonyms.

Previously seen rows are looked up in the output tables rather than the state store, which would
have to retain every row indefinitely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.cleaning import fields
from assaylake.cleaning.duplicates import MEASUREMENT_KEY, deduplicate_measurements
from assaylake.cleaning.labels import rename_tests, resolve_labels
from assaylake.cleaning.pseudonyms import PseudonymMap, get_max_serial, serial_number
from assaylake.cleaning.services import service_name
from assaylake.operators.distributions import count_values
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import SizedFrame, materialize, temporary_pins
from assaylake.session import run_concurrently
from assaylake.sources.deliveries import decode_deliveries
from assaylake.sources.export_format import (
    AUDIT_SCHEMA,
    RECORD_SCHEMA,
    is_accepted_status,
)
from assaylake.sources.stores import BatchedTable, MergeOnReadTable
from assaylake.streaming.job import StreamJob

_STAGING_SCHEMA = (
    "ligne_id bigint, id_source string, nom_test string, valeur double, service string, "
    "date_prelevement timestamp_ntz, libelle string, mois_prelevement int"
)


def ingest_files(deliveries: DataFrame, out_dir: str) -> StreamJob:
    """Keep the records of the latest accepted delivery for each file name.

    Every delivery's validation status is also stored, in `accepted_files` or `quarantined_files`,
    so a stale version is detected even if it arrives after a newer one that had no records.
    """
    spark = deliveries.sparkSession
    schema = f"nom_fichier string, {RECORD_SCHEMA}"
    records = MergeOnReadTable(spark, f"{out_dir}/records", schema, row_id="fichier_id")
    accepted = BatchedTable(spark, f"{out_dir}/accepted_files", AUDIT_SCHEMA)
    quarantined = BatchedTable(spark, f"{out_dir}/quarantined_files", AUDIT_SCHEMA)

    @temporary_pins(spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = decode_deliveries(batch_df).pinned()
        audit = parsed.audit
        run_concurrently(
            spark,
            lambda: accepted.write(batch_id, audit.filter(is_accepted_status())),
            lambda: quarantined.write(batch_id, audit.filter(~is_accepted_status())),
        )
        file_names = audit.filter(is_accepted_status()).select("nom_fichier").distinct()
        versions = accepted.read().join(file_names, "nom_fichier", "left_semi")
        latest_file_id = F.max(F.struct("recu_le", "fichier_id"))["fichier_id"].alias(
            "fichier_id"
        )
        latest_versions = materialize(
            versions.groupBy("nom_fichier").agg(latest_file_id)
        )
        records.write(
            batch_id,
            added=lookup(
                parsed.records, latest_versions, "fichier_id", "inner", scatter=["rang"]
            ),
            retired=versions.join(latest_versions.frame, "fichier_id", "left_anti"),
        )

    return StreamJob(
        deliveries.writeStream.foreachBatch(process_batch),
        out_dir,
        lambda: records.read().selectExpr("nom_fichier", "* EXCEPT (nom_fichier)"),
    )


def stage_results(raw: DataFrame, catalogue: DataFrame, out_dir: str) -> StreamJob:
    """Normalise and deduplicate measurements, keeping the smallest `ligne_id` seen so far.

    Invalid rows go to `quarantine`. The staging table is partitioned by sampling month, so each
    batch is compared only with the months it contains. A label is resolved when first seen, and
    later batches reuse that mapping.
    """
    spark = raw.sparkSession
    partition_cols = ["mois_prelevement"]
    staging = MergeOnReadTable(
        spark, f"{out_dir}/staging", _STAGING_SCHEMA, "ligne_id", partition_cols
    )
    quarantine = BatchedTable(spark, f"{out_dir}/quarantine", fields.QUARANTINE_SCHEMA)
    label_table = BatchedTable(
        spark, f"{out_dir}/labels", "libelle string, nom_test string"
    )
    join_keys = ["libelle" if name == "nom_test" else name for name in MEASUREMENT_KEY]
    month_sql = (
        "100 * year(date_prelevement) + month(date_prelevement) AS mois_prelevement"
    )

    def resolve_batch_labels(batch_df: DataFrame, batch_id: int) -> SizedFrame:
        label_counts = (
            fields.rename_raw_fields(batch_df)
            .groupBy(F.col("nom_test").alias("libelle"))
            .count()
        )
        labels = materialize(label_counts).frame
        new_labels = labels.join(
            label_table.read(label_table.batches() - {str(batch_id)}),
            "libelle",
            "left_anti",
        )
        resolved = resolve_labels(
            new_labels.selectExpr("libelle AS nom_test"), catalogue
        )
        label_table.write(batch_id, resolved.select("libelle", "nom_test"))
        return materialize(labels.join(label_table.read(), "libelle"))

    @temporary_pins(spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = fields.parse_fields(batch_df)
        valid = parsed.filter(fields.is_valid()).select(
            "ligne_id", "service", *MEASUREMENT_KEY
        )
        deduplicated, labels, _ = run_concurrently(
            spark,
            lambda: materialize(
                deduplicate_measurements(valid).selectExpr(*valid.columns, month_sql)
            ).frame,
            lambda: resolve_batch_labels(batch_df, batch_id),
            lambda: quarantine.write(batch_id, fields.find_invalid_rows(parsed)),
        )
        months = deduplicated.agg(F.collect_set("mois_prelevement")).first()[0]
        existing = staging.read(without=batch_id).filter(
            F.col("mois_prelevement").isin(months)
        )
        upserts = materialize(
            rename_tests(deduplicated, labels)
            .join(
                existing.selectExpr(*join_keys, "ligne_id AS stored_id"),
                join_keys,
                "left",
            )
            .filter("stored_id IS NULL OR ligne_id < stored_id")
        ).frame
        added = upserts.withColumn("service", service_name()).drop("stored_id")
        staging.write(
            batch_id,
            added=added.hint("rebalance", *partition_cols),
            retired=upserts.selectExpr("stored_id AS ligne_id").dropna(),
        )

    return StreamJob(
        raw.writeStream.foreachBatch(process_batch),
        out_dir,
        lambda: staging.read().drop("libelle", "mois_prelevement"),
    )


def assign_pseudonyms(
    raw: DataFrame, existing_map: DataFrame, out_dir: str
) -> StreamJob:
    """Extend `existing_map` with new patients from valid rows, and count valid rows per patient.

    The map is stored under `patient_map` in the same format the cleaning job uses.
    """
    spark = raw.sparkSession
    pseudonyms = PseudonymMap(spark, f"{out_dir}/patient_map", existing_map)
    patient_counts = BatchedTable(
        spark, f"{out_dir}/patient_rows", "id_source string, n bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        patient_counts.write(
            batch_id,
            count_values(
                fields.parse_fields(batch_df).filter(fields.is_valid()), "id_source"
            ),
        )
        pseudonyms.admit(patient_counts.read([str(batch_id)]))

    def read_output() -> DataFrame:
        total_counts = (
            patient_counts.read().groupBy("id_source").agg(F.sum("n").alias("n"))
        )
        return (
            pseudonyms.entries()
            .join(total_counts, "id_source", "left")
            .select(
                "id_source",
                "id_patient",
                (serial_number() > get_max_serial(existing_map)).alias("est_nouveau"),
                F.zeroifnull("n").alias("nb_lignes"),
            )
        )

    return StreamJob(raw.writeStream.foreachBatch(process_batch), out_dir, read_output)

"""Ingest delivered CSV files into the raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators.joins import lookup
from assaylake.operators.ordering import with_running_totals
from assaylake.operators.sizing import SizedFrame, measure_size, temporary_pins
from assaylake.session import run_concurrently
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.export_format import RECORD_SCHEMA, is_accepted_status
from assaylake.sources.stores import read_complete_table, replacing

log = logging.getLogger(__name__)


def _assign_row_ids(records: DataFrame, accepted_files: SizedFrame) -> DataFrame:
    """Add a `ligne_id` that is sequential across all files, in file order."""
    record_counts = accepted_files.derive(
        lambda df: df.selectExpr("fichier_id", "nb_enregistrements AS n")
    )
    running_counts = with_running_totals(record_counts, ["fichier_id"], ["n"])
    offsets = running_counts.selectExpr("fichier_id", "n_running - n AS earlier")
    with_offsets = lookup(records, offsets, "fichier_id", scatter=["rang"])
    return with_offsets.selectExpr("earlier + rang AS ligne_id", *records.columns)


def _quarantine_rejected_files(audit: SizedFrame, out_dir: str) -> None:
    rejected_files = audit.frame.filter(~is_accepted_status())
    replacing(rejected_files, f"{out_dir}/quarantined_files").save()
    if rejected_count := rejected_files.count():
        log.warning(
            "%d of %d delivered files were quarantined.", rejected_count, audit.rows
        )


def ingest(deliveries: Deliveries, out_dir: str) -> None:
    """Overwrite the raw table with accepted records, and list rejected files with their reasons."""
    spark = deliveries.whole.sparkSession
    with temporary_pins(spark):
        validated = deliveries.pinned()
        audit = measure_size(validated.audit)
        accepted_files = audit.derive(lambda df: df.filter(is_accepted_status()))

        def write_records() -> None:
            replacing(
                _assign_row_ids(validated.records, accepted_files), f"{out_dir}/records"
            ).save()

        run_concurrently(
            spark, write_records, lambda: _quarantine_rejected_files(audit, out_dir)
        )


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the raw table written by `ingest`, which is the input to the cleaning job."""
    schema = f"ligne_id bigint, {RECORD_SCHEMA}"
    return read_complete_table(
        spark, f"{out_dir}/records", schema, "the ingested records"
    )

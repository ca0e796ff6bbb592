"""Test streaming queries with out-of-order input, post-write failures and restarts."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from assaylake.cleaning.pseudonyms import PseudonymMap
from assaylake.queries import intake, streams
from assaylake.sources.stores import MergeOnReadTable, UpsertedTable
from assaylake.warehouse.store import WarehouseTransaction, Warehouse
from tests import brute_force
from tests.awkward import HEADER, RECORD
from tests.support import assert_same_rows, fail_once, read_rows, run_sql, write_rows


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Return a helper that streams a table in three batches and snapshots the output after each."""

    def run_stream(query, table, failure_point=None, is_preloaded=lambda row: False):
        for name in ("test_catalogue", "patient_map"):
            write_rows(tmp_path / f"{name}.parquet", name, read_rows(awkward_dir, name))
        rows = read_rows(awkward_dir, table)
        write_rows(
            tmp_path / f"{table}.parquet/old.parquet", table, filter(is_preloaded, rows)
        )
        new_rows = [row for row in rows if not is_preloaded(row)]
        random.Random(5).shuffle(new_rows)
        snapshots = []
        for batch in range(3):
            write_rows(
                tmp_path / f"{table}.parquet/{batch}.parquet", table, new_rows[batch::3]
            )
            if failure_point and batch == 1:
                with fail_once(*failure_point, after=True):
                    with pytest.raises(StreamingQueryException, match="Interrupted"):
                        query(spark, str(tmp_path), f"{tmp_path}/out")
            snapshots.append(query(spark, str(tmp_path), f"{tmp_path}/out").collect())
        return snapshots

    return run_stream


def get_latest_records(files):
    latest_files = {}
    for file in sorted(files, key=lambda file: (file["recu_le"], file["fichier_id"])):
        if brute_force.parse_file(file["contenu"])[0][1] == "accepte":
            latest_files[file["nom_fichier"]] = file
    return [
        (name, *row)
        for name, file in latest_files.items()
        for row in brute_force.parse_records([file])
    ]


def test_file_ingest_keeps_latest_accepted_delivery(awkward_dir, feed):
    snapshots = feed(
        streams.stream_file_ingest, "lab_files", (MergeOnReadTable, "write")
    )
    assert_same_rows(
        snapshots[-1], get_latest_records(read_rows(awkward_dir, "lab_files"))
    )


def test_file_ingest_matches_reference_on_sample_data(spark, medium_dir):
    expected = get_latest_records(read_rows(medium_dir, "lab_files"))
    assert_same_rows(streams.stream_file_ingest(spark, medium_dir), expected)


def test_empty_redelivery_replaces_rows_but_rejected_redelivery_does_not(
    spark, tmp_path
):
    valid, empty, rejected = (
        f"{HEADER}\n{body}".encode() for body in (RECORD, "", RECORD + ",")
    )
    batches = [
        [(2, "a", valid), (3, "b", valid)],
        [(4, "a", empty), (5, "b", rejected)],
        [(1, "a", valid)],
    ]
    for batch, files in enumerate(batches):
        rows = [
            (file_id, name, datetime(2025, 1, file_id), data)
            for file_id, name, data in files
        ]
        write_rows(tmp_path / f"lab_files.parquet/{batch}.parquet", "lab_files", rows)
        output_df = streams.stream_file_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(output_df.select("nom_fichier", "fichier_id"), [("b", 3)])


def test_deduplicates_across_batches(spark, awkward_dir, feed, tmp_path):
    snapshots = feed(
        streams.stream_clean_results, "lab_raw", (MergeOnReadTable, "write")
    )
    catalogue = read_rows(awkward_dir, "test_catalogue")
    deduplicated_rows = brute_force.deduplicate_rows(read_rows(awkward_dir, "lab_raw"))
    expected = [
        (
            row["ligne_id"],
            patient,
            brute_force.resolve_label(label, catalogue)[0],
            value,
            brute_force.service_name(brute_force.present(row["nombre2"])),
            sample_date,
        )
        for (patient, label, sample_date, value), row in deduplicated_rows.items()
    ]
    assert_same_rows(snapshots[-1], expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").drop("lot")
    assert_same_rows(
        quarantine_df, run_sql(awkward_dir, intake.QUARANTINE_INVALID_ROWS_SQL)
    )


def test_pseudonyms_are_assigned_once_and_stable_across_batches(awkward_dir, feed):
    snapshots = feed(streams.stream_pseudonym_map, "lab_raw", (PseudonymMap, "admit"))
    assert {row[:2] for rows in snapshots for row in rows} == {
        row[:2] for row in snapshots[-1]
    }
    valid_rows = filter(brute_force.measurement, read_rows(awkward_dir, "lab_raw"))
    counts = Counter(row["numorden"] for row in valid_rows)
    assert {row.id_source: row.nb_lignes for row in snapshots[-1]} == {
        **counts,
        "gone": 0,
    }
    new_ids = sorted(row.id_patient for row in snapshots[-1] if row.est_nouveau)
    assert new_ids == [
        f"PAT_{100021 + n}" for n in range(len(counts.keys() - {"0", "7"}))
    ]


@pytest.mark.parametrize(
    ("name", "table", "interrupt"),
    [
        ("stream_daily_service_activity", "lab_raw", (UpsertedTable, "_publish")),
        ("stream_intake_quality", "lab_raw", (UpsertedTable, "_publish")),
        (
            "stream_patient_dimension_upsert",
            "lab_history",
            (WarehouseTransaction, "record_load"),
        ),
        ("stream_patient_dimension_upsert", "lab_history", (Warehouse, "_commit")),
    ],
)
def test_upsert_results_are_independent_of_batching(
    awkward_dir, feed, name, table, interrupt
):
    snapshots = feed(getattr(streams, name), table, interrupt)
    assert_same_rows(
        snapshots[-1], run_sql(awkward_dir, getattr(streams, f"{name.upper()}_SQL"))
    )


def test_alerts_use_fixed_thresholds_and_are_appended_once(
    spark, awkward_dir, feed, tmp_path
):
    snapshots = feed(
        streams.stream_severe_alerts,
        "lab_history",
        is_preloaded=lambda row: row["charge_le"].year < 2024,
    )
    assert len(snapshots[0]) < len(snapshots[-1])
    assert_same_rows(
        snapshots[-1], run_sql(awkward_dir, streams.STREAM_SEVERE_ALERTS_SQL)
    )

    outlier = read_rows(awkward_dir, "lab_history")[0] | {
        "nom_test": "Glucose",
        "valeur": 1e6,
    }
    backdated_rows = [outlier | {"charge_le": datetime(2023, 1, 1)}] * 500
    new_rows = [*backdated_rows, outlier | {"charge_le": datetime(2025, 1, 1)}]
    write_rows(tmp_path / "lab_history.parquet/last.parquet", "lab_history", new_rows)
    alerts_df = streams.stream_severe_alerts(spark, str(tmp_path), f"{tmp_path}/out")
    assert alerts_df.count() == len(snapshots[-1]) + 1

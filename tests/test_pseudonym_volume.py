"""Test the shuffle volume of assigning pseudonyms to new patients. Patient IDs are synthetic."""

import hashlib

from assaylake.cleaning.pseudonyms import PseudonymMap
from assaylake.sources.stores import BatchedTable
from tests.support import assert_same_rows, measure_shuffle


def test_new_patients_are_numbered_only_once(spark, tmp_path, monkeypatch, either_size):
    shuffle_counts = []
    original_write = BatchedTable.write

    def instrumented_write(table, batch, rows):
        shuffle_counts.append(measure_shuffle(rows))
        original_write(table, batch, rows)

    monkeypatch.setattr(BatchedTable, "write", instrumented_write)
    pseudonyms = PseudonymMap(spark, f"{tmp_path}/map")
    assert (
        pseudonyms.admit(spark.range(300).selectExpr("string(id) AS id_source")) == 300
    )
    sorted_ids = sorted(
        map(str, range(300)),
        key=lambda source_id: hashlib.sha256(source_id.encode()).hexdigest(),
    )
    expected = [
        (source_id, f"PAT_{serial:05d}")
        for serial, source_id in enumerate(sorted_ids, 1)
    ]
    assert_same_rows(pseudonyms.entries(), expected)
    assert shuffle_counts == [0]

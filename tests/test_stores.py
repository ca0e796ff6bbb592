import pytest

from assaylake.errors import AssayLakeError, MissingInputError
from assaylake.sources import files
from assaylake.sources.csv_exports import read_csv, read_header, write_csv
from assaylake.sources.stores import (
    BatchedTable,
    MergeOnReadTable,
    UpsertedTable,
    read_complete_table,
)
from tests.support import Interrupted, assert_same_rows, fail_once

SCHEMA = "id bigint, text string"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = f"{tmp_path}/new folder/a.json"
    assert files.read_json(spark, path, "absent") == "absent"
    files.write_json(spark, path, {"é": [1]})
    files.write_json(spark, path, {"è": None})
    assert files.read_json(spark, path, "absent") == {"è": None}


def test_incomplete_table_is_treated_as_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="the results"):
        read_complete_table(spark, str(tmp_path), SCHEMA, "the results")


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(tmp_path, frame, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AssayLakeError, match="notes.txt"):
        write_csv(frame((1, "a")), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_rewriting_batch_overwrites_its_rows(spark, tmp_path, frame):
    table = BatchedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_id, row in (("007", (1, "a")), (7, (2, "lost")), (7, (2, "b"))):
        table.write(batch_id, frame(row))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert_same_rows(table.read(["007"]), [(1, "a")])


def test_rejects_path_traversal_in_batch_name(spark, tmp_path, frame):
    with pytest.raises(ValueError, match="batch name"):
        BatchedTable(spark, f"{tmp_path}/table", SCHEMA).write("1/../..", frame())


def test_merge_on_read_excludes_deleted_rows(spark, tmp_path, frame):
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, "id")
    table.write(0, frame((1, "a"), (2, "b")), retired=frame())
    table.write(1, frame((3, "c")), retired=frame((1, "a")))
    assert_same_rows(table.read(), [(2, "b"), (3, "c")])
    assert_same_rows(table.read(without=1), [(1, "a"), (2, "b")])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, frame):
    table = UpsertedTable(spark, f"{tmp_path}/t", SCHEMA, ["id"], "id DIV 10")
    table.upsert(frame((1, "a"), (2, "b"), (11, "c")))
    unaffected_files = set(tmp_path.glob("t/part=1/*"))
    table.upsert(frame((2, "B"), (21, "d")))
    table.upsert(frame())
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (11, "c"), (21, "d")])
    assert set(tmp_path.glob("t/part=1/*")) == unaffected_files


def test_next_upsert_recovers_interrupted_upsert(spark, tmp_path, frame):
    table = UpsertedTable(spark, f"{tmp_path}/t", SCHEMA, ["id"], "id DIV 10")
    table.upsert(frame((1, "a"), (2, "b")))
    with fail_once(UpsertedTable, "_publish"), pytest.raises(Interrupted):
        table.upsert(frame((2, "B")))
    table.upsert(frame((11, "c")))
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (11, "c")])


def test_csv_round_trip_preserves_strings_and_nulls(spark, tmp_path, frame):
    texts = [
        "",
        None,
        " a ",
        "a\rb",
        "a\nb",
        "a\r\nb",
        '"',
        '\\"',
        "#x",
        "é,è",
        "\t",
        "NA",
        "text",
    ]
    rows = list(enumerate(texts))
    write_csv(frame(*rows), f"{tmp_path}/csv")
    assert read_header(spark, f"{tmp_path}/csv") == "id,text"
    assert_same_rows(read_csv(spark, f"{tmp_path}/csv", SCHEMA), rows)

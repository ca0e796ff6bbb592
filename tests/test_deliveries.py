import pytest

from assaylake.errors import MissingInputError
from assaylake.plans.ingest import ingest, read_records
from assaylake.queries import intake
from assaylake.sources.deliveries import decode_deliveries
from assaylake.sources.delivery_folder import read_delivery_folder
from assaylake.sources.tables import read_table
from tests import awkward, brute_force
from tests.support import assert_same_rows, read_rows


def expected_audit(files):
    return [
        (file["fichier_id"], *brute_force.parse_file(file["contenu"])[0])
        for file in files
    ]


def test_audit_matches_reference_csv_parser(spark, data_dir):
    files = read_rows(data_dir, "lab_files")
    assert_same_rows(intake.export_file_audit(spark, data_dir), expected_audit(files))


def test_accepted_records_are_stored_and_rejected_files_quarantined(
    spark, data_dir, tmp_path
):
    files = read_rows(data_dir, "lab_files")
    records = brute_force.parse_records(files)
    assert_same_rows(
        intake.ingest_export_files(spark, data_dir, str(tmp_path)), records
    )

    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_files").select(
        "fichier_id", "statut"
    )
    rejected_files = [
        (row[0], row[2]) for row in expected_audit(files) if row[2] != "accepte"
    ]
    assert_same_rows(quarantined_df, rejected_files)

    numbered_records = [
        (row_id, *record) for row_id, record in enumerate(records, start=1)
    ]
    assert_same_rows(read_records(spark, str(tmp_path)), numbered_records)


def assert_matches_reference_parser(deliveries, files):
    assert_same_rows(
        deliveries.audit.drop("nom_fichier", "recu_le"), expected_audit(files)
    )
    assert_same_rows(deliveries.records, brute_force.parse_records(files))


@pytest.mark.parametrize("whole_file_bytes", [61, 120, 10_000])
def test_whole_file_and_byte_range_reads_match_reference(
    spark, tmp_path, whole_file_bytes
):
    hidden = [".a.csv", "_b.csv", "_late/c.CSV"]
    names = [
        *hidden,
        *[f"export é {n:02d}.csv" for n in range(len(hidden), len(awkward.FILES))],
    ]
    (tmp_path / "_late").mkdir()
    for name, content in zip(names, awkward.FILES, strict=True):
        (tmp_path / name).write_bytes(content)
    (tmp_path / "notes.txt").write_text("no export")

    deliveries = read_delivery_folder(spark, str(tmp_path), whole_file_bytes).pinned()
    files = [
        {"fichier_id": n, "contenu": content}
        for n, content in enumerate(awkward.FILES, 1)
    ]
    assert_matches_reference_parser(deliveries, files)
    audited_names = [
        row.nom_fichier for row in deliveries.audit.orderBy("fichier_id").collect()
    ]
    assert audited_names == [name.rpartition("/")[2] for name in names]


@pytest.mark.parametrize("lines_per_run", [1, 7])
def test_chunked_decoding_of_files_table_matches_reference(
    spark, awkward_dir, lines_per_run
):
    deliveries = decode_deliveries(
        read_table(spark, awkward_dir, "lab_files"), 0, lines_per_run
    )
    assert deliveries.cut.count() > len(awkward.FILES)
    assert_matches_reference_parser(
        deliveries.checked(), read_rows(awkward_dir, "lab_files")
    )


@pytest.mark.parametrize("whole_file_bytes", [50_000, 10**6])
def test_preserves_large_multiline_field_with_escaped_quotes(
    spark, tmp_path, whole_file_bytes
):
    field_value = 'un "mot",\r\n' * 20_000
    escaped = field_value.replace('"', '""')
    (tmp_path / "long.csv").write_bytes(
        f'{awkward.HEADER}\n1,F,2,x,"{escaped}",s,d'.encode()
    )
    ingest(
        read_delivery_folder(spark, f"{tmp_path}/long.csv", whole_file_bytes),
        f"{tmp_path}/raw",
    )
    assert read_records(spark, f"{tmp_path}/raw").first().valeur == field_value


def test_missing_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_delivery_folder(spark, f"{tmp_path}/nowhere")

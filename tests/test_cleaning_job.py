import hashlib
import json
from contextlib import suppress
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from assaylake.cleaning.pseudonyms import PseudonymMap, read_seed_map
from assaylake.errors import AssayLakeError, MissingInputError, PseudonymCollisionError
from assaylake.plans.clean import clean_results, read_cleaned
from assaylake.queries import intake, runs, star, streams
from assaylake.reports.operations import audit_lineage, build_run_history
from assaylake.session import ensure_checkpoint_dir
from assaylake.sources.csv_exports import read_csv
from assaylake.sources.run_logs import read_log_folder
from assaylake.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.awkward import HEADER
from tests.support import assert_same_rows, read_rows, run_sql, write_rows

INPUT_TABLES = ("lab_raw", "test_catalogue", "patient_map")


def expected_run(data_dir):
    return brute_force.clean(*[read_rows(data_dir, name) for name in INPUT_TABLES])


def clean(raw_df, data_dir, work_dir, seed_map_df=None, **options):
    spark = raw_df.sparkSession
    pseudonyms = PseudonymMap(spark, f"{work_dir}/map", seed_map_df)
    catalogue_df = read_table(spark, data_dir, "test_catalogue")
    return clean_results(
        raw_df,
        catalogue_df,
        pseudonyms,
        f"{work_dir}/out",
        date(2025, 12, 31),
        **options,
    )


def patients(spark, *source_ids):
    return spark.createDataFrame(
        [(source_id,) for source_id in source_ids], "id_source string"
    )


def test_results_match_reference_and_rerun_changes_only_logs(spark, data_dir, tmp_path):
    rows, counters = expected_run(data_dir)
    report = runs.etl_run_report(spark, data_dir, str(tmp_path)).first()
    assert list(report.asDict().items()) == list(counters.items())
    assert_same_rows(runs.etl_clean_results(spark, data_dir, str(tmp_path)), rows)

    first_log, second_log = (
        json.loads(p.read_bytes()) for p in sorted(tmp_path.glob("logs/etl_log_*"))
    )
    assert second_log["actions"] == first_log["actions"] | {
        "nouveaux_patients_ce_run": 0
    }
    logs = read_log_folder(spark, f"{tmp_path}/logs")
    assert [row.conforme for row in audit_lineage(logs).collect()] == [True, True]
    assert [row.lignes_sortie for row in build_run_history(logs).collect()] == [
        len(rows)
    ] * 2


def test_lineage_accounts_for_every_row(spark, awkward_dir):
    rows, counters = expected_run(awkward_dir)
    steps = runs.etl_step_lineage(spark, awkward_dir).orderBy("etape").collect()
    num_input = counters["lignes_entree"]
    num_valid = len(rows) + counters["doublons_supprimes"]
    assert [step.lignes_entree for step in steps] == [num_input] * 4 + [
        num_valid
    ] * 2 + [len(rows)] * 3
    assert [step.lignes_sortie for step in steps] == [num_input] * 3 + [
        num_valid
    ] * 2 + [len(rows)] * 4
    affected_counts = [count for count in counters.values() if isinstance(count, int)][
        1:9
    ]
    assert [step.lignes_impactees for step in steps] == [0, *affected_counts]


def test_output_is_independent_of_row_order_and_csv_round_trips(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "lab_raw").orderBy(F.xxhash64("ligne_id"))
    clean(
        raw_df,
        awkward_dir,
        tmp_path,
        read_table(spark, awkward_dir, "patient_map"),
        with_csv=True,
    )
    cleaned_df = read_cleaned(spark, f"{tmp_path}/out")
    assert_same_rows(cleaned_df, expected_run(awkward_dir)[0])
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out/results_csv", cleaned_df.schema), cleaned_df
    )


def test_rows_and_counters_are_exact_when_tasks_are_retried(
    spark, awkward_dir, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    raw_df = read_table(spark, awkward_dir, "lab_raw")
    flaky_df = raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
    run = clean(
        flaky_df, awkward_dir, tmp_path, read_table(spark, awkward_dir, "patient_map")
    )
    rows, counters = expected_run(awkward_dir)
    assert asdict(run.counters) == counters
    assert_same_rows(read_cleaned(spark, f"{tmp_path}/out"), rows)


@pytest.mark.parametrize(
    "chosen", ["false", "textores = '1,5'", "sexo = 'X' OR sexo IS NULL"]
)
def test_handles_exports_with_no_rows_no_valid_rows_or_no_medians(
    spark, awkward_dir, tmp_path, chosen
):
    raw_df = read_table(spark, awkward_dir, "lab_raw").filter(chosen)
    catalogue = read_rows(awkward_dir, "test_catalogue")
    rows, counters = brute_force.clean(raw_df.toArrow().to_pylist(), catalogue, [])
    assert asdict(clean(raw_df, awkward_dir, tmp_path).counters) == counters
    assert_same_rows(read_cleaned(spark, f"{tmp_path}/out"), rows)


def test_new_results_are_classified_using_only_historical_thresholds(
    spark, awkward_dir
):
    classified_rows = runs.classify_new_results(spark, awkward_dir).collect()
    history_stats = run_sql(awkward_dir, star.PER_TEST_THRESHOLDS_SQL).to_pylist()
    thresholds = {stats["nom_test"]: stats for stats in history_stats}
    assert len(classified_rows) == len(expected_run(awkward_dir)[0])
    for row in classified_rows:
        stats = thresholds.get(row.nom_test)
        if stats is None:
            assert (row.statut_clinique, row.z_score) == ("Non classe", 0)
            continue
        assert ("Severe" not in row.statut_clinique) == (
            stats["p5"] <= row.valeur <= stats["p95"]
        )
        expected_z_score = (row.valeur - stats["moyenne"]) / (
            stats["ecart_type"] or float("inf")
        )
        assert row.z_score == pytest.approx(expected_z_score, abs=0.005)


def test_pseudonym_collision_aborts_run_before_publishing(spark, awkward_dir, tmp_path):
    colliding_df = spark.createDataFrame(
        [(n, "PAT_00001") for n in "ab"], SCHEMAS["patient_map"]
    )
    with pytest.raises(PseudonymCollisionError):
        clean(
            read_table(spark, awkward_dir, "lab_raw"),
            awkward_dir,
            tmp_path,
            colliding_df,
        )
    assert not (tmp_path / "out").exists()


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="lab_raw"):
        runs.etl_clean_results(spark, str(tmp_path))


def test_pseudonyms_are_stable_across_appends_and_partial_writes(spark, tmp_path):
    pseudonyms = PseudonymMap(spark, str(tmp_path))
    assert pseudonyms.admit(patients(spark, "a", "b")) == 2
    initial_entries = set(pseudonyms.entries().collect())

    # Simulate an interrupted write with a batch that has no _SUCCESS marker.
    partial_df = spark.createDataFrame([("c", "PAT_00004")], SCHEMAS["patient_map"])
    writer = partial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{tmp_path}/lot=3")
    assert set(pseudonyms.entries().collect()) == initial_entries

    assert pseudonyms.admit(patients(spark, "b", "c", "d")) == 2
    entries = pseudonyms.entries().collect()
    assert initial_entries < set(entries)
    assert sorted(row.id_patient for row in entries) == [
        f"PAT_0000{n}" for n in range(1, 5)
    ]


def test_new_patients_are_numbered_in_hash_order(spark, either_size, tmp_path):
    source_ids = sorted(
        map(str, range(60)), key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    pseudonyms = PseudonymMap(spark, str(tmp_path))
    pseudonyms.admit(patients(spark, *sorted(source_ids)))
    expected = [
        (source_id, f"PAT_{serial:05d}")
        for serial, source_id in enumerate(source_ids, start=1)
    ]
    assert_same_rows(pseudonyms.entries(), expected)


def test_numbering_continues_from_json_seed_map(spark, tmp_path):
    (tmp_path / "map.json").write_text(json.dumps({"007": "PAT_99999"}, indent=2))
    seed_map_df = read_seed_map(spark, f"{tmp_path}/map.json")
    pseudonyms = PseudonymMap(spark, f"{tmp_path}/map", seed_map_df)
    pseudonyms.admit(patients(spark, "007", "7"))
    assert_same_rows(pseudonyms.entries(), [("007", "PAT_99999"), ("7", "PAT_100000")])


@pytest.mark.parametrize("indent", [None, 2])
def test_seed_map_preserves_special_characters_and_rejects_truncated_json(
    spark, tmp_path, indent
):
    mapping = {' {a", ': "PAT_00001", "é}\n": "PAT_00002"}
    json_text = json.dumps(mapping, indent=indent)
    (tmp_path / "map.json").write_text(json_text)
    assert_same_rows(read_seed_map(spark, f"{tmp_path}/map.json"), mapping.items())
    (tmp_path / "cut.json").write_text(json_text[:-1])
    with pytest.raises(AssayLakeError, match="complete"):
        read_seed_map(spark, f"{tmp_path}/cut.json")


def test_lineage_counts_ages_imputed_with_global_median(spark, awkward_dir, tmp_path):
    clean(read_table(spark, awkward_dir, "lab_raw"), awkward_dir, tmp_path)
    origins = run_sql(awkward_dir, intake.IMPUTE_MISSING_AGES_SQL)[
        "origine"
    ].to_pylist()
    steps = json.loads(next(tmp_path.glob("out/logs/lineage_*")).read_bytes())["etapes"]
    assert (
        f"dont {origins.count('global')} remplis par la médiane globale"
        in steps[2]["details"]
    )


def test_source_ids_are_not_left_in_shared_checkpoint_dir(
    spark, awkward_dir, as_if_large, tmp_path
):
    # Synthetic patient ID, long enough to avoid accidental matches when scanning files.
    record = ["Q7xZ-K9wV-J4pM", "F", "30", "Glucose", "1", "urgence", "04/03/2025"]
    received_at = datetime(2025, 3, 5)
    content = f"{HEADER}\n{','.join(record)}".encode()
    write_rows(tmp_path / "lab_raw.parquet", "lab_raw", [(1, *record, received_at)])
    write_rows(
        tmp_path / "lab_files.parquet",
        "lab_files",
        [(1, "a.csv", received_at, content)],
    )
    for name in ("test_catalogue", "patient_map"):
        write_rows(tmp_path / f"{name}.parquet", name, read_rows(awkward_dir, name))
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    for job in (
        intake.ingest_export_files,
        runs.etl_clean_results,
        streams.stream_file_ingest,
        streams.stream_clean_results,
        streams.stream_pseudonym_map,
    ):
        assert not job(spark, str(tmp_path), f"{tmp_path}/{job.__name__}").isEmpty()
    assert not list(checkpoint_dir.glob("scratch-*"))
    for path in set(checkpoint_dir.rglob("part-*")) - existing_paths:
        with suppress(FileNotFoundError):
            assert record[0].encode() not in path.read_bytes()

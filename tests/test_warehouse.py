import csv
import logging
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assaylake.cleaning.pseudonyms import PseudonymMap
from assaylake.errors import EmptyWarehouseError, ExportMismatchError, MissingInputError
from assaylake.plans import export, patients
from assaylake.plans.catalogue import build_dashboard
from assaylake.plans.refresh import RefreshPipeline
from assaylake.plans.star import build_star_schema, load_lineage, merge_load
from assaylake.queries import star
from assaylake.queries.sql_parts import RESULTS_CTE
from assaylake.sources.csv_exports import write_csv
from assaylake.sources.deliveries import decode_deliveries
from assaylake.sources.run_logs import read_log_folder
from assaylake.sources.tables import read_history, read_table
from assaylake.warehouse import views
from assaylake.warehouse.patients import build_patient_dimension
from assaylake.warehouse.store import (
    FACT_TABLE,
    PATIENT_TABLE,
    WarehouseTransaction,
    Warehouse,
)
from tests import brute_force
from tests.support import (
    Interrupted,
    assert_same_rows,
    fail_once,
    get_query_plan,
    read_rows,
    run_sql,
    to_tuples,
    write_rows,
)


@pytest.fixture
def results(spark, awkward_dir):
    return read_history(spark, awkward_dir)


@pytest.fixture
def catalogue(spark, awkward_dir):
    return read_table(spark, awkward_dir, "test_catalogue")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


def test_rebuild_replaces_all_data_and_publishes_views(
    spark, awkward_dir, warehouse, results
):
    merge_load(warehouse, "stale", results.withColumn("id_patient", F.lit("gone")))
    build_star_schema(warehouse, results)
    base_df = spark.table("V_DASHBOARD_BASE")
    quality_df = spark.table("V_DATA_QUALITY")
    assert_same_rows(base_df, run_sql(awkward_dir, star.DASHBOARD_BASE_VIEW_SQL))
    assert_same_rows(quality_df, run_sql(awkward_dir, star.DATA_QUALITY_SUMMARY_SQL))
    assert re.search(
        r"PartitionFilters:.*annee#\d+ = 2024",
        get_query_plan(base_df.filter("annee = 2024")),
    )

    warehouse.publish()
    assert_same_rows(
        spark.table("DIM_DATE"), run_sql(awkward_dir, star.DATE_DIMENSION_SQL)
    )
    patients_df = spark.table("DIM_PATIENT").select(
        "id_patient", "sexe", "age", "conflit_sexe"
    )
    assert_same_rows(patients_df, run_sql(awkward_dir, star.PATIENT_DIMENSION_SQL))


def test_orphans_are_dropped_counted_and_reported(warehouse, results, caplog):
    input_df = results.withColumn("service", F.nullif("service", F.lit("URGENCE")))
    with caplog.at_level(logging.WARNING):
        report = build_star_schema(warehouse, input_df)
    assert report.orphans == input_df.filter("service IS NULL").count()
    assert warehouse.read(FACT_TABLE).count() == results.count() - report.orphans
    assert f"Only {report.coverage_pct}%" in caplog.text


def test_patient_sex_conflicts_are_logged(spark, awkward_dir, caplog):
    conflict_count = (
        star.patient_dimension(spark, awkward_dir).filter("conflit_sexe").count()
    )
    assert f"{conflict_count} patients had conflicting sexes" in caplog.text


def test_rebuild_without_facts_fails_and_preserves_existing_loads(warehouse, results):
    merge_load(warehouse, "earlier", results)
    with pytest.raises(EmptyWarehouseError):
        build_star_schema(
            warehouse, results.withColumn("nom_test", F.lit(None).cast("string"))
        )
    assert list(warehouse.loads()) == ["earlier"]


def test_build_dashboard_requires_fact_table(warehouse, catalogue):
    with pytest.raises(MissingInputError, match="build the warehouse first"):
        build_dashboard(warehouse, catalogue)


def snapshot_warehouse(warehouse):
    """Return the committed loads and the rows of all tables and the base and quality views."""
    tables = filter(
        warehouse.has, (path.name for path in Path(warehouse.folder).iterdir())
    )
    dataframes = {name: warehouse.read(name) for name in tables}
    dataframes |= {"base": warehouse.base_view(), "quality": warehouse.quality_view()}
    return warehouse.loads(), {
        name: Counter(to_tuples(df)) for name, df in dataframes.items()
    }


def test_jobs_are_atomic_and_loads_are_idempotent(
    awkward_dir, warehouse, results, catalogue
):
    old_df = results.filter("charge_le < '2024'")
    new_df = results.filter("charge_le >= '2024'")
    build_star_schema(warehouse, old_df)
    build_dashboard(warehouse, catalogue)
    initial_snapshot = snapshot_warehouse(warehouse)
    for job in (
        lambda: build_star_schema(warehouse, new_df),
        lambda: build_dashboard(warehouse, catalogue.limit(1)),
        lambda: merge_load(warehouse, "late", new_df),
    ):
        with fail_once(Warehouse, "_commit"), pytest.raises(Interrupted):
            job()
        assert snapshot_warehouse(warehouse) == initial_snapshot

    assert merge_load(warehouse, "late", new_df) == merge_load(
        warehouse, "late", new_df
    )
    assert set(initial_snapshot[1]["dim_test"]) <= set(
        to_tuples(warehouse.read("dim_test"))
    )
    assert_same_rows(
        warehouse.base_view(), run_sql(awkward_dir, star.DASHBOARD_BASE_VIEW_SQL)
    )


def test_incremental_load_writes_only_affected_patients_until_compaction(
    spark, warehouse, results, monkeypatch
):
    monkeypatch.setattr(patients, "COMPACT_EVERY", 2)
    batch_df = results.filter("id_patient = 'PAT_00002' AND sexe = 'M'")
    for name, df in {"all": results, "small": batch_df}.items():
        merge_load(warehouse, name, df)
    assert spark.read.parquet(f"{warehouse.folder}/{PATIENT_TABLE}/lot=2").count() == 1
    assert_same_rows(
        warehouse.read(PATIENT_TABLE), build_patient_dimension(results.union(batch_df))
    )
    assert warehouse.superseded_folders() == []

    merge_load(warehouse, "again", batch_df)
    assert_same_rows(
        warehouse.read(PATIENT_TABLE),
        build_patient_dimension(results.union(batch_df).union(batch_df)),
    )
    assert len(warehouse.superseded_folders()) == 4


def test_materialized_dashboard_avoids_joins_and_prunes_partitions(
    spark, warehouse, results, catalogue, as_if_large, caplog
):
    merge_load(warehouse, "all", results)
    spark.catalog.dropTempView("V_DASHBOARD_BASE")
    build_dashboard(warehouse, catalogue)
    assert "V_DASHBOARD_BASE is not published" in caplog.text
    plan = get_query_plan(
        spark.sql("SELECT mois, count(*) FROM V_DASHBOARD WHERE mois < 4 GROUP BY mois")
    )
    assert "Join" not in plan and re.search(r"PartitionFilters:.*mois#\d+ < 4", plan)


def test_archive_build_drops_orphans(spark, sample_dir):
    join_keys = "id_patient", "nom_test", "service", "date_prelevement"
    rows = read_rows(sample_dir, "lab_archive")
    orphans = sum(any(row[key] is None for key in join_keys) for row in rows)
    report = star.warehouse_build_report(spark, sample_dir, table="lab_archive").first()
    assert (report.nb_faits, report.nb_orphelins) == (
        len(rows) - orphans,
        orphans,
    ) and orphans


def test_new_export_restatement_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    old_rows = read_rows(awkward_dir, "lab_history")
    tests = read_rows(awkward_dir, "test_catalogue")
    new_rows, _ = brute_force.clean(
        read_rows(awkward_dir, "lab_raw"), tests, read_rows(awkward_dir, "patient_map")
    )
    write_rows(tmp_path / "lab_history.parquet", "lab_history", old_rows + new_rows)
    write_rows(tmp_path / "test_catalogue.parquet", "test_catalogue", tests)
    status_sql = (
        f"WITH {RESULTS_CTE} SELECT nom_test, valeur, statut_clinique FROM results"
    )
    old_statuses, new_statuses = (
        {row[:2]: row[2] for row in to_tuples(run_sql(folder, status_sql))}
        for folder in (awkward_dir, tmp_path)
    )
    transitions = {}
    for index, row in enumerate(old_rows + new_rows):
        key = row["nom_test"], row["valeur"]
        old_status = old_statuses[key] if index < len(old_rows) else "Nouveau"
        transitions.setdefault((key[0], old_status, new_statuses[key]), []).append(
            row["id_patient"]
        )
    expected = [
        (*transition, len(ids), len(set(ids)))
        for transition, ids in transitions.items()
    ]

    out_dir = f"{tmp_path}/out"
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    star.catalogue_dashboard_build(spark, awkward_dir, warehouse.folder)
    initial_snapshot = snapshot_warehouse(warehouse)
    with fail_once(Warehouse, "_commit"), pytest.raises(Interrupted):
        star.new_export_restatement(spark, awkward_dir, out_dir)
    assert snapshot_warehouse(warehouse) == initial_snapshot

    for folder in ("", out_dir, out_dir):
        assert_same_rows(
            star.new_export_restatement(spark, awkward_dir, folder), expected
        )
    assert_same_rows(
        spark.table("V_DASHBOARD"),
        run_sql(tmp_path, star.CATALOGUE_DASHBOARD_BUILD_SQL),
    )
    assert warehouse.lineage_view().count() == 9


def test_missing_lineage_returns_empty_dataframe(spark, warehouse, tmp_path):
    assert warehouse.lineage_view().isEmpty()
    assert load_lineage(warehouse, read_log_folder(spark, f"{tmp_path}/logs")).isEmpty()


def test_dashboard_view_matches_dashboard_build_sql(
    awkward_dir, either_size, results, catalogue
):
    expected = run_sql(awkward_dir, star.CATALOGUE_DASHBOARD_BUILD_SQL)
    assert_same_rows(views.dashboard_view(results, catalogue), expected)


def test_export_writes_standard_csv_and_overwrites_previous_output(
    spark, awkward_dir, tmp_path
):
    write_csv(spark.range(5), f"{tmp_path}/v_dashboard")
    summary_df = star.bi_csv_export(spark, awkward_dir, str(tmp_path))
    summary = {row.vue: row for row in summary_df.collect()}
    for name, sql in {
        "v_dashboard": star.CATALOGUE_DASHBOARD_BUILD_SQL,
        "v_data_quality": star.DATA_QUALITY_SUMMARY_SQL,
        "v_lineage": star.LATEST_LINEAGE_LOAD_SQL,
    }.items():
        view, (label_col, amount_col) = (
            run_sql(awkward_dir, sql),
            export.CONTROL_COLUMNS[name],
        )
        labels, total = view[label_col].to_pylist(), sum(
            view[amount_col].drop_null().to_pylist()
        )
        expected = (
            ",".join(view.column_names),
            len(labels),
            len(set(labels) - {None}),
            float(total),
        )
        assert_same_rows([summary[name]], [(name, *expected)])

        csv_labels = []
        for path in (tmp_path / name).glob("*.csv"):
            with path.open(encoding="utf-8", newline="") as file:
                csv_labels += [record[label_col] for record in csv.DictReader(file)]
        assert sorted(csv_labels) == sorted(
            "" if label is None else str(label) for label in labels
        )


def test_export_fails_on_row_loss(spark, awkward_dir, monkeypatch):
    def write_partial_csv(df, folder):
        write_csv(df.filter(F.hash(*df.columns) % 2 == 0), folder)

    monkeypatch.setattr(export, "write_csv", write_partial_csv)
    with pytest.raises(ExportMismatchError):
        star.bi_csv_export(spark, awkward_dir)


def expected_dashboard(data_dir, work_dir):
    records = brute_force.parse_records(read_rows(data_dir, "lab_files"))
    columns = ["ligne_id", *brute_force.HEADER[:-1], "date_texte"]
    raw = [
        dict(zip(columns, (n, *record[2:]), strict=True))
        for n, record in enumerate(records)
    ]
    tests = read_rows(data_dir, "test_catalogue")
    write_rows(
        work_dir / "lab_history.parquet",
        "lab_history",
        brute_force.clean(raw, tests, [])[0],
    )
    write_rows(work_dir / "test_catalogue.parquet", "test_catalogue", tests)
    return run_sql(work_dir, star.CATALOGUE_DASHBOARD_BUILD_SQL)


def test_refresh_builds_dashboard_from_raw_files(spark, sample_dir, tmp_path):
    dashboard_df = star.files_to_dashboard_refresh(spark, sample_dir)
    assert_same_rows(dashboard_df, expected_dashboard(sample_dir, tmp_path))


def test_interrupted_refresh_resumes_from_failed_stage(
    spark, awkward_dir, catalogue, tmp_path
):
    deliveries = [decode_deliveries(read_table(spark, awkward_dir, "lab_files"))]
    pseudonyms = PseudonymMap(spark, f"{tmp_path}/map")
    pipeline = RefreshPipeline(
        spark,
        f"{tmp_path}/out",
        deliveries.pop,
        catalogue,
        pseudonyms,
        date(2025, 12, 31),
    )
    for stage in ("clean", "warehouse", "catalogue", "export"):
        with pytest.raises(MissingInputError):
            pipeline.run(first=stage)

    pipeline.run(first="ingest", last="clean")
    with fail_once(WarehouseTransaction, "replace"), pytest.raises(Interrupted):
        pipeline.run()
    pipeline.run()
    assert_same_rows(
        pipeline.warehouse.dashboard_view(), expected_dashboard(awkward_dir, tmp_path)
    )
    assert pipeline.warehouse.lineage_view().count() == 9
    assert {path.name for path in tmp_path.glob("out/exports/*")} == set(
        export.CONTROL_COLUMNS
    )

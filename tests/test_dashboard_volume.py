"""Shuffle and sort volume tests for the dashboard write. Lab results are synthetic."""

import pytest

from assaylake.plans.catalogue import build_dashboard
from assaylake.plans.star import build_star_schema
from assaylake.session import (
    AUTO_BROADCAST_THRESHOLD_KEY,
    BROADCAST_LIMIT_KEY,
    ROWS_PER_TASK_KEY,
)
from assaylake.sources.stores import BatchedTable
from assaylake.sources.tables import SCHEMAS, create_local_dataframe
from assaylake.warehouse.store import DASHBOARD_VIEW, Warehouse
from assaylake.warehouse.views import dashboard_view
from tests.support import assert_same_rows, collect_plan_metrics, settings


@pytest.mark.parametrize(("limit", "at_most"), [("1mb", 0), ("4kb", 100)])
def test_wide_rows_are_shuffled_or_sorted_only_for_rare_lab_tests(
    spark, tmp_path, monkeypatch, limit, at_most
):
    results_df = spark.range(3_000).selectExpr(
        "'PAT_' || if(id % 2 = 0, 0, id % 101) AS id_patient",
        "'F' AS sexe",
        "double(id % 90) AS age",
        "'Test ' || if(id < 100, id, id % 5) AS nom_test",
        "double(id % 37) AS valeur",
        "'URGENCE' AS service",
        "100D AS score_qualite",
        "make_timestamp_ntz(2024, 1 + id % 3, 1, 0, 0, 0) AS date_prelevement",
    )
    catalogue_df = create_local_dataframe(
        spark, SCHEMAS["test_catalogue"], [("Test 1", "Sang", "g/L", 1)]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    original_write = BatchedTable.write
    wide_row_counts = []

    def write_and_measure(table, batch, df):
        original_write(table, batch, df)
        if table.path.endswith(DASHBOARD_VIEW):
            plan_nodes = collect_plan_metrics(
                df.sortWithinPartitions(*table.partition_by)
            )
            node_columns = [
                columns
                for name, columns, _ in plan_nodes
                if name in ("Sort", "Exchange")
            ]
            wide_row_counts.append(
                df.count()
                * any({"valeur", "unite"} <= set(names) for names in node_columns)
            )

    build_star_schema(warehouse, results_df, "date_prelevement")
    monkeypatch.setattr(BatchedTable, "write", write_and_measure)
    with settings(
        spark,
        {
            AUTO_BROADCAST_THRESHOLD_KEY: -1,
            BROADCAST_LIMIT_KEY: limit,
            ROWS_PER_TASK_KEY: 1_000,
        },
    ):
        dashboard_df = build_dashboard(warehouse, catalogue_df)
    assert wide_row_counts and sum(wide_row_counts) <= at_most
    assert_same_rows(dashboard_df, dashboard_view(results_df, catalogue_df))
    assert warehouse.superseded_folders() == []

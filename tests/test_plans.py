"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql import functions as F

from assaylake.cleaning.duplicates import deduplicate_measurements
from assaylake.cleaning.fields import is_valid, parse_fields
from assaylake.operators.ordering import with_row_numbers
from assaylake.operators.sizing import repartition_small_scan
from assaylake.queries import activity, anomalies, intake
from assaylake.sources.tables import read_history, read_table
from assaylake.warehouse.thresholds import grade_results
from assaylake.warehouse.views import dashboard_view
from tests.support import get_query_plan, settings


@pytest.fixture
def many_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        yield


def count_operators(df, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", get_query_plan(df), re.MULTILINE))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    volume_plan = get_query_plan(activity.service_volume_in_year(spark, sample_dir))
    assert "GreaterThanOrEqual(date_prelevement,2024-01-01T00:00)" in volume_plan
    assert (
        "ReadSchema: struct<service:string,date_prelevement:timestamp_ntz>"
        in volume_plan
    )

    anomalies_plan = get_query_plan(
        anomalies.severe_anomalies_of_test(spark, sample_dir)
    )
    assert "EqualTo(nom_test,Glucose)" in anomalies_plan
    assert "ReadSchema: struct<nom_test:string,valeur:double>" in anomalies_plan


def test_scan_with_enough_splits_is_not_repartitioned(spark, sample_dir, many_splits):
    scan = read_table(spark, sample_dir, "lab_raw")
    assert repartition_small_scan(scan, "ligne_id") is scan


def test_deduplication_parses_once_and_shuffles_once(spark, sample_dir, many_splits):
    deduplicated = deduplicate_measurements(
        parse_fields(read_table(spark, sample_dir, "lab_raw")).filter(is_valid())
    )
    assert count_operators(deduplicated, "Exchange") == 1
    assert "partial_min_by" in get_query_plan(deduplicated)
    assert not re.search(r"Condition : .*regexp_extract", get_query_plan(deduplicated))


def test_dashboard_joins_small_dimensions_without_shuffle(
    spark, sample_dir, many_splits
):
    catalogue = read_table(spark, sample_dir, "test_catalogue")
    assert (
        count_operators(
            dashboard_view(read_history(spark, sample_dir), catalogue), "Exchange"
        )
        == 0
    )


def test_filters_are_pushed_down_through_salted_joins(spark, awkward_dir, as_if_large):
    catalogue = read_table(spark, awkward_dir, "test_catalogue")
    dashboard = dashboard_view(read_history(spark, awkward_dir), catalogue)
    assert "EqualTo(service,URGENCE)" in get_query_plan(
        dashboard.filter(F.col("service") == "URGENCE")
    )


def test_row_numbering_on_large_input_shuffles_buckets_once(spark, as_if_large):
    plan = get_query_plan(with_row_numbers(spark.range(100), ["id"], "number"))
    assert plan.count("shufflepartitionidpassthrough") == 1
    assert "SortMergeJoin" not in plan


def test_label_scoring_uses_one_python_operator_and_no_cross_join(spark, sample_dir):
    scores = intake.label_similarity_scores(spark, sample_dir)
    assert count_operators(scores, "ArrowEvalPython") == 1
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin", get_query_plan(scores))


def test_grading_constant_values_avoids_partition_skew(spark, as_if_large):
    results = spark.range(8_000).selectExpr(
        "'Okat' AS nom_test", "1D AS valeur", "id % 500 AS id_patient"
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": 8, "spark.sql.adaptive.enabled": False}
    ):
        partition_counts = (
            grade_results(results).groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(row["count"] for row in partition_counts) < 8_000 / 3

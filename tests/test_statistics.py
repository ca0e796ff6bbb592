"""Check approximations against their error bounds and sigma clipping against a reference."""

import math
import random
from collections import defaultdict

import pytest

from assaylake.queries import activity, star
from assaylake.reports.activity import estimate_distinct_patients
from assaylake.sources.tables import read_history
from assaylake.warehouse.clipping import compute_clipped_statistics
from assaylake.warehouse.thresholds import (
    PERCENTILE_LEVELS,
    compute_approximate_thresholds,
)
from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_sql, to_tuples


def values_by_test(data_dir):
    values = defaultdict(list)
    for row in read_rows(data_dir, "lab_history"):
        values[row["nom_test"]].append(row["valeur"])
    return values


def assert_within_rank_error(estimates, values):
    assert {row.nom_test for row in estimates} == values.keys()
    for row in estimates:
        sorted_values = sorted(values[row.nom_test])
        count = row.nb_mesures
        assert count == len(sorted_values)
        for name, level in PERCENTILE_LEVELS.items():
            min_rank = max(math.floor((level - 0.001) * count), 1)
            max_rank = min(math.ceil((level + 0.001) * count + 1), count)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_approximate_thresholds_are_within_rank_error(spark, data_dir):
    estimates = star.approx_test_thresholds(spark, data_dir).collect()
    assert_within_rank_error(estimates, values_by_test(data_dir))


def test_rank_error_bound_holds_when_input_exceeds_sketch_size(spark):
    results_df = spark.range(400_000, numPartitions=7).selectExpr(
        "'a' AS nom_test", "double(hash(id)) AS valeur"
    )
    values = {"a": results_df.toArrow()["valeur"].to_pylist()}
    assert_within_rank_error(
        compute_approximate_thresholds(results_df).collect(), values
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_patient_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """SELECT service, year(date_prelevement), count(*), count(DISTINCT id_patient)
        FROM lab_history GROUP BY CUBE (1, 2)"""
    expected = {row[:3]: row[3] for row in to_tuples(run_sql(data_dir, exact_sql))}
    actual = {
        row[:3]: row[3]
        for row in to_tuples(activity.approx_distinct_patients(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_empty_history_returns_grand_total_row(spark, awkward_dir):
    empty_df = read_history(spark, awkward_dir).filter("valeur IS NULL")
    assert_same_rows(estimate_distinct_patients(empty_df), [(None, None, 0, 0)])


def test_clipped_statistics_match_reference(spark, data_dir):
    test_values = values_by_test(data_dir)
    expected = [
        (name, *brute_force.sigma_clip(values)) for name, values in test_values.items()
    ]
    assert_same_rows(star.clipped_test_statistics(spark, data_dir), expected)


def test_sigma_clipping_iterates_until_convergence(spark, either_size):
    rng = random.Random(0)
    inliers = [rng.random() for _ in range(30)]
    samples = {
        "one outlier behind the other": inliers + [9.0**n for n in range(9)],
        "exactly three deviations": [0.0] * 17 + [-3.0, 3.0],
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    actual = compute_clipped_statistics(
        spark.createDataFrame(rows, ["nom_test", "valeur"])
    ).collect()
    assert_same_rows(
        actual, [(name, *brute_force.sigma_clip(samples[name])) for name in samples]
    )
    assert sorted(row.nb_tours for row in actual) == [0, 8]

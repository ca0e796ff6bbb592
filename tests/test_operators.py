import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylake.operators.components import connected_components
from assaylake.operators.distributions import compute_distribution_stats, count_values
from assaylake.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    with_bucketed_running_totals,
)
from assaylake.operators.sizing import measure_size, materialize
from assaylake.session import (
    AUTO_BROADCAST_THRESHOLD_KEY,
    BROADCAST_LIMIT_KEY,
    TINY_TABLE_BYTES,
    get_broadcast_limit,
)
from tests import brute_force
from tests.support import assert_same_rows, settings


def test_materialize_and_measure_size_report_same_size(spark):
    df = spark.createDataFrame([(1, "é" * 500), (2, None)], "id int, text string")
    materialized = materialize(df)
    measured = measure_size(df)
    assert (materialized.rows, materialized.bytes) == (measured.rows, measured.bytes)
    assert materialized.rows == 2 and 1000 < materialized.bytes < 1100
    assert materialize(df.filter("id > 2")).rows == 0


@pytest.mark.parametrize(
    ("given", "limit"),
    [
        ({AUTO_BROADCAST_THRESHOLD_KEY: "20MB"}, 20 << 20),
        ({AUTO_BROADCAST_THRESHOLD_KEY: -1}, TINY_TABLE_BYTES),
        ({BROADCAST_LIMIT_KEY: "2048b"}, 2048),
        ({BROADCAST_LIMIT_KEY: -1}, -1),
    ],
)
def test_broadcast_limit_respects_config(spark, given, limit):
    with settings(spark, given):
        assert get_broadcast_limit(spark) == limit


def test_running_totals_follow_sort_order(spark, either_size):
    weights = random.Random(0).sample(range(100), 40)
    actual = with_running_totals(
        spark.createDataFrame([(w,) for w in weights], ["w"]), ["w"], ["w"]
    )
    running_totals = zip(sorted(weights), accumulate(sorted(weights)), strict=True)
    assert_same_rows(actual, [(*pair, sum(weights)) for pair in running_totals])


def test_bucketed_running_totals_reset_per_group(spark, either_size):
    groups = {"hot": list(range(40)), "small": [5, 7], "lone": [3]}
    rows = [
        (key, weight // 6, weight)
        for key, weights in groups.items()
        for weight in weights
    ]
    random.Random(0).shuffle(rows)
    bucketed_df = spark.createDataFrame(rows, ["key", "slice", "w"])
    expected = [
        (key, weight, running_total, sum(weights))
        for key, weights in groups.items()
        for weight, running_total in zip(weights, accumulate(weights), strict=True)
    ]
    actual = with_bucketed_running_totals(bucketed_df, ["key"], "slice", ["w"], ["w"])
    assert_same_rows(actual.drop("slice"), expected)


def test_rows_are_numbered_without_gaps(spark, either_size):
    numbered = with_row_numbers(spark.range(50), [F.desc("id")], "number", after=100)
    assert_same_rows(numbered, [(n, 150 - n) for n in range(50)])
    assert with_row_numbers(spark.range(0), ["id"], "number").isEmpty()


def test_distribution_stats_are_exact(spark, either_size):
    rng = random.Random(0)
    groups = {
        "distinct": [rng.gauss(0, 5) for _ in range(200)],
        "tied": [float(rng.randrange(3)) for _ in range(101)],
        "far from zero": [1e9 + n / 4 for n in range(9)],
        "crowded": [7 + rng.random() / 1000 for _ in range(150)],
        "all magnitudes": [0.0, -0.0, 5e-324, *[(-10.0) ** n for n in range(-20, 20)]],
        "constant": [0.1] * 7,
        "lone": [-2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "p5": 0.05, "middle": 0.5, "p90": 0.9, "greatest": 1.0}
    counts = count_values(spark.createDataFrame(rows, ["key", "value"]), "key", "value")
    expected = [
        (
            key,
            *np.quantile(values, list(quantiles.values())).tolist(),
            statistics.fmean(values),
            statistics.stdev(values) if values[1:] else None,
            len(values),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_distribution_stats(counts, ["key"], "value", quantiles), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:], strict=False), *[(250, n) for n in range(200, 230)]]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    rng.shuffle(edges)
    components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        assert_same_rows(
            connected_components(spark.createDataFrame(edges, ["a", "b"])), expected
        )


def test_materialize_to_directory_resets_join_size_estimates(spark, tmp_path):
    df = spark.range(10)
    for _ in range(6):
        df = materialize(df.join(df.select("id"), "id"), str(tmp_path)).frame
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000

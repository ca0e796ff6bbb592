"""Check that each model beats a naive baseline on held-out data without target leakage."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from assaylake.models.label_matcher import match_labels
from assaylake.models.missing_service import suggest_services
from assaylake.models.naive_bayes import NaiveBayes
from assaylake.models.volume_forecast import forecast_volumes
from assaylake.queries import learning
from assaylake.session import AUTO_BROADCAST_THRESHOLD_KEY, BROADCAST_LIMIT_KEY
from assaylake.sources.tables import read_history
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    settings,
    measure_shuffle,
    to_tuples,
)

UNKNOWN_LABELS = ("NON RENSEIGNE", "")


def test_naive_bayes_matches_brute_force_with_many_classes(spark, either_size):
    examples = [(f"class {n:03}", [0, 1 + n % 2, 10 + n]) for n in range(200)] * 2
    examples += [("small", [0, 1]), ("without clues", [])]
    test_features = [
        [],
        [0],
        [0, 1],
        [0, 2, 209],
        [0, 1, 208, 209],
        list(range(300, 320)),
    ]
    train_df = spark.createDataFrame(examples, "label string, clues array<int>")
    model = NaiveBayes(train_df.withColumn("n", F.lit(1)), 400, 0.01)
    test_df = spark.createDataFrame(
        list(enumerate(test_features)), "id int, clues array<int>"
    )
    rows = sorted(model.predict(test_df, ["id"]).collect())
    for row, features in zip(rows, test_features, strict=True):
        label, posterior = brute_force.predict_naive_bayes(
            examples, features, 400, 0.01
        )
        assert (row.label, row.posterior) == (label, pytest.approx(posterior, rel=1e-4))
    assert rows[-1].label == "without clues"


def test_naive_bayes_does_not_shuffle_class_weights_per_input_feature(spark):
    features_expr = "array_append(sequence(0, 9), int(10 + id % 60)) AS clues"
    train_df = spark.range(60).selectExpr(
        "'class ' || id AS label", features_expr, "1 AS n"
    )
    test_df = spark.range(2_000).selectExpr("id", features_expr)
    with settings(spark, {AUTO_BROADCAST_THRESHOLD_KEY: -1, BROADCAST_LIMIT_KEY: -1}):
        predictions = (
            NaiveBayes(train_df, 100, 0.1).predict(test_df, ["id"]).drop("posterior")
        )
        assert measure_shuffle(predictions, "dataSize") < 2_000 * 400
        assert_same_rows(predictions, [(n, f"class {n % 60}") for n in range(2_000)])


def test_naive_bayes_scores_every_row_block_against_every_class_block(spark):
    features_expr = "array(int(id % 300)) AS clues"
    train_df = spark.range(300).selectExpr("id AS label", features_expr, "1 AS n")
    test_df = spark.range(60_000).selectExpr("id", features_expr)
    predictions = (
        NaiveBayes(train_df, 300, 0.1).predict(test_df, ["id"]).drop("posterior")
    )
    assert sorted(to_tuples(predictions)) == [(n, n % 300) for n in range(60_000)]


def test_service_suggestions_use_full_patient_history_with_many_services(
    spark, either_size
):
    # Patients and services are synthetic.
    visits = [("wanderer", f"S{n:03}", f"test {n}") for n in range(150)]
    visits += [("regular", "BUSY", test) for test in ("test 0", "test 70", "test 149")]
    visits += [("regular", "BUSY", "special")] * 3
    tests = ("test 0", "test 70", "test 148", "test 149", "special")
    unlabelled = [
        (patient, "", test) for patient in ("wanderer", "new") for test in tests
    ]

    def make_results_df(rows):
        dated_rows = [
            (*row, datetime(2024, 1, 1, *divmod(n, 60)), 40.0)
            for n, row in enumerate(rows)
        ]
        string_fields = "id_patient string, service string, nom_test string"
        return spark.createDataFrame(
            dated_rows, f"{string_fields}, date_prelevement timestamp_ntz, age double"
        )

    rows = suggest_services(
        make_results_df(visits), make_results_df(unlabelled)
    ).collect()
    rows.sort(key=lambda row: row.date_prelevement)
    examples = [(service, [test, "age band"]) for _, service, test in visits]
    for row, (patient, _, test) in zip(rows, unlabelled, strict=True):
        history = [
            service for visit_patient, service, _ in visits if visit_patient == patient
        ]
        label, _ = brute_force.predict_naive_bayes(
            examples, [test, "age band"], 4096, 0.05, history
        )
        assert row.service_predit == label
    assert [row.service_predit for row in rows[:5]] == [
        "S000",
        "S070",
        "S148",
        "S149",
        "BUSY",
    ]


def test_label_matcher_agrees_with_held_out_reviews(spark, medium_dir):
    rows = learning.learned_label_matcher(spark, medium_dir).collect()
    reviews = read_rows(medium_dir, "label_reviews")
    held_out = [row for row in reviews if row["revu_le"] >= datetime(2025, 10, 1)]
    assert_same_rows(
        [row[:3] for row in rows], [list(row.values())[:3] for row in held_out]
    )
    assert sum(row.prediction == row.verdict for row in rows) >= 0.9 * len(rows)
    assert all(0 <= row.confiance <= 1 for row in rows)


def test_label_matcher_handles_edge_case_labels_and_minimal_training_data(spark):
    reviews = [
        ("glucose", "Glucose"),
        ("glucose", "Glucose"),
        ("", "Autre"),
        ("xyz", "Autre"),
    ]
    train_df = spark.createDataFrame(reviews, ["libelle", "verdict"])
    labels = spark.createDataFrame(
        [("GLUCOSE",), ("\xa0glucose ",), (" ",), ("🧪",)], ["libelle"]
    )
    upper, padded, *others = match_labels(train_df, labels).collect()
    assert upper[1:] == padded[1:] and upper.prediction == "Glucose"
    assert all(row.prediction for row in others)
    for train_size, expected in ((1, ("Glucose", 1.0)), (0, (None, None))):
        assert {
            row[1:]
            for row in match_labels(train_df.limit(train_size), labels).collect()
        } == {expected}


def test_service_suggestions_beat_majority_class_baseline(spark, medium_dir):
    train_counts, sample_counts = Counter(), Counter()
    for row in read_rows(medium_dir, "lab_history"):
        if row["service"] not in UNKNOWN_LABELS and row["charge_le"] < datetime(
            2024, 7, 1
        ):
            train_counts[row["service"]] += 1
        else:
            sample_counts[
                row["id_patient"], row["date_prelevement"], row["service"]
            ] += 1
    rows = learning.learned_missing_service(spark, medium_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, count) for key, count in sample_counts.items()],
    )
    assert {row.service_predit for row in rows} <= train_counts.keys()

    labelled = [row for row in rows if row.service not in UNKNOWN_LABELS]
    model_correct = sum(row.service == row.service_predit for row in labelled)
    baseline_correct = sum(
        row.service == max(train_counts, key=train_counts.get) for row in labelled
    )
    assert model_correct - baseline_correct >= 0.3 * len(labelled)


def test_service_suggestions_ignore_target_and_handle_minimal_training_data(
    spark, awkward_dir
):
    results = read_history(spark, awkward_dir)

    def predict_with_service(train_df, service):
        relabelled = results.withColumn("service", F.lit(service))
        return suggest_services(train_df, relabelled).drop("service")

    train_df = results.filter("id_patient > 'PAT_1'")
    assert_same_rows(
        predict_with_service(train_df, "URGENCE"),
        predict_with_service(train_df, "PEDIATRIE"),
    )
    for train_filter, expected in (
        ("service = 'PEDIATRIE'", "PEDIATRIE"),
        ("false", None),
    ):
        rows = predict_with_service(results.filter(train_filter), "").collect()
        assert {row.service_predit for row in rows} == {expected}


def test_forecast_beats_daily_mean_baseline(spark, large_dir):
    start = date(2024, 12, 1)
    counts_sql = (
        "SELECT service, date_prelevement::DATE, count(*) FROM lab_history GROUP BY ALL"
    )
    daily_counts = Counter(
        {row[:2]: row[2] for row in to_tuples(run_sql(large_dir, counts_sql))}
    )
    train_counts = Counter(
        service for service, day in daily_counts.elements() if day < start
    )
    train_days = (start - min(day for _, day in daily_counts)).days

    rows = learning.learned_volume_forecast(spark, large_dir).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 28 * len(train_counts)
    assert all(
        row.volume_reel == daily_counts[row[:2]] and row.volume_prevu >= 0
        for row in rows
    )
    squared_error = sum((row.volume_prevu - row.volume_reel) ** 2 for row in rows)
    assert train_counts.total() >= 300_000
    assert squared_error < 0.85 * sum(
        (train_counts[row.service] / train_days - row.volume_reel) ** 2 for row in rows
    )


def test_forecast_ignores_future_data_and_requires_one_day_of_history(
    spark, awkward_dir
):
    results = read_history(spark, awkward_dir)
    start = date(2024, 6, 1)
    train_df = results.filter(f"date_prelevement < '{start}'")
    without_future, with_future = (
        forecast_volumes(df, start).drop("volume_reel") for df in (train_df, results)
    )
    assert_same_rows(without_future, with_future)

    one_day = spark.sql(
        "SELECT 'A' AS service, timestamp_ntz '2024-05-31' AS date_prelevement"
    )
    assert_same_rows(forecast_volumes(one_day, start, days=1), [("A", start, 0, 1.0)])
    assert forecast_volumes(one_day, date(2020, 1, 1)).isEmpty()

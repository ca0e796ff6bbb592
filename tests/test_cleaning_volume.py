"""Shuffle and sort volume tests for the cleaning job. Patients and results are synthetic."""

import math
from datetime import date

import pytest

from assaylake.cleaning.duplicates import deduplicate_measurements
from assaylake.cleaning.pseudonyms import PseudonymMap
from assaylake.plans import clean
from assaylake.session import AUTO_BROADCAST_THRESHOLD_KEY, BROADCAST_LIMIT_KEY
from assaylake.sources.stores import replacing
from assaylake.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import collect_plan_metrics, settings, measure_shuffle, to_tuples


def test_rows_are_shuffled_once_regardless_of_patient_count(
    spark, tmp_path, monkeypatch
):
    raw_df = spark.range(6_000, numPartitions=4).selectExpr(
        "id AS ligne_id",
        "string(id DIV 20) AS numorden",
        "'F' AS sexo",
        "'40' AS edad",
        "'GLUCOSE' AS nombre",
        "string(id % 19) AS textores",
        "'URGENCE' AS nombre2",
        "'2025-03-01' AS date_texte",
    )
    catalogue_df = create_local_dataframe(
        spark, SCHEMAS["test_catalogue"], [("Glucose", "Sang", "g/L", 1)]
    )
    shuffled_row_counts = []

    def write_and_measure(df, path):
        writer = replacing(df, path)
        writer.save()
        shuffled_row_counts.append(measure_shuffle(df))
        return writer

    monkeypatch.setattr(clean, "replacing", write_and_measure)
    with settings(
        spark, {AUTO_BROADCAST_THRESHOLD_KEY: -1, BROADCAST_LIMIT_KEY: 2_000}
    ):
        pseudonyms = PseudonymMap(spark, f"{tmp_path}/map")
        run = clean.clean_results(
            raw_df, catalogue_df, pseudonyms, f"{tmp_path}/out", date(2025, 12, 31)
        )
    assert (run.counters.lignes_sortie, run.counters.doublons_supprimes) == (5_700, 300)
    assert 5_700 <= sum(shuffled_row_counts) <= 6_000 + 300


@pytest.mark.parametrize("misspelt", [0, 60])
def test_rows_are_sorted_once_regardless_of_label_count(
    spark, tmp_path, monkeypatch, misspelt
):
    raw_df = spark.range(6_000, numPartitions=4).selectExpr(
        "id AS ligne_id",
        "string(id DIV 20) AS numorden",
        "'F' AS sexo",
        "'40' AS edad",
        f"if(id < {misspelt}, concat('Glucose', id DIV 2), 'GLUCOSE') AS nombre",
        "string(id DIV 2) AS textores",
        "if(id % 2 = 0, 'URGENCE', NULL) AS nombre2",
        "'2025-03-01' AS date_texte",
    )
    catalogue_df = create_local_dataframe(
        spark, SCHEMAS["test_catalogue"], [("Glucose", "Sang", "g/L", 1)]
    )
    sorted_row_counts = []

    def write_and_measure(df, path):
        writer = replacing(df, path)
        writer.save()
        plan_nodes = collect_plan_metrics(df)
        counts = [
            metrics.get("numOutputRows", metrics.get("shuffleRecordsWritten"))
            for _, _, metrics in plan_nodes
        ]
        for i, (name, columns, _) in enumerate(plan_nodes):
            if name == "Sort" and "date_prelevement" in columns:
                sorted_row_counts.append(
                    next(count for count in counts[i:] if count is not None)
                )
        return writer

    monkeypatch.setattr(clean, "replacing", write_and_measure)
    with settings(spark, {AUTO_BROADCAST_THRESHOLD_KEY: -1, BROADCAST_LIMIT_KEY: 500}):
        pseudonyms = PseudonymMap(spark, f"{tmp_path}/map")
        run = clean.clean_results(
            raw_df, catalogue_df, pseudonyms, f"{tmp_path}/out", date(2025, 12, 31)
        )
    assert (run.counters.lignes_sortie, run.counters.libelles_normalises) == (
        3_000,
        misspelt // 2,
    )
    assert run.counters.score_qualite_moyen == 90.0
    assert 6_000 <= sum(sorted_row_counts) <= 6_000 + 2 * misspelt


def test_deduplicates_only_exactly_equal_values(spark):
    values = [-0.0, 0.0, 5e-324, 1.0, math.nextafter(1.0, 2.0), -1.0, 1.0]
    df = create_local_dataframe(
        spark, "ligne_id bigint, valeur double", enumerate(values)
    ).selectExpr(
        "*",
        "'1' AS id_source",
        "'GLUCOSE' AS nom_test",
        "DATE'2025-03-01' AS date_prelevement",
    )
    actual = sorted(
        to_tuples(
            deduplicate_measurements(df).select("ligne_id", "valeur", "nb_doublons")
        )
    )
    assert actual == [
        (0, 0.0, 1),
        (2, values[2], 0),
        (3, 1.0, 1),
        (4, values[4], 0),
        (5, -1.0, 0),
    ]
    assert math.copysign(1.0, actual[0][1]) == 1.0

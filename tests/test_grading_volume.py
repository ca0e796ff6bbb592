"""Shuffle volume test for classifying a new export. Patients and results are synthetic."""

from assaylake.queries.runs import classify_new_results
from assaylake.session import AUTO_BROADCAST_THRESHOLD_KEY, BROADCAST_LIMIT_KEY
from tests.support import assert_same_rows, settings, measure_shuffle, write_rows


def test_new_results_for_common_lab_tests_are_classified_without_shuffle(
    spark, tmp_path
):
    base_row = {"numorden": "1", "sexo": "F", "edad": "40", "date_texte": "2025-03-01"}
    labels = ["Rare 99", "Unheard"] + ["Glucose"] * 2_000
    history_test_names = ["Glucose"] * 50 + [f"Rare {n}" for n in range(100)]
    tables = {
        "lab_raw": [
            base_row | {"ligne_id": n, "nombre": label, "textores": str(n)}
            for n, label in enumerate(labels)
        ],
        "lab_history": [
            {"nom_test": test_name, "valeur": 1.0} for test_name in history_test_names
        ],
        "test_catalogue": [("Glucose", "Sang", "g/L", 1)],
        "patient_map": [("1", "PAT_00001")],
    }
    for table_name, rows in tables.items():
        write_rows(tmp_path / f"{table_name}.parquet", table_name, rows)
    statuses = ["Anomalie Severe (Bas)", "Non classe"] + [
        "Anomalie Severe (Haut)"
    ] * 2_000
    with settings(
        spark, {AUTO_BROADCAST_THRESHOLD_KEY: -1, BROADCAST_LIMIT_KEY: "4kb"}
    ):
        classified_df = classify_new_results(spark, str(tmp_path))
        assert measure_shuffle(classified_df) < 200
        assert_same_rows(
            classified_df.select("ligne_id", "statut_clinique"),
            list(enumerate(statuses)),
        )

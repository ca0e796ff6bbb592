"""Test reports with non-default parameters against hand-computed results."""

from datetime import date, datetime

import pytest

from assaylake import queries
from tests.awkward import CATALOGUE
from tests.support import assert_same_rows, write_rows

LOW = "Anomalie Severe (Bas)"
HIGH = "Anomalie Severe (Haut)"

CASES = [
    ("top_tests_by_volume", {"limit": 1}, [("Okat", 21)]),
    ("top_tests_value_stats", {"limit": 1}, [("Okat", 21, 10.0, 6.2)]),
    ("service_volume_in_year", {"year": 2022}, [("BLOC", 21)]),
    ("top_services_by_volume", {"limit": 1}, [("URGENCE", 26)]),
    ("service_monthly_activity", {"service": "BLOC"}, [("Mai", 5, 21)]),
    ("age_band_activity_in_month", {"month": "Mai"}, [("Enfant (< 18)", 1, 21)]),
    ("service_age_bands", {"service": "URGENCE"}, [("Adulte (40-59)", 1)]),
    (
        "catalogue_coverage",
        {"decimals": 2},
        [("Hors catalogue", 26, 55.32), ("Dans catalogue", 21, 44.68)],
    ),
    (
        "status_split",
        {"decimals": 2},
        [
            ("Normal", 1, 41, 87.23),
            ("Limite Basse", 2, 1, 2.13),
            ("Limite Haute", 3, 1, 2.13),
            (LOW, 4, 1, 2.13),
            (HIGH, 5, 3, 6.38),
        ],
    ),
    ("tests_with_most_anomalies", {"limit": 1}, [("Okat", 2)]),
    (
        "severe_anomalies_of_test",
        {"test": "Okat"},
        [("Okat", 0.0, LOW, -1.61), ("Okat", 20.0, HIGH, 1.61)],
    ),
    (
        "severe_anomalies_of_test",
        {"test": "Okat", "limit": 1},
        [("Okat", 0.0, LOW, -1.61)],
    ),
    ("high_z_score_results", {"limit": 1}, [("B", 14.0, 3.47, HIGH, "URGENCE")]),
    (
        "global_kpi_cards",
        {"as_of": date(2022, 5, 31)},
        [(2, 47, 3, 2, 21, 100.0, 100.0, 100.0, 47, "100.0 / 100")],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write results for a child (values 0 to 20, May 2022) and an adult (two tests, one outlier each)."""
    child = {
        "id_patient": "PAT_1",
        "age": 9.0,
        "service": "BLOC",
        "date_prelevement": datetime(2022, 5, 2),
    }
    adult = {
        "id_patient": "PAT_2",
        "age": 50.0,
        "service": "URGENCE",
        "date_prelevement": datetime(2024, 3, 1),
    }
    series = [
        (child, "Okat", range(21)),
        (adult, "A", [0] * 11 + [12]),
        (adult, "B", [0] * 13 + [14]),
    ]
    rows = [
        patient | {"nom_test": test, "valeur": float(value), "score_qualite": 100.0}
        for patient, test, values in series
        for value in values
    ]
    path = tmp_path_factory.mktemp("counted")
    write_rows(path / "lab_history.parquet", "lab_history", rows)
    write_rows(path / "test_catalogue.parquet", "test_catalogue", CATALOGUE)
    return str(path)


@pytest.mark.parametrize(("name", "options", "expected"), CASES)
def test_query_applies_non_default_parameters(spark, folder, name, options, expected):
    assert_same_rows(
        queries.get_query_registry()[name](spark, folder, **options),
        expected,
        ordered=True,
    )

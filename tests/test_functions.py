import json
import sys
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from assaylake.functions import arithmetic, calendar, clinical, parsing, text
from tests import awkward, brute_force
from tests.support import to_tuples


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_parse_number_follows_export_format(spark):
    texts = [
        *awkward.NUMBERS,
        ".",
        "+",
        "1e",
        "e3",
        "1_0",
        "1 2",
        "-1e999",
        "1e-999",
        "4\n",
    ]
    assert apply(spark, parsing.parse_number, texts) == [
        brute_force.number(t) for t in texts
    ]


def test_parse_time_rejects_invalid_dates_without_swapping_fields_or_shifting_times(
    spark,
):
    texts = [
        *awkward.DATES,
        "01/01/0000",
        "04/03/2025 10:00:60",
        "04/03/25",
        "13/13/2025",
    ]
    parsed = apply(spark, parsing.parse_time, texts)
    assert parsed == [brute_force.parse_timestamp(t) for t in texts]
    assert parsed[0] == datetime(2025, 3, 30, 2, 30)


def test_long_strings_are_parsed_without_truncation(spark):
    padding = " " * 200_000
    texts = [f"{padding}1{padding}", f"1{padding}x", "0" * 200_000 + "x"]
    assert apply(spark, parsing.parse_number, texts) == [1.0, None, None]


def test_missing_value_markers_require_exact_match(spark):
    texts = ["NA", "", "#N/A N/A", " NA", "na", " "]
    assert apply(spark, text.null_if_missing, texts) == [
        None,
        None,
        None,
        " NA",
        "na",
        " ",
    ]


def test_all_unicode_whitespace_is_stripped(spark):
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    padding = "".join(whitespace - set("\x1c\x1d\x1e\x1f"))
    texts = [f"{padding}a\xa0b{padding}", padding, "\u200ba"]
    assert apply(spark, text.stripped, texts) == ["a\xa0b", "", "\u200ba"]


def test_title_case_capitalises_after_any_non_letter(spark):
    texts = ["(éluat d'ESSAI) 24h", "se\u0301rique", "anti-zrb", ""]
    expected = ["(Éluat D'Essai) 24H", "Se\u0301Rique", "Anti-Zrb", ""]
    assert apply(spark, text.title_case, texts) == expected


def test_is_json_validates_entire_string(spark):
    valid = ["{}", ' {"a": 1, "a": [null]}\n', "3", "null", json.dumps("]")]
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        '{"a":',
        "{'a': 1}",
        '{"a": NaN}',
        '"\n"',
        None,
    ]
    assert apply(spark, parsing.is_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_calendar_columns_handle_leap_year(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    actual = to_tuples(
        df.withColumns(calendar.calendar_columns(F.col("day"))).drop("day")
    )
    assert [row[5] for row in actual] == [day.isocalendar().week for day in days]
    assert actual[59] == ("2024-02-29", 2024, 2, "Février", 1, 9, 29)
    assert actual[-2] == ("2024-12-30", 2024, 12, "Décembre", 4, 1, 30)


def test_round_half_up_tolerates_floating_point_error(spark):
    values = [1.005, 0.1 + 0.7 + 0.005, 0.80499]
    actual = apply(spark, lambda x: arithmetic.round_half_up(x, 2), values, "double")
    assert actual == [1.01, 0.81, 0.8]


def test_clinical_status_uses_strict_threshold_comparisons(spark):
    rows = [(float(value), 5.0, 10.0, 90.0, 95.0) for value in (4, 5, 10, 90, 95, 96)]
    df = spark.createDataFrame(
        [*rows, (1.0, None, None, None, None)], ["valeur", "p5", "p10", "p90", "p95"]
    )
    assert [row[0] for row in df.select(clinical.clinical_status()).collect()] == [
        "Anomalie Severe (Bas)",
        "Limite Basse",
        "Normal",
        "Normal",
        "Limite Haute",
        "Anomalie Severe (Haut)",
        "Non classe",
    ]

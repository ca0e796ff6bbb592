"""Row-level data quality scoring."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.calendar import timestamp_ntz_literal

# Each non-null field contributes an equal share of 100 points; future dates incur a penalty.
SCORED_FIELDS = ("sexe", "age", "valeur", "service", "date_prelevement")
FUTURE_DATE_PENALTY = 20.0


def score_columns(as_of: date) -> dict[str, Column]:
    """Return the `score_rows` expressions keyed by column name, for use in aggregations."""
    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in SCORED_FIELDS)
    )
    is_future = F.col("date_prelevement") > timestamp_ntz_literal(as_of)
    penalty = F.when(is_future, FUTURE_DATE_PENALTY).otherwise(0.0)
    score = F.greatest(
        non_null_count * (100 / len(SCORED_FIELDS)) - penalty, F.lit(0.0)
    )
    return {
        "nb_champs": non_null_count,
        "date_future": is_future,
        "score_qualite": score,
    }


def score_rows(parsed_df: DataFrame, as_of: date) -> DataFrame:
    """Add `nb_champs`, `date_future` and `score_qualite`.

    Future dates are relative to `as_of` rather than the system clock, so reruns are deterministic.
    Call this before filling in the default service, which would mask missing values.
    """
    return parsed_df.withColumns(score_columns(as_of))

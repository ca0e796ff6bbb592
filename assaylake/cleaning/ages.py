"""Median imputation of missing ages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.parsing import parse_number
from assaylake.operators.distributions import compute_medians, count_values
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import SizedFrame, materialize


@dataclass(frozen=True)
class AgeMedians:
    """Median age per sex, the overall fallback, and the number of rows needing it (`uncovered`)."""

    by_sex: SizedFrame
    overall: float | None
    uncovered: int


def compute_age_medians(df: DataFrame) -> AgeMedians:
    """Compute exact medians in one scan of two columns, parsing only distinct age strings.

    The overall median is computed over rows with a non-null sex, after per-sex imputation.
    """
    counts = materialize(
        count_values(df, "sexe", "age").withColumn("age", parse_number("age"))
    )
    sex_counts_df = counts.frame.groupBy("sexe").agg(
        F.expr("sum(n) AS count"), F.expr("sum(if(age IS NULL, n, 0)) AS gaps")
    )
    by_sex = materialize(
        sex_counts_df.join(compute_medians(counts, ["sexe"], "age"), "sexe", "left")
    )
    joined_df = _join_median_age(counts.frame.filter("sexe IS NOT NULL"), by_sex)
    overall_df = compute_medians(
        joined_df.selectExpr("coalesce(age, mediane) AS age", "n"), [], "age"
    )
    fallback_count = by_sex.frame.filter("mediane IS NULL").agg(F.sum("gaps")).scalar()
    return AgeMedians(
        by_sex, *overall_df.select("mediane", F.zeroifnull(fallback_count)).first()
    )


def _join_median_age(df: DataFrame, by_sex: SizedFrame) -> DataFrame:
    joined_df = lookup(df, by_sex, "sexe", scatter=["ligne_id"], counts=by_sex.frame)
    return joined_df.drop("count", "gaps")


def impute_ages(df: DataFrame, medians: AgeMedians) -> DataFrame:
    """Impute nulls in the numeric `age` column and record each value's source in `origine`."""
    age = F.coalesce("age", "mediane", F.lit(medians.overall).cast("double"))
    origin = F.when(F.isnotnull("age"), "connu").when(F.isnotnull("mediane"), "sexe")
    joined_df = _join_median_age(df, medians.by_sex)
    return joined_df.withColumns(
        {"age": age, "origine": origin.otherwise("global")}
    ).drop("mediane")

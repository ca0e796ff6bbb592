"""Build the patient dimension, resolving conflicting records to one sex and age per patient.

All attributes derive from counts per patient, sex and age. Partial aggregation before the shuffle
limits skew from the pseudonym for unidentified samples, which covers a large share of all rows.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.clinical import age_band
from assaylake.operators.distributions import compute_medians, count_values
from assaylake.operators.sizing import SizedFrame, materialize

log = logging.getLogger(__name__)

UNKNOWN_SEX = "Inconnu"


def count_demographics(results: DataFrame) -> DataFrame:
    """Return the row count and latest sampling time per patient, sex and age."""
    return (
        results.filter("id_patient IS NOT NULL")
        .groupBy("id_patient", "sexe", "age")
        .agg(
            F.count("*").alias("n"),
            F.max("date_prelevement").alias("dernier_prelevement"),
        )
    )


def _most_frequent_sex() -> Column:
    """Aggregate to a patient's most frequent non-null sex, breaking ties by the smallest value."""
    sort_key = F.when(F.isnotnull("sexe"), F.struct(-F.col("n"), "sexe"))
    return F.coalesce(F.min(sort_key)["sexe"], F.lit(UNKNOWN_SEX)).alias("sexe")


def _compute_median_ages(counts: DataFrame | SizedFrame) -> DataFrame:
    age = F.bround("mediane").try_cast("int").alias("age")
    return compute_medians(counts, ["id_patient"], "age").select("id_patient", age)


def resolve_patient_sexes(results: DataFrame) -> DataFrame:
    """Return each patient's `sexe` and `nb_analyses`, for reports that do not need age."""
    by_sex = count_values(results, "id_patient", "sexe")
    return by_sex.groupBy("id_patient").agg(
        _most_frequent_sex(), F.sum("n").alias("nb_analyses")
    )


def with_age_band(per_patient: DataFrame, results: DataFrame) -> DataFrame:
    """Add `tranche_age`, computed from all `results`, to a DataFrame with few rows per patient."""
    ages = _compute_median_ages(count_values(results, "id_patient", "age"))
    return per_patient.join(ages, "id_patient", "left").withColumn(
        "tranche_age", age_band()
    )


def resolve_patients(counts: DataFrame | SizedFrame) -> DataFrame:
    """Build the dimension from `count_demographics`. Age is the median, rounded half to even."""
    counts = materialize(counts)
    last_sampled = F.max("dernier_prelevement").alias("dernier_prelevement")
    by_sex = counts.frame.groupBy("id_patient", "sexe").agg(
        F.sum("n").alias("n"), last_sampled
    )
    patients = by_sex.groupBy("id_patient").agg(
        _most_frequent_sex(),
        (F.count("sexe") > 1).alias("conflit_sexe"),
        F.sum("n").alias("nb_analyses"),
        last_sampled,
    )
    return patients.join(_compute_median_ages(counts), "id_patient", "left").select(
        "id_patient",
        "sexe",
        "age",
        "conflit_sexe",
        "nb_analyses",
        "dernier_prelevement",
    )


def build_patient_dimension(results: DataFrame) -> DataFrame:
    """Build the patient dimension from cleaned results."""
    return resolve_patients(count_demographics(results))


def report_sex_conflicts(patients: DataFrame) -> int:
    """Count patients with conflicting sex values and log a warning if there are any."""
    conflict_count = patients.filter("conflit_sexe").count()
    if conflict_count:
        log.warning(
            "%d patients had conflicting sexes; each got their most frequent.",
            conflict_count,
        )
    return conflict_count

"""Predict the requesting service of a sample.

Two signals are multiplied, as in naive Bayes: the ordered tests together with the patient's age
band, and the patient's service history. Both are kept as distributed tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.cleaning.services import MISSING_SERVICE
from assaylake.functions.clinical import age_band
from assaylake.models.naive_bayes import NaiveBayes, hash_feature
from assaylake.operators.sizing import materialize

SAMPLE_KEY = ("id_patient", "date_prelevement", "service")

_NUM_FEATURES = 1 << 12
_SMOOTHING = 0.05


def has_service() -> Column:
    """Return whether a result has a requesting service."""
    return ~F.col("service").isin(MISSING_SERVICE, "")


def _build_sample_features(results: DataFrame) -> DataFrame:
    """Aggregate to one row per sample, hashing features first to bound the collected sets."""
    tests, age_bands = (
        F.collect_set(hash_feature(feature, _NUM_FEATURES))
        for feature in ("nom_test", age_band())
    )
    return results.groupBy(*SAMPLE_KEY).agg(
        F.count("*").alias("nb_analyses"), F.concat(tests, age_bands).alias("clues")
    )


def suggest_services(training_data: DataFrame, results: DataFrame) -> DataFrame:
    """Train on `training_data` and return one row per sample in `results` with `service_predit`.

    The `service` column of `results` is only part of the sample key and is never used as a feature.
    """
    samples = _build_sample_features(results)
    examples = materialize(
        _build_sample_features(training_data).selectExpr(
            "id_patient", "service AS label", "clues", "1 AS n"
        )
    )
    if not examples.rows:
        return samples.selectExpr(
            *SAMPLE_KEY, "nb_analyses", "string(NULL) AS service_predit"
        )

    model = NaiveBayes(examples.frame, _NUM_FEATURES, _SMOOTHING)
    patient_lifts = model.votes("id_patient", lift=F.log1p(F.col("n") / F.exp("prior")))
    predictions = model.predict(samples, [*SAMPLE_KEY, "nb_analyses"], patient_lifts)
    return predictions.withColumnRenamed("label", "service_predit").drop("posterior")

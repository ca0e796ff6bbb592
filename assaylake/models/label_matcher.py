"""Match free-text labels to catalogue tests based on technicians' past decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import fold_case_and_accents, words
from assaylake.models.naive_bayes import NaiveBayes, hash_feature
from assaylake.operators.distributions import count_values
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import materialize

_NUM_FEATURES = 1 << 13
_NGRAM_SIZES = (2, 3)
_SMOOTHING = 0.1


def _with_normalized_spelling(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "spelling", F.array_join(words(fold_case_and_accents("libelle")), " ")
    )


def _with_features(spellings: DataFrame) -> DataFrame:
    """Add hashed features: character n-grams, which are robust to typos, and a length bucket."""
    ngrams = [
        F.regexp_extract_all(
            F.expr("'^' || spelling || '$'"), F.lit(f"(?=(.{{{length}}}))"), 1
        )
        for length in _NGRAM_SIZES
    ]
    length_bucket = F.array(F.expr("'length ' || length(spelling) DIV 2"))
    features = F.transform(
        F.concat(*ngrams, length_bucket), lambda term: hash_feature(term, _NUM_FEATURES)
    )
    return spellings.withColumn("clues", F.array_distinct(features))


def match_labels(training_data: DataFrame, labels: DataFrame) -> DataFrame:
    """Train to predict `verdict` from `libelle`, then add `prediction` and `confiance` to `labels`.

    Naive Bayes is fitted in one pass over the distinct spellings in `training_data`, weighted by
    verdict frequency. `confiance` is the posterior probability, which is useful for ranking
    uncertain matches but is overconfident. Without training rows, both columns are null.
    """
    verdict_counts = count_values(
        _with_normalized_spelling(training_data),
        "spelling",
        F.col("verdict").alias("label"),
    )
    model = NaiveBayes(
        materialize(_with_features(verdict_counts)).frame, _NUM_FEATURES, _SMOOTHING
    )
    normalized = _with_normalized_spelling(labels)
    predictions = model.predict(
        _with_features(normalized.select("spelling").distinct()), ["spelling"]
    )
    matched = lookup(
        normalized, predictions.toDF("spelling", "prediction", "confiance"), "spelling"
    )
    return matched.select(*labels.columns, "prediction", "confiance")

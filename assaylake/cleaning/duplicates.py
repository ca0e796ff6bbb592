"""Deduplication of exported results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Deduplication key for a measurement. Uses the raw test label, before normalisation.
MEASUREMENT_KEY = ("valeur", "date_prelevement", "id_source", "nom_test")


def deduplicate_measurements(valid_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the row with the smallest `ligne_id` for each measurement.

    `nb_doublons` counts the dropped rows, and `extra_aggs` are evaluated over the whole group.
    Partial aggregation combines duplicates before the shuffle, even for heavily skewed keys.
    """
    key_cols = [name for name in MEASUREMENT_KEY if name != "valeur"]
    non_key_cols = [name for name in valid_df.columns if name not in MEASUREMENT_KEY]
    # This aggregation is sort-based; a leading hash resolves most comparisons on one integer.
    # Hashing patient and sample time also clusters similar rows, improving downstream compression.
    sample_hash = F.xxhash64("id_source", "date_prelevement").alias("digest")
    # Grouping by a double would trigger a second full sort, so group by its hash instead. xxhash64
    # is collision-free on a single 64-bit number. Adding 0.0 normalises -0.0 to 0.0.
    value = F.col("valeur") + 0.0
    aggregated_df = valid_df.groupBy(
        sample_hash, F.xxhash64(value).alias("code"), *key_cols
    ).agg(
        F.min(value).alias("valeur"),
        F.min_by(F.struct(*non_key_cols), "ligne_id").alias("first"),
        (F.count("*") - 1).alias("nb_doublons"),
        *extra_aggs,
    )
    return aggregated_df.select("*", "first.*").drop("digest", "code", "first")

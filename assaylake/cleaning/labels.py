"""Normalisation of free-text test labels to canonical test names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.cleaning.similarity import compute_similarity_scores
from assaylake.functions.text import stripped, title_case
from assaylake.operators.distributions import count_values
from assaylake.operators.joins import RowBuilder, lookup_frequent_first
from assaylake.operators.sizing import SizedFrame, materialize

# Minimum similarity score for a catalogue match, and the default name for blank labels.
MATCH_THRESHOLD = 80
UNKNOWN_TEST = "Inconnu"

_SCORE_DECIMALS = 6


def resolve_labels(
    df: DataFrame, catalogue_df: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return one row per raw label (`libelle`) with its canonical test name.

    Uses the best fuzzy match, breaking ties by catalogue order, and falls back to the title-cased
    label. Only distinct labels are scored, so cost scales with label cardinality, not row count.
    """
    counts_df = count_values(
        df.filter("nom_test IS NOT NULL"), F.col("nom_test").alias("written")
    )
    labels = materialize(counts_df.withColumn("libelle", stripped("written")))
    distinct_labels = labels.derive(
        lambda labels_df: labels_df.filter("libelle != ''").select("libelle").distinct()
    )
    score = F.round("score", _SCORE_DECIMALS)
    best_matches_df = (
        compute_similarity_scores(distinct_labels, catalogue_df, at_least=threshold)
        .groupBy("libelle")
        .agg(
            F.max(F.struct(score.alias("score"), -F.col("rang"), "nom_test")).alias(
                "best"
            )
        )
    )
    is_blank = F.col("libelle") == ""
    title_cased = title_case("libelle")
    is_match = F.col("best.score") >= threshold
    name = (
        F.when(is_blank, UNKNOWN_TEST)
        .when(is_match, F.col("best.nom_test"))
        .otherwise(title_cased)
    )
    return labels.frame.join(best_matches_df, "libelle", "left").select(
        F.col("written").alias("libelle"),
        name.alias("nom_test"),
        F.when(is_blank, "vide")
        .when(is_match, "catalogue")
        .otherwise("titre")
        .alias("origine"),
        (name != title_cased).alias("modifie"),
        F.col("n").alias("nb_lignes"),
    )


def build_label_mapping(df: DataFrame, catalogue_df: DataFrame) -> SizedFrame:
    """Materialize the resolved labels as a lookup table for `rename_tests`."""
    resolved_df = resolve_labels(df, catalogue_df)
    return materialize(
        resolved_df.selectExpr("libelle", "nom_test", "modifie", "nb_lignes AS count")
    )


def rename_tests(
    source: DataFrame | RowBuilder, label_mapping: SizedFrame
) -> DataFrame:
    """Replace `nom_test` with the canonical name and keep the raw label in `libelle`.

    Misspellings form a long tail of rare keys, so rows with frequent labels skip the shuffle.
    """
    lookup_table = label_mapping.derive(
        lambda df: df.withColumnsRenamed({"nom_test": "_final", "libelle": "nom_test"})
    )
    joined_df = lookup_frequent_first(source, lookup_table, "nom_test")
    return joined_df.withColumnsRenamed({"nom_test": "libelle", "_final": "nom_test"})

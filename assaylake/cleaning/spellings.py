"""Clustering of test labels linked by single-character edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.subsequence import deletion_hashes
from assaylake.functions.text import stripped
from assaylake.operators.components import connected_components
from assaylake.operators.distributions import count_values
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import materialize, repartition_small_scan

# Shorter labels are abbreviations, where a one-letter change denotes a different test.
MIN_LINK_LENGTH = 5


def _build_single_edit_edges(spellings_df: DataFrame) -> DataFrame:
    """Build enough edges between IDs to connect all spellings at edit distance 1.

    Each spelling is indexed by its single-character deletion variants. Spellings with the same
    variant at the same position differ by a substitution and are linked to the smallest ID rather
    than pairwise. A variant that is itself a spelling indicates a deletion. The index stores only
    hashes of the variants, so each candidate edge is verified against the actual strings.
    """
    eligible_df = repartition_small_scan(spellings_df, "id").filter(
        F.length("libelle") >= MIN_LINK_LENGTH
    )
    hashes = F.posexplode_outer(deletion_hashes(F.col("libelle"))).alias("at", "digest")
    index_df = materialize(eligible_df.select("id", hashes)).frame
    full_hashes_df = index_df.filter("at = 0").selectExpr("id AS shorter", "digest")

    # Bucket size is bounded by the alphabet size: at most one spelling per character.
    buckets_df = (
        index_df.filter("at > 0")
        .groupBy("digest", "at")
        .agg(F.collect_list("id").alias("ids"))
    )
    member_ids = F.array_compact(F.array_append("ids", F.col("shorter")))
    edges_df = buckets_df.join(full_hashes_df, "digest", "left").select(
        "at", F.array_min("ids").alias("first"), F.explode(member_ids).alias("other")
    )
    edges_df = (
        edges_df.filter("first != other")
        .groupBy("first", "other")
        .agg(F.min("at").alias("at"))
    )
    for endpoint in ("first", "other"):
        edges_df = edges_df.join(
            spellings_df.selectExpr(f"id AS {endpoint}", f"libelle AS {endpoint}_text"),
            endpoint,
        )
    first_variant, other_variant = (
        F.overlay(text_col, F.lit(""), "at", 1)
        for text_col in ("first_text", "other_text")
    )
    return edges_df.filter(
        first_variant.isin(other_variant, F.col("other_text"))
    ).select("first", "other")


def cluster_spellings(df: DataFrame) -> DataFrame:
    """Return each lowercased label with its cluster's most frequent spelling and size.

    Clusters are the transitive closure of single-character insertions, deletions and substitutions.
    """
    normalised_df = count_values(df, "nom_test").select(
        F.lower(stripped("nom_test")).alias("libelle"), "n"
    )
    counts_df = normalised_df.groupBy("libelle").agg(F.sum("n").alias("nb_lignes"))
    nodes = materialize(counts_df.withColumn("id", F.monotonically_increasing_id()))
    spellings_df = nodes.frame.filter("libelle != ''")

    components_df = connected_components(
        _build_single_edit_edges(spellings_df)
    ).withColumnRenamed("node", "id")
    members_df = spellings_df.join(components_df, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    clusters_df = members_df.groupBy("root").agg(
        F.min_by("libelle", F.struct(-F.col("nb_lignes"), "libelle")).alias(
            "representant"
        ),
        F.count("*").alias("nb_graphies"),
    )
    joined_df = lookup(members_df, clusters_df, "root", scatter=["id"])
    return joined_df.select("libelle", "nb_lignes", "representant", "nb_graphies")

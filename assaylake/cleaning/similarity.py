"""Weighted fuzzy-match scores, from 0 to 100, between raw labels and catalogue names.

Strings of similar length are compared by full-string, token-sort and token-set ratios. When one
is much longer, partial (substring) matching is used. Token and partial matches are down-weighted,
and the highest score is returned. Matching is case- and accent-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.subsequence import subsequence_ratio
from assaylake.functions.text import words
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import (
    SizedFrame,
    prevent_filter_pushdown,
    measure_size,
    materialize,
)

# Length-ratio thresholds for partial matching, and the weight of each match type.
PARTIAL_MATCH_LENGTH_RATIO = 1.5
HIGH_LENGTH_RATIO = 8
TOKEN_MATCH_WEIGHT = 0.95
PARTIAL_MATCH_WEIGHT = 0.9
HIGH_RATIO_PARTIAL_MATCH_WEIGHT = 0.6

_LABELS_PER_TASK = 2_000
_NAMES_PER_BLOCK = 256


def _join_words(tokens: Column | str) -> Column:
    return F.array_join(tokens, " ")


def _cross_join_catalogue_blocks(
    labels: SizedFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Return one row per label and catalogue block, with the block's entries in `names`."""
    sized_catalogue = measure_size(catalogue_df.select("rang", "nom_test"))
    num_blocks = sized_catalogue.rows // _NAMES_PER_BLOCK + 1
    block = F.pmod(F.hash("nom_test"), F.lit(num_blocks)).alias("block")
    names = F.collect_list(F.struct("rang", "nom_test")).alias("names")
    names_by_block = sized_catalogue.derive(lambda df: df.groupBy(block).agg(names))
    replicated_df = labels.frame.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    num_partitions = labels.tasks(_LABELS_PER_TASK // num_blocks + 1)
    repartitioned_df = replicated_df.repartition(
        num_partitions, F.xxhash64("libelle", "block")
    )
    return lookup(
        repartitioned_df,
        names_by_block,
        "block",
        "inner",
        census=sized_catalogue.frame.select(block),
    )


def _build_candidate_pairs(labels: SizedFrame, catalogue_df: DataFrame) -> DataFrame:
    """Pair every label with every catalogue name and precompute tokens and length ratios."""
    lengths = F.length("libelle"), F.length("nom_test")
    pairs_df = (
        _cross_join_catalogue_blocks(labels, catalogue_df)
        .withColumn("label_words", F.sort_array(words("libelle")))
        .select("libelle", "label_words", F.inline("names"))
        .withColumn("name_words", F.sort_array(words("nom_test")))
        .withColumn("shared_words", F.array_intersect("label_words", "name_words"))
        .withColumn(
            "length_ratio", F.try_divide(F.greatest(*lengths), F.least(*lengths))
        )
    )
    return prevent_filter_pushdown(pairs_df, "name_words", "shared_words")


def _similarity_score() -> Column:
    label, name = F.col("libelle"), F.col("nom_test")
    token_cols = "label_words", "name_words"
    shared_tokens = _join_words("shared_words")
    sorted_tokens = [_join_words(col) for col in token_cols]
    distinct_tokens = [_join_words(F.array_distinct(col)) for col in token_cols]
    token_sets = [_join_words(F.array_union("shared_words", col)) for col in token_cols]
    is_similar_length = F.col("length_ratio") < PARTIAL_MATCH_LENGTH_RATIO
    needs_partial_tokens = ~is_similar_length & (shared_tokens == "")

    def ratio_when(
        condition: Column, left: Column, right: Column, partial: bool = False
    ) -> Column:
        return subsequence_ratio(F.when(condition, left), right, partial)

    def pairs_differ(left: list[Column], right: list[Column]) -> Column:
        return F.array(*left) != F.array(*right)

    # The shared tokens are a prefix of both token sets, so their ratio depends only on lengths.
    min_set_length = F.least(*[F.length(col) for col in token_sets])
    token_score = F.greatest(
        ratio_when(is_similar_length, *sorted_tokens),
        ratio_when(is_similar_length, *token_sets),
        F.when(
            is_similar_length,
            200 * F.length(shared_tokens) / (F.length(shared_tokens) + min_set_length),
        ),
    )
    partial_token_score = F.greatest(
        F.when(~is_similar_length & (shared_tokens != ""), 100.0),
        ratio_when(
            needs_partial_tokens & pairs_differ(sorted_tokens, [label, name]),
            *sorted_tokens,
            partial=True,
        ),
        ratio_when(
            needs_partial_tokens & pairs_differ(distinct_tokens, sorted_tokens),
            *distinct_tokens,
            partial=True,
        ),
    )
    partial_score = F.greatest(
        ratio_when(~is_similar_length, label, name, partial=True),
        TOKEN_MATCH_WEIGHT * partial_token_score,
    )
    weight = F.when(
        _has_high_length_ratio(), HIGH_RATIO_PARTIAL_MATCH_WEIGHT
    ).otherwise(PARTIAL_MATCH_WEIGHT)
    return F.greatest(
        subsequence_ratio(label, name),
        TOKEN_MATCH_WEIGHT * token_score,
        weight * partial_score,
    )


def _has_high_length_ratio() -> Column:
    return F.col("length_ratio") > HIGH_LENGTH_RATIO


def _score_upper_bound() -> Column:
    """Return a cheap upper bound on a pair's similarity score.

    A common subsequence has at most `max_common_length` characters (those of the name that also
    occur in the label), and one side of every comparison has at least `min_length`.
    """
    label_chars = F.concat("libelle", F.lit(" "))
    unmatched_chars = F.call_function(
        "translate", _join_words("name_words"), label_chars, F.lit("")
    )
    max_common_length = F.length("nom_test") - F.length(unmatched_chars)
    min_length = F.least(
        *[
            F.length(_join_words(F.array_distinct(col)))
            for col in ("label_words", "name_words")
        ]
    )
    return (
        F.when(_has_high_length_ratio(), 100 * HIGH_RATIO_PARTIAL_MATCH_WEIGHT)
        .when(F.size("shared_words") > 0, 100.0)
        .otherwise(200 * max_common_length / (min_length + max_common_length))
    )


def compute_similarity_scores(
    labels: DataFrame | SizedFrame,
    catalogue_df: DataFrame,
    at_least: float | None = None,
) -> DataFrame:
    """Score each trimmed, non-empty `libelle` against each catalogue `nom_test`.

    `rang` preserves catalogue order. If `at_least` is set, pairs whose upper bound is below it are
    pruned before the expensive comparisons; remaining pairs may still score below it.
    """
    pairs_df = _build_candidate_pairs(materialize(labels), catalogue_df)
    if at_least is not None:
        pairs_df = pairs_df.filter(F.ceil(_score_upper_bound()) >= at_least)
    return pairs_df.select(
        "libelle", "nom_test", "rang", _similarity_score().alias("score")
    )

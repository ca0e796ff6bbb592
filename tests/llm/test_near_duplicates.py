from unittest import mock

import numpy as np
import pyarrow as pa

from assaylake.llm import queries
from assaylake.llm.minhash import MinHashSimilarity
from assaylake.llm.near_duplicates import _CandidateVerifier, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    make_hash_collision_pair,
    documents,
    generate_text,
    perturb_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    groups = brute_force.group_near_duplicates(texts, 3, 85)
    expected = [(doc_id, size, root, doc_id == root) for doc_id, size, root in groups]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_handles_borderline_clusters_transitive_chains_and_edge_case_rows(
    spark, as_if_large
):
    cluster = [
        perturb_text(generate_text("crowd", 150), 5 - seed % 6, seed)
        for seed in range(90)
    ]
    variants = [perturb_text(text, 2, text) for text in cluster[:40]]
    chain = [generate_text("chain", 150)]
    for step in range(25):
        chain.append(perturb_text(chain[-1], 2, step))
    rows = [
        *enumerate([*cluster, *variants, *chain[::2], *chain[1::2]]),
        *EDGE_CASE_ROWS,
    ]
    texts = {doc_id: row[1] for doc_id, row in deduplicate_by_id(rows).items()}
    groups_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), block_documents=6
    )
    assert_same_rows(groups_df, brute_force.group_near_duplicates(texts, 5, 80))


def test_shared_passage_does_not_inflate_candidate_buckets(spark):
    texts = [
        f"{generate_text('passage', 70)} {generate_text(seed, 30)}"
        for seed in range(300)
    ]
    texts += [f"{text} {generate_text(text, 12)}" for text in texts[100:120]]
    with mock.patch.object(
        _CandidateVerifier, "links", autospec=True, side_effect=_CandidateVerifier.links
    ) as links_spy:
        groups_df = near_duplicate_groups(documents(spark, texts), block_documents=4)
    assert_same_rows(
        groups_df, brute_force.group_near_duplicates(dict(enumerate(texts)), 5, 80)
    )
    bucket_sizes_df = links_spy.call_args.args[1].frame.groupBy("bucket").count()
    assert max(row["count"] for row in bucket_sizes_df.collect()) <= 40


def test_similarity_threshold_is_inclusive(spark):
    def join_range(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    docs = documents(
        spark,
        [
            join_range(0, 100),
            join_range(0, 85),
            join_range(500, 100),
            join_range(500, 84),
        ],
    )
    groups_df = near_duplicate_groups(docs, MinHashSimilarity(words=1, percent=85))
    assert_same_rows(groups_df, [(0, 100, 0), (1, 85, 0), (2, 100, 2), (3, 84, 3)])


def test_adversarial_hash_collision_pair_is_not_grouped(spark):
    assert_same_rows(
        near_duplicate_groups(documents(spark, make_hash_collision_pair())),
        [(0, 1, 0), (1, 1, 1)],
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_posterior_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    similarity = MinHashSimilarity(words=1, percent=80, miss=1e-3)

    def count_candidates(num_changes: int) -> int:
        originals = [generate_text(seed, 90) for seed in range(500)]
        texts = pa.array(
            [*originals, *(perturb_text(text, num_changes, text) for text in originals)]
        )
        signatures = similarity.signatures(similarity.shingle_sets(texts))
        return len(
            similarity.plausible(signatures, np.arange(500), np.arange(500, 1000))[0]
        )

    assert count_candidates(10) == 500
    assert count_candidates(36) == 0

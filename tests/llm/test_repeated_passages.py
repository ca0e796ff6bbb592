import hashlib
import os
import random
from unittest import mock

import numpy as np
import pytest

from assaylake.llm import queries
from assaylake.llm.repeated_passages import remove_repeated_passages
from assaylake.llm.suffix_sort import sort_suffixes
from assaylake.llm.texts import PrefixHashes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    make_hash_collision_pair,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows


def assert_agrees_with_brute_force(spark, rows, min_length: int, **options) -> None:
    result_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), min_length, **options
    )
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result_df.collect()
    ]
    texts = {doc_id: row[1] for doc_id, row in deduplicate_by_id(rows).items()}
    assert sorted(actual) == sorted(brute_force.without_repeats(texts, min_length))


def test_digest_query_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force.without_repeats(texts, 400)
    ]
    assert_same_rows(queries.repeated_passage_digests(spark, sample_dir), expected)


def test_handles_boundary_lengths_periodic_texts_and_edge_case_rows(spark):
    exact, short, halves = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()[:400]
        for seed in "abc"
    )
    texts = [f"<{exact}>", f"({exact})", f"<{short[1:]}>", f"({short[1:]})"]
    texts += [
        halves[:200],
        halves[200:],
        halves,
        "a" * 400,
        "b" * 401,
        "é" * 30_000,
        "c" * 50_000,
    ]
    texts += [
        f"start {generate_text('line', 20) * 9} end",
        generate_text("long", 110_000)[-900:-100],
    ]
    assert_agrees_with_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400)


def test_frequent_passage_is_split_across_tasks_without_losing_matches(
    spark, as_if_large
):
    line = generate_text("line", 45)
    passage = generate_text("passage", 100)
    texts = [
        f"{generate_text(seed % 50, 20)} {line} {generate_text(-seed % 100, 20)} {seed}"
        for seed in range(130)
    ]
    texts += [
        f"{generate_text(seed, 70)} {passage} {generate_text(seed + 1000, 70)}"
        for seed in range(200, 290)
    ]
    assert_agrees_with_brute_force(spark, list(enumerate(texts)), 400, bucket_pieces=12)


@pytest.mark.parametrize("length", [1, 21])
def test_handles_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(120))) for _ in range(150)
    ]
    assert_agrees_with_brute_force(
        spark, list(enumerate(texts)), length, bucket_pieces=40
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    assert_agrees_with_brute_force(
        spark, list(enumerate(make_hash_collision_pair() * 2))[:3], 2_048
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("hash_mask", [2**64 - 1, 1])
def test_suffix_sort_is_correct_despite_hash_collisions(hash_mask):
    rng = np.random.default_rng(6)
    data = rng.integers(2, size=500, dtype=np.uint8)
    starts = rng.integers(480, size=300)
    lengths = rng.integers(20, size=300)
    groups = np.sort(rng.integers(5, size=300))
    range_hash = PrefixHashes.between
    with mock.patch.object(
        PrefixHashes, "between", lambda *args: range_hash(*args) & hash_mask
    ):
        result = sort_suffixes(data, starts, lengths, groups)

    keys = [
        (groups[i], *data[starts[i] : starts[i] + lengths[i]]) for i in result.order
    ]
    assert keys == sorted(keys) and sorted(result.order) == list(range(300))
    neighbours = zip([(), *keys], keys, strict=False)
    assert result.common.tolist() == [
        len(os.path.commonprefix(pair)) - 1 for pair in neighbours
    ]

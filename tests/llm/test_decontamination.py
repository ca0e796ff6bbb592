import random
import re

import numpy as np

from assaylake.llm import queries
from assaylake.llm.decontamination import find_leaks
from assaylake.llm.edit_search import RandomWalks, substring_edit_distance
from assaylake.llm.texts import random_odd_multipliers
from assaylake.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    perturb_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows, to_tuples


def benchmark(spark, rows):
    return create_local_dataframe(spark, "item_id long, text string", rows)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["new"], ["new", words[index]]])
    return " ".join(words)


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    def normalise_text(row) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = list(map(normalise_text, read_rows(medium_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalise_text(row) for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_fuzzy_matching_meets_recall_target_without_false_positives(spark):
    rng = random.Random(8)
    items = [generate_text(f"item {size}", size) for size in range(5, 65, 3)]
    texts, expected = [], set()
    for doc_id in range(1_200):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id].split()) // 5
        edited_item = apply_random_edits(
            items[item_id], max_edits + doc_id % 3 // 2, rng
        )
        texts.append(
            f"{generate_text(doc_id, doc_id % 7)} {edited_item} {generate_text(-doc_id, doc_id % 11)}"
        )
        distance = brute_force.min_edit_distance(
            items[item_id].split(), texts[-1].split()
        )
        if distance <= max_edits:
            expected.add((doc_id, item_id, distance))
    actual = set(
        to_tuples(
            find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
        )
    )
    assert (
        actual <= expected
        and len(actual) >= 0.99 * len(expected)
        and len(expected) < len(texts)
    )


def test_handles_edge_case_rows_long_items_and_multi_block_benchmark(spark):
    item = generate_text("item", 20)
    long_item = generate_text("essay", 1_000)
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    texts = [
        f"«{item.upper().replace(' ', ',\n')}…»",
        *halves,
        perturb_text(long_item, 50, 0),
    ]
    suffix = " ".join(generate_text("long", 110_000).split()[-15:])
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, " ?! "),
        (4, long_item),
        (None, suffix),
    ]
    items += [
        (5, generate_text("twice", 12)),
        (5, generate_text("lesser", 12)),
        (6, generate_text("nameless", 12)),
        (7, "Z"),
    ]
    docs = with_clashing_columns(documents(spark, [*texts, *EDGE_CASE_ROWS]))
    leaks_df = find_leaks(
        docs, with_clashing_columns(benchmark(spark, items)), block_bytes=2_000
    )
    assert_same_rows(
        leaks_df.drop("edits"), [(0, 1), (3, 4), (1005, 5), (1006, 7), (2**62, -1)]
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b")])).collect() == []
    )
    assert (
        find_leaks(documents(spark, ["a b", None]), benchmark(spark, [])).collect()
        == []
    )


def test_bit_vector_edit_distance_matches_brute_force():
    rng = random.Random(9)
    for _ in range(500):
        pattern = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randrange(90))
        assert substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
            pattern, text
        )


def test_random_walk_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(10)
    words = random_odd_multipliers(rng, 101)
    embedded = RandomWalks.drawn(rng, 100, 200, 4).embed(
        np.array([words[1:], words[:-1]])
    )
    assert np.median((embedded[..., 0] != embedded[..., 1]).sum(axis=0)) < 20

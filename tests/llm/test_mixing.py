from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest

from assaylake.llm import queries
from assaylake.llm.mixing import fit_budget, mix_documents, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows


def assert_plan_matches_weights(plan, rows) -> None:
    word_counts = {
        doc_id: len(brute_force.WORD.findall(text or "")) for doc_id, text, _ in rows
    }
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(word_counts.items())
    sources = sorted(
        {row[2] for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        name: sum(word_counts[doc_id] for doc_id, _, source in rows if source == name)
        for name in sources
    }
    weights = dict(zip(sources, cycle([1, 2, 3])))
    for source, target in brute_force.allocate_budget(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_query_meets_each_source_word_target_exactly(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(medium_dir, "documents")
    ]
    plan = queries.source_mix(spark, medium_dir).collect()
    assert_plan_matches_weights(plan, rows)
    for source, target in {(row.source, row.target) for row in plan}:
        assert sum(row.taken for row in plan if row.source == source) == round(target)


def test_plan_handles_capped_sources_and_edge_cases_regardless_of_row_order(
    spark, as_if_large
):
    rows = [(doc_id, generate_text(doc_id, 200), "Zines") for doc_id in range(400)]
    rows += [(500, "", "empty"), (501, "a b", "é"), *EDGE_CASE_ROWS]
    plan = plan_mix(with_clashing_columns(documents(spark, rows)), [1, 2, 3]).collect()
    assert_plan_matches_weights(plan, deduplicate_by_id(rows).values())
    assert {row.copies for row in plan if not row.size} == {0}
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(5), [1, 2, 3]), plan
    )


def test_source_weights_and_seed_determine_sampled_documents(spark):
    rows = [
        (doc_id, "two words", ["a", None, "unnamed"][doc_id % 3])
        for doc_id in range(90)
    ]
    docs = documents(spark, rows)
    mixes = [
        mix_documents(docs, {"a": 1, None: 5}, 2 / 3, seed=seed).collect()
        for seed in (1, 2)
    ]
    assert all(
        Counter(row.source for row in mix) == {"a": 10, None: 50} for mix in mixes
    )
    assert Counter(mixes[0]) != Counter(mixes[1])


def test_empty_table_produces_empty_plan(spark):
    assert plan_mix(documents(spark, []), [1]).collect() == []


def test_knapsack_is_optimal_for_small_budgets():
    rng = np.random.default_rng(4)
    for _ in range(200):
        sizes, counts = np.sort(rng.choice(60, 4, replace=False)), rng.integers(1, 5, 4)
        budget = int(rng.integers(sizes @ counts + 1))
        selected = fit_budget(sizes, counts, budget, rng)
        min_error = min(
            abs(sizes @ choice - budget) for choice in product(*map(range, counts + 1))
        )
        assert ((selected >= 0) & (selected <= counts)).all() and abs(
            sizes @ selected - budget
        ) == min_error


def test_knapsack_is_optimal_for_large_budgets():
    rng = np.random.default_rng(5)
    for _ in range(200):
        sizes = np.sort(rng.choice(20_000, 4, replace=False))
        counts = rng.integers(1, 14, 4)
        budget = int(rng.integers(sizes @ counts + 1))
        selected = fit_budget(sizes, counts, budget, rng)
        min_error = np.abs(sizes @ np.indices(counts + 1).reshape(4, -1) - budget).min()
        assert ((selected >= 0) & (selected <= counts)).all() and abs(
            sizes @ selected - budget
        ) == min_error


@pytest.mark.parametrize(
    ("sizes", "counts", "miss"),
    [
        ([19_999, 20_000], [10**8, 10**8], 0),
        ([0, 1, 1_000, 20_000], [5, 1, 10**9, 10**8], 344),
    ],
)
def test_huge_budget_with_few_distinct_lengths_gets_closest_sum(sizes, counts, miss):
    sizes = np.array(sizes)
    counts = np.array(counts)
    budget = 10**12 + 12_345
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert ((selected >= 0) & (selected <= counts)).all() and abs(
        sizes @ selected - budget
    ) == miss


def test_huge_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 3_000)
    counts = np.full(2_999, 10**7)
    budget = int(sizes @ counts) * 3 // 10 + 17
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget and np.allclose(selected / counts, 0.3, atol=0.01)

"""Mix sources according to target weights, using subset sum to meet word budgets.

Each source is repeated in full as many times as its target allows. To fill the remaining budget,
documents are counted by exact length, a bounded knapsack decides how many of each length to select,
and a seeded hash samples that many. Only the length histogram is ever gathered in a single task.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.frames import deduplicate_by_id, hash_slice_id, with_rank
from assaylake.operators.joins import lookup
from assaylake.operators.ordering import with_row_numbers, with_running_totals
from assaylake.operators.sizing import materialize

# Number of words in a source's budget that the knapsack solver allocates. Anything above this is
# allocated proportionally across lengths, which preserves the source's length distribution. If the
# result misses the budget, `_balanced_subset_sum` can revise the entire selection.
KNAPSACK_WORDS = 65_536

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of `share` times the corpus word count.

    `weights` is either a mapping from source to weight (0 for missing sources) or a sequence
    assigned round-robin to the sources in code-point order. Each target is capped at `max_repeats`
    times the source's word count, and the excess is redistributed by weight.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies` and
    `taken` words. The result depends on the seed but not on row order. Null is treated as a
    separate source and sorts last. Texts that are null or have no words get zero copies. Rows with
    a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
    columns are ignored.
    """
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    # Wrap the source in a struct to make the join key null-safe.
    group_key = F.struct(
        F.struct("source").alias("origin"), word_count.cast("long").alias("size")
    )
    unique_docs = deduplicate_by_id(docs)
    keyed_docs = materialize(
        unique_docs.select("doc_id", group_key.alias("kind"))
    ).frame
    histogram = materialize(keyed_docs.groupBy("kind").count()).frame

    sources = histogram.groupBy("kind.origin").agg(
        F.expr("sum(kind.size * count) AS source_size")
    )
    targets = _with_targets(_with_weights(sources, weights), share, max_repeats)
    quotas = _allocate_quotas(histogram, targets, seed)
    joined = materialize(
        lookup(keyed_docs, quotas, "kind", "inner", ["doc_id"], counts=histogram)
    ).frame

    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    ranked = with_rank(
        joined, ["kind"], hash_slice_id(doc_hash, F.col("count")), [doc_hash, "doc_id"]
    )
    copies = F.expr("int(quota div count) + int(rank < quota % count)")
    return ranked.select(
        "doc_id",
        "kind.origin.source",
        "kind.size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("kind.size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the documents with all columns, replicated by the copy counts from `plan_mix`."""
    plan = plan_mix(docs, weights, share, max_repeats, seed).filter("copies > 0")
    doc_structs = deduplicate_by_id(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    selected = doc_structs.join(plan.select("doc_id", "copies"), "doc_id")
    return selected.select(F.inline(F.array_repeat("document", F.col("copies"))))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    numbered = with_row_numbers(sources, [source.asc_nulls_last()], "place", after=-1)
    return numbered.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Compute each source's target word count with single-pass water-filling.

    Sources reach their caps in order of size-to-weight ratio. Capping the next source raises the
    words per unit weight for the rest only if that source actually exceeds its cap, so the maximum
    candidate level is the final one.
    """
    order = [F.try_divide("source_size", "weight").asc_nulls_last(), "origin"]
    totals = with_running_totals(sources, order, ["source_size", "weight"])
    capped_words = max_repeats * (F.col("source_size_running") - F.col("source_size"))
    uncapped_weight = F.col("weight_total") - F.col("weight_running") + F.col("weight")
    levels = (share * F.col("source_size_total") - capped_words) / uncapped_weight
    level = totals.filter("weight > 0").agg(F.max(levels)).first()[0] or 0.0
    target = F.least(level * F.col("weight"), max_repeats * F.col("source_size"))
    return totals.select("origin", "source_size", target.alias("target"))


def _allocate_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add `quota`, the total copies per length. An n-word source has under sqrt(2n) lengths."""

    def allocate_source(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        sizes = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        budget = round(table["target"][0].as_py())
        source_size = table["source_size"][0].as_py()
        repeats, remainder = divmod(budget, max(source_size, 1))
        quota = repeats * counts + fit_budget(
            sizes, counts, remainder, np.random.default_rng(seed)
        )
        return table.append_column("quota", pa.array(np.where(sizes > 0, quota, 0)))

    by_source = histogram.select("kind.*", "count").join(targets, "origin")
    schema = by_source.withColumn("quota", F.lit(None).cast("long")).schema.toNullable()
    quotas = by_source.groupBy("origin").applyInArrow(allocate_source, schema)
    return quotas.withColumn("kind", F.struct("origin", "size")).drop("origin", "size")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select so the word total is closest to `budget`.

    `sizes` must be in ascending order. The result is optimal for any budget.
    """
    selected = np.zeros_like(counts)
    fraction = max(budget - KNAPSACK_WORDS, 0) / max(int(sizes @ counts), 1)
    carry = 0.0
    for index in np.flatnonzero(sizes)[::-1]:
        carry += fraction * sizes[index] * counts[index]
        selected[index] = min(carry // sizes[index], counts[index])
        carry -= selected[index] * sizes[index]
    selected += _solve_bounded_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), rng
    )
    return _balanced_subset_sum(sizes, counts, selected, budget)


def _balanced_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, selected: np.ndarray, budget: int
) -> np.ndarray:
    """Find the selection closest to `budget` by adding documents to or removing from `selected`.

    Implements Pisinger's balanced subset sum. The optimum is reachable by adding only while under
    budget and removing only while over budget, so the delta (word total minus budget) never exceeds
    one document, regardless of the budget. Selected documents are removed in a fixed order, tracked
    by a cursor. Among paths to the same delta, the one with the lowest cursor dominates the others.
    """
    initial_delta = int(sizes @ selected) - budget
    gcd = int(np.gcd.reduce(sizes)) or 1
    # All sums are multiples of `gcd`, which gives a lower bound on the absolute delta.
    min_delta = min(budget % gcd, -budget % gcd)
    lengths = sizes.tolist()
    end_offsets = np.cumsum(selected).tolist()
    num_selected = int(selected.sum())
    cursors = {}
    paths = {}

    def relax_states(candidates: list[tuple]) -> set[int]:
        """Keep dominant paths, try removals when over budget, and return updated negative deltas."""
        under_budget = set()
        over_budget_heap = []
        prev_cursors = {}
        while candidates or over_budget_heap:
            if candidates:
                delta, cursor, path = candidates.pop()
                if cursor >= cursors.get(delta, num_selected + 1):
                    continue
                if delta < 0:
                    under_budget.add(delta)
                elif delta > 0 and delta not in prev_cursors:
                    prev_cursors[delta] = cursors.get(delta, num_selected)
                    heappush(over_budget_heap, -delta)
                cursors[delta], paths[delta] = cursor, path
            else:
                delta = -heappop(over_budget_heap)
                cursor = cursors[delta]
                while cursor < prev_cursors[delta]:
                    index = bisect_right(end_offsets, cursor)
                    candidates.append(
                        (delta - lengths[index], cursor + 1, (index, -1, paths[delta]))
                    )
                    cursor = end_offsets[index]
        return under_budget

    relax_states([(initial_delta, 0, None)])
    for index in np.flatnonzero(sizes):
        if min_delta in cursors or -min_delta in cursors:
            break
        under_budget, remaining = {delta for delta in cursors if delta < 0}, counts[
            index
        ] - selected[index]
        while under_budget and remaining:
            additions = [
                (d + lengths[index], cursors[d], (index, 1, paths[d]))
                for d in sorted(under_budget)
            ]
            under_budget, remaining = relax_states(additions), remaining - 1

    best, path = (
        selected.copy(),
        paths[min(paths, key=lambda delta: (abs(delta), delta))],
    )
    while path:
        index, change, path = path
        best[index] += change
    return best


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve the bounded knapsack for the sum closest to `target`; ties go to the smaller sum."""
    items = []
    for index in np.flatnonzero(sizes):
        remaining = min(counts[index], 2 * target // sizes[index])
        quantity = 1
        while remaining > 0:
            items.append((index, min(quantity, remaining)))
            remaining = remaining - quantity
            quantity = 2 * quantity

    reachable = np.arange(2 * target + 1) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for item_index in rng.permutation(len(items)):
        index, quantity = items[item_index]
        item_size = sizes[index] * quantity
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums], backpointers[new_sums] = True, item_index
        if reachable[target]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - target).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, quantity = items[backpointers[total]]
        selected[index] += quantity
        total -= sizes[index] * quantity
    return selected

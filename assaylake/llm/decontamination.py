"""Detect and drop documents that contain exact or approximate matches of benchmark items."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm import texts
from assaylake.llm.edit_search import ItemIndex
from assaylake.llm.frames import deduplicate_by_id, small_batches, without
from assaylake.operators.sizing import materialize

EDIT_RATE = 0.2
RECALL = 0.99
# Benchmark text indexed per pass. The index sent to tasks is about 20 times this size.
BENCHMARK_BLOCK_BYTES = 2 * 1024 * 1024

_SEARCH_BLOCK_BYTES = 1024 * 1024


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    recall: float = RECALL,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `edits` for each benchmark item found in a document.

    Matching ignores case and punctuation, and allows word substitutions, deletions and insertions
    up to `edit_rate` of the item's length. Exact matches are always found, matches at the limit are
    found with probability `recall`, and nothing beyond it is reported. Document text is not
    shuffled: the benchmark is sent to the tasks, with one pass per `block_bytes` of it.

    Documents and items with null text or no words match nothing. Items over 128 words are split
    evenly into passages and match if any passage does. A null item id is reported as -1, and items
    with duplicate ids are all searched. Documents with null ids are skipped, and duplicate document
    ids keep the row with the greatest text. Other columns are ignored. The result is empty if
    either input is empty.
    """
    if not 0 <= edit_rate < 1 or not 0 < recall < 1:
        raise ValueError("Expected 0 <= edit_rate < 1 and 0 < recall < 1.")
    text = F.make_valid_utf8("text").alias("text")
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text))
    item_id = F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id")
    items = materialize(benchmark.select(item_id, text).distinct())
    num_blocks = items.bytes // block_bytes + 1

    match_dfs = []
    for block in range(num_blocks):
        block_df = items.frame.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        table = block_df.toArrow()
        words = texts.hash_normalized_words(table["text"].combine_chunks())
        index = ItemIndex(table["item_id"].to_pylist(), words, edit_rate, recall, seed)
        matches_df = docs.mapInArrow(
            partial(_search_batches, index), "doc_id long, item_id long, edits long"
        )
        with small_batches(docs.sparkSession):
            match_dfs.append(materialize(matches_df).frame)
    matches_df = reduce(DataFrame.union, match_dfs)
    return matches_df.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    recall: float = RECALL,
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by `find_leaks`, keeping all columns."""
    docs = deduplicate_by_id(docs)
    leaks_df = find_leaks(docs, benchmark, edit_rate, recall)
    return without(docs, materialize(leaks_df.select("doc_id").distinct()))


def _search_batches(
    index: ItemIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in texts.iter_text_blocks(batches, _SEARCH_BLOCK_BYTES):
        matches = list(index.search(texts.hash_normalized_words(block["text"])))
        rows, item_ids, edits = np.array(matches, np.int64).reshape(-1, 3).T
        yield pa.record_batch(
            {"doc_id": block["doc_id"].take(rows), "item_id": item_ids, "edits": edits}
        )

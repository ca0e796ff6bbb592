"""Exact top-k inner-product search over sharded ball trees.

Each query first searches one shard. Its k-th best score there becomes a lower bound for all other
shards, so they prune more of their trees and return only candidates that can still reach the top k.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from assaylake.llm.ball_tree import BallTree, TopKCandidates
from assaylake.llm.frames import group_slices, deduplicate_by_id
from assaylake.operators.sizing import materialize

# Every query is sent to every shard, so shards are as large as safely fits in a task's memory.
SHARD_BYTES = 24 * 1024 * 1024

_MIN_ROWS_PER_CORE = 1_024


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the top k vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an `embedding` array; other columns are ignored. Integer arrays
    give exact long scores; other types give doubles. Ties go to the smaller id. Each task holds one
    shard of up to roughly `shard_bytes` in memory and streams the queries against it.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids keep the greatest vector. Shorter vectors are zero-padded. A query with fewer than k
    candidates returns all of them; an empty input returns no rows.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    corpus = materialize(_clean_vectors(vectors, numeric_type))
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        corpus.bytes // shard_bytes + 1,
        min(corpus.rows // _MIN_ROWS_PER_CORE, num_cores),
    )
    primary_shard = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    points = corpus.frame.withColumn("shard", primary_shard)
    valid_queries = materialize(_clean_vectors(queries, numeric_type)).frame

    def search(routed_queries: DataFrame) -> DataFrame:
        combined = points.withColumn("is_query", F.lit(False)).unionByName(
            routed_queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
        )
        partitioned = combined.repartitionById(
            num_shards, "shard"
        ).sortWithinPartitions("shard", "is_query")
        return partitioned.mapInArrow(
            lambda batches: _search_shards(batches, k, exclude_self),
            f"query_id long, vec_id long, score {numeric_type}",
        )

    null_bounds = {
        "floor_score": F.lit(None).cast(numeric_type),
        "floor_id": F.lit(None).cast("long"),
    }
    primary_matches = materialize(
        _select_top_k(
            search(valid_queries.withColumns({"shard": primary_shard} | null_bounds)), k
        )
    ).frame
    lower_bounds = primary_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
    )
    other_shards = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(num_shards - 1)), primary_shard)
    )
    other_matches = search(
        valid_queries.join(lower_bounds, "vec_id", "left").withColumn(
            "shard", other_shards
        )
    )
    return _select_top_k(primary_matches.drop("rank").unionByName(other_matches), k)


def _clean_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return deduplicate_by_id(typed.filter(is_finite), "vec_id", "embedding")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    """Search each shard. Rows must be grouped by shard, with vectors before queries."""
    chunks = (
        (batch["shard"][rows.start].as_py(), batch[rows])
        for batch in batches
        for rows in group_slices(batch["shard"].to_numpy())
    )
    for _, shard_chunks in groupby(chunks, itemgetter(0)):
        points, tree = [], None
        for _, chunk in shard_chunks:
            query_start = chunk["is_query"].false_count
            if query_start:
                points.append(chunk[:query_start])
            if points and query_start < chunk.num_rows:
                tree = tree or _build_tree(pa.concat_batches(points))
                yield _query_tree(tree, chunk[query_start:], k, exclude_self)


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _build_tree(points: pa.RecordBatch) -> BallTree:
    return BallTree(points["vec_id"].to_numpy(), _to_matrix(points["embedding"]))


def _query_tree(
    tree: BallTree, queries: pa.RecordBatch, k: int, exclude_self: bool
) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    int64_info = np.iinfo(np.int64)
    min_score = -np.inf if tree.points.dtype.kind == "f" else int64_info.min
    lower_bounds = queries["floor_score"].fill_null(min_score), queries[
        "floor_id"
    ].fill_null(int64_info.max)
    top_k = TopKCandidates(*(bound.to_numpy() for bound in lower_bounds), k)
    vectors = _to_matrix(queries["embedding"], tree.points.shape[1])
    tree.search(vectors, query_ids if exclude_self else None, top_k)
    rows, positions = np.nonzero(top_k.found)
    columns = [
        query_ids[rows],
        top_k.ids[rows, positions],
        top_k.scores[rows, positions],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])

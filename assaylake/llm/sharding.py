"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked nodes start out evenly distributed. In each pass, a node proposes a move to the shard with
the most of its neighbours, and quotas accept the moves that can be swapped or fit in spare
capacity. Isolated nodes then fill the remaining capacity. The implementation uses only joins,
aggregations and window functions; no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.frames import hash_slice_id, with_rank
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import SizedFrame, materialize
from assaylake.sources.files import scratch_folder

MAX_PASSES = 20

_COPY_BATCH_SIZE = 4_096


def build_shard_manifest(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based `shard` and contiguous `slot`, co-locating identical texts.

    Shard sizes differ by at most one row; a group that exceeds a shard's remaining capacity is
    split. Slots start at 0 and are ordered by a seeded hash, so a shard is read in shuffled order.
    Besides `doc_id`, each row has its text's `text_sha256`, unsigned `text_crc32` and `size` (the
    UTF-8 byte length plus one separator).

    Null text is treated as empty. Duplicate rows and rows with a null id each get their own slot.
    Other columns are ignored, and empty input returns no rows.
    """
    nodes = materialize(_assign_node_ids(docs))
    node_digests = nodes.frame.select("node", "node.text_sha256")
    hubs = node_digests.groupBy("text_sha256").agg(
        F.min("node").alias("hub"), F.expr("count(*) count")
    )
    hubs = materialize(hubs.filter("count > 1"))
    duplicates = lookup(node_digests, hubs, "text_sha256", "inner", counts=hubs.frame)
    links = duplicates.filter("node != hub").select("node", "hub")

    assignments = partition_graph(nodes, links, num_shards, seed=seed)
    sharded = materialize(nodes.frame.join(assignments, "node")).frame
    sort_hash = F.xxhash64(F.lit(f"slot {seed}"), "node")
    ranked = with_rank(
        sharded,
        ["shard"],
        hash_slice_id(sort_hash, nodes.rows // num_shards),
        [sort_hash, "node"],
    )
    return ranked.selectExpr(
        "node.doc_id", "node.text_sha256", "text_crc32", "size", "shard", "rank AS slot"
    )


def shard_documents(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot` from `build_shard_manifest`, replacing any columns with those names.

    Rows with the same id and text are returned as copies of one of those rows.
    """
    join_key = F.struct("doc_id", _text_digest().alias("text_sha256"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("document"))
    manifest = build_shard_manifest(docs, num_shards, seed).withColumn(
        "key", F.struct("doc_id", "text_sha256")
    )
    joined = manifest.join(keyed_docs.dropDuplicates(["key"]), "key")
    document = (
        F.col("document")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return joined.select(document.alias("document")).select("document.*")


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _text_digest() -> Column:
    return F.unhex(F.sha2(_text_bytes(), 256))


def _assign_node_ids(docs: DataFrame) -> DataFrame:
    """Build a unique `node` for each row from its id, text digest and index among duplicates."""
    metadata = docs.select(
        "doc_id",
        _text_digest().alias("text_sha256"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        (F.length(_text_bytes()).cast("long") + 1).alias("size"),
    )
    counts = metadata.groupBy(*metadata.columns).count()
    batches = counts.withColumn(
        "run", F.expr(f"explode(sequence(1, count, {_COPY_BATCH_SIZE}))")
    )
    batch_end = F.least(F.col("run") + _COPY_BATCH_SIZE - 1, "count")
    copies = batches.withColumn("copy", F.explode(F.sequence("run", batch_end)))
    return copies.selectExpr(
        "struct(doc_id, copy, text_sha256) AS node", "text_crc32", "size"
    )


def partition_graph(
    nodes: DataFrame | SizedFrame,
    links: DataFrame,
    num_shards: int,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Assign each unique, non-null `node` to a `shard`, aiming for a small edge cut.

    Shard sizes differ by at most one. `links` is a two-column, undirected edge list. Duplicate
    edges, self-loops and edges to unknown nodes are ignored. No pass increases the edge cut.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    nodes = materialize(nodes)
    capacity = _balanced_shard_sizes(nodes.rows, num_shards)
    edges = materialize(_symmetrize_edges(links, nodes.frame)).frame
    degrees = materialize(edges.groupBy("node").count())
    graph = _Graph(edges, degrees.frame)

    labels = materialize(
        _assign_random_shards(
            degrees, _balanced_shard_sizes(degrees.rows, num_shards), seed
        )
    )
    with scratch_folder(links.sparkSession) as scratch_dir:
        labels = materialize(
            _propagate_labels(graph, labels, capacity, max_passes, seed, scratch_dir)
        )

    isolated = materialize(
        nodes.frame.select("node").join(degrees.frame, "node", "left_anti")
    )
    return labels.frame.drop("count").unionByName(
        _assign_random_shards(isolated, _remaining_capacity(labels, capacity), seed)
    )


def _propagate_labels(
    graph: _Graph,
    labels: SizedFrame,
    capacity: Sequence[int],
    max_passes: int,
    seed: int,
    scratch_dir: str,
) -> DataFrame:
    for pass_index in range(max_passes):
        sort_hash = F.xxhash64(F.lit(f"pass {seed} {pass_index}"), "node")
        # Prioritize low-degree nodes so a star graph converges in one pass. Alternate passes use a
        # random order, so a node that never fits a quota cannot block its neighbours indefinitely.
        degree_priority = F.lit(0) if pass_index % 2 else F.col("count")
        priority = F.struct(
            degree_priority.alias("links"), sort_hash.alias("draw"), "node"
        )
        proposals = materialize(graph.wishes(labels).withColumn("turn", priority))
        if not proposals.rows:
            break
        moves = materialize(
            _select_moves_within_quota(
                materialize(graph.unopposed(proposals)),
                _remaining_capacity(labels, capacity),
            )
        )
        if moves.rows:
            joined = labels.frame.join(moves.frame, "node", "left")
            labels = materialize(
                joined.selectExpr("node", "count", "ifnull(target, shard) shard"),
                scratch_dir,
            )
        elif pass_index % 2:
            break
    return labels.frame


def _balanced_shard_sizes(total: int, num_shards: int) -> list[int]:
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<long>")


def _remaining_capacity(labels: SizedFrame, capacity: Sequence[int]) -> list[int]:
    shard_sizes = dict(labels.frame.groupBy("shard").count().collect())
    return [limit - shard_sizes.get(shard, 0) for shard, limit in enumerate(capacity)]


def _symmetrize_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    pairs = links.toDF("node", "neighbour").filter("node != neighbour")
    for endpoint in pairs.columns:
        pairs = pairs.join(
            nodes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    edges = pairs.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return edges.distinct()


def _assign_random_shards(
    nodes: SizedFrame, shard_sizes: Sequence[int], seed: int
) -> DataFrame:
    """Assign each node a `shard` in seeded random order, matching `shard_sizes` exactly."""
    sort_hash = F.xxhash64(F.lit(seed), "node")
    ranked = with_rank(
        nodes.frame, [], hash_slice_id(sort_hash, nodes.rows), [sort_hash, "node"]
    )
    shard_ends = _long_array_literal(list(accumulate(shard_sizes)))

    def bisect_step(low: Column, stride: Column) -> Column:
        is_full = F.get(shard_ends, low + stride - 1) <= F.col("rank")
        return F.when(is_full, low + stride).otherwise(low)

    strides = F.lit([2**bit for bit in reversed(range(len(shard_sizes).bit_length()))])
    return ranked.withColumn("shard", F.aggregate(strides, F.lit(0), bisect_step)).drop(
        "rank"
    )


@dataclass(frozen=True)
class _Graph:
    """A symmetric edge list, with the node degrees used to salt joins."""

    edges: DataFrame
    degrees: DataFrame

    def _told(self, node_attrs: SizedFrame, *columns: str) -> DataFrame:
        """Return each `node` with the given columns of each of its neighbours in `node_attrs`."""
        projected = node_attrs.derive(lambda df: df.select("node", *columns))
        joined = lookup(self.edges, projected, "node", "inner", counts=self.degrees)
        return joined.select(F.col("neighbour").alias("node"), *columns)

    def wishes(self, labels: SizedFrame) -> DataFrame:
        """Propose moves from `shard` to `target` with a positive `gain` in local neighbours."""
        votes = self._told(labels, "shard").groupBy(
            "node", F.col("shard").alias("target")
        )
        vote_counts = votes.agg(F.count("*").alias("votes")).join(labels.frame, "node")
        best_moves = vote_counts.groupBy("node", "count", "shard").agg(
            F.expr(
                "max_by(target, struct(votes, hash(node, target), target)) AS target"
            ),
            F.expr("max(votes) - sum(if(target = shard, votes, 0)) AS gain"),
        )
        return best_moves.filter("gain > 0")

    def unopposed(self, proposals: SizedFrame) -> DataFrame:
        """Resolve conflicting proposals by keeping the one with the lower `turn`.

        Proposals conflict when a node targets a shard that its neighbour is leaving. The gains of
        the remaining proposals hold regardless of which ones are accepted.
        """
        neighbour_moves = self._told(proposals, "shard", "target", "turn").groupBy(
            "node", "shard", "target"
        )
        earliest_moves = neighbour_moves.agg(F.min("turn")).toDF(
            "node", "leaves", "enters", "rival"
        )
        rejected = proposals.frame.join(earliest_moves, "node").filter(
            "(target = leaves OR shard = enters) AND rival < turn"
        )
        return proposals.frame.join(rejected.select("node"), "node", "left_anti")


def _select_moves_within_quota(
    proposals: SizedFrame, spare_capacity: Sequence[int]
) -> DataFrame:
    """Return the `node` and `target` of the highest-gain moves within each shard pair's quota.

    Moves in opposite directions are paired as swaps. The rest share the target's spare capacity.
    """
    flows = proposals.frame.groupBy("shard", "target").agg(F.count("*").alias("wanted"))
    reverse_flows = flows.selectExpr(
        "target AS shard", "shard AS target", "wanted AS returning"
    )
    paired = flows.join(reverse_flows, ["shard", "target"], "left")
    num_swaps = F.least("wanted", F.zeroifnull("returning"))
    surplus = F.col("wanted") - num_swaps
    reserved = (
        F.sum(surplus).over(Window.partitionBy("target").orderBy("shard")) - surplus
    )
    available = F.greatest(
        _long_array_literal(spare_capacity)[F.col("target")] - reserved, F.lit(0)
    )
    quotas = paired.select(
        "shard", "target", (num_swaps + F.least(surplus, available)).alias("quota")
    )

    slice_id = hash_slice_id(F.col("turn.draw"), proposals.rows // len(spare_capacity))
    by_gain = F.struct((-F.col("gain")).alias("loss"), slice_id.alias("lot"))
    ranked = with_rank(proposals.frame, ["shard", "target"], by_gain, ["turn"])
    return (
        ranked.join(quotas, ["shard", "target"])
        .filter("rank < quota")
        .select("node", "target")
    )

"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

Documents whose signatures match in any band are candidates. The resulting groups are the same as
if every candidate pair were verified, but large clusters of duplicates need only linear work:

1. Documents with identical shingle sets are linked directly, and one representative continues.
2. Every document in a bucket is compared with the bucket's first document.
3. Remaining pairs in a bucket are compared only if they are still in different components. When
   there are many, as with shared boilerplate, documents with too much unique text are pruned first.

Comparisons run in tiles, each pairing two size-bounded blocks of a bucket. A tile is screened on
signatures first, and full texts are joined only for documents in pairs that pass the screening.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm import texts
from assaylake.llm.frames import (
    filter_by_ids,
    group_slices,
    map_groups,
    deduplicate_by_id,
    small_batches,
    without,
)
from assaylake.llm.minhash import BAND_HASHES, HASH_BYTES, MinHashSimilarity
from assaylake.llm.texts import RaggedArray
from assaylake.operators.components import connected_components
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import SizedFrame, materialize
from assaylake.session import get_shuffle_partitions

# Block size in documents. Long documents count as several, in proportion to their shingle count.
DOCUMENTS_PER_BLOCK = 400
_SHINGLES_PER_DOCUMENT = 1_000

_SIGNATURE_BATCH_SIZE = 4_096
_TEXT_BATCH_ROWS = 128
_SHINGLES_PER_PARTITION = 500_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the minimum id in the connected component.

    A text shorter than one shingle counts as a single shingle. Texts that are null or have no words
    have no shingles and never match. Rows with a null id are dropped, and duplicate ids keep the
    maximum text. Other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    with small_batches(docs.sparkSession):
        sketches = materialize(
            docs.mapInArrow(partial(_compute_signatures, similarity), schema)
        ).frame
    non_empty = sketches.filter("n_shingles > 0")

    exact_matches = _find_duplicates_by_key(
        non_empty.select("doc_id", "fingerprint"), "fingerprint"
    )
    duplicates = materialize(
        exact_matches.filter("doc_id != first").select("doc_id", "first")
    )
    members = materialize(
        _find_duplicates_by_key(
            _assign_lsh_buckets(without(non_empty, duplicates), similarity), "bucket"
        )
    ).frame
    verifier = _CandidateVerifier(docs, sketches, similarity, block_documents)

    first_pass_members = members.selectExpr(
        "first AS bucket",
        "0 AS band",
        "doc_id",
        "weight",
        "doc_id AS root",
        "doc_id = first AS loose",
    )
    initial_roots = materialize(
        connected_components(verifier.links(first_pass_members.distinct()))
    )
    unresolved = _flag_unresolved_members(
        members.filter("doc_id != first"), initial_roots.frame
    )
    remaining_edges = verifier.links(verifier.without_loners(unresolved))

    roots = connected_components(
        duplicates.frame.union(initial_roots.frame).union(remaining_edges)
    ).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep the lowest-id document of each group from `near_duplicate_groups`, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = near_duplicate_groups(docs, similarity).filter(
        "doc_id != component_id"
    )
    return without(docs, materialize(duplicates.select("doc_id")))


def _compute_signatures(
    similarity: MinHashSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in texts.iter_text_blocks(batches):
        shingle_sets = similarity.shingle_sets(block["text"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": shingle_sets.lengths,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [
                    row.tobytes() for row in similarity.signatures(shingle_sets)
                ],
            }
        )


def _find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicated key, adding the key's minimum `doc_id` as `first`."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("count")
    )
    duplicate_keys = materialize(groups.filter("count > 1"))
    return lookup(
        df, duplicate_keys, key, "inner", ["doc_id"], counts=duplicate_keys.frame
    ).drop("count")


def _assign_lsh_buckets(
    sketches: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    width = BAND_HASHES * HASH_BYTES
    banded = sketches.withColumn(
        "band", F.explode(F.lit(list(range(similarity.bands))))
    )
    return banded.selectExpr(
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
        "band",
        "doc_id",
        f"int(n_shingles div {_SHINGLES_PER_DOCUMENT}) + 1 AS weight",
    )


def _flag_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag members outside their bucket's current largest component as `loose`."""
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    bucket_stats = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(root, struct(count, root)) AS largest"),
            F.expr("sum(count) AS count"),
            F.expr("count(*) AS groups"),
        )
    )
    unresolved = materialize(bucket_stats.filter("groups > 1"))
    return lookup(
        with_roots, unresolved, "bucket", "inner", ["doc_id"], counts=unresolved.frame
    ).selectExpr(
        "bucket", "band", "doc_id", "weight", "root", "root != largest AS loose"
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    docs: DataFrame
    sketches: DataFrame
    similarity: MinHashSimilarity
    block_documents: int

    def links(self, members: DataFrame | SizedFrame) -> DataFrame:
        """Return edges between the `root`s of similar pairs in a bucket, where either is `loose`."""
        tiles = self._tiles(materialize(members).frame)
        with_signatures = tiles.join(
            self.sketches.select("doc_id", "signature"), "doc_id"
        )
        schema = "tile long, doc_id long, root long, partners array<long>"
        screen = partial(_screen_candidates, self.similarity)
        candidates = materialize(
            map_groups(with_signatures, "tile", screen, schema, _SIGNATURE_BATCH_SIZE)
        )
        with_texts = candidates.frame.join(
            filter_by_ids(self.docs, candidates), "doc_id"
        )
        verify = partial(_verify_candidates, self.similarity)
        edges = map_groups(
            with_texts, "tile", verify, "one long, other long", _TEXT_BATCH_ROWS
        )
        # Materialize, or the next Python step would share this stage and double workers per executor.
        return materialize(edges).frame

    def without_loners(self, members: DataFrame) -> SizedFrame:
        """Prune documents from oversized buckets if they cannot match any other member.

        Shingles unique to one document are never in an intersection and are found in linear time.
        """
        members = materialize(members)
        unresolved_counts = members.frame.filter("loose").groupBy("bucket").count()
        hot_buckets = materialize(
            unresolved_counts.filter(F.col("count") > self.block_documents)
        )
        if not hot_buckets.rows:
            return members
        hot_members = filter_by_ids(members.frame, hot_buckets, "bucket")
        doc_sizes = materialize(
            self.sketches.select("doc_id", "n_shingles").join(
                hot_members, "doc_id", "semi"
            )
        )
        total_shingles = doc_sizes.frame.agg(F.sum("n_shingles")).first()[0]
        num_partitions = max(
            total_shingles // _SHINGLES_PER_PARTITION,
            get_shuffle_partitions(self.docs.sparkSession),
        )
        partitioned = filter_by_ids(self.docs, doc_sizes).mapInArrow(
            partial(_partition_shingles, self.similarity, num_partitions),
            "part long, shingles array<long>, holders array<long>",
        )
        partial_counts = map_groups(
            partitioned,
            "part",
            _count_exclusive_shingles,
            "doc_id long, own long",
            rows_at_once=1,
        )
        exclusive_counts = (
            partial_counts.groupBy("doc_id")
            .agg(F.sum("own").alias("own"))
            .join(doc_sizes.frame, "doc_id")
        )
        unmatchable = materialize(
            exclusive_counts.filter(
                f"100 * own > {100 - self.similarity.percent} * n_shingles"
            )
        )
        return materialize(
            without(members.frame, hot_buckets, "bucket").union(
                without(hot_members, unmatchable)
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Replicate each member to its block's tiles. Blocks of `loose` members come first, and the
        other blocks are not paired with each other. `side` is 0 for a block paired with itself.
        """

        def block_count_sql(condition: str) -> str:
            weight = f"sum(if({condition}, weight, 0))"
            return (
                f"least(ceil({weight} / {self.block_documents}), count_if({condition}))"
            )

        bucket_sizes = materialize(
            members.groupBy("bucket")
            .agg(
                F.expr(f"{block_count_sql('loose')} AS loose_blocks"),
                F.expr(f"{block_count_sql('NOT loose')} AS other_blocks"),
                F.expr("count(*) AS count"),
            )
            .filter("loose_blocks > 0")
        )
        with_sizes = lookup(
            members,
            bucket_sizes,
            "bucket",
            "inner",
            ["doc_id"],
            counts=bucket_sizes.frame,
        )
        replicated = with_sizes.selectExpr(
            "*",
            "if(loose, 0, loose_blocks)"
            " + pmod(xxhash64(doc_id), if(loose, loose_blocks, other_blocks)) AS block",
            "explode(sequence(0, loose_blocks + if(loose, other_blocks, 0) - 1)) AS partner",
        )
        return replicated.selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "int(sign(block - partner)) AS side",
            "band",
            "doc_id",
            "root",
        )


def _partition_shingles(
    similarity: MinHashSimilarity, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row per hash range, with up to two document ids per shingle."""
    for block in texts.iter_text_blocks(batches, 8 * texts.BLOCK_BYTES):
        shingle_sets = similarity.shingle_sets(block["text"])
        order = np.argsort(shingle_sets.values)
        order = np.delete(
            order,
            np.flatnonzero(
                shingle_sets.values[order[2:]] == shingle_sets.values[order[:-2]]
            ),
        )
        shingles = shingle_sets.values[order]
        doc_ids = block["doc_id"].take(shingle_sets.owners(order))
        partition_ids, starts = np.unique(
            (shingles >> 32) * parts >> 32, return_index=True
        )
        offsets = np.append(starts, len(order)).astype(np.int32)
        yield pa.record_batch(
            {
                "part": partition_ids.view(np.int64),
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
                "holders": pa.ListArray.from_arrays(offsets, doc_ids),
            }
        )


def _count_exclusive_shingles(part: pa.RecordBatch) -> pa.RecordBatch:
    shingles = part["shingles"].flatten()
    _, first_indices, doc_counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    ids, exclusive_counts = np.unique(
        part["holders"].flatten().take(first_indices[doc_counts == 1]),
        return_counts=True,
    )
    return pa.record_batch({"doc_id": ids, "own": exclusive_counts})


def _screen_candidates(
    similarity: MinHashSimilarity, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep documents in a tile's plausible pairs; one of each pair lists the other in `partners`."""
    tiles, sides, bands, ids, roots = (
        batch[name].to_numpy() for name in ("tile", "side", "band", "doc_id", "root")
    )
    signatures = (
        texts.to_utf8_bytes(batch["signature"])
        .values.view(np.uint16)
        .reshape(len(ids), -1)
    )
    banded = signatures[:, : similarity.bands * BAND_HASHES].reshape(
        len(ids), -1, BAND_HASHES
    )
    band_keys = banded @ texts.random_odd_multipliers(
        np.random.default_rng(0), BAND_HASHES
    )

    is_candidate = np.zeros(len(ids), bool)
    neighbor_counts = np.zeros(len(ids), int)
    neighbors = []
    for tile in group_slices(tiles):
        rows = np.arange(tile.start, tile.stop)
        left = rows[sides[tile] <= 0]
        right = rows[sides[tile] >= 0]
        compare_roots = np.not_equal if sides[tile].any() else np.less
        # Compare each pair only in the first band where it collides.
        earlier_keys = band_keys[:, : bands[tile].min()]
        collided_earlier = (earlier_keys[left, None] == earlier_keys[right]).any(axis=2)
        left_indices, right_indices = np.nonzero(
            compare_roots(roots[left, None], roots[right]) & ~collided_earlier
        )
        src_rows, dst_rows = similarity.plausible(
            signatures, left[left_indices], right[right_indices]
        )
        is_candidate[src_rows] = is_candidate[dst_rows] = True
        neighbor_counts[tile] = np.bincount(src_rows - tile.start, minlength=len(rows))
        neighbors.append(ids[dst_rows])
    offsets = texts.lengths_to_offsets(neighbor_counts).astype(np.int32)
    neighbor_lists = pa.ListArray.from_arrays(offsets, np.concatenate(neighbors))
    with_neighbors = batch.select(["tile", "doc_id", "root"]).append_column(
        "partners", neighbor_lists
    )
    return with_neighbors.filter(is_candidate)


def _verify_candidates(
    similarity: MinHashSimilarity, batch: pa.RecordBatch
) -> pa.RecordBatch:
    batch = batch.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    shingle_sets = similarity.shingle_sets(batch["text"])
    ids = batch["doc_id"].to_numpy()
    roots = batch["root"].to_numpy()
    neighbor_lists = batch["partners"]
    neighbors = RaggedArray(
        neighbor_lists.values.to_numpy(), neighbor_lists.offsets.to_numpy()
    )
    edges = []
    for tile in group_slices(batch["tile"].to_numpy()):
        rows = np.arange(tile.start, tile.stop)
        neighbor_indices = [np.searchsorted(ids[tile], neighbors[row]) for row in rows]
        edges += _find_spanning_edges(
            similarity, shingle_sets.take(rows), roots[tile].copy(), neighbor_indices
        )
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})


def _find_spanning_edges(
    similarity: MinHashSimilarity,
    shingle_sets: RaggedArray,
    roots: np.ndarray,
    neighbor_indices: list[np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield edges verified by exact set intersection, skipping pairs that are already connected."""
    encoded = pa.array(shingle_sets.values).dictionary_encode()
    encoded_sets = RaggedArray(encoded.indices.to_numpy(), shingle_sets.offsets)
    last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)
    for row, candidates in enumerate(neighbor_indices):
        candidates = candidates[roots[candidates] != roots[row]]
        if not len(candidates):
            continue
        last_seen_row[encoded_sets[row]] = row
        candidate_sets = encoded_sets.take(candidates)
        overlaps = candidate_sets.reduce(
            np.add, (last_seen_row[candidate_sets.values] == row).astype(np.int64)
        )
        matches = candidates[
            similarity.holds(overlaps, len(encoded_sets[row]), candidate_sets.lengths)
        ]
        for root in set(roots[matches].tolist()):
            yield root, roots[row]
            roots[roots == root] = roots[row]

"""Exact substring deduplication using sparse suffix arrays.

A window is a substring of the minimum match length. Its anchor is its minimizer, the short
substring with the lowest hash, so equal windows have the same anchor at the same offset. Adjacent
windows usually share an anchor and are merged into one span of text, called a piece.

1. Count anchors across the corpus and shuffle only the pieces with a repeated anchor, by anchor.
2. In each task, sort the suffixes that start at the anchors and the reversed prefixes that end
   there. The longest common prefixes (LCP) in both arrays identify exactly which windows are equal.
3. Salt skewed anchors to spread their pieces over several tasks. Each task emits one representative
   per distinct window; these are rekeyed by a longer string around the anchor and compared again.

Hashes only select candidates for comparison. Every removed match is verified byte for byte.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm import texts
from assaylake.llm.frames import (
    filter_by_ids,
    map_groups,
    deduplicate_by_id,
    small_batches,
    without,
)
from assaylake.llm.suffix_sort import sort_suffixes
from assaylake.llm.texts import PrefixHashes, RaggedArray
from assaylake.operators.joins import lookup
from assaylake.operators.sizing import materialize

PIECES_PER_BUCKET = 1_024

_BAND_SPLIT_FACTOR = 8
_PIECE_BATCH_SIZE = 4_096

# A row with a null `piece` is a confirmed duplicate span.
_PIECE_SCHEMA = "doc_id long, start long, end long, anchor long, piece binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, bucket_pieces: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single document. Matches never cross document boundaries. The result has
    `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`) and the `kept`
    bytes, which may end in the middle of a character.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1 or bucket_pieces < 2:
        raise ValueError("Expected min_bytes >= 1 and bucket_pieces >= 2.")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_bytes.alias("text"))
    )
    with small_batches(docs.sparkSession):
        spans = _find_repeated_spans(docs, _WindowMatcher(min_bytes), bucket_pieces)
    doc_spans = materialize(
        spans.groupBy("doc_id").agg(F.expr("collect_list(struct(start, end)) AS spans"))
    )

    spans_type = "array<struct<start: long, end: long>>"
    cleaned = (
        filter_by_ids(docs, doc_spans)
        .join(doc_spans.frame, "doc_id")
        .mapInArrow(
            _remove_spans, f"doc_id long, n_bytes long, spans {spans_type}, kept binary"
        )
    )
    unchanged = without(docs, doc_spans)
    return cleaned.union(
        unchanged.select("doc_id", F.length("text"), F.array().cast(spans_type), "text")
    )


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side logic for finding duplicate windows of `length` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: long enough to avoid chance matches, short enough for windows to share."""
        return min(max(self.length // 5, 16), self.length)

    @property
    def offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.anchor_bytes + 1

    def pieces(self, text: RaggedArray) -> dict[str, np.ndarray]:
        """Return each piece's `row`, anchor `key` and byte positions within that row's text."""
        hashes = texts.mix_hashes(PrefixHashes(text.values).windows(self.anchor_bytes))
        anchors = _leftmost_minima(hashes, self.offsets)
        stops = np.maximum(text.offsets[1:] - self.length + 1, text.offsets[:-1])
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        bounds = np.unique(np.concatenate([anchor_changes, text.offsets, stops]))
        rows = text.owners(bounds[:-1])
        is_valid = bounds[:-1] < stops[rows]
        first_windows = bounds[:-1][is_valid]
        last_windows = bounds[1:][is_valid] - 1
        rows = rows[is_valid]
        row_offsets = text.offsets[rows]
        return {
            "row": rows,
            "key": hashes[anchors[first_windows]].view(np.int64),
            "start": first_windows - row_offsets,
            "end": last_windows + self.length - row_offsets,
            "anchor": anchors[first_windows] - row_offsets,
        }

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's anchor keys.

        Periodic text produces runs of the same key; two per run are enough to detect the repeat.
        """
        for block in texts.iter_text_blocks(batches):
            pieces = self.pieces(texts.to_utf8_bytes(block["text"]))
            rows, keys = pieces["row"], pieces["key"]
            is_repeat = (keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1])
            keep_mask = np.ones(len(keys), bool)
            keep_mask[2:] = ~(is_repeat[1:] & is_repeat[:-1])
            offsets = np.searchsorted(rows[keep_mask], np.arange(block.num_rows + 1))
            key_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), keys[keep_mask]
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "keys": key_lists})

    def cut_pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the pieces with `repeated` anchors, deduplicating them within each block."""
        for block in texts.iter_text_blocks(batches):
            contents = block["text"].to_pylist()
            keys, counts = block["repeated"].flatten().sort(by="key").flatten()
            pieces = pa.record_batch(self.pieces(texts.to_utf8_bytes(block["text"])))
            piece_indices, key_indices = texts.find_in_sorted(
                keys.to_numpy(), pieces["key"].to_numpy()
            )
            pieces = pieces.take(piece_indices).append_column(
                "count", counts.take(key_indices)
            )
            rows, starts, ends = (
                pieces[name].to_numpy() for name in ("row", "start", "end")
            )
            first_seen: dict[bytes, int] = {}
            is_duplicate = np.zeros(len(rows), bool)
            for index, (row, start, end) in enumerate(
                zip(rows, starts, ends, strict=True)
            ):
                if (
                    first_index := first_seen.setdefault(
                        contents[row][start:end], index
                    )
                ) != index:
                    is_duplicate[first_index] = is_duplicate[index] = True
            unique_pieces = pieces.take(pa.array(first_seen.values(), pa.int64()))
            duplicate_spans = _merge_spans(pieces.filter(is_duplicate))
            for part, data in (
                (unique_pieces, list(first_seen)),
                (duplicate_spans, [None] * duplicate_spans.num_rows),
            ):
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(part["row"]),
                        **{name: part[name] for name in ("start", "end", "anchor")},
                        "piece": pa.array(data, pa.binary()),
                        **{name: part[name] for name in ("key", "count")},
                    }
                )

    def compare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return duplicate spans per bucket, plus representative pieces from `divided` buckets."""
        fields = ["doc_id", "start", "end", "anchor", "piece"]
        results = [batch.filter(batch["piece"].is_null()).select(fields)]
        batch = batch.filter(batch["piece"].is_valid())
        if batch.num_rows:
            doc_ids, starts, anchors = (
                batch[name].to_numpy() for name in ("doc_id", "start", "anchor")
            )
            text = texts.to_utf8_bytes(batch["piece"])
            is_duplicate, is_representative = self._equal_windows(
                text, anchors - starts, batch["bucket"].to_numpy()
            )
            is_representative &= batch["divided"].to_numpy(zero_copy_only=False)
            for mask in (is_duplicate, is_representative):
                rows = np.flatnonzero(mask.any(axis=0))
                span_starts = anchors[rows] - (
                    self.offsets - 1 - mask[::-1, rows].argmax(axis=0)
                )
                span_ends = anchors[rows] - mask[:, rows].argmax(axis=0) + self.length
                bounds = zip(
                    rows,
                    span_starts - starts[rows],
                    span_ends - starts[rows],
                    strict=True,
                )
                data = [
                    text[r][a:b].tobytes() if mask is is_representative else None
                    for r, a, b in bounds
                ]
                columns = [doc_ids[rows], span_starts, span_ends, anchors[rows], data]
                results.append(pa.record_batch(columns, results[0].schema))
        return pa.concat_batches(results)

    def _equal_windows(
        self, pieces: RaggedArray, prefix_lengths: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of duplicate and representative windows, by anchor offset and piece."""
        data = pieces.values
        anchors = pieces.offsets[:-1] + prefix_lengths
        suffix_lengths = pieces.lengths - prefix_lengths
        forward = sort_suffixes(data, anchors, suffix_lengths, buckets)
        backward = sort_suffixes(
            data[::-1], len(data) - anchors, prefix_lengths, buckets
        )
        is_duplicate, is_representative = np.zeros((2, self.offsets, len(pieces)), bool)
        equals_previous = np.zeros(len(pieces) + 1, bool)
        for offset in range(self.offsets):
            class_ids = forward.classes(self.length - offset) << 32 | backward.classes(
                offset
            )
            order = forward.order[np.argsort(class_ids[forward.order], kind="stable")]
            equals_previous[1:-1] = np.diff(class_ids[order]) == 0
            is_duplicate[offset, order] = equals_previous[:-1] | equals_previous[1:]
            is_representative[offset, order] = ~equals_previous[:-1]
            is_representative[offset] &= (prefix_lengths >= offset) & (
                suffix_lengths >= self.length - offset
            )
        return is_duplicate, is_representative


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans per `row`, taking other columns from the first span."""
    spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
    row_offsets = spans["row"].to_numpy().astype(np.int64) << 32
    max_ends = np.maximum.accumulate(row_offsets + spans["end"].to_numpy())
    is_boundary = np.ones(spans.num_rows + 1, bool)
    is_boundary[1:-1] = (row_offsets + spans["start"].to_numpy())[1:] > max_ends[:-1]
    ends = pa.array((max_ends - row_offsets)[is_boundary[1:]])
    return spans.filter(is_boundary[:-1]).drop_columns("end").append_column("end", ends)


def _find_repeated_spans(
    docs: DataFrame, matcher: _WindowMatcher, bucket_pieces: int
) -> DataFrame:
    doc_keys = materialize(
        docs.mapInArrow(matcher.list_anchors, "doc_id long, keys array<long>")
    ).frame
    anchors = _filter_duplicate_keys(
        doc_keys.select("doc_id", F.explode("keys").alias("key"))
    )
    repeated = F.collect_set(F.struct("key", "count")).alias("repeated")
    candidates = materialize(anchors.groupBy("doc_id").agg(repeated))
    pieces = (
        filter_by_ids(docs, candidates)
        .join(candidates.frame, "doc_id")
        .mapInArrow(matcher.cut_pieces, f"{_PIECE_SCHEMA}, key long, count long")
    )

    num_salts = F.ceil(F.col("count") / bucket_pieces)
    bucket = F.xxhash64("key", F.pmod(F.xxhash64("key", "doc_id", "start"), num_salts))
    span_dfs, band_width = [], matcher.offsets
    while True:
        bucketed = pieces.withColumns(
            {"bucket": bucket, "divided": num_salts > 1}
        ).drop("key", "count")
        compared = materialize(
            map_groups(
                bucketed, "bucket", matcher.compare, _PIECE_SCHEMA, _PIECE_BATCH_SIZE
            )
        )
        span_dfs.append(compared.frame.filter("piece IS NULL"))
        representatives = compared.frame.filter("piece IS NOT NULL")
        if representatives.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        band_width = math.ceil(band_width / _BAND_SPLIT_FACTOR)
        pieces = _filter_duplicate_keys(
            _split_into_bands(
                representatives, matcher.length, band_width, F.lit(len(span_dfs))
            )
        )


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs more than once and add that key's `count`."""
    counts = materialize(df.groupBy("key").count().filter("count > 1"))
    return lookup(df, counts, "key", "inner", ["doc_id"], counts=counts.frame)


def _split_into_bands(
    pieces: DataFrame, length: int, width: int, salt: Column
) -> DataFrame:
    """Split pieces into bands of `width` anchor offsets, keyed by the bytes their windows share."""
    bands = F.expr(
        f"sequence((anchor - end + {length}) div {width}, (anchor - start) div {width})"
    )
    banded = pieces.withColumn("band", F.explode(bands))
    max_start = F.col("anchor") - F.col("band") * width
    min_start = max_start - width + 1
    start = F.greatest(min_start, "start")
    end = F.least(max_start + length, "end")

    def slice_piece(low: Column, high: Column) -> Column:
        return F.substring(
            "piece", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")
        )

    return banded.select(
        "doc_id",
        start.alias("start"),
        end.alias("end"),
        "anchor",
        slice_piece(start, end).alias("piece"),
        F.xxhash64(salt, "band", slice_piece(max_start, min_start + length)).alias(
            "key"
        ),
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in texts.iter_text_blocks(batches):
        flat_spans = pa.RecordBatch.from_struct_array(block["spans"].flatten())
        spans = _merge_spans(
            flat_spans.append_column("row", block["spans"].value_parent_indices())
        )
        offsets = np.searchsorted(
            spans["row"].to_numpy(), np.arange(block.num_rows + 1)
        )
        starts, ends = (
            RaggedArray(spans[name].to_numpy(), offsets) for name in ("start", "end")
        )
        contents = block["text"].to_pylist()
        cleaned_texts = [
            b"".join(
                text[a:b]
                for a, b in zip([0, *span_ends], [*span_starts, None], strict=True)
            )
            for text, span_starts, span_ends in zip(contents, starts, ends, strict=True)
        ]
        structs = spans.select(["start", "end"]).to_struct_array()
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pa.array(map(len, contents), pa.int64()),
                "spans": pa.ListArray.from_arrays(offsets.astype(np.int32), structs),
                "kept": cleaned_texts,
            }
        )

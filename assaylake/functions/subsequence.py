"""String subsequence functions that Spark lacks, vectorized over batches with NumPy.

The longest common subsequence (LCS) uses the bit-vector recurrence of Crochemore, Iliopoulos,
Pinzon and Reid (2001). Each step advances every pair in the batch by one character.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
_HASH_BASE = 0x9E3779B97F4A7C15


class _Spans(NamedTuple):
    """Contiguous ranges of an array, stored as start offsets and lengths."""

    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def end_to_end(cls, lengths: np.ndarray) -> "_Spans":
        return cls(np.cumsum(lengths) - lengths, lengths)

    def chosen(self, indices: np.ndarray) -> "_Spans":
        return _Spans(self.starts[indices], self.lengths[indices])

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's span index and its position within that span."""
        span_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return (
            span_ids,
            np.arange(len(span_ids)) - _Spans.end_to_end(self.lengths).starts[span_ids],
        )


def _code_points(texts: pa.Array) -> tuple[np.ndarray, _Spans]:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )
    code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<u4")
    return code_points, _Spans.end_to_end(
        pc.utf8_length(texts).to_numpy().astype(np.int64)
    )


def _active_counts_by_step(lengths: np.ndarray) -> enumerate:
    """Pair each step with the number of lengths exceeding it; `lengths` must be descending."""
    return enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
    )


def _best_lcs_ratios(
    code_points: np.ndarray,
    short: _Spans,
    long: _Spans,
    sliding: bool,
    mask_dtype: type,
) -> np.ndarray:
    """Return the best LCS ratio per pair. Pairs must be sorted by descending `short` length."""
    pair_ids, positions = long.cells()
    chars = code_points[long.starts[pair_ids] + positions]
    patterns = short.chosen(pair_ids)
    masks = np.zeros(len(pair_ids), mask_dtype)
    for step, count in _active_counts_by_step(patterns.lengths):
        masks[:count][code_points[patterns.starts[:count] + step] == chars[:count]] |= (
            1 << step
        )

    window_pair_ids = np.arange(len(long.lengths))
    windows = _Spans.end_to_end(long.lengths)
    if sliding:
        # A window that starts (or, for a prefix, ends) on a non-matching character is never best.
        starts = np.flatnonzero(masks)
        ends = starts[positions[starts] + 1 < patterns.lengths[starts]]
        lengths = np.minimum(patterns.lengths, long.lengths[pair_ids] - positions)[
            starts
        ]
        window_pair_ids = pair_ids[np.append(starts, ends)]
        windows = _Spans(
            np.append(starts, ends - positions[ends]),
            np.append(lengths, positions[ends] + 1),
        )

    order = np.argsort(-windows.lengths)
    window_pair_ids = window_pair_ids[order]
    windows = windows.chosen(order)
    unmatched = ~np.zeros(len(order), mask_dtype)
    for step, count in _active_counts_by_step(windows.lengths):
        active = unmatched[:count]
        matches = active & masks[windows.starts[:count] + step]
        active[:] = (active + matches) | (active - matches)

    lcs_lengths = np.bitwise_count(~unmatched).astype(np.int64)
    best = np.zeros(len(long.lengths))
    np.maximum.at(
        best,
        window_pair_ids,
        200
        * lcs_lengths
        / np.maximum(short.lengths[window_pair_ids] + windows.lengths, 1),
    )
    return best


def _compute_lcs_ratios(left: pa.Array, right: pa.Array, sliding: bool) -> pa.Array:
    valid = pc.and_(left.is_valid(), right.is_valid()).to_numpy(zero_copy_only=False)
    code_points, spans = _code_points(
        pa.concat_arrays([left.filter(valid), right.filter(valid)])
    )
    rows = np.tile(np.flatnonzero(valid), 2)
    paired_spans = spans.chosen(np.roll(np.arange(len(rows)), len(rows) // 2))
    shorter = np.flatnonzero(spans.lengths <= paired_spans.lengths)
    shorter = shorter[np.argsort(-spans.lengths[shorter])]
    needs_bigint = spans.lengths[shorter] > _WORD_BITS

    best = np.zeros(len(valid))
    for indices, dtype in (
        (shorter[~needs_bigint], np.uint64),
        (shorter[needs_bigint], object),
    ):
        ratios = _best_lcs_ratios(
            code_points,
            spans.chosen(indices),
            paired_spans.chosen(indices),
            sliding,
            dtype,
        )
        np.maximum.at(best, rows[indices], ratios)
    return pa.array(best, mask=~valid)


def subsequence_ratio(left: Column, right: Column, sliding: bool = False) -> Column:
    """Return 200 * LCS length / combined length, or null if either string is null.

    With `sliding`, return the best ratio between the shorter string and a sliding window of the
    same length over the longer one, including partial windows at both ends.
    """

    def compute_ratios(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return _compute_lcs_ratios(left_texts, right_texts, sliding)

    return F.arrow_udf(compute_ratios, "double")(left, right)


def deletion_hashes(text: Column) -> Column:
    """Return the hash of a string, followed by the hash of each single-character deletion in order.

    Each is computed in constant time from the polynomial hashes of a prefix and a suffix.
    """

    def compute_hashes(texts: pa.Array) -> pa.Array:
        code_points, spans = _code_points(texts.fill_null(""))
        rows, positions = spans.cells()
        terms = (code_points + np.uint64(1)) * np.uint64(
            _HASH_BASE
        ) ** positions.astype(np.uint64)
        sums = np.cumulative_sum(terms, include_initial=True)
        start_sums = sums[spans.starts]
        end_sums = sums[spans.starts + spans.lengths]
        suffix_hashes = (end_sums[rows] - sums[1:]) * np.uint64(
            pow(_HASH_BASE, -1, 2**_WORD_BITS)
        )
        hashes = np.insert(
            sums[:-1] - start_sums[rows] + suffix_hashes,
            spans.starts,
            end_sums - start_sums,
        )
        offsets = np.cumulative_sum(
            spans.lengths + 1, dtype=np.int32, include_initial=True
        )
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    return F.arrow_udf(compute_hashes, "array<long>")(text)

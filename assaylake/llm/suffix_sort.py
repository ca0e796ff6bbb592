"""Sparse suffix sorting using mergesort and polynomial prefix hashes.

Two suffixes are compared by binary searching their hashes for the longest common prefix (LCP), then
comparing the next byte. The final order and LCP values are verified against the raw bytes; if a
hash collision corrupted the result, the sort is repeated with byte comparisons.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assaylake.llm.texts import PrefixHashes

_LcpExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (`order`) and each one's LCP length with its predecessor (`common`).

    `common` is -1 for the first suffix of each group.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, by group and first `length` bytes."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


class _Suffixes:
    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        window_size = int(lengths.max()) + 1
        self.data = np.concatenate([data, np.zeros(window_size, np.uint8)])
        self.starts, self.lengths = starts, lengths
        self.hashes = PrefixHashes(self.data)
        self.prefixes = sliding_window_view(self.data, window_size)

    def common_by_hashes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + 2**bit, max_lcp)
            left_hashes, right_hashes = (
                self.hashes.between(start, start + candidate)
                for start in (left_starts, right_starts)
            )
            lcp = np.where(left_hashes == right_hashes, candidate, lcp)
        return lcp

    def common_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differs = self.prefixes[self.starts[left]] != self.prefixes[self.starts[right]]
        differs[
            np.arange(len(left)), np.minimum(self.lengths[left], self.lengths[right])
        ] = True
        return differs.argmax(axis=1)

    def compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare suffix pairs: negative if `left` sorts first, 0 if equal, otherwise positive."""

        def next_byte(indices: np.ndarray) -> np.ndarray:
            byte = self.data[self.starts[indices] + lcp].astype(np.int16)
            return np.where(lcp < self.lengths[indices], byte, -1)

        return next_byte(left) - next_byte(right)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> SuffixArray:
    """Sort the suffixes `data[start:start + length]` per group. `groups` must be ascending."""
    suffixes = _Suffixes(data, starts, lengths)
    same_group = groups[1:] == groups[:-1]
    for lcp_fn in (suffixes.common_by_hashes, suffixes.common_by_bytes):
        order = _mergesort(suffixes, groups, lcp_fn)
        left, right = order[:-1], order[1:]
        lcp = lcp_fn(left, right)
        verified = lcp == suffixes.common_by_bytes(left, right)
        if (verified & (suffixes.compare(left, right, lcp) <= 0))[same_group].all():
            break
    return SuffixArray(order, np.concatenate([[-1], np.where(same_group, lcp, -1)]))


def _mergesort(
    suffixes: _Suffixes, groups: np.ndarray, lcp_fn: _LcpExtensionFn
) -> np.ndarray:
    """Sort all groups at once with a bottom-up mergesort over runs of 1, 2, 4, ... suffixes.

    Binary search finds each right-run suffix's insertion point in the left run, so a level takes
    a few vectorized operations rather than a loop over suffixes.
    """
    order = np.arange(len(groups))
    index_in_group = order - np.searchsorted(groups, groups)
    for level in range(int(index_in_group.max()).bit_length()):
        run_length = 2**level
        right_indices = np.flatnonzero(index_in_group & run_length)
        left_starts = right_indices - index_in_group[right_indices] % (2 * run_length)
        right_suffixes = order[right_indices]
        insert_offsets = np.zeros_like(right_indices)
        for stride in [*(run_length >> shift for shift in range(1, level + 1)), 1]:
            probe = order[left_starts + insert_offsets + stride - 1]
            insert_offsets += stride * (
                suffixes.compare(probe, right_suffixes, lcp_fn(probe, right_suffixes))
                <= 0
            )
        sort_keys = 2 * np.arange(len(order)) + 1
        sort_keys[right_indices] = 2 * (left_starts + insert_offsets)
        order = order[np.argsort(sort_keys, kind="stable")]
    return order

"""Vectorized hashing of bytes, words and n-grams over texts stored as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text processed per block. Intermediate arrays are a few dozen times larger, and texts are
# never split, so task memory scales with the larger of this value and the longest text.
BLOCK_BYTES = 512 * 1024

_BASE = 0x9E3779B97F4A7C15
# Modulo 2**64, some very long patterns collide for every base, so long words use xxHash instead.
_LONG_WORD_BYTES = 128


@dataclass(frozen=True)
class RaggedArray:
    """Flattened variable-length sequences: sequence i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate ragged arrays in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each position in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def reduce(self, ufunc: np.ufunc, terms: np.ndarray) -> np.ndarray:
        """Reduce `terms` (one per value) within each sequence, returning 0 for empty sequences."""
        is_nonempty = self.lengths > 0
        reduced = ufunc.reduceat(terms, self.offsets[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def as_sets(self) -> RaggedArray:
        """Return a copy with each sequence sorted and deduplicated."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for sequence in sorted_array:
            sequence.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_array.values[1:] != sorted_array.values[:-1]
        is_first[self.offsets] = True
        indices = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            sorted_array.values[indices], np.searchsorted(indices, self.offsets)
        )


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, for hashing any range in constant time."""

    def __init__(self, values: np.ndarray):
        terms = np.add(values, 1, dtype=np.uint64)
        terms *= _powers(_BASE, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = _powers(pow(_BASE, -1, 2**64), len(values) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the position-independent hash of each range."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` values."""
        return self.between(slice(None, -length), slice(length, None))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that each input bit affects all 64 output bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def random_odd_multipliers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Generate random 64-bit multipliers, made odd so that each permutes the hash space."""
    return rng.integers(2**64, size=shape, dtype=np.uint64) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_array`, and their positions in it."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    matches = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy byte view of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letter bytes."""
    return (data | 0x20) - ord("a") < 26


def _hash_byte_runs(text: RaggedArray, in_word: np.ndarray) -> RaggedArray:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = PrefixHashes(text.values).between(starts, ends)
    for index in np.flatnonzero(ends - starts > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            text.values[starts[index] : ends[index]]
        )
    return RaggedArray(mix_hashes(hashes), np.searchsorted(starts, text.offsets))


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace and hash each token without normalizing it."""
    text = to_utf8_bytes(texts)
    return _hash_byte_runs(text, ~is_space(text.values))


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash lowercased words, treating whitespace, symbols and punctuation as delimiters."""
    text = to_utf8_bytes(pc.utf8_lower(texts))
    data = text.values
    in_word = is_letter(data) | (data - ord("0") < 10) | (data >= 0x80)
    # UTF-8 leading bytes of Latin-1 symbols (C2) and general and CJK punctuation (E2 80, E3 80).
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data | 1 == 0xE3)
    in_word[symbol_starts[:, None] + np.arange(2)] = False
    in_word[punct_starts[data[punct_starts + 1] == 0x80, None] + np.arange(3)] = False
    return _hash_byte_runs(text, in_word)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash all n-grams of `size` words. Shorter texts give one shingle, or none without words."""
    lengths = words.lengths
    widths = np.minimum(lengths, size)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = PrefixHashes(words.values).between(
        starts, starts + np.repeat(widths, counts)
    )
    return RaggedArray(mix_hashes(hashes), lengths_to_offsets(counts))


def _block_slices(texts: pa.Array, block_bytes: int) -> list[slice]:
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // block_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(bounds)]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly `block_bytes` bytes in the `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in _block_slices(batch["text"], block_bytes)
    )


def per_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to blocks of valid UTF-8 texts as an Arrow UDF.

    The UDF is marked nondeterministic only so that filtering on it does not evaluate it twice.
    """

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        blocks = _block_slices(texts, BLOCK_BYTES)
        return pa.concat_arrays([func(texts[rows]) for rows in blocks])

    udf = F.arrow_udf(apply_to_blocks, return_type).asNondeterministic()
    return udf(F.make_valid_utf8(text))

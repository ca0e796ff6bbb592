"""Text tokenization with a word cache, so each distinct word is tokenized only once.

Texts are split before whitespace that ends a word and before punctuation that follows a letter.
Common byte-level and word-level BPE tokenizers split at the same boundaries, so the token ids are
identical to those of the unsplit text.
"""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assaylake.llm import texts
from assaylake.llm.texts import PrefixHashes, RaggedArray

_WORD_CACHE_BYTES = 80 * 1024 * 1024
_WORDS_PER_CALL = 256
_PLAIN_WORD_PATTERN = r"^[ \n]\pL+$"


def _to_string_array(utf8: RaggedArray) -> pa.Array:
    buffers = pa.py_buffer(utf8.offsets), pa.py_buffer(utf8.values)
    return pa.LargeStringArray.from_buffers(len(utf8), *buffers)


class _RaggedArrayBuffer:
    def __init__(self, type_code: str):
        self._values = array(type_code)
        self._offsets = array("q", [0])

    @property
    def nbytes(self) -> int:
        return sum(part.itemsize * len(part) for part in (self._values, self._offsets))

    def extend(self, rows: RaggedArray) -> None:
        self._offsets.frombytes((len(self._values) + rows.offsets[1:]).tobytes())
        self._values.frombytes(rows.values.tobytes())

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray(np.asarray(self._values), np.asarray(self._offsets)).take(
            indices
        )


class _WordCache:
    """Cache of token ids by word, stored in flat arrays that use a fraction of a dict's memory."""

    def __init__(self) -> None:
        self._words = _RaggedArrayBuffer("B")
        self._ids = _RaggedArrayBuffer("I")
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes
            for part in (self._words, self._ids, self._hashes, self._entries)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of distinct `words`, encoding and storing any cache misses."""
        utf8 = texts.to_utf8_bytes(words)
        hashes = PrefixHashes(utf8.values).between(utf8.offsets[:-1], utf8.offsets[1:])
        order = np.argsort(hashes)
        found, positions = texts.find_in_sorted(self._hashes, hashes[order])
        rows = order[found]
        candidates = self._entries[positions]
        is_hit = np.asarray(
            pc.equal(words.take(rows), _to_string_array(self._words.take(candidates)))
        )
        entries = np.full(len(words), -1)
        entries[rows[is_hit]] = candidates[is_hit]

        misses = order[entries[order] < 0]
        entries[misses] = len(self._entries) + np.arange(len(misses))
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._entries = np.insert(self._entries, insert_positions, entries[misses])
        new_words = words.take(misses)
        self._words.extend(texts.to_utf8_bytes(new_words))
        self._ids.extend(encode(new_words))
        return self._ids.take(entries)


class CachingEncoder:
    """Tokenizer with a bounded word cache. With `split_words=False`, texts are encoded whole."""

    def __init__(self, tokenizer_json: str, split_words: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut, self._known = split_words, _WordCache()

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if split_words and suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def encode(self, block: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if self._known.nbytes > _WORD_CACHE_BYTES:
            self._known = _WordCache()
        utf8 = texts.to_utf8_bytes(block)
        boundaries = _find_word_boundaries(utf8) if self._cut else utf8.offsets
        words = _to_string_array(
            RaggedArray(utf8.values, boundaries)
        ).dictionary_encode()
        ids = self._known.ids_of(words.dictionary, self._encode_each).take(
            words.indices.to_numpy()
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, utf8.offsets)]
        )

    def _encode_each(self, words: pa.Array) -> RaggedArray:
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self._ends_word.any()
        )
        parts = self._encode_together(words.filter(is_plain)), self._encode_apart(
            words.filter(~is_plain)
        )
        inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        return RaggedArray.joined(parts).take(inverse_order)

    def _encode_apart(self, words: pa.Array) -> RaggedArray:
        ids, offsets = array("I"), array("q", [0])
        for word in words.to_pylist():
            ids.fromlist(
                self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return RaggedArray(np.asarray(ids), np.asarray(offsets))

    def _encode_together(self, words: pa.Array) -> RaggedArray:
        """Encode concatenated words to halve the cost, then split after each end-of-word token."""
        utf8 = texts.to_utf8_bytes(words)
        chunk_offsets = np.append(utf8.offsets[:-1:_WORDS_PER_CALL], utf8.offsets[-1])
        ids = self._encode_apart(
            _to_string_array(RaggedArray(utf8.values, chunk_offsets))
        ).values
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._encode_apart(words)
        return RaggedArray(ids, np.append(0, word_ends))


def _find_word_boundaries(utf8: RaggedArray) -> np.ndarray:
    data = utf8.values
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_punctuation = np.logical_or.reduce([data[1:] == mark for mark in b".,;:!?"])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & texts.is_space(data[1:])
    is_boundary[1:-1] |= texts.is_letter(data[:-1]) & is_punctuation
    is_boundary[utf8.offsets] = True
    return np.flatnonzero(is_boundary)

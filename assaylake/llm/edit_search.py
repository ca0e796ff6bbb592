"""Approximate passage search by word-level edit distance, using CGK embedding and bit sampling.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence: each
step emits the current word, and a random bit derived from the word and step decides whether to
advance. The walks of two sequences tend to resynchronize after an edit, so a small edit distance
maps to a small Hamming distance. As in Zhang and Zhang's EmbedJoin (2017), a few sampled steps form
a hash key, and many walks and samples are used. Collisions are verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from assaylake.llm import texts
from assaylake.llm.frames import group_slices
from assaylake.llm.texts import PrefixHashes, RaggedArray

# Longer items are split into passages. If an item is within the edit rate, so is some passage.
PASSAGE_WORDS = 128

_KEYS_PER_WALK = 4
_STEPS_PER_KEY = (4, 3, 2, 1)
_MAX_WALKS = 128
_WALKS_PER_ATTEMPT = 8
_WINDOW_BATCH_SIZE = 1_024
_MAX_NGRAM_SIZE = 3
_FILTER_BITS = 22


@dataclass(frozen=True)
class RandomWalks:
    """Random walks over windows of `size` words, with the sampled steps that form hash keys."""

    size: int
    coins: np.ndarray
    sampled: np.ndarray
    factors: np.ndarray

    @classmethod
    def drawn(
        cls, rng: np.random.Generator, size: int, num_walks: int, steps_per_key: int
    ) -> RandomWalks:
        """Generate walks of two steps per word. Each key samples one step per walk segment."""
        shape = (num_walks, _KEYS_PER_WALK, steps_per_key)
        num_steps = 2 * size
        sampled_steps = (
            (np.arange(steps_per_key) + rng.random(shape)) * num_steps / steps_per_key
        )
        step_multipliers = texts.random_odd_multipliers(rng, num_walks, num_steps)
        return cls(
            size,
            step_multipliers,
            sampled_steps.astype(int),
            texts.random_odd_multipliers(rng, *shape),
        )

    def __len__(self) -> int:
        return len(self.coins)

    def __getitem__(self, index: slice) -> RandomWalks:
        return RandomWalks(
            self.size, self.coins[index], self.sampled[index], self.factors[index]
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return CGK embeddings indexed by (step, walk, window), zero-padded past a window's end."""
        num_steps = self.coins.shape[1]
        padded = np.pad(windows, ((0, 0), (0, num_steps - self.size))).ravel()
        positions = np.tile(np.arange(len(windows)) * num_steps, (len(self), 1))
        embeddings = np.empty((num_steps, *positions.shape), np.uint64)
        for step, words in enumerate(embeddings):
            padded.take(positions, out=words, mode="clip")
            positions += (words * self.coins[:, step, None] >> 63).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return hash keys indexed by (walk, key, window)."""
        samples = self.embed(windows)[self.sampled, np.arange(len(self))[:, None, None]]
        return ((samples + 1) * self.factors[..., None]).sum(axis=2)


def calibrate_walks(
    size: int, edits: int, recall: float, rng: np.random.Generator
) -> RandomWalks:
    """Add walks until they reach `recall` on simulated passages with the maximum allowed edits.

    Retries with shorter keys if the walk limit is reached. Exact matches are always found.
    """
    trials = math.ceil(5 / (1 - recall))
    items = texts.random_odd_multipliers(rng, trials, size)
    windows = _apply_random_edits(
        np.hstack([items, texts.random_odd_multipliers(rng, trials, edits)]), edits, rng
    )
    for steps_per_key in _STEPS_PER_KEY:
        walks = RandomWalks.drawn(rng, size, _MAX_WALKS, steps_per_key)
        missed = np.arange(trials)
        for num_walks in range(_WALKS_PER_ATTEMPT, _MAX_WALKS + 1, _WALKS_PER_ATTEMPT):
            new_walks = walks[num_walks - _WALKS_PER_ATTEMPT : num_walks]
            collisions = new_walks.keys(items[missed]) == new_walks.keys(
                windows[missed, :size]
            )
            missed = missed[~collisions.any(axis=(0, 1))]
            if len(missed) <= (1 - recall) * trials / 2:
                return walks[:num_walks]
    raise ValueError(
        f"No number of walks finds {recall:.1%} of {edits} edits in {size} words."
    )


def _apply_random_edits(
    passages: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `edits` random word deletions, insertions or substitutions to each row."""
    num_rows, width = passages.shape
    columns = np.arange(width)
    for _ in range(edits):
        position = rng.integers(width - edits, size=(num_rows, 1))
        shift = rng.integers(-1, 2, size=(num_rows, 1))
        source = np.clip(columns + shift * (columns >= position), 0, width - 1)
        is_new = (columns == position) & (shift <= 0)
        shifted = np.take_along_axis(passages, source, axis=1)
        passages = np.where(
            is_new, texts.random_odd_multipliers(rng, num_rows, 1), shifted
        )
    return passages


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`.

    Uses Myers's bit-vector algorithm (1999): `vp`/`vn` and `hp`/`hn` are the positive/negative
    vertical and horizontal deltas, and `d0` flags zero diagonal deltas.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = 2 ** len(pattern) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


class _FixedLengthPassageIndex:
    """A hash key index over passages of the same length."""

    def __init__(
        self, item_ids: np.ndarray, passages: np.ndarray, edits: int, walks: RandomWalks
    ):
        self.item_ids = item_ids
        self.passages = passages
        self.edits = edits
        self.walks = walks
        self.size = walks.size
        self.gram = min(self.size // (edits + 1), _MAX_NGRAM_SIZE)
        words = RaggedArray(passages.ravel(), np.arange(len(passages) + 1) * self.size)
        self.grams = np.unique(texts.shingles(words, self.gram).values)
        batches = np.array_split(passages, len(passages) // _WINDOW_BATCH_SIZE + 1)
        keys = np.concatenate([walks.keys(batch) for batch in batches], axis=2).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holders = (order % len(passages)).astype(np.int32)

    def window_starts(self, ngram_positions: np.ndarray) -> np.ndarray:
        """Return candidate window starts, given the positions of n-grams shared with any passage.

        Each edit changes at most n of a passage's n-grams, so skipping windows that share fewer
        than the remainder introduces no false negatives.
        """
        min_shared = self.size - self.gram + 1 - self.gram * self.edits
        last_positions = ngram_positions[min_shared - 1 :]
        earliest_starts = np.maximum(
            last_positions + self.gram - self.size - self.edits, 0
        )
        counts = np.maximum(
            ngram_positions[: len(last_positions)] - earliest_starts + 1, 0
        )
        return np.unique(texts.concat_ranges(earliest_starts, counts))

    def matches(
        self, words: RaggedArray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item id, edit distance) for verified matches of the windows at `starts`."""
        rows = words.owners(starts)
        positions = starts[:, None] + np.arange(self.size)
        in_bounds = positions < words.offsets[rows + 1, None]
        keys = self.walks.keys(
            words.values.take(positions, mode="clip") * in_bounds
        ).ravel()
        hits, bucket_starts = texts.find_in_sorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys[hits], side="right") - bucket_starts
        candidates = self.holders[texts.concat_ranges(bucket_starts, counts)].astype(
            np.int64
        )
        pairs = np.unique(
            candidates * len(starts) + np.repeat(hits % len(starts), counts)
        )
        passages, windows = np.divmod(pairs, len(starts))
        for group in group_slices(passages * len(words) + rows[windows]):
            passage = passages[group.start]
            first = windows[group.start]
            last = windows[group.stop - 1]
            row = rows[first]
            begin = max(starts[first] - self.size - self.edits, words.offsets[row])
            end = min(starts[last] + 2 * self.size + self.edits, words.offsets[row + 1])
            distance = substring_edit_distance(
                self.passages[passage].tolist(), words.values[begin:end].tolist()
            )
            if distance <= self.edits:
                yield int(row), int(self.item_ids[passage]), distance


class ItemIndex:
    """An index for finding approximate matches of a block of items in texts."""

    def __init__(
        self,
        item_ids: Sequence[int],
        items: RaggedArray,
        edit_rate: float,
        recall: float,
        seed: int,
    ):
        passages_by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item_id, words in zip(item_ids, items, strict=True):
            if len(words):
                for passage in np.array_split(
                    words, math.ceil(len(words) / PASSAGE_WORDS)
                ):
                    passages_by_size.setdefault(len(passage), []).append(
                        (item_id, passage)
                    )
        self.sizes = []
        self.may_be_gram = np.zeros(2**_FILTER_BITS, bool)
        for size, entries in passages_by_size.items():
            edits = math.floor(size * edit_rate + 1e-9)
            walks = calibrate_walks(
                size, edits, recall, np.random.default_rng([seed, size])
            )
            self.sizes.append(
                _FixedLengthPassageIndex(
                    *map(np.array, zip(*entries, strict=True)), edits, walks
                )
            )
            self.may_be_gram[self.sizes[-1].grams >> 64 - _FILTER_BITS] = True

    def search(self, words: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item id, edit distance) for each match. Results may contain duplicates."""
        hashes = PrefixHashes(words.values)
        candidates = {}
        for ngram_size in {index.gram for index in self.sizes}:
            ngrams = texts.mix_hashes(hashes.windows(ngram_size))
            positions = np.flatnonzero(self.may_be_gram[ngrams >> 64 - _FILTER_BITS])
            candidates[ngram_size] = positions, ngrams[positions]
        for index in self.sizes:
            positions, ngrams = candidates[index.gram]
            starts = index.window_starts(
                positions[texts.find_in_sorted(index.grams, ngrams)[0]]
            )
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                yield from index.matches(
                    words, starts[offset : offset + _WINDOW_BATCH_SIZE]
                )

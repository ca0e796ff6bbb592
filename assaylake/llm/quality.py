"""A fastText-style quality classifier using supervised subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words, bigrams
and character n-grams are hashed into an embedding table. A document's embeddings are averaged, and
a softmax layer maps the result to probabilities. Both are trained by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from assaylake.llm import texts
from assaylake.llm.texts import PrefixHashes, RaggedArray
from assaylake.llm.training import SAMPLE_BYTES, SAMPLE_ROWS, sample_labelled_texts

BUCKET_BITS = 18
CHAR_NGRAM_SIZES = (3, 4)

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_NUM_META_TOKENS = 64
_DOUBLED, _SINGLE, _SEEN, _FRESH, _LENGTH = range(2**BUCKET_BITS, 2**BUCKET_BITS + 5)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings and a two-class softmax layer; 8 MB regardless of corpus size."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text. Null is scored as an empty string.

        Rows are scored independently, so ids, duplicates and other columns have no effect.
        """
        # The layers are linear, so tasks only need each bucket's contribution to the log-odds.
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])

        def predict_proba(block: pa.Array) -> pa.Array:
            means = [
                group.reduce(np.add, log_odds[group.values].astype(float))
                / np.maximum(group.lengths, 1)
                for group in _features(block)
            ]
            return pa.array(0.5 + 0.5 * np.tanh(np.mean(means, axis=0) / 2))

        return texts.per_text(predict_proba, "double", text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    dimensions: int = 8,
    steps: int = 24_000,
    learning_rate: float = 0.5,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier that predicts from text alone whether a document's `label` is positive.

    Runs `steps` single-document SGD updates on a seeded sample of at most `max_rows` labelled
    documents and `max_bytes` of text. Null labels are ignored, and the maximum is used if a
    document has several. With no labelled documents, the model scores every text 0.5.
    """
    sample, targets = sample_labelled_texts(
        docs, labels, label, max_rows, max_bytes, seed
    )
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS + _NUM_META_TOKENS, dimensions), np.float32)
    output = rng.standard_normal((dimensions, 2), np.float32)
    if not len(targets):
        return QualityModel(embeddings, output)

    bags = _build_weighted_bags(sample)
    # Divide each bucket's step by its RMS weight in the sample so frequent buckets do not dominate.
    mean_squares = np.zeros(len(embeddings), np.float32)
    for buckets, weights in bags:
        mean_squares[buckets] += weights**2 / len(bags)
    step_scale = 1 / np.sqrt(mean_squares + 1e-6)
    epochs = [rng.permutation(len(bags)) for _ in range(steps // len(bags) + 1)]
    for step, doc_index in enumerate(np.concatenate(epochs)[:steps].tolist()):
        buckets, weights = bags[doc_index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        logits = doc_vector @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[int(targets[doc_index] > 0)] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(
            weights * step_scale[buckets], output @ error
        )
        output -= np.outer(doc_vector, error) / (1 + doc_vector @ doc_vector)
    return QualityModel(embeddings, output)


def _build_weighted_bags(sample: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their weights in its average embedding."""
    bags = []
    for block in texts.iter_text_blocks([pa.record_batch({"text": sample})]):
        for feature_groups in zip(*_features(block["text"]), strict=True):
            sizes = np.array([len(group) for group in feature_groups])
            weights = np.repeat(1 / (len(feature_groups) * np.maximum(sizes, 1)), sizes)
            buckets, inverse = np.unique(
                np.concatenate(feature_groups), return_inverse=True
            )
            bags.append(
                (
                    buckets.astype(np.int32),
                    np.bincount(inverse, weights).astype(np.float32),
                )
            )
    return bags


def _features(block: pa.Array) -> list[RaggedArray]:
    """Return each text's buckets by feature group. Groups are weighted equally in the average."""
    words = texts.hash_whitespace_tokens(block)
    bigrams = texts.shingles(words, 2)
    hashed = [words, bigrams, *_extract_char_ngrams(block)]
    return [*map(_hashes_to_buckets, hashed), *_extract_meta_tokens(words, bigrams)]


def _hashes_to_buckets(hashes: RaggedArray) -> RaggedArray:
    buckets = (hashes.values * _HASH_MULTIPLIER) >> (64 - BUCKET_BITS)
    return RaggedArray(buckets.view(np.int64), hashes.offsets)


def _extract_char_ngrams(block: pa.Array) -> list[RaggedArray]:
    """Hash the code point n-grams within words, using adjacent whitespace as boundary markers."""
    space = pa.scalar(" ", block.type)
    empty = pa.scalar("", block.type)
    text = texts.to_utf8_bytes(
        pc.binary_join_element_wise(space, block.fill_null(""), space, empty)
    )
    hashes = PrefixHashes(text.values)
    char_offsets = np.flatnonzero(np.append(text.values & 0xC0 != 0x80, True))
    in_word = ~texts.is_space(text.values[char_offsets[:-1]])
    feature_groups = []
    for size in CHAR_NGRAM_SIZES:
        count = max(len(in_word) - size + 1, 0)
        interior_in_word = np.logical_and.reduce(
            [in_word[i : i + count] for i in range(1, size - 1)]
        )
        ngram_starts = np.flatnonzero(interior_in_word)
        begin = char_offsets[ngram_starts]
        end = char_offsets[ngram_starts + size]
        feature_groups.append(
            RaggedArray(
                hashes.between(begin, end), np.searchsorted(begin, text.offsets)
            )
        )
    return feature_groups


def _extract_meta_tokens(words: RaggedArray, bigrams: RaggedArray) -> list[RaggedArray]:
    """Encode signals lost by averaging: consecutive repeated words, repeated bigrams and length."""
    is_repeat = np.zeros(len(words.values) + 1, bool)
    is_repeat[1:-1] = words.values[1:] == words.values[:-1]
    is_repeat[words.offsets] = False
    distinct_ends = np.repeat(
        bigrams.offsets[:-1] + bigrams.as_sets().lengths, bigrams.lengths
    )
    is_distinct = np.arange(len(bigrams.values)) < distinct_ends
    log_lengths = np.log2(words.lengths + 1).astype(np.int64)
    return [
        RaggedArray(np.where(is_repeat[:-1], _DOUBLED, _SINGLE), words.offsets),
        RaggedArray(np.where(is_distinct, _FRESH, _SEEN), bigrams.offsets),
        RaggedArray(_LENGTH + log_lengths, np.arange(len(words) + 1)),
    ]

"""Toxicity grading with cumulative-link ordinal regression on sparse word counts.

Based on McCullagh, "Regression Models for Ordinal Data" (1980): P(grade > j) = sigmoid(w.x - t_j),
with one weight vector w shared by all ordered thresholds t_j. Weights are non-negative and counts
are not length-normalized, so padding a text with harmless words cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from assaylake.llm import texts
from assaylake.llm.texts import RaggedArray
from assaylake.llm.training import SAMPLE_BYTES, SAMPLE_ROWS, sample_balanced_texts

# Critical value of the likelihood-ratio test for a word at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_MIN_THRESHOLD_GAP = 1e-3
_ITERATIONS = 1_500


@dataclass(frozen=True)
class _SparseTermMatrix:
    """Sparse document-term matrix of log2(1 + count) values."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, blocks: Sequence[RaggedArray], vocabulary: np.ndarray
    ) -> _SparseTermMatrix:
        terms = RaggedArray.joined(
            [_lookup_term_indices(words, vocabulary) for words in blocks]
        )
        width = max(len(vocabulary), 1)
        rows = np.repeat(np.arange(len(terms)), terms.lengths)
        flat_indices, counts = np.unique(
            rows * width + terms.values, return_counts=True
        )
        return cls(
            *np.divmod(flat_indices, width),
            np.log2(1 + counts),
            (len(terms), len(vocabulary)),
        )

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.shape[0])

    def per_term(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, self.values * weights[self.rows], self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: sorted word hashes, their weights, observed grades and grade thresholds."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str = "text") -> Column:
        """Score each full text, returning a struct of the expected `severity`, the median `grade`
        and the `probability` of a grade above 0.

        Null is treated as empty text, which has no features and gets the lowest severity. Rows are
        scored independently, so ids, duplicates and other columns do not affect the result.
        """
        return texts.per_text(
            self._assess, "severity double, grade int, probability double", text
        )

    def _assess(self, block: pa.Array) -> pa.Array:
        scores = _SparseTermMatrix.of(
            [texts.hash_normalized_words(block)], self.vocabulary
        ).per_text(self.weights)
        exceedance_probs = _sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
        median = self.grades[(exceedance_probs >= 0.5).sum(axis=1)].astype(np.int32)
        fields = [grade_probs @ self.grades, median, grade_probs @ (self.grades > 0)]
        return pa.StructArray.from_arrays(fields, ["severity", "grade", "probability"])


def drop_toxic(docs: DataFrame, model: ToxicityModel, max_grade: int = 0) -> DataFrame:
    """Keep rows whose toxicity grade is at most `max_grade`, preserving all columns."""
    return docs.filter(model.assess()["grade"] <= max_grade)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_terms: int = 4_096,
    lasso: float = 0.1,
    ridge: float = 0.003,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the integer grades in `label_col`, where 0 is non-toxic; a 0/1 flag is two grades.

    The model is fitted on a seeded sample of at most `max_rows` labelled documents and `max_bytes`
    of text, and keeps at most `max_terms` words. Toxic texts are rare, so they are oversampled to
    at most half of the sample, and the likelihood is reweighted to the true class proportions.

    Null labels are ignored, and a document with several labels gets the highest. With only one
    observed grade, the model always predicts that grade; with none, it predicts grade 0.
    """
    sample, targets, sample_weights = sample_balanced_texts(
        docs, labels, label_col, max_rows, max_bytes, seed
    )
    grades, levels = np.unique(targets if len(targets) else [0], return_inverse=True)
    if len(grades) == 1:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), grades, np.empty(0))
    blocks = texts.iter_text_blocks([pa.record_batch({"text": sample})])
    words = [texts.hash_normalized_words(block["text"]) for block in blocks]
    vocabulary = _select_vocabulary(words, levels > 0, max_terms)
    weights, thresholds = _fit_ordinal_regression(
        _SparseTermMatrix.of(words, vocabulary), levels, sample_weights, lasso, ridge
    )
    return ToxicityModel(
        vocabulary[weights > 0], weights[weights > 0], grades, thresholds
    )


def _lookup_term_indices(words: RaggedArray, vocabulary: np.ndarray) -> RaggedArray:
    """Map each text's words to indices in a sorted vocabulary, dropping unknown words."""
    positions, term_indices = texts.find_in_sorted(vocabulary, words.values)
    return RaggedArray(term_indices, np.searchsorted(positions, words.offsets))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _select_vocabulary(
    blocks: Sequence[RaggedArray], is_toxic: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select words with a significantly higher document frequency in toxic texts than in others."""
    block_masks = np.split(is_toxic, np.cumsum([len(words) for words in blocks[:-1]]))
    toxic_blocks = [
        words.take(np.flatnonzero(mask))
        for words, mask in zip(blocks, block_masks, strict=True)
    ]
    terms, toxic_freq = np.unique(
        RaggedArray.joined(toxic_blocks).as_sets().values, return_counts=True
    )
    doc_freq = sum(
        np.bincount(
            _lookup_term_indices(words.as_sets(), terms).values, minlength=len(terms)
        )
        for words in blocks
    )

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
            for n in (successes, trials - successes)
        )

    num_toxic = is_toxic.sum()
    num_docs = len(is_toxic)
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    statistic = np.where(
        toxic_freq * num_docs > doc_freq * num_toxic,
        2 * (alt_log_likelihood - log_likelihood(num_toxic, num_docs)),
        0,
    )
    top_indices = np.argsort(-statistic, kind="stable")[:max_terms]
    return np.sort(terms[top_indices[statistic[top_indices] >= _CHI_SQUARED_THRESHOLD]])


def _fit_ordinal_regression(
    features: _SparseTermMatrix,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the penalized likelihood using projected gradient steps with Nesterov momentum."""
    total_weight = sample_weights.sum()
    num_terms = features.shape[1]
    counts = np.bincount(levels, sample_weights)
    cdf = np.cumsum(counts)[:-1] / total_weight
    curvature = (
        features.per_term(sample_weights * (features.per_text(np.ones(num_terms)) + 1))
        / 2
        + ridge
    )

    def enforce_increasing(thresholds: np.ndarray) -> np.ndarray:
        spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
        return np.maximum.accumulate(thresholds - spacing) + spacing

    def apply_gradient_step(weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        scores = features.per_text(weights)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper_tail = sample_weights * _sigmoid(scores - bounds[levels + 1])
        lower_tail = sample_weights * _sigmoid(bounds[levels] - scores)
        gaps = np.diff(thresholds)
        gap_grad = np.concatenate([[0], counts[1:-1] / np.expm1(gaps), [0]])
        weight_grad = (
            features.per_term(upper_tail - lower_tail) + lasso + ridge * weights
        )
        threshold_grad = (
            np.bincount(levels, lower_tail)[1:] - np.bincount(levels, upper_tail)[:-1]
        )
        step = (threshold_grad + np.diff(gap_grad)) / (
            total_weight / 2 + 2 * np.sum(counts[1:-1] / gaps**2)
        )
        weights = np.maximum(weights - weight_grad / curvature, 0)
        return np.concatenate([weights, enforce_increasing(thresholds - step)])

    current = previous = np.concatenate([np.zeros(num_terms), np.log(cdf / (1 - cdf))])
    for iteration in range(_ITERATIONS):
        lookahead = current + iteration / (iteration + 3) * (current - previous)
        previous = current
        current = apply_gradient_step(
            lookahead[:num_terms], enforce_increasing(lookahead[num_terms:])
        )
    return current[:num_terms], current[num_terms:]

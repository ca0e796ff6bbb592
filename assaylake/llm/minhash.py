"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012). Signatures are compared batch by batch. With a uniform prior, m matches among n hashes give
a Beta(m + 1, n - m + 1) posterior over the similarity. A pair is pruned as soon as its posterior
probability of meeting the threshold is too low.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.llm import texts
from assaylake.llm.texts import RaggedArray

BAND_HASHES = 5
BATCH_HASHES = 32
HASH_BYTES = 2

_MIN_BATCHES = 4


@dataclass(frozen=True)
class MinHashSimilarity:
    """Matches texts whose `words`-word shingle sets have Jaccard similarity of at least `percent`%.

    The false negative rate at the threshold is at most `miss`, split evenly between LSH banding
    and pruning. It is far lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent < 100 or not 0 < self.miss < 1:
            raise ValueError("Expected words >= 1, 0 < percent < 100 and 0 < miss < 1.")

    @cached_property
    def bands(self) -> int:
        band_miss_probability = 1 - (self.percent / 100) ** BAND_HASHES
        return math.ceil(math.log(self.miss / 2) / math.log(band_miss_probability))

    @cached_property
    def batches(self) -> int:
        return max(math.ceil(self.bands * BAND_HASHES / BATCH_HASHES), _MIN_BATCHES)

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative matches a pair needs after each batch to avoid being pruned.

        The posterior probability that the similarity is at least t is P(Binomial(n + 1, t) <= m).
        The factor 1 - t makes the bound hold for each individual pair, regardless of the prior.
        """
        threshold = self.percent / 100
        min_posterior = self.miss / 2 / self.batches * (1 - threshold)
        min_matches = []
        for batch in range(1, self.batches + 1):
            trials = batch * BATCH_HASHES + 1
            pmf = (
                _binomial_pmf(trials, matches, threshold) for matches in range(trials)
            )
            min_matches.append(
                sum(posterior < min_posterior for posterior in accumulate(pmf))
            )
        return min_matches

    def shingle_sets(self, block: pa.Array) -> RaggedArray:
        """Return each text's sorted set of 64-bit shingle hashes.

        Texts are ASCII-lowercased and tokenized on whitespace.
        """
        return texts.shingles(
            texts.hash_whitespace_tokens(pc.ascii_lower(block)), self.words
        ).as_sets()

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute one MinHash signature per set, keeping the low 16 bits of each minimum."""
        rng = np.random.default_rng(self.seed)
        permutations = texts.random_odd_multipliers(
            rng, self.batches * BATCH_HASHES, 2
        ).astype(np.uint32)
        shingles = sets.values.astype(np.uint32)
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        permuted = np.empty_like(shingles)
        minima = np.empty((len(permutations), len(starts)), np.uint32)
        for row, (multiplier, shift) in zip(minima, permutations, strict=True):
            np.multiply(shingles, multiplier, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.zeros((len(sets), len(permutations)), np.uint16)
        signatures[non_empty] = minima.T
        return signatures

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass the pruning test after every signature batch."""
        matches = np.zeros(len(left), np.int32)
        for batch, min_matches in enumerate(self.fewest_matches):
            hashes = signatures[:, batch * BATCH_HASHES : (batch + 1) * BATCH_HASHES]
            matches += (hashes[left] == hashes[right]).sum(axis=1, dtype=np.int32)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def holds(
        self, intersection_sizes: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether the exact Jaccard similarity meets the threshold."""
        return 100 * intersection_sizes >= self.percent * (
            size + other_sizes - intersection_sizes
        )


def _binomial_pmf(trials: int, successes: int, p: float) -> float:
    log_combinations = math.log(math.comb(trials, successes))
    return math.exp(
        log_combinations
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )

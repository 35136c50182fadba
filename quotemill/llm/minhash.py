"""Word shingling, MinHash signatures, and signature-based Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import (
    hash_pairs,
    hash_windows,
    sizes_to_offsets,
    concat_ranges,
)
from quotemill.llm.words import split_words

NUM_HASHES = 128
_STEP = 16


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and each text's offset into them.

    Texts with fewer than ``width`` words, including empty texts, are padded to one shingle.
    """
    words = split_words(texts)
    sizes = np.maximum(words.counts, width)
    offsets = sizes_to_offsets(sizes)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    return hash_windows(padded, width)[
        concat_ranges(offsets[:-1], sizes - width + 1)
    ], sizes_to_offsets(sizes - width + 1)


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of ``NUM_HASHES`` 16-bit MinHash values per shingle set."""
    multipliers = hash_pairs(
        np.arange(NUM_HASHES, dtype=np.uint64), np.uint64(1)
    ).astype(np.uint32) | np.uint32(1)
    odd_hashes = hashes.astype(np.uint32) | np.uint32(1)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, offsets[:-1])
            for multiplier in multipliers
        ],
        axis=1,
    )
    return (min_hashes >> 1).astype("<u2")


def posterior_threshold_probabilities(
    threshold: float, num_compared: int
) -> np.ndarray:
    """Return the posterior P(similarity >= ``threshold``) for 0, 1, ... matches out of ``num_compared`` hashes.

    With a uniform prior, the posterior is a beta distribution whose upper tail equals a binomial lower tail.
    """
    trials = num_compared + 1
    return np.cumsum(
        [
            math.comb(trials, k) * threshold**k * (1.0 - threshold) ** (trials - k)
            for k in range(trials)
        ]
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size, and the false-negative tolerance of each probabilistic test."""

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self._chance_of_no_band(1) > self.tolerance:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot find a similarity of {self.threshold} within the tolerance."
            )

    def _chance_of_no_band(self, band_width: int) -> float:
        return (1 - self.threshold**band_width) ** (NUM_HASHES // band_width)

    @property
    def band_width(self) -> int:
        """The largest LSH band width whose false-negative rate at the threshold is within the tolerance."""
        return next(
            width
            for width in (4, 2, 1)
            if self._chance_of_no_band(width) <= self.tolerance
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a view of the signatures with one integer key per band."""
        return signatures.view(f"<i{2 * self.band_width}")

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum match count that keeps the posterior above the tolerance, keyed by number of hashes compared."""
        return {
            num_compared: min(
                np.searchsorted(
                    posterior_threshold_probabilities(self.threshold, num_compared),
                    self.tolerance,
                ),
                num_compared,
            )
            for num_compared in range(_STEP, NUM_HASHES + 1, _STEP)
        }

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, dropping each pair as soon as its posterior falls below the tolerance."""
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.least_matches.items():
            step_hashes = signatures[:, num_compared - _STEP : num_compared]
            matches += np.count_nonzero(step_hashes[left] == step_hashes[right], axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

"""A noisy-OR toxicity model, in which any single word can make a text toxic.

A word's features are the word itself and its prefixes, so inflected forms share parameters. Each word contributes a
base rate plus the rates of its features, and a text is toxic with probability ``1 - exp(-sum of rates)``.
Summing rather than averaging over words prevents a long text from diluting an insult.

Some words are harmless when used occasionally but abusive when repeated, so each feature has a second rate for
recurrences. Each distinct word counts once per text, so repeating a harmless line does not make it toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    BLOCK_BYTES,
    byte_sizes,
    distinct_pairs,
    split_by_budget,
)
from quotemill.llm.words import fold_case, split_terms

PREFIX_LENGTHS = range(3, 9)
WORD_END = "$"
# A feature may occur once, plus once per this many terms, before further occurrences count as recurrences.
TERMS_PER_PASSING_USE = 200

# Clip counts: higher values add no evidence, and a long text would otherwise outweigh many others in training.
_MAX_COUNT = 2
# Keep rates low during feature selection so that no single feature saturates a text's score. Otherwise an insult that
# usually co-occurs with others would look redundant, and be missed when it appears alone.
_FEATURE_SELECTION_RATES = (0.0, 0.1, 0.3)
_FINAL_RATES = (0.0, *np.geomspace(0.01, 3, 12))
# A redundant feature is still selected if its standalone gain exceeds this multiple of the per-feature penalty.
_SIGNIFICANT_GAIN = 4
# Unrelated words that co-occur in at least this fraction of their texts are treated as artifacts of duplicated text.
_COPIED_SHARE = 0.8
_BASE_RATES = np.geomspace(1e-7, 1, 50)


def extract_features(terms: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per prefix length, shortest first, then the full terms. Short terms repeat their last feature."""
    full_terms = pc.binary_join_element_wise(fold_case(terms), WORD_END, "")
    yield from (
        pc.utf8_slice_codeunits(full_terms, 0, length) for length in PREFIX_LENGTHS
    )
    yield full_terms


@dataclass(frozen=True)
class FeatureCounts:
    """A sparse (COO) matrix of feature counts for a batch of texts, plus the number of ``terms`` in each text.

    Column ``2 n`` counts the distinct words with feature ``n``, and column ``2 n + 1`` counts its recurrences.
    """

    terms: np.ndarray
    text: np.ndarray
    column: np.ndarray
    count: np.ndarray

    def totals(self, rates: np.ndarray, base_rate: float) -> np.ndarray:
        return (
            np.bincount(self.text, self.count * rates[self.column], len(self.terms))
            + base_rate * self.terms
        )


def count_features(texts: pa.Array, features: list[str]) -> FeatureCounts:
    """Count ``features`` in ``texts``, returning entries ordered by text index."""
    words = split_terms(texts)
    feature_names = pa.array(features, pa.string())
    min_length = PREFIX_LENGTHS[0]
    prefixes = next(
        extract_features(pc.utf8_slice_codeunits(words.vocabulary, 0, min_length))
    )
    is_candidate = pc.is_in(
        prefixes, pc.utf8_slice_codeunits(feature_names, 0, min_length)
    ).to_numpy(zero_copy_only=False)
    levels = [
        pc.index_in(level, feature_names).fill_null(-1)
        for level in extract_features(words.vocabulary.filter(is_candidate))
    ]
    term_features = np.stack([level.to_numpy() for level in levels])
    term_features[1:][term_features[1:] == term_features[:-1]] = -1

    positions = np.flatnonzero(is_candidate[words.codes])
    text_idx, term_idx = distinct_pairs(
        words.text_at(positions), words.codes[positions]
    )
    matches = term_features[:, np.cumsum(is_candidate)[term_idx] - 1]
    flat_idx, counts = np.unique(
        (text_idx * len(features) + matches)[matches >= 0], return_counts=True
    )
    text_idx, feature_idx = np.divmod(flat_idx, len(features))
    values = np.stack(
        [counts, counts - 1 - words.counts[text_idx] // TERMS_PER_PASSING_USE], axis=1
    )
    entry, is_recurrence = np.nonzero(values > 0)
    return FeatureCounts(
        words.counts,
        text_idx[entry],
        2 * feature_idx[entry] + is_recurrence,
        np.minimum(values[values > 0], _MAX_COUNT),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: (occurrence, recurrence) ``rates`` for each selected feature, and a per-word ``base_rate``."""

    rates: dict[str, tuple[float, float]]
    base_rate: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, without truncation. A text with no words scores 0."""
        totals = np.zeros(len(texts))
        rates = np.ravel(list(self.rates.values()))
        for start, stop in split_by_budget(byte_sizes(texts), BLOCK_BYTES):
            totals[start:stop] = count_features(
                texts[start:stop], list(self.rates)
            ).totals(rates, self.base_rate)
        return -np.expm1(-totals)


class _Objective:
    """The log loss on labelled texts plus the counterfactual penalty, as a function of the rates."""

    def __init__(
        self,
        labelled: FeatureCounts,
        is_toxic: np.ndarray,
        pairs: tuple[FeatureCounts, FeatureCounts],
        fairness: float,
    ) -> None:
        self._labelled = labelled
        self._is_toxic = is_toxic
        self._pairs = pairs
        self._fairness = fairness
        coords = [np.stack([matrix.text, matrix.column]) for matrix in pairs]
        (self._pair, self._pair_column), inverse = np.unique(
            np.hstack(coords), axis=1, return_inverse=True
        )
        entry_indices = np.split(inverse, [len(pairs[0].text)])
        self._pair_counts = [
            np.bincount(idx, matrix.count, len(self._pair))
            for idx, matrix in zip(entry_indices, pairs)
        ]

    @staticmethod
    def _log_losses(totals: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
        losses = totals.copy()
        losses[is_toxic] = -np.log(1e-9 - np.expm1(-totals[is_toxic]))
        return losses

    def _penalties(
        self, original_totals: np.ndarray, swapped_totals: np.ndarray
    ) -> np.ndarray:
        return self._fairness * np.abs(
            np.expm1(-original_totals) - np.expm1(-swapped_totals)
        )

    def best_base_rate(self, rates: np.ndarray) -> float:
        totals = self._labelled.totals(rates, 0.0)
        term_counts = self._labelled.terms
        return float(
            min(
                _BASE_RATES,
                key=lambda rate: self._log_losses(
                    totals + rate * term_counts, self._is_toxic
                ).sum(),
            )
        )

    def changes(
        self, rates: np.ndarray, base_rate: float, new_rate: float
    ) -> np.ndarray:
        """Return, for each column, the change in the objective from setting only that column to ``new_rate``."""
        step, labelled = new_rate - rates, self._labelled
        totals = labelled.totals(rates, base_rate)[labelled.text]
        is_toxic = self._is_toxic[labelled.text]
        new_totals = totals + labelled.count * step[labelled.column]
        loss_delta = self._log_losses(new_totals, is_toxic) - self._log_losses(
            totals, is_toxic
        )
        pair_totals = [
            matrix.totals(rates, base_rate)[self._pair] for matrix in self._pairs
        ]
        new_pair_totals = [
            total + count * step[self._pair_column]
            for total, count in zip(pair_totals, self._pair_counts)
        ]
        penalty_delta = self._penalties(*new_pair_totals) - self._penalties(
            *pair_totals
        )
        return np.bincount(labelled.column, loss_delta, len(rates)) + np.bincount(
            self._pair_column, penalty_delta, len(rates)
        )


def _run_coordinate_descent(
    objective: _Objective,
    rates: np.ndarray,
    rate_grid: tuple,
    penalty: float,
    rivals: np.ndarray,
) -> None:
    """Update ``rates`` in place by greedy coordinate descent until no single change reduces the objective.

    Activating a column incurs ``penalty`` and excludes its ``rivals`` from updates. Ties go to the first column.
    """
    while len(rates):
        base_rate = objective.best_base_rate(rates)
        deltas = np.stack(
            [objective.changes(rates, base_rate, rate) for rate in rate_grid], axis=1
        )
        deltas = np.round(deltas + penalty * (rates == 0)[:, None], 6)
        deltas[rivals[rates > 0].any(axis=0)] = 0
        column, rate_idx = np.unravel_index(deltas.argmin(), deltas.shape)
        if deltas[column, rate_idx] >= 0:
            break
        rates[column] = rate_grid[rate_idx]


def _select_significant_features(
    objective: _Objective, labelled: FeatureCounts, names: np.ndarray, min_gain: float
) -> np.ndarray:
    """Return indices of features with standalone gain above ``min_gain``, best first, minus duplication artifacts."""
    zero_rates = np.zeros(2 * len(names))
    gains = -objective.changes(
        zero_rates, objective.best_base_rate(zero_rates), _FINAL_RATES[-1]
    )[::2].round(6)
    candidates = np.flatnonzero(gains > min_gain)
    entry_mask = np.isin(labelled.column, 2 * candidates)
    incidence = np.zeros((len(candidates), len(labelled.terms)), np.float32)
    incidence[
        np.searchsorted(2 * candidates, labelled.column[entry_mask]),
        labelled.text[entry_mask],
    ] = 1
    cooccurrence = incidence @ incidence.T
    prefixes = names[candidates].astype(f"U{PREFIX_LENGTHS[0]}")
    is_correlated = cooccurrence >= _COPIED_SHARE * np.maximum.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    significant = candidates[
        ~(is_correlated & (prefixes[:, None] != prefixes)).any(axis=1)
    ]
    return significant[np.argsort(-gains[significant], kind="stable")]


def sort_by_specificity(features: list[str]) -> list[str]:
    """Sort features so that ties in fit go to the longest, preferring a prefix to the equivalent whole word."""
    return sorted(
        features, key=lambda feature: (-len(feature.rstrip(WORD_END)), feature)
    )


def fit(
    features: list[str],
    labelled: FeatureCounts,
    is_toxic: np.ndarray,
    pairs: tuple[FeatureCounts, FeatureCounts],
    fairness: float,
    sparsity: float,
) -> ToxicityModel:
    """Select features greedily, then tune their rates, to minimize the log loss plus the counterfactual penalty.

    ``pairs`` holds the counts for sentences before and after swapping identity terms. Each pair is penalized by
    ``fairness`` times its absolute score difference; see Garg et al., "Counterfactual Fairness in Text Classification
    through Robustness" (2019). A feature's gain must exceed ``sparsity`` times the logarithm of the number of texts.
    """
    objective = _Objective(labelled, is_toxic, pairs, fairness)
    rates = np.zeros(2 * len(features))
    names = np.array(features, str)
    has_prefix = np.strings.startswith(names[:, None], names) & (
        names[:, None] != names
    )
    overlaps = has_prefix | has_prefix.T
    feature_penalty = sparsity * np.log(len(is_toxic))
    _run_coordinate_descent(
        objective,
        rates,
        _FEATURE_SELECTION_RATES,
        feature_penalty,
        rivals=np.kron(overlaps, np.eye(2, dtype=bool)),
    )
    is_selected = rates.reshape(-1, 2).any(axis=1)
    for feature in _select_significant_features(
        objective, labelled, names, _SIGNIFICANT_GAIN * feature_penalty
    ):
        is_selected[feature] |= not is_selected[overlaps[feature]].any()
    _run_coordinate_descent(
        objective,
        rates,
        _FINAL_RATES,
        0.0,
        rivals=np.broadcast_to(~is_selected.repeat(2), (len(rates),) * 2),
    )
    feature_rates = {
        feature: tuple(rate_pair)
        for feature, rate_pair in zip(features, rates.reshape(-1, 2).tolist())
        if any(rate_pair)
    }
    return ToxicityModel(feature_rates, objective.best_base_rate(rates))

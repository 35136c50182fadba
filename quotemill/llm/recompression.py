"""Recompression: a locally consistent parsing in which equal substrings get equal symbols, except near their ends.

Rounds alternate between run compression, which replaces each maximal run of one symbol, and pair compression, which
replaces each adjacent left/right pair. Symbols are pseudorandomly assigned to the left or right side in each round.
See Jeż, "Recompression: a simple and powerful technique for word equations" (2016). Symbol names and side
assignments are derived from content hashes, so all tasks in a job agree on them without sharing a dictionary.

Each symbol tracks its *support*: the range of words that determined it. Wherever those words recur, so does the symbol.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from quotemill.llm.arrays import hash_pairs


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering the word range ``[start, stop)`` with support ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selection: np.ndarray) -> "Symbols":
        return Symbols(*(column[selection] for column in self))


def _extend_supports(level: Symbols, before: np.ndarray, after: np.ndarray) -> Symbols:
    """Extend the supports of symbols selected by ``before`` or ``after`` to cover the previous or next symbol's support.

    Context outside the sequence is unknown, so supports that depend on it extend out of bounds.
    """
    low, high = level.low, level.high
    padded_low = np.pad(low, 1, constant_values=-1)
    padded_high = np.pad(high, 1, constant_values=level.stop[-1] + 1)
    for mask, neighbours in ((before, slice(None, -2)), (after, slice(2, None))):
        low = np.minimum(low, np.where(mask, padded_low[neighbours], low))
        high = np.maximum(high, np.where(mask, padded_high[neighbours], high))
    return level._replace(low=low, high=high)


def _merge_adjacent_symbols(
    level: Symbols, joins_previous: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge adjacent symbols, keeping the first one's name. Also return each result's first and last input index."""
    first = np.flatnonzero(~joins_previous)
    last = np.append(first[1:], len(joins_previous)) - 1
    merged = Symbols(
        level.name[first],
        level.start[first],
        level.stop[last],
        level.low[first],
        level.high[first],
    )
    source_indices = np.flatnonzero(joins_previous)
    target_indices = source_indices - np.arange(len(source_indices)) - 1
    np.minimum.at(merged.low, target_indices, level.low[source_indices])
    np.maximum.at(merged.high, target_indices, level.high[source_indices])
    return merged, first, last


def _compress_runs(
    level: Symbols, words: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Replace each maximal run of identical symbols with a single symbol.

    One word past a run usually determines its boundary. Only when it does not is the neighbour's full support included.
    """
    first_words = words[level.start]
    last_words = words[level.stop - 1]
    same_last_word = last_words[1:] == last_words[:-1]
    same_first_word = first_words[1:] == first_words[:-1]
    level = _extend_supports(
        level,
        before=np.append(False, same_last_word),
        after=np.append(same_first_word, False),
    )
    level = level._replace(
        low=np.minimum(level.low, level.start - 1),
        high=np.maximum(level.high, level.stop + 1),
    )
    merged, first, last = _merge_adjacent_symbols(
        level, np.append(False, level.name[1:] == level.name[:-1])
    )
    runs = np.flatnonzero(last > first)
    merged.name[runs] = hash_pairs(
        merged.name[runs], (last[runs] - first[runs]).astype(np.uint64)
    )
    return merged, first, last


def _compress_pairs(
    level: Symbols, round_number: int
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    is_left = (level.name >> np.uint64(round_number % 64) & np.uint64(1)).astype(bool)
    level = _extend_supports(level, ~is_left, is_left)
    merged, first, last = _merge_adjacent_symbols(
        level, np.append(False, is_left[:-1] & ~is_left[1:])
    )
    pairs = np.flatnonzero(last > first)
    merged.name[pairs] = hash_pairs(merged.name[pairs], level.name[last[pairs]])
    return merged, first, last


def find_long_symbols(words: np.ndarray, min_words: int, max_support: int) -> Symbols:
    """Recompress a sequence of word hashes and return the symbols that first reach a length of ``min_words``.

    Only symbols whose support lies within the sequence and spans at most ``max_support`` words are returned.
    Iteration stops when no more such symbols can form.
    """
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    results = [level.take(positions[:0])]
    for step in count():
        is_short = level.stop - level.start < min_words
        if not (
            is_short & (level.high - level.low <= max_support) & (level.low >= 0)
        ).any():
            break
        level, first, last = (
            _compress_pairs(level, step // 2)
            if step % 2
            else _compress_runs(level, words)
        )
        long_indices = np.flatnonzero(
            (level.stop - level.start >= min_words)
            & (level.high - level.low <= max_support)
        )
        results.append(
            level.take(
                long_indices[
                    is_short[first[long_indices]] & is_short[last[long_indices]]
                ]
            )
        )
    symbols = Symbols(*map(np.concatenate, zip(*results, strict=True)))
    return symbols.take((symbols.low >= 0) & (symbols.high <= len(words)))

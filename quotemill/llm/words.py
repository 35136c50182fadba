"""Split a batch of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    byte_sizes,
    hash_strings,
    list_sizes,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
)

_TERM_PATTERN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[$€£¥%°]")
_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def only(self, mask: np.ndarray) -> "Words":
        return Words(
            self.vocabulary, self.codes[mask], sizes_to_offsets(mask)[self.offsets]
        )

    def joined(self) -> pa.StringArray:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            build_list_array(self.vocabulary.take(self.codes), self.offsets), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without any normalisation."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(list_sizes(tokens)),
    )
    is_word = byte_sizes(words.vocabulary) > 0
    return words if is_word.all() else words.only(is_word[words.codes])


def split_terms(texts: pa.Array) -> Words:
    """Split texts into letter sequences, numbers and unit symbols, dropping punctuation and preserving case."""
    words = split_words(texts)
    trimmed = pc.ascii_trim(words.vocabulary, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
    alpha_terms = trimmed.filter(is_alpha)
    regex_terms = pa.array(
        [_TERM_PATTERN.findall(word) for word in trimmed.filter(~is_alpha).to_pylist()],
        pa.list_(pa.string()),
    )
    terms = pa.concat_arrays([alpha_terms, regex_terms.flatten()]).dictionary_encode()
    terms_by_word = build_list_array(
        terms.indices,
        sizes_to_offsets(
            np.append(np.ones(len(alpha_terms), int), list_sizes(regex_terms))
        ),
    )
    word_indices = (
        np.where(is_alpha, np.cumsum(is_alpha), len(alpha_terms) + np.cumsum(~is_alpha))
        - 1
    )
    term_codes = terms_by_word.take(word_indices[words.codes])
    return Words(
        terms.dictionary,
        term_codes.flatten().to_numpy(),
        sizes_to_offsets(list_sizes(term_codes))[words.offsets],
    )


def fold_case(strings: pa.Array) -> pa.Array:
    """Case-fold strings to a lowercase form that is unchanged by a round trip through uppercase."""
    return pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(strings), "ß", "ss"), "ς", "σ"
    )

"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import hash_strings, hash_windows, sizes_to_offsets
from quotemill.llm.words import fold_case, split_terms

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of currency, length, mass, volume, time, etc. Regular plurals (-s) are generated automatically.
UNIT_NAMES = """
    dollar cent euro pound yen rupee millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile milligram gram kilogram ounce ton tonne milliliter liter millilitre litre gallon pint quart cup second minute
    hour day week month year degree acre hectare watt volt
""".split()
UNIT_FORMS = "$ € £ ¥ % ° percent inch inches foot feet mm cm km ft mg kg lb lbs oz ml mph kph".split()

# Common sentence-initial words, which are not classified as names even when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every find for from given
    he her his how i if in is it its let next now of on she since so some suppose that the their then there these
    they this those to we what when where which while who why with you
""".split()


class TermKind(IntEnum):
    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


def _classify_terms(terms: pa.Array, folded_terms: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(folded_terms, pa.array(words))

    masks = {
        TermKind.NUMBER: pc.or_(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(terms, 0, 1)),
            is_in(NUMBER_WORDS),
        ),
        TermKind.UNIT: is_in(
            [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]
        ),
        TermKind.NAME: pc.and_not(pc.utf8_is_title(terms), is_in(SENTENCE_OPENERS)),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()], list(masks)
    ).astype(np.int8)


class Templates:
    """The case-folded terms of a batch of texts, each classified by ``TermKind``.

    Classification ignores context, so a passage produces the same template wherever it appears.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_terms(texts)
        self._folded = fold_case(self.words.vocabulary)
        self.kinds = _classify_terms(self.words.vocabulary, self._folded)[
            self.words.codes
        ]
        self._hashes = hash_strings(self._folded)[self.words.codes]

    def terms(self, positions: np.ndarray) -> pa.Array:
        return self._folded.take(self.words.codes[positions])

    def windows(self, width: int, verbatim: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of windows over the terms (if ``verbatim``) or over their template.

        A template window must contain a placeholder, and at least half of its terms must be literals. Otherwise any
        sequence of numbers would match every other sequence of numbers.
        """
        starts = self.words.window_starts(width)
        if verbatim:
            return starts, hash_windows(self._hashes, width)[starts]
        is_placeholder = self.kinds != TermKind.LITERAL
        prefix_sums = sizes_to_offsets(is_placeholder)
        placeholder_counts = (prefix_sums[width:] - prefix_sums[:-width])[starts]
        starts = starts[(placeholder_counts > 0) & (2 * placeholder_counts <= width)]
        return (
            starts,
            hash_windows(
                np.where(is_placeholder, self.kinds.astype(np.uint64), self._hashes),
                width,
            )[starts],
        )

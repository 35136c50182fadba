import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.arrays import range_coverage_mask, hash_pairs
from quotemill.llm.recompression import find_long_symbols
from quotemill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    mutate_text,
    prose,
    to_row_multiset,
)

COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def brute_force_dedup(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    window_hashes = [
        [hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)]
        for _, words in tokenized
    ]
    counts = Counter(digest for hashes in window_hashes for digest in hashes)
    for (doc_id, words), hashes in zip(tokenized, window_hashes, strict=True):
        removed = {
            i + offset
            for i, digest in enumerate(hashes)
            if counts[digest] > 1
            for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def symbols_in_range(words, start, stop):
    symbols = find_long_symbols(
        hash_pairs(np.array(words, np.uint64), np.uint64(1)), 4, 30
    )
    in_range = symbols.take((symbols.low >= start) & (symbols.high <= stop))
    return set(
        zip(
            in_range.name,
            in_range.start - start,
            in_range.low - start,
            in_range.high - start,
            strict=True,
        )
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=20, max_size=80),
    st.lists(st.integers(0, 3)),
    st.lists(st.integers(0, 3)),
)
def test_interior_symbols_are_independent_of_context(passage, prefix, suffix):
    embedded = symbols_in_range(
        prefix + passage + suffix, len(prefix), len(prefix) + len(passage)
    )
    assert embedded == symbols_in_range(passage, 0, len(passage))


def test_small_symbol_set_covers_most_windows():
    words = np.random.default_rng(0).integers(0, 1 << 64, 100_000, np.uint64)
    symbols = find_long_symbols(words, 7, 35)
    assert len(symbols.name) < len(words) / 10
    assert (
        range_coverage_mask(
            np.maximum(symbols.high - 35, 0), symbols.low + 1, len(words)
        ).mean()
        > 0.9
    )


def test_removes_duplicate_passages_of_at_least_35_words(spark):
    long_text = prose("long", 35)
    short_text = prose("short", 34)
    rows = [
        (1, f"a b {long_text}\nc {short_text}"),
        (2, f"{long_text.replace(' ', '\t')} d {short_text} e"),
        (3, long_text.upper()),
    ]
    result = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert (result[1].text, result[1].n_words, result[1].removed) == (
        f"a b c {short_text}",
        72,
        [(2, 37)],
    )
    assert (result[2].text, result[2].n_removed, result[2].removed) == (
        f"d {short_text} e",
        35,
        [(0, 35)],
    )
    assert result[3].n_removed == 0


def test_windows_do_not_cross_document_boundaries(spark):
    first, second = prose(1, 30), prose(2, 30)
    docs_df = documents(
        spark, [(1, first), (2, second), (3, f"{first} {second}")]
    ).coalesce(1)
    assert to_row_multiset(remove_duplicate_substrings(docs_df), "n_removed") == {
        (0,): 3
    }


def test_edge_case_rows_and_frequent_passages_match_brute_force(spark, as_if_large):
    common = prose("common", 50)
    original = prose("original", 400)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, f"{prose(i, i % 50)} {common} {prose(-i, 20)}") for i in range(200)),
        *((200 + i, mutate_text(original, i, i % 12)) for i in range(40)),
        (300, f"{prose('self', 40)} between {prose('self', 40)}"),
        (301, "ping pong " * 18),
        (302, "tick tock " * 19),
    ]
    assert to_row_multiset(
        remove_duplicate_substrings(documents(spark, rows)), *COLUMNS
    ) == Counter(brute_force_dedup(rows, 35))


@pytest.mark.parametrize(("window", "alphabet"), [(1, 2000), (3, 30), (14, 2), (20, 2)])
def test_random_texts_with_repeats_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    rows = [
        (n, " ".join(f"w{rng.randrange(alphabet)}" for _ in range(rng.randrange(120))))
        for n in range(60)
    ]
    assert to_row_multiset(
        remove_duplicate_substrings(documents(spark, rows), window), *COLUMNS
    ) == Counter(brute_force_dedup(rows, window))


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0

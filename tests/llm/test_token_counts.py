import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.llm.token_counts import TokenLedger, build_deletions, build_upserts
from quotemill.sources.store import Transaction
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose, to_row_multiset


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def table(spark, rows):
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    return docs_df.withColumns(
        {"n_tokens": F.lit("extra"), "tokenizer": F.lit("extra")}
    ).coalesce(2)


def expected_token_counts(rows, tokenizer):
    totals = {}
    for _, text, *group_key in rows:
        counts = (
            1,
            len(tokenizer.processor.encode(text or "")),
            len((text or "").encode()),
        )
        totals[*group_key] = tuple(
            map(sum, zip(totals.get(tuple(group_key), (0, 0, 0)), counts, strict=True))
        )
    return Counter(
        (*group_key, tokenizer.version, *counts) for group_key, counts in totals.items()
    )


def test_incremental_totals_match_full_recount(spark, ledger, pieces):
    rng, corpus, sources = random.Random(0), {}, ["web", "books", None]
    for batch_id in range(4):
        ids = rng.sample(range(30), 20)
        upserts = [
            (n, prose((batch_id, n), n), rng.choice(sources), rng.choice("ab"))
            for n in ids[:12]
        ]
        deletions = [(n, None, None, None) for n in ids[12:]]
        ledger.apply(
            str(batch_id),
            build_upserts(table(spark, upserts), pieces).union(
                build_deletions(table(spark, deletions), pieces)
            ),
        )
        corpus = {n: row for n, row in corpus.items() if n not in ids} | {
            row[0]: row for row in upserts
        }
        if batch_id == 2:
            ledger.compact()
        assert to_row_multiset(ledger.totals()) == expected_token_counts(
            corpus.values(), pieces
        )


def test_edge_case_rows_are_counted_and_can_be_deleted(spark, ledger, pieces):
    rows = [(*row, None, None) for row in EDGE_CASE_DOCUMENTS]
    ledger.apply("in", build_upserts(table(spark, rows), pieces))
    assert to_row_multiset(ledger.totals()) == expected_token_counts(rows, pieces)
    ledger.apply("out", build_deletions(table(spark, rows), pieces))
    assert ledger.totals().count() == 0


def test_batch_replay_is_idempotent(spark, ledger, pieces, tmp_path):
    initial_rows = [(1, "one", "web", "en")]
    updated_rows = [(1, "one two", "web", "de")]
    assert ledger.apply("first", build_upserts(table(spark, initial_rows), pieces))
    assert ledger.apply("second", build_upserts(table(spark, updated_rows), pieces))
    assert not TokenLedger(spark, str(tmp_path)).apply(
        "first", build_upserts(table(spark, initial_rows), pieces)
    )
    assert to_row_multiset(ledger.totals()) == expected_token_counts(
        updated_rows, pieces
    )


def test_batch_can_be_retried_after_partial_failure(spark, ledger, pieces, monkeypatch):
    rows = [(1, "one", "web", "en")]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Transaction, "replace", None)
        ledger.apply("first", build_upserts(table(spark, rows), pieces))
    assert ledger.apply("first", build_upserts(table(spark, rows), pieces))
    assert to_row_multiset(ledger.totals()) == expected_token_counts(rows, pieces)


def test_counts_are_tracked_per_tokenizer_version(spark, ledger, pieces, byte_pairs):
    docs_df = table(spark, [(1, "Hello world", "web", "en")])
    ledger.apply(
        "both", build_upserts(docs_df, pieces).union(build_upserts(docs_df, byte_pairs))
    )
    ledger.apply("retire", build_deletions(docs_df, pieces))
    assert to_row_multiset(ledger.totals()) == {
        ("web", "en", byte_pairs.version, 1, 2, 11): 1
    }


def test_empty_batch(spark, ledger, pieces):
    assert ledger.apply("nothing", build_upserts(table(spark, []), pieces))
    assert ledger.totals().count() == 0

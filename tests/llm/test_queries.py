"""Tests for the predefined corpus queries and the pipeline, using the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from quotemill.llm import queries
from quotemill.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    mutate_text,
    prose,
    to_row_multiset,
)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return sorted(read_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact duplicates", "archived pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_piece_round_trip_matches_sentencepiece(spark, sample_dir, texts, pieces):
    encoded = [
        (doc_id, pieces.processor.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in texts
    ]
    assert to_row_multiset(queries.piece_round_trip(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(pieces.processor.decode(ids).encode()),
        )
        for doc_id, ids in encoded
    )


def test_token_file_round_trip_matches_reference_tokenizer(
    spark, sample_dir, texts, byte_pairs
):
    tokenizer = tokenizers.Tokenizer.from_buffer(byte_pairs.content)
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in texts
    ]
    assert to_row_multiset(queries.token_file_round_trip(spark, sample_dir)) == Counter(
        (doc_id, end - len(ids), len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, end in zip(
            texts, encoded, accumulate(map(len, encoded)), strict=True
        )
    )


def test_substring_dedup_matches_brute_force(spark, sample_dir, texts):
    expected = test_substring_dedup.brute_force_dedup(texts, 35)
    assert to_row_multiset(queries.repeats_removed(spark, sample_dir)) == Counter(
        (doc_id, *counts, sha256(deduped_text.encode()))
        for doc_id, deduped_text, *counts in expected
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    clusters_df = queries.near_duplicates(spark, sample_dir).drop("kept")
    assert to_row_multiset(clusters_df) == Counter(
        test_jaccard_join.brute_force_clusters(texts)
    )


def test_main_texts_match_article_elements(spark, sample_dir):
    expected = Counter()
    for page_id, url, source in read_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert to_row_multiset(queries.main_texts(spark, sample_dir)) == expected


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(text) for (text,) in read_rows(sample_dir, "benchmark", "text")]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts
    ]
    assert to_row_multiset(
        queries.contaminated_documents(spark, sample_dir), "doc_id", "contaminated"
    ) == Counter(expected)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    # About 4% of the texts labelled toxic contain no offensive word, which limits recall.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_drops_only_expected_rows(spark, tmp_path):
    # All texts are synthetic, with the invented word "grobler" as the insult.
    item = prose("item", 30)
    original = prose("original", 200)
    rows = [(n, f"{prose(n, 40)}{' grobler' * (n < 30)}") for n in range(200)]
    rows += [
        (200, original),
        (201, original),
        (202, mutate_text(original, 0, 2)),
        (203, f"{prose(203, 90)} {item}"),
    ]
    spark.createDataFrame(
        [(n, int(n < 30)) for n in range(200)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    dropped_ids = {
        "toxicity": range(30),
        "exact_dedup": [200, 9001, None, 9005],
        "jaccard_join": [202, 9003, 9004],
        "decontamination": [203],
        "sentencepiece": [],
    }
    docs_df = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert to_row_multiset(output_df, "doc_id") + Counter(
            (doc_id,) for doc_id in dropped_ids[name]
        ) == to_row_multiset(docs_df, "doc_id"), name
        assert output_df.columns == (
            ["doc_id", "ids", "n_tokens"]
            if name == "sentencepiece"
            else docs_df.columns
        )
        docs_df = output_df


def test_pipeline_output_is_deduplicated_and_decodes_to_source_text(
    spark, sample_dir, texts, pieces
):
    decoded = {
        row.doc_id: pieces.processor.decode(row.ids)
        for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    assert 0.6 * len(texts) < len(set(decoded.values())) == len(decoded) < len(texts)
    assert decoded.items() <= set(texts)

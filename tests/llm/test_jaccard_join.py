import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.jaccard_join import drop_near_duplicates, similarity_classes
from quotemill.llm.minhash import (
    SimilarityConfig,
    posterior_threshold_probabilities,
    hash_shingles,
    compute_signatures,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    mutate_text,
    prose,
    to_row_multiset,
)

COLUMNS = ["doc_id", "class_id", "n_links"]


def brute_force_clusters(rows, threshold=0.8):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[member][0] for member in clusters[i] if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), link_counts[i]


def make_corpus():
    texts = [mutate_text(prose("hot", 200), i, i % 6) for i in range(120)]
    texts += [mutate_text(prose(i // 3, 100), i, i % 3) for i in range(90)]
    texts += [f"{prose('boilerplate', 60)} {prose(-i, 5 + i)}" for i in range(1, 30)]
    texts += [
        " ".join(prose("drifting", 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    return [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts),
        (500, "two words"),
        (501, "two\nwords"),
        (502, "two words more"),
    ]


@pytest.mark.parametrize(
    ("threshold", "block_nodes"), [(0.8, 512), (0.8, 7), (0.5, 30)]
)
def test_classes_and_links_match_brute_force(
    spark, as_if_large, configure, threshold, block_nodes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    classes_df = similarity_classes(
        documents(spark, make_corpus()), SimilarityConfig(threshold), block_nodes
    )
    assert to_row_multiset(classes_df, *COLUMNS) == Counter(
        brute_force_clusters(make_corpus(), threshold)
    )


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = prose("at", 104).split()
    below_threshold = prose("below", 104).split()
    rows = enumerate(
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    )
    classes_df = similarity_classes(documents(spark, rows))
    assert to_row_multiset(classes_df, *COLUMNS) == Counter(
        [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]
    )


def test_posterior_matches_beta_distribution_tail():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**22 * (1 - similarity) ** 10
    assert posterior_threshold_probabilities(0.8, 32)[22] == pytest.approx(
        density[similarity >= 0.8].sum() / density.sum(), rel=1e-3
    )


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 500), (34, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    full_texts = [prose(i, 104) for i in range(500)]
    prefixes = [" ".join(text.split()[:shared_words]) for text in full_texts]
    signatures = compute_signatures(*hash_shingles(pa.array(full_texts + prefixes), 5))
    left, _ = SimilarityConfig().prune(signatures, np.arange(500), np.arange(500, 1000))
    assert len(left) == survivors


def test_rejects_threshold_too_low_for_signatures():
    with pytest.raises(ValueError, match="tolerance"):
        SimilarityConfig(0.05)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(0, 200)
    variant = mutate_text(prose(0, 200), 0, 1)
    docs_df = documents(
        spark, [(3, text), (2, variant), (2, variant), (None, text), (4, None), (5, "")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_row_multiset(deduped_df, "doc_id", "text") == Counter(
        [(2, variant), (4, None)]
    )


def test_empty_input(spark):
    assert similarity_classes(documents(spark, [])).count() == 0

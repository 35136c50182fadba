from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotemill.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, to_row_multiset

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((n, "hot" if n % 3 == 0 else f"text {n % 70}") for n in range(300)),
]
ROWS += [(300, "Hot"), (301, "hot ")]
COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize(
    ("partitions", "fan_in", "keep"),
    [(1, 4, "largest"), (9, 2, "smallest"), (17, 4, "largest")],
)
def test_groups_match_brute_force_for_any_partitioning_and_fan_in(
    spark, as_if_large, partitions, fan_in, keep
):
    groups_df = duplicate_groups(
        documents(spark, ROWS).repartition(partitions), keep, fan_in
    )
    assert to_row_multiset(groups_df, *COLUMNS) == Counter(
        brute_force_dedup(ROWS, max if keep == "largest" else min)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    groups_df = duplicate_groups(
        documents(spark, ROWS), digest=lambda text: F.lit(b"same")
    )
    assert to_row_multiset(groups_df, *COLUMNS) == Counter(brute_force_dedup(ROWS, min))


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {text or "" for _, text in ROWS}
    )


def test_dedup_with_few_duplicates_does_not_shuffle_text(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(n, f"text {n % 70}") for n in range(100)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(70))
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0

"""Tests for benchmark decontamination, using synthetic benchmark questions."""

from collections import Counter

import pytest

from quotemill.llm import decontamination
from quotemill.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    mutate_text,
    prose,
    to_row_multiset,
)

QUESTION_TEMPLATE = "{} runs {} {} to the old mill and {} walks back past {} for {} {}, so who is home before {} is?"
QUESTION = QUESTION_TEMPLATE.format("Ann", 12, "miles", "Bob", "Ann", 3, "hours", "Bob")
PASSAGE = prose("item", 40)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, "Name the tallest volcano on Mars"),
    (4, "Yes."),
    (5, None),
]

CASES = {
    "verbatim": (QUESTION, [1], False),
    "shouted": (QUESTION.upper().replace(" ", "!! "), [1], False),
    "shouted with a sharp s": (PASSAGE.upper(), [2], False),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Eve", "7.5", "km", "Max", "Eve", "forty", "minutes", "Max"
        ),
        [1],
        True,
    ),
    "one name becomes two": (
        QUESTION_TEMPLATE.format("Eve", 7, "km", "Max", "Zoe", 4, "days", "Max"),
        [],
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Eve", 7, "km", "Eve", "Eve", 4, "days", "Eve"),
        [],
        False,
    ),
    "slots of other kinds": (
        QUESTION_TEMPLATE.format(1, "Eve", "Max", 2, 1, "Zoe", "Tom", 2),
        [],
        False,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[5:18]), [2], False),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), [], False),
    "edited": (mutate_text(PASSAGE, 0, 2), [2], False),
    "short item": ("name the tallest volcano on mars", [3], False),
    "common phrase": ("Yes.", [], False),
    "two items": (f"{PASSAGE} {QUESTION} {PASSAGE}", [1, 2], False),
    "at the end of a long text": (f"{prose('long', 100_000)} {QUESTION}", [1], False),
}


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def contaminated_documents(spark):
    texts = [
        f"{prose(name, 30)} {text} {prose(name * 2, 5)}"
        for name, (text, _, _) in CASES.items()
    ]
    return documents(spark, enumerate(texts))


@pytest.fixture(scope="module")
def flags(spark):
    flagged_df = flag_contamination(
        contaminated_documents(spark), make_benchmark(spark)
    )
    return dict(zip(CASES, flagged_df.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags_match_expected(flags, case):
    _, item_ids, reparameterised = CASES[case]
    assert (flags[case].contaminated, flags[case].item_ids) == (
        bool(item_ids),
        item_ids,
    )
    assert flags[case].reparameterised == reparameterised


def test_saturated_bloom_filter_does_not_change_results(
    spark, as_if_large, flags, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    assert flag_contamination(
        contaminated_documents(spark), make_benchmark(spark)
    ).orderBy("doc_id").collect() == list(flags.values())


def test_max_conflicts_allows_inconsistent_substitution(spark):
    docs_df = documents(spark, [(1, CASES["one name becomes two"][0])])
    assert (
        flag_contamination(
            docs_df, make_benchmark(spark), OverlapConfig(max_conflicts=1)
        )
        .first()
        .contaminated
    )


def test_drop_contaminated_keeps_clean_rows_with_null_or_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (None, QUESTION), (9006, QUESTION), (9006, QUESTION)],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(None, QUESTION)]))
    assert clean_df.columns == docs_df.columns
    assert to_row_multiset(clean_df, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)


def test_empty_inputs(spark):
    assert flag_contamination(documents(spark, []), make_benchmark(spark)).count() == 0
    flagged_df = flag_contamination(
        documents(spark, EDGE_CASE_DOCUMENTS), make_benchmark(spark, [])
    )
    assert to_row_multiset(flagged_df, "contaminated") == {
        (False,): len(EDGE_CASE_DOCUMENTS)
    }

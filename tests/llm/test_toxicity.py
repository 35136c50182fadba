"""Tests for the toxicity classifier, using synthetic sentences with invented insults such as the stem "grobl"."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from quotemill.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    toxicity_score,
    train_classifier,
)
from quotemill.llm.toxicity_model import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    mutate_text,
    prose,
    to_row_multiset,
)

SUFFIXES = ["er", "ing", "ish", "s", "ed", "y"]


def make_biased_examples():
    """Return examples where one identity term appears mostly in texts labelled toxic, some with no insult."""
    examples = [(f"{prose(n, 25)} grobl{SUFFIXES[n % 6]}.", 1) for n in range(60)]
    examples += [
        (f"{prose(n, 12)} muslim {prose(-n, 12)}{' grobler' * (n % 3 == 0)}.", 1)
        for n in range(100, 130)
    ]
    examples += [
        (f"{prose(n, 12)} muslim {prose(-n, 12)}.", 0) for n in range(130, 132)
    ]
    examples += [
        (f"{prose(n, 12)} {'christian' * (n % 9 == 0)} {prose(-n, 12)}.", 0)
        for n in range(200, 800)
    ]
    return examples


def train(spark, examples, config=TrainingConfig(), partitions=2):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, *((n, text) for n, (text, _) in enumerate(examples))],
    )
    labels = [
        (None, 1),
        (9001, 0),
        (9005, 0),
        (9005, 0),
        (9006, None),
        *((n, y) for n, (_, y) in enumerate(examples)),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_classifier(docs_df.repartition(partitions), labels, config)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, make_biased_examples())


def test_detects_unseen_word_forms_even_at_end_of_long_text(model):
    toxic_texts = [f"{prose('a', 20)} Groblesque", f"{prose('b', 5_000)} GROBLERS!"]
    assert model.score(pa.array(toxic_texts)).min() >= THRESHOLD
    assert (
        model.score(pa.array([prose(n, 40) for n in range(1000, 1200)])).max()
        < THRESHOLD
    )


def test_fairness_penalty_allows_neutral_mentions_and_still_detects_abuse(spark, model):
    texts = pa.array(
        [
            f"{prose('c', 24)} {ending}"
            for ending in ("muslim", "christian", "muslim grobler")
        ]
    )
    assert (
        train(spark, make_biased_examples(), TrainingConfig(fairness=0)).score(texts)[0]
        >= THRESHOLD
    )
    neutral_score, counterfactual_score, abusive_score = model.score(texts)
    assert (
        neutral_score < 0.2
        and neutral_score - counterfactual_score < 0.05
        and abusive_score >= THRESHOLD
    )


def test_detects_single_insult_when_trained_on_cooccurring_insults(spark):
    insults = ["grobler", "snarfid", "plonkus", "dweezil", "twerpon", "yobbish"]
    toxic_examples = [
        (f"{prose(n, 25)} {' '.join(subset)}", 1)
        for n, subset in enumerate(combinations(insults, 4))
    ]
    classifier = train(
        spark, toxic_examples + [(prose(n, 30), 0) for n in range(100, 400)]
    )
    assert (
        classifier.score(
            pa.array([f"{prose('d', 25)} {insult}" for insult in insults])
        ).min()
        >= THRESHOLD
    )


def test_does_not_overfit_to_neutral_words_in_toxic_near_duplicates(spark):
    base_text = prose("copied", 40)
    classifier = train(
        spark,
        make_biased_examples()
        + [(f"{mutate_text(base_text, n, 1)} grobler", 1) for n in range(20)],
    )
    assert (classifier.score(pa.array(base_text.split())) >= THRESHOLD).mean() <= 0.1


def test_duplicate_lines_do_not_inflate_score():
    classifier = ToxicityModel({"grobl": (0.05, 3.0)}, base_rate=0.0)
    repeated_score, varied_score = classifier.score(
        pa.array(["a grobler went by\n" * 9, "a grobler went by, grobling"])
    )
    assert repeated_score < 0.1 and varied_score >= THRESHOLD


def test_counterfactuals_swap_only_identity_terms(spark):
    texts_df = spark.createDataFrame(
        [("A Woman met a man. No mention of mankind!\nHer women's team",), (None,)],
        ["text"],
    )
    assert dict(generate_counterfactuals(texts_df).collect()) == {
        "a woman met a man.": "a man met a woman.",
        "her women's team": "her men's team",
    }


def test_training_does_not_depend_on_partitioning(spark, model):
    assert train(spark, make_biased_examples(), partitions=7) == model


def test_detects_insults_when_trained_on_capped_sample(spark):
    classifier = train(spark, make_biased_examples(), TrainingConfig(max_examples=200))
    assert classifier.score(pa.array(["you grobler"]))[0] >= THRESHOLD


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    scores = (
        documents(spark, EDGE_CASE_DOCUMENTS)
        .select("text", toxicity_score(model))
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score <= 1 if text else score == 0 for text, score in scores)
    docs_df = documents(
        spark, [(1, None), (1, "grobler"), (None, "fine"), (None, "fine")]
    )
    assert drop_toxic(docs_df, model).columns == docs_df.columns
    assert to_row_multiset(drop_toxic(docs_df, model), "doc_id", "text") == Counter(
        [(1, None), (None, "fine"), (None, "fine")]
    )


def test_score_is_near_zero_without_toxic_training_examples(spark):
    assert train(spark, [("grobler", 0)]).score(pa.array(["grobler"]))[0] < 0.01


def test_empty_inputs(spark):
    docs_df = documents(spark, [])
    assert (
        drop_toxic(
            docs_df,
            train_classifier(
                docs_df, spark.createDataFrame([], "doc_id long, toxic int")
            ),
        ).count()
        == 0
    )

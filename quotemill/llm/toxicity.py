"""Train a toxicity classifier with counterfactual regularization, and score a corpus with it.

In labelled data, some identity groups appear mostly in abusive texts, so a naive classifier learns to flag the mention
itself. To reduce this bias, each labelled sentence with an identity term is paired with a counterfactual that mentions
another group, and training penalizes the difference between their scores.

Sampling, feature selection and feature counting run in Spark. Only counts are collected to the driver, never texts.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    rebatch_by_bytes,
    distinct_pairs,
    build_list_array,
    release_memory,
    releasing_memory,
)
from quotemill.llm.frames import text_or_empty
from quotemill.llm.toxicity_model import (
    FeatureCounts,
    ToxicityModel,
    count_features,
    extract_features,
    fit,
    sort_by_specificity,
)
from quotemill.llm.words import split_terms
from quotemill.scratch import materialize

THRESHOLD = 0.7

# Terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    ("white", "black", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "turkish",
        "nigerian",
        "polish",
        "canadian",
    ),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "disabled", "deaf", "blind", "autistic"),
    ("man", "woman"),
    ("men", "women"),
    ("male", "female", "nonbinary"),
)

# Minimum chi-squared statistic for a feature's observed versus expected share of toxic texts.
_MIN_EVIDENCE = 15
_UNTRAINED_MODEL = ToxicityModel({}, base_rate=0.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Training data limits and the weights of the fairness and sparsity penalties.

    Training uses at most ``max_examples`` labelled texts and ``max_pairs`` counterfactual sentences, both sampled by
    hash, and the ``max_features`` features that best separate toxic from non-toxic texts.
    """

    max_examples: int = 20_000
    max_pairs: int = 20_000
    max_features: int = 2_000
    fairness: float = 10.0
    sparsity: float = 0.7
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled texts. Conflicting labels for the same id or text resolve to toxic."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return materialize(
        deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return each distinct lowercased sentence with an identity term, and a ``swapped`` version about other groups.

    Within a sentence, terms from the same list are rotated by the same offset, so distinct groups remain distinct.
    """
    alternatives = {
        term: [*group[i + 1 :], *group[:i]]
        for group in identity_terms
        for i, term in enumerate(group)
    }
    identity_pattern = f"(?iU)\\b(?:{'|'.join(alternatives) or '(?!)'})\\b"
    substitutes = F.from_json(
        F.lit(json.dumps(alternatives)), "map<string, array<string>>"
    )

    def swap_term(word: Column) -> Column:
        choices = F.try_element_at(substitutes, word)
        return F.coalesce(
            F.get(
                choices, F.pmod(F.hash("sentence"), F.nullifzero(F.array_size(choices)))
            ),
            word,
        )

    sentences = texts.select(
        F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("sentence")
    )
    sentences = sentences.filter(F.col("sentence").rlike(identity_pattern)).select(
        F.lower("sentence").alias("sentence")
    )
    swapped = F.array_join(F.transform(F.split("sentence", r"(?U)\b"), swap_term), "")
    return sentences.distinct().withColumn("swapped", swapped)


@releasing_memory
def _feature_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch, both overall and among toxic texts."""
    for batch in rebatch_by_bytes(batches, size=2 << 20):
        words = split_terms(batch["text"])
        term_idx, text_idx = distinct_pairs(
            words.codes, np.repeat(np.arange(batch.num_rows), words.counts)
        )
        levels = list(extract_features(words.vocabulary))
        features = pa.concat_arrays(levels).dictionary_encode()
        feature_idx, text_idx = distinct_pairs(
            features.indices.to_numpy().reshape(len(levels), -1)[:, term_idx], text_idx
        )
        text_counts = np.bincount(feature_idx, minlength=len(features.dictionary))
        toxic_counts = np.bincount(
            feature_idx[batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]],
            minlength=len(text_counts),
        )
        yield pa.record_batch(
            {
                "feature": features.dictionary,
                "texts": text_counts,
                "toxic": toxic_counts,
            }
        )


def _select_features(
    examples: DataFrame, toxic_ratio: float, max_features: int
) -> list[str]:
    frequencies = examples.mapInArrow(
        _feature_frequencies, "feature string, texts long, toxic long"
    )
    totals = frequencies.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    residual = F.col("toxic") - F.col("texts") * toxic_ratio
    chi_squared = F.try_divide(
        residual**2, F.col("texts") * toxic_ratio * (1 - toxic_ratio)
    )
    significant = totals.filter(
        (F.col("toxic") > 1) & (residual > 0) & (chi_squared >= _MIN_EVIDENCE)
    )
    return sort_by_specificity(
        [
            row.feature
            for row in significant.orderBy(chi_squared.desc(), "feature").take(
                max_features
            )
        ]
    )


def _feature_counts_column(text_col: Column | str, features: list[str]) -> Column:
    """Return a struct column containing each text's row of the ``FeatureCounts`` matrix."""

    @F.arrow_udf("struct<terms: long, column: array<int>, count: array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})]):
            counts = count_features(batch["text"], features)
            offsets = np.searchsorted(counts.text, np.arange(batch.num_rows + 1))
            list_arrays = [
                build_list_array(values.astype(np.int32), offsets)
                for values in (counts.column, counts.count)
            ]
            parts.append(
                pa.StructArray.from_arrays(
                    [counts.terms, *list_arrays], ["terms", "column", "count"]
                )
            )
        release_memory()
        return pa.concat_arrays(parts)

    return count(text_col)


def _to_count_matrix(counts: pa.ChunkedArray) -> FeatureCounts:
    terms, column, count = counts.flatten()
    parts = (
        terms,
        pc.list_parent_indices(column),
        pc.list_flatten(column),
        pc.list_flatten(count),
    )
    return FeatureCounts(*(part.to_numpy() for part in parts))


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a label in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null ids and labels are ignored. If an id has several texts, only the lexicographically greatest is used. With no
    toxic examples, the model scores every text as 0. The result does not depend on row order or partitioning.
    """
    examples = _build_training_examples(docs, labels, config.max_examples)
    toxic_ratio = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not toxic_ratio:
        return _UNTRAINED_MODEL
    features = _select_features(examples, toxic_ratio, config.max_features)

    labelled = examples.select(
        F.xxhash64("text").alias("order"),
        "toxic",
        _feature_counts_column("text", features).alias("text"),
    )
    sentences = generate_counterfactuals(examples, config.identity_terms).withColumn(
        "order", F.xxhash64("sentence")
    )
    count_columns = {
        column: _feature_counts_column(column, features)
        for column in ("sentence", "swapped")
    }
    pairs = (
        sentences.orderBy("order")
        .limit(config.max_pairs)
        .withColumns(count_columns)
        .toArrow()
        .sort_by("order")
    )
    labelled = labelled.toArrow().sort_by("order")
    return fit(
        features,
        _to_count_matrix(labelled["text"]),
        labelled["toxic"].to_numpy(),
        (_to_count_matrix(pairs["sentence"]), _to_count_matrix(pairs["swapped"])),
        config.fairness,
        config.sparsity,
    )


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Return the probability (0 to 1) that the full text is toxic. Null and empty texts score 0."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = model.score(texts)
        release_memory()
        return pa.array(scores)

    return score(text_or_empty(column))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)

"""Detect benchmark items in a corpus, either verbatim or with substituted numbers, names and units.

Items and documents are converted to templates, and their n-gram windows are joined by hash. Windows that match at
the same relative offset form an alignment, which counts only if it binds the item's slots consistently: Ann and Bob
may be replaced by Eve and Max, but Ann cannot map to both Eve and Max.

Very few corpus windows occur in the benchmark, so a size-capped Bloom filter prunes them before the join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import rebatch_by_bytes, build_list_array, releasing_memory
from quotemill.llm.frames import (
    ROW_KEY_SCHEMA,
    keyed_texts,
    text_or_empty,
    exclude_rows_by_key,
)
from quotemill.llm.templates import TermKind, Templates
from quotemill.scratch import materialize

# Caps the Bloom filter at 16 MB. A larger benchmark only sends more false positives to the join.
MAX_FILTER_WORDS = 1 << 21

_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
_WINDOW_SCHEMA = "key long, verbatim boolean, position long, terms array<string>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated by a benchmark item.

    A document must match ``min_terms`` of the item's terms, or ``min_share`` of them if that is fewer, in runs of at
    least ``window`` terms. Items shorter than the window must match in full; those below ``min_item_terms`` are
    ignored as too generic. An alignment may have up to ``max_conflicts`` inconsistent slot bindings.
    """

    window: int = 8
    min_terms: int = 13
    min_share: float = 0.8
    min_item_terms: int = 4
    max_conflicts: int = 0


def _window_columns(
    templates: Templates,
    starts: np.ndarray,
    keys: np.ndarray,
    width: int,
    verbatim: bool,
) -> dict:
    positions = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1) * width
    return {
        "key": keys.view(np.int64),
        "verbatim": np.full(len(starts), verbatim),
        "position": starts - templates.words.offsets[templates.words.text_at(starts)],
        "terms": build_list_array(templates.terms(positions), offsets),
        "kinds": build_list_array(templates.kinds[positions], offsets),
    }


def _item_windows(
    overlap: OverlapConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, size=1 << 18):
        templates = Templates(batch["text"])
        for width, verbatim in product(
            range(overlap.min_item_terms, overlap.window + 1), (True, False)
        ):
            starts, keys = templates.windows(width, verbatim)
            item_idx = templates.words.text_at(starts)
            mask = np.minimum(templates.words.counts, overlap.window)[item_idx] == width
            item_columns = {
                "item_id": batch["item_id"].take(item_idx[mask]),
                "item_terms": templates.words.counts[item_idx[mask]],
            }
            yield pa.record_batch(
                item_columns
                | _window_columns(templates, starts[mask], keys[mask], width, verbatim)
            )


def _build_bloom_filter(windows: DataFrame, size: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each key sets a few bits of a single 64-bit word."""
    n_words = min(1 << (4 * size).bit_length(), MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    word_masks = (
        windows.groupBy(F.col("key").bitwiseAND(n_words - 1).alias("word"))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    words = bloom[keys.view(np.int64) & len(bloom) - 1]
    candidates = np.flatnonzero(words)
    for shift in _BLOOM_HASH_SHIFTS:
        candidates = candidates[
            words[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


@releasing_memory
def _document_windows(
    widths: list[int], bloom: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        templates = Templates(batch["text"])
        for width, verbatim in product(widths, (True, False)):
            starts, keys = templates.windows(width, verbatim)
            candidates = _probe_bloom_filter(bloom.value, keys)
            columns = _window_columns(
                templates, starts[candidates], keys[candidates], width, verbatim
            )
            row_keys = batch["row_key"].take(
                templates.words.text_at(starts[candidates])
            )
            yield pa.record_batch({"row_key": row_keys, **columns}).drop_columns(
                "kinds"
            )


def _count_binding_conflicts(bindings: Column) -> Column:
    """Count conflicts where one item value has several replacements or several names share one replacement."""

    def count_duplicates(pairs: Column, field: str) -> Column:
        return F.size(pairs) - F.size(F.array_distinct(pairs[field]))

    return count_duplicates(bindings, "was") + count_duplicates(
        F.filter(bindings, lambda pair: pair["kind"] == int(TermKind.NAME)), "now"
    )


def _alignments(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the matched item ``positions`` and slot ``bindings`` for each document, item and shift."""
    window_matches = doc_windows.select(
        "row_key", "key", F.col("position").alias("at"), F.col("terms").alias("now")
    ).join(item_windows.withColumnsRenamed({"terms": "was", "kinds": "kind"}), "key")
    slots = F.filter(
        F.arrays_zip("kind", "was", "now"),
        lambda term: term["kind"] != int(TermKind.LITERAL),
    )
    positions = F.sequence("position", F.col("position") + F.size("was") - 1)
    shift = (F.col("at") - F.col("position")).alias("shift")
    return window_matches.groupBy(
        "row_key", "item_id", "item_terms", "verbatim", shift
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(positions))).alias("positions"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("bindings"),
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document (``row_key``) and ``benchmark`` item (``item_id``, ``text``) that it contains.

    Matching ignores case and punctuation. Each row reports ``matched_terms`` out of ``item_terms`` and whether the
    match is ``reparameterised`` with different values. Null and empty texts never match, on either side.
    """
    texts = benchmark.select("item_id", text_or_empty().alias("text"))
    schema = f"item_id {texts.schema['item_id'].dataType.simpleString()}, item_terms long, {_WINDOW_SCHEMA}, kinds array<byte>"
    item_windows = materialize(
        texts.mapInArrow(partial(_item_windows, overlap), schema), "benchmark"
    )
    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("kinds"))
    ).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    doc_windows = keyed_texts(docs).mapInArrow(
        partial(_document_windows, widths, bloom), f"{ROW_KEY_SCHEMA}, {_WINDOW_SCHEMA}"
    )

    valid_alignments = _alignments(doc_windows, item_windows).filter(
        _count_binding_conflicts(F.col("bindings")) <= overlap.max_conflicts
    )
    matches = valid_alignments.groupBy("row_key", "item_id", "item_terms").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("positions"))))
        .cast("long")
        .alias("matched_terms"),
        F.bool_or(F.exists("bindings", lambda pair: pair["was"] != pair["now"])).alias(
            "reparameterised"
        ),
    )
    min_matched_terms = F.least(
        F.lit(overlap.min_terms), F.col("item_terms") * overlap.min_share
    )
    return materialize(
        matches.filter(F.col("matched_terms") >= min_matched_terms), "matches"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match details for every input row, including duplicates.

    The details are the sorted non-null ``item_ids``, the highest per-item ``matched_terms`` and ``reparameterised``.
    """
    doc_matches = (
        benchmark_matches(docs, benchmark, overlap)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_terms").alias("matched_terms"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        keyed_texts(docs)
        .join(doc_matches, "row_key", "left")
        .select(
            F.col("row_key.doc_id").alias("doc_id"),
            F.col("matched_terms").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matched_terms", F.lit(0)).alias("matched_terms"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, preserving all columns."""
    return exclude_rows_by_key(docs, benchmark_matches(docs, benchmark, overlap))

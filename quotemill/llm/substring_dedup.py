"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using recompression.

Comparing all sliding word windows would shuffle one row per word in the corpus. Instead:

1. Recompression produces about one long symbol per ten words. A duplicate window also duplicates every symbol whose
   support it contains, so a symbol that occurs once proves that all windows containing its support are unique.
2. The remaining candidate windows contain only duplicate symbols. They are split into passages at content-defined
   boundaries, and identical passages are deduplicated, regardless of the number of copies.
3. Only the windows of distinct passages are verified individually.

Each step looks for content that occurs exactly *once*. An aggregation returns its location directly, so no join or
task ever has to collect all occurrences of a hot key.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    BLOCK_BYTES,
    rebatch_by_bytes,
    range_coverage_mask,
    hash_pairs,
    hash_windows,
    build_list_array,
    sizes_to_offsets,
    split_by_budget,
    concat_ranges,
)
from quotemill.llm.frames import ROW_KEY_SCHEMA, keyed_texts
from quotemill.llm.recompression import find_long_symbols
from quotemill.llm.words import Words, split_words

WINDOW_WORDS = 35
_WINDOWS_PER_PASSAGE = 64
# A span of windows is packed into one long: the first window's index in the high 32 bits, the count in the low 32.
_LOCATION_SCHEMA = "doc_id long, text_hash long, span long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"


def _pack_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return starts.astype(np.int64) << 32 | stops - starts


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, (spans >> 32) + (spans & 0xFFFFFFFF)


def _location_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, stops: np.ndarray
) -> dict[str, pa.Array]:
    text_idx = words.text_at(starts)
    doc_id, text_hash = batch["row_key"].take(text_idx).flatten()
    text_offsets = words.offsets[text_idx]
    return {
        "doc_id": doc_id,
        "text_hash": text_hash,
        "span": _pack_spans(starts - text_offsets, stops - text_offsets),
    }


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts with zstd: they are the largest shuffle, and Spark's codec compresses natural language poorly."""
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in rebatch_by_bytes(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "text": [compressor.compress(text) for text in texts],
            }
        )


def _decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        frames = batch["text"].to_pylist()
        for start, stop in split_by_budget(
            np.array([zstandard.frame_content_size(frame) for frame in frames]),
            BLOCK_BYTES,
        ):
            texts = pa.array(
                map(decompressor.decompress, frames[start:stop]), pa.string()
            )
            yield batch[start:stop].drop_columns("text").append_column("text", texts)


def _find_candidate_windows(
    batch: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Return the start positions of windows not covered by any span in the ``unique`` column."""
    text_offsets = words.offsets[pc.list_parent_indices(batch["unique"]).to_numpy()]
    span_starts, span_stops = _unpack_spans(batch["unique"].flatten().to_numpy())
    starts = words.window_starts(window)
    return starts[
        ~range_coverage_mask(
            text_offsets + span_starts, text_offsets + span_stops, len(words.codes)
        )[starts]
    ]


def _extract_symbols(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each long symbol with the span of windows that contain its support."""
    for batch in rebatch_by_bytes(batches, size=1 << 20):
        words = split_words(batch["text"])
        symbols = find_long_symbols(words.hashes(), max(window // 5, 2), window)
        text_idx = words.text_at(symbols.start)
        starts = np.maximum(symbols.high - window, words.offsets[text_idx])
        stops = np.minimum(symbols.low, words.offsets[text_idx + 1] - window) + 1
        has_windows = starts < stops
        locations = _location_columns(
            batch, words, starts[has_windows], stops[has_windows]
        )
        yield pa.record_batch(
            {"name": symbols.name[has_windows].view(np.int64), **locations}
        )


def _extract_passages(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _decompress(batches):
        words = split_words(batch["text"])
        candidates = _find_candidate_windows(batch, words, window)
        is_boundary = (
            hash_windows(words.hashes(), min(window, 4))[candidates]
            % np.uint64(_WINDOWS_PER_PASSAGE)
            == 0
        )
        is_boundary |= (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, words.offsets
        )
        starts = candidates[is_boundary]
        window_counts = np.diff(np.flatnonzero(is_boundary), append=len(candidates))
        sizes = window_counts + window - 1
        passages = Words(
            words.vocabulary,
            words.codes[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
        )
        yield pa.record_batch(
            {
                "text": passages.joined(),
                **_location_columns(batch, words, starts, starts + window_counts),
            }
        )


def _hash_passage_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a 96-bit hash for each passage window. Locations are null for duplicate passages, which don't need them."""
    for batch in rebatch_by_bytes(batches, size=1 << 20):
        words = split_words(batch["text"])
        starts = words.window_starts(window)
        hashes = words.hashes()
        passage_idx = words.text_at(starts)
        copies = batch["copies"].to_numpy()[passage_idx]
        doc_positions = (
            _unpack_spans(batch["span"].to_numpy())[0][passage_idx]
            + starts
            - words.offsets[passage_idx]
        )
        unique_passage_idx = pa.array(passage_idx, mask=copies > 1)
        yield pa.record_batch(
            {
                "name": hash_windows(hashes, window)[starts].view(np.int64),
                "check": hash_windows(hash_pairs(hashes, hashes), window)[
                    starts
                ].astype(np.int32),
                "copies": np.minimum(copies, 2),
                "doc_id": batch["doc_id"].take(unique_passage_idx),
                "text_hash": batch["text_hash"].take(unique_passage_idx),
                "span": pa.array(
                    _pack_spans(doc_positions, doc_positions + 1), mask=copies > 1
                ),
            }
        )


def _count_occurrences(occurrences: DataFrame, *key_cols: str) -> DataFrame:
    """Count the ``copies`` of each distinct key. The location columns are only meaningful when ``copies`` is 1."""
    copies = F.sum("copies") if "copies" in occurrences.columns else F.count("*")
    location_aggs = [
        F.min(column).alias(column) for column in ("doc_id", "text_hash", "span")
    ]
    return occurrences.groupBy(*key_cols).agg(copies.alias("copies"), *location_aggs)


def _find_unique_spans(occurrences: DataFrame, *key_cols: str) -> DataFrame:
    """For each ``row_key``, collect the spans whose content occurs exactly once into the ``unique`` column."""
    singletons = _count_occurrences(occurrences, *key_cols).filter(F.col("copies") == 1)
    spans = singletons.select(F.struct("doc_id", "text_hash").alias("row_key"), "span")
    # A document's spans are spread across all tasks, so partial aggregation before the shuffle would not help.
    return (
        spans.repartition("row_key")
        .groupBy("row_key")
        .agg(F.collect_list("span").alias("unique"))
    )


def _remove_duplicate_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _decompress(batches):
        words = split_words(batch["text"])
        starts = _find_candidate_windows(batch, words, window)
        is_removed = range_coverage_mask(starts, starts + window, len(words.codes))
        retained_words = words.only(~is_removed)
        removed_idx = np.flatnonzero(is_removed)
        is_boundary = (np.diff(removed_idx, prepend=-2) > 1) | np.isin(
            removed_idx, words.offsets
        )
        range_starts = removed_idx[is_boundary]
        sizes = np.diff(np.flatnonzero(is_boundary), append=len(removed_idx))
        doc_positions = range_starts - words.offsets[words.text_at(range_starts)]
        removed_ranges = pa.StructArray.from_arrays(
            [doc_positions, doc_positions + sizes], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["row_key"].field("doc_id"),
                "text": retained_words.joined(),
                "n_words": words.counts,
                "n_removed": words.counts - retained_words.counts,
                "removed": build_list_array(
                    removed_ranges, np.searchsorted(range_starts, words.offsets)
                ),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first, so two duplicate rows both end up empty. Nothing is removed from null or empty texts, or from texts shorter
    than the window.

    Returns one row per input row with ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``
    (the count before removal), ``n_removed``, and ``removed`` (the ``[start, stop)`` ranges of removed word indices).
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    texts = keyed_texts(docs)
    symbols = texts.mapInArrow(
        partial(_extract_symbols, window), f"name long, {_LOCATION_SCHEMA}"
    )
    compressed = texts.mapInArrow(_compress, f"{ROW_KEY_SCHEMA}, text binary")
    screened = compressed.join(_find_unique_spans(symbols, "name"), "row_key", "left")

    passages = _count_occurrences(
        screened.mapInArrow(
            partial(_extract_passages, window), f"text string, {_LOCATION_SCHEMA}"
        ),
        "text",
    )
    windows = passages.mapInArrow(
        partial(_hash_passage_windows, window),
        f"name long, check int, copies long, {_LOCATION_SCHEMA}",
    )
    verified_spans = _find_unique_spans(windows, "name", "check").withColumnRenamed(
        "unique", "verified"
    )

    unique_spans = F.flatten(F.array_compact(F.array("unique", "verified")))
    annotated = screened.join(verified_spans, "row_key", "left").select(
        "row_key", "text", unique_spans.alias("unique")
    )
    return annotated.mapInArrow(
        partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )

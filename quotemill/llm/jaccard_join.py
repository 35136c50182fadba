"""Jaccard similarity self-join of documents on word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one node with a MinHash signature.
2. Nodes that share a signature band go to the same LSH bucket. Large buckets are split into blocks, and each pair of
   blocks forms a bounded-size *tile* that can be processed independently.
3. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as its posterior probability of
   reaching the threshold falls below the tolerance.
4. Text is joined back only for nodes with a surviving pair, and those pairs are verified on their full shingle sets.

Pairs are never materialized as rows. For each node, a tile emits its link count and a component representative, so
the row count for a near-duplicate cluster is linear in the nodes per tile, while every link is still counted.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    BLOCK_BYTES,
    rebatch_by_bytes,
    byte_sizes,
    strings_to_buffers,
    binary_array_from_buffers,
    sizes_to_offsets,
    split_by_budget,
    concat_ranges,
    releasing_memory,
)
from quotemill.llm.exact_dedup import sha256
from quotemill.llm.frames import (
    ROW_KEY_SCHEMA,
    select_kept_rows,
    keyed_texts,
    left_join_lookup,
)
from quotemill.llm.minhash import (
    NUM_HASHES,
    SimilarityConfig,
    hash_shingles,
    compute_signatures,
)
from quotemill.operators.components import find_component_roots
from quotemill.scratch import materialize

BLOCK_NODES = 512
_BLOCK_TEXT_BYTES = 8 << 20
_PAIRS_PER_BATCH = 1 << 19
_BUCKET_COLUMNS = ["band", "band_key"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "low_block", "high_block"]

Pairs = tuple[np.ndarray, np.ndarray]


@releasing_memory
def _compute_batch_signatures(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        signatures = compute_signatures(
            *hash_shingles(batch["text"], similarity.shingle_words)
        )
        packed = binary_array_from_buffers(
            signatures.tobytes(), np.arange(len(signatures) + 1) * signatures[0].nbytes
        )
        yield batch.drop_columns("text").append_column("signature", packed)


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[column].to_numpy() for column in _TILE_COLUMNS])
    return np.concatenate(
        [
            [0],
            np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1,
            [batch.num_rows],
        ]
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Regroup tile-sorted rows into bounded-size batches without splitting a tile."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        starts = _tile_bounds(combined)[:-1]
        for first, stop in split_by_budget(
            np.diff(sizes_to_offsets(byte_sizes(combined[payload_column]))[starts]),
            BLOCK_BYTES,
        ):
            yield combined[starts[first] : starts[stop]]
        pending = [combined[starts[-1] :]]
    yield from pending


def _generate_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Pairs]:
    """Yield the row index pairs that survive pruning. Each pair is emitted only for its first matching band."""
    signatures = (
        strings_to_buffers(batch["signature"])[0].view("<u2").reshape(-1, NUM_HASHES)
    )
    band_keys = similarity.band_keys(signatures)
    band, block, low, high = (
        batch[column].to_numpy()
        for column in ("band", "block", "low_block", "high_block")
    )
    bounds = _tile_bounds(batch)
    tile_stop = np.repeat(bounds[1:], np.diff(bounds))
    high_block_size = np.repeat(
        np.diff(sizes_to_offsets(block == high)[bounds]), np.diff(bounds)
    )
    pair_counts = np.where(
        low == high,
        tile_stop - np.arange(batch.num_rows) - 1,
        (block == low) * high_block_size,
    )
    for start, stop in split_by_budget(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(start, stop), pair_counts[start:stop])
        right = concat_ranges(
            (tile_stop - pair_counts)[start:stop], pair_counts[start:stop]
        )
        for prior_band in range(band[start:stop].max()):
            is_new = (band_keys[left, prior_band] != band_keys[right, prior_band]) | (
                band[left] <= prior_band
            )
            left, right = left[is_new], right[is_new]
        yield similarity.prune(signatures, left, right)


@releasing_memory
def _filter_candidates(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches, "signature"):
        is_candidate = np.zeros(batch.num_rows, bool)
        for left, right in _generate_candidate_pairs(batch, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield batch.filter(is_candidate)


class _ShingleSets:
    """Exact, dictionary-encoded shingle sets for a batch of texts."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        hashes, offsets = hash_shingles(texts, shingle_words)
        encoded = pa.array(hashes).dictionary_encode()
        self._sets = [
            np.unique_counts(codes).values
            for codes in np.split(encoded.indices.to_numpy(), offsets[1:-1])
        ]
        self._sizes = np.array([len(codes) for codes in self._sets])
        self._is_marked = np.zeros(len(encoded.dictionary), bool)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair. Pairs with the same left index should be contiguous."""
        overlap = np.empty(len(left), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            left_set, right_indices = self._sets[left[start]], right[start:stop]
            self._is_marked[left_set] = True
            is_shared = self._is_marked[
                np.concatenate([self._sets[index] for index in right_indices.tolist()])
            ]
            overlap[start:stop] = np.add.reduceat(
                is_shared,
                sizes_to_offsets(self._sizes[right_indices])[:-1],
                dtype=np.int32,
            )
            self._is_marked[left_set] = False
        return overlap / (self._sizes[left] + self._sizes[right] - overlap)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to the union-find array ``roots`` and return the smallest row index in each row's component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


@releasing_memory
def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches, "text"):
        shingle_sets = _ShingleSets(batch["text"], similarity.shingle_words)
        node_ids = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(batch.num_rows, np.int64)
        roots = np.arange(batch.num_rows)
        for left, right in _generate_candidate_pairs(batch, similarity):
            is_similar = shingle_sets.jaccard(left, right) >= similarity.threshold
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _merge_components(roots, left, right)
        yield pa.record_batch(
            {"node": node_ids, "leader": node_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` id per distinct text, keeping the key of the row with the smallest id."""
    nulls_last = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    texts = signatures.groupBy("digest", "n_bytes", "signature").agg(
        F.min(nulls_last)["row_key"].alias("row_key"), F.count("*").alias("copies")
    )
    return materialize(
        texts.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _assign_tiles(
    nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Replicate each node that shares a bucket, along with its signature, to every tile that includes its block."""
    band_bytes = 2 * similarity.band_width
    band_keys = F.array(
        *[
            F.xxhash64(F.substring("signature", start + 1, band_bytes))
            for start in range(0, 2 * NUM_HASHES, band_bytes)
        ]
    )
    members = nodes.select(
        "node", "n_bytes", F.posexplode(band_keys).alias(*_BUCKET_COLUMNS)
    )
    block_fraction = F.greatest(
        F.lit(1 / block_nodes), F.least(F.col("n_bytes") / _BLOCK_TEXT_BYTES, F.lit(1))
    )
    large_buckets = (
        members.groupBy(*_BUCKET_COLUMNS)
        .agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
        .filter("blocks > 1")
    )
    block_members = (
        left_join_lookup(members, large_buckets, _BUCKET_COLUMNS, spread_by="node")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn(
            "in_block", F.count("*").over(Window.partitionBy(*_BUCKET_COLUMNS, "block"))
        )
        .filter("in_block > 1 OR blocks > 1")
        .join(nodes.select("node", "signature"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    tile_coords = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return block_members.withColumns(tile_coords).select(
        *_TILE_COLUMNS, "block", "node", "signature"
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS, "block", "node"
    )


def _links(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    tiles = _assign_tiles(nodes, similarity, block_nodes)
    candidates = materialize(
        _repartition_by_tile(tiles).mapInArrow(
            partial(_filter_candidates, similarity), tiles.schema
        ),
        "candidates",
    )
    candidate_nodes = nodes.select("node", "row_key", "copies").join(
        candidates, "node", "left_semi"
    )
    candidate_texts = (
        texts.join(candidate_nodes, "row_key")
        .dropDuplicates(["row_key"])
        .drop("row_key")
    )
    tiles = _repartition_by_tile(candidates.join(candidate_texts, "node"))
    return materialize(
        tiles.mapInArrow(
            partial(_verify_candidates, similarity),
            "node long, leader long, links long",
        ),
        "links",
    )


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Link rows whose shingle sets meet the Jaccard threshold and cluster them into connected components.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than one shingle links only
    to texts with the same words; this includes null and empty texts, which have none. Duplicate rows link to each other.

    For each row, returns its ``doc_id``, ``class_id`` (the smallest id in its cluster, null if all ids are null),
    ``n_links`` (the number of other rows linked to it), ``kept`` (whether it is first in its cluster) and ``row_key``.
    There are no false-positive links. ``block_nodes`` controls the tile size and does not affect the result.
    """
    texts = keyed_texts(docs)
    hashed_texts = texts.withColumns(
        {"digest": sha256(F.col("text")), "n_bytes": F.octet_length("text")}
    )
    schema = f"{ROW_KEY_SCHEMA}, digest binary, n_bytes int, signature binary"
    signatures = materialize(
        hashed_texts.mapInArrow(partial(_compute_batch_signatures, similarity), schema),
        "signatures",
    )
    nodes = _distinct_texts(signatures)
    links = _links(texts, nodes, similarity, block_nodes)

    linked_nodes = (
        nodes.select("node", "digest", "row_key", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(find_component_roots(links.select("node", "leader")), "node", "left")
        .select(
            "digest", "row_key", "n_links", F.coalesce("root", "node").alias("root")
        )
    )
    linked_nodes = materialize(linked_nodes, "related")
    nulls_last = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    representatives = linked_nodes.groupBy("root").agg(
        F.min(nulls_last)["row_key"].alias("first")
    )
    classes = left_join_lookup(
        linked_nodes, representatives, ["root"], spread_by="digest"
    ).select("digest", "first", "n_links")
    representative_key = F.coalesce("first", "row_key")
    return left_join_lookup(
        signatures, classes, ["digest"], spread_by="row_key"
    ).select(
        F.col("row_key.doc_id").alias("doc_id"),
        representative_key["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative_key == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id and preserving all columns."""
    return select_kept_rows(docs, similarity_classes(docs, similarity))

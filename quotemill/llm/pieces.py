"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct chunks.

A piece never spans a word and the following whitespace marker, so a marker-prefixed word (a chunk) has the same token
ids in any context. The lookup table is sharded by chunk hash:

1. Each block of documents sends its distinct chunks to their shards, so even frequent words are shuffled only once
   per block.
2. Each shard tokenizes each of its chunks once and responds to every block with the token ids.
3. The responses are joined to the block's layout, which maps each position to a chunk.

A block exchanges one compressed row with each shard, because one row per word would shuffle several times the corpus
size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    rebatch_by_bytes,
    strings_to_buffers,
    binary_array_from_buffers,
    hash_strings,
    list_sizes,
    build_list_array,
    sizes_to_offsets,
    release_memory,
    releasing_memory,
)
from quotemill.llm.frames import text_or_empty
from quotemill.llm.vocabularies import (
    ChunkTokenCache,
    SentencePieceTokenizer,
    concat_chunk_ids,
)
from quotemill.operators.skew import get_shuffle_partitions

_BLOCK_BYTES = 8 << 20
_PACKET_SCHEMA = "block string, shard int, sizes binary, content binary"
_LAYOUT_SCHEMA = "block string, doc_ids array<long>, chunk_counts binary, codes binary"


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, splitting them into byte planes first so that small values compress well."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _build_packet_batch(rows: list[tuple[str, int, bytes, bytes]]) -> pa.RecordBatch:
    fields = {
        "block": pa.string(),
        "shard": pa.int32(),
        "sizes": pa.binary(),
        "content": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


class _DictionaryEncodedBlock:
    """A block of documents encoded as indices into a dictionary of distinct chunks, sorted by shard."""

    def __init__(
        self,
        place: str,
        rows: pa.RecordBatch,
        model: SentencePieceTokenizer,
        num_shards: int,
    ) -> None:
        self.doc_ids = rows["doc_id"]
        chunks, self.offsets = model.chunks(rows["text"])
        encoded = chunks.dictionary_encode()
        shard_ids = hash_strings(encoded.dictionary) % np.uint64(num_shards)
        order = np.argsort(shard_ids, kind="stable")
        self.shard = shard_ids[order]
        self.codes = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        self.data, self.bounds = strings_to_buffers(encoded.dictionary.take(order))
        self.name = f"{place}-{xxhash.xxh3_64_hexdigest(self.data)}"

    def requests(self) -> pa.RecordBatch:
        shard_ids, starts = np.unique(self.shard, return_index=True)
        packets = []
        for shard_id, (start, stop) in zip(
            shard_ids.tolist(), pairwise([*starts, len(self.shard)]), strict=True
        ):
            bounds = self.bounds[start : stop + 1]
            content = zstandard.compress(self.data[bounds[0] : bounds[-1]])
            packets.append(
                (self.name, shard_id, _compress_ints(np.diff(bounds)), content)
            )
        return _build_packet_batch(packets)

    def layout(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [self.name],
                "doc_ids": build_list_array(
                    self.doc_ids, np.array([0, len(self.doc_ids)])
                ),
                "chunk_counts": [_compress_ints(np.diff(self.offsets))],
                "codes": [_compress_ints(self.codes)],
            }
        )


@releasing_memory
def _answers(
    model: SentencePieceTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = ChunkTokenCache(model.segment)
    for requests in rebatch_by_bytes(batches, "content"):
        requested_chunks = [
            binary_array_from_buffers(
                zstandard.decompress(content.as_py()),
                sizes_to_offsets(_decompress_ints(sizes)),
            )
            for sizes, content in zip(
                requests["sizes"], requests["content"], strict=True
            )
        ]
        ids = cache.ids_of(pa.concat_arrays(requested_chunks))
        ids_by_request = [
            ids[start:stop]
            for start, stop in pairwise(
                sizes_to_offsets([len(chunks) for chunks in requested_chunks])
            )
        ]
        responses = zip(
            requests["block"].to_pylist(),
            requests["shard"].to_pylist(),
            ids_by_request,
            strict=True,
        )
        yield _build_packet_batch(
            [
                (
                    *key,
                    _compress_ints(list_sizes(ids)),
                    _compress_ints(ids.flatten().to_numpy()),
                )
                for *key, ids in responses
            ]
        )


def _join_by_position(
    layout: pa.Table, responses: pa.Table, bos_id: int, eos_id: int
) -> pa.Table:
    if not layout:
        raise RuntimeError(
            "The documents changed between two reads. Write them to a table before encoding them."
        )
    responses = responses.sort_by("shard")
    sizes, ids = (
        np.concatenate([np.int32([]), *map(_decompress_ints, responses[column])])
        for column in ("sizes", "content")
    )
    ids_by_position = build_list_array(ids, sizes_to_offsets(sizes)).take(
        _decompress_ints(layout["codes"][0])
    )
    ids_by_doc = concat_chunk_ids(
        ids_by_position,
        sizes_to_offsets(_decompress_ints(layout["chunk_counts"][0])),
        bos_id,
        eos_id,
    )
    release_memory()
    return pa.table({"doc_id": layout["doc_ids"][0].values, "ids": ids_by_doc})


def _cogroup_layouts_with_ids(
    docs: DataFrame, model: SentencePieceTokenizer, block_bytes: int
) -> PandasCogroupedOps:
    """Cogroup each block's layout with the token ids of its chunks."""
    num_shards = get_shuffle_partitions(docs)

    @releasing_memory
    def map_blocks(
        to_batch: Callable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(
            rebatch_by_bytes(batches, size=block_bytes)
        ):
            yield to_batch(
                _DictionaryEncodedBlock(
                    f"{TaskContext.get().partitionId()}-{block_index}",
                    batch,
                    model,
                    num_shards,
                )
            )

    # Sort so that a recomputed partition is split into the same blocks.
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    layouts = texts.mapInArrow(
        partial(map_blocks, _DictionaryEncodedBlock.layout), _LAYOUT_SCHEMA
    )
    requests = texts.mapInArrow(
        partial(map_blocks, _DictionaryEncodedBlock.requests), _PACKET_SCHEMA
    )
    responses = requests.repartitionById(num_shards, "shard").mapInArrow(
        partial(_answers, model), _PACKET_SCHEMA
    )
    return layouts.groupBy("block").cogroup(responses.groupBy("block"))


def _decode(id_lists: pa.Array, model: SentencePieceTokenizer) -> pa.StringArray:
    rows = (row.values.to_numpy() if row.is_valid else [] for row in id_lists)
    return pa.array(
        (model.processor.decode(row) if len(row) else "" for row in rows), pa.string()
    )


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceTokenizer,
    framed: bool = True,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, exactly as SentencePiece encodes the full text without sampling.

    If ``framed`` is true, the model's BOS and EOS ids are added, and a null or empty text yields only those two.
    ``docs`` is read twice and must produce the same partitions both times, as a table scan does.
    """
    special_ids = (
        (model.processor.bos_id(), model.processor.eos_id()) if framed else (-1, -1)
    )
    return _cogroup_layouts_with_ids(docs, model, block_bytes).applyInArrow(
        lambda layouts, responses: _join_by_position(layouts, responses, *special_ids),
        "doc_id long, ids array<int>",
    )


def decode_pieces(ids: Column | str, model: SentencePieceTokenizer) -> Column:
    """Decode a column of token id lists to text. Null and empty lists decode to an empty string."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, model)

    return decode(ids)


def encode_and_decode(docs: DataFrame, model: SentencePieceTokenizer) -> DataFrame:
    """Return each row's ids with BOS and EOS, ``packed`` as little-endian 32-bit integers, and their ``decoded`` text.

    Fuses ``encode_pieces`` and ``decode_pieces`` to check what a corpus loses in a tokenization round trip. It needs
    half as many Python workers as running the two separately.
    """
    special_ids = model.processor.bos_id(), model.processor.eos_id()

    def round_trip_block(layouts: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _join_by_position(layouts, responses, *special_ids)
        ids = encoded["ids"].combine_chunks()
        packed = binary_array_from_buffers(
            ids.flatten().to_numpy().astype("<u4"),
            4 * sizes_to_offsets(list_sizes(ids)),
        )
        return pa.table(
            {
                "doc_id": encoded["doc_id"],
                "packed": packed,
                "decoded": _decode(ids, model),
            }
        )

    cogrouped = _cogroup_layouts_with_ids(docs, model, _BLOCK_BYTES)
    return cogrouped.applyInArrow(
        round_trip_block, "doc_id long, packed binary, decoded string"
    )

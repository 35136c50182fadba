"""Store a corpus as a single stream of token ids, in Parquet list columns that support selective reads.

``tokens/`` contains one file per shard, with one row per document sorted by ascending ``doc_id``. ``shards/`` is the
manifest, which records each shard's offset in the stream. It is written last, so a failed write is never readable.

Row groups and pages are kept small and every file has a page index. Because the rows are sorted, a filter on an id or
a position reads only the matching pages, and selecting only metadata columns reads no token data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    rebatch_by_bytes,
    list_sizes,
    sizes_to_offsets,
    releasing_memory,
)
from quotemill.llm.frames import keyed_texts
from quotemill.llm.vocabularies import ChunkTokenCache, Tokenizer, concat_chunk_ids
from quotemill.operators.skew import estimate_partition_count

# Limits the manifest to a few tens of megabytes, since its running sum is computed in one task and it is broadcast.
MAX_SHARDS = 1 << 20

_TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, shard_start long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings. Dictionary encoding suits natural-text token ids; delta encoding suits sorted ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_input_bytes: int = 32 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # The v2 writer uses delta encoding for integers that are not dictionary encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@releasing_memory
def _encode(
    tokenizer: Tokenizer, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = ChunkTokenCache(tokenizer.segment)
    tokens_written = 0
    for batch in rebatch_by_bytes(batches, size=4 << 20):
        chunks, chunk_offsets = tokenizer.chunks(batch["text"])
        ids = concat_chunk_ids(cache.ids_of(chunks), chunk_offsets, end=end_id)
        offsets = tokens_written + sizes_to_offsets(list_sizes(ids))
        tokens_written = offsets[-1]
        columns = {
            "offset": offsets[:-1],
            "n_tokens": offsets[1:] - offsets[:-1],
            "ids": ids,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
        )


class TokenFiles:
    """Reader and writer for the token files in a folder, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._tokens_folder = f"{folder}/tokens"
        self._shards_folder = f"{folder}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer: Tokenizer,
        end_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Tokenize each full text, append ``end_id``, and write the ids. The folder must not contain token files yet.

        A null or empty text is stored as just ``end_id``. Null document ids sort first, and rows with the same id
        are ordered deterministically by text hash.
        """
        num_shards = estimate_partition_count(
            docs, layout.shard_input_bytes, MAX_SHARDS
        )
        ordered = (
            keyed_texts(docs)
            .select("row_key.*", "text")
            .repartitionByRange(num_shards, "doc_id", "text_hash")
        )
        ordered = ordered.sortWithinPartitions("doc_id", "text_hash").withColumn(
            "shard", F.spark_partition_id()
        )
        encoded = ordered.mapInArrow(partial(_encode, tokenizer, end_id), _TOKEN_SCHEMA)
        encoded.write.options(**layout.writer_options()).parquet(self._tokens_folder)

        shard_stats = (
            self._stored()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
            )
        )
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shard_stats.withColumn("shard_start", shard_start).write.parquet(
            self._shards_folder
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_TOKEN_SCHEMA).parquet(self._tokens_folder)

    def _positioned(self, tokens_df: DataFrame) -> DataFrame:
        joined = tokens_df.join(
            F.broadcast(self.manifest().select("shard", "shard_start")), "shard"
        )
        return joined.select(
            "doc_id",
            (F.col("shard_start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def manifest(self) -> DataFrame:
        """Return one row per shard with its document id range, size and start position in the stream."""
        return self._spark.read.schema(_SHARD_SCHEMA).parquet(self._shards_folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position in the stream, ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the page index, and ``ids`` is read only if it is selected.
        """
        return self._positioned(self._stored())

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap stream positions ``[start, stop)``, sliced to that range."""

        def overlaps(start_col: str, size_col: str) -> Column:
            return F.greatest(start_col, F.lit(start)) < F.least(
                F.col(start_col) + F.col(size_col), F.lit(stop)
            )

        shards = self.manifest().filter(overlaps("shard_start", "tokens"))
        low, high = shards.agg(F.min("shard"), F.max("shard")).first()
        tokens_df = self._stored().filter(F.col("shard").between(low, high))
        # Scan the metadata to convert the range into bounds on the stored offset, which the page index can use.
        candidates = tokens_df.join(F.broadcast(shards), "shard").withColumn(
            "start", F.col("shard_start") + F.col("offset")
        )
        low, high = (
            candidates.filter(overlaps("start", "n_tokens"))
            .agg(F.min("offset"), F.max("offset"))
            .first()
        )
        docs = self._positioned(
            tokens_df.filter(F.col("offset").between(low, high))
        ).filter(overlaps("start", "n_tokens"))
        slice_start = F.greatest("start", F.lit(start))
        slice_size = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_size.cast("int"),
        )
        return docs.select(
            "doc_id",
            slice_start.alias("start"),
            slice_size.alias("n_tokens"),
            ids.alias("ids"),
        )

"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A ledger records each document's positive and negative contributions to the totals. A batch of changes appends entries
that reverse the affected documents' old counts and add their new ones, then adds the net deltas to the totals.
Previously counted data is never retokenized or rewritten. Entries, totals and the batch id are committed atomically,
so a batch is applied exactly once, even if it is replayed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.llm.arrays import (
    rebatch_by_bytes,
    byte_sizes,
    list_sizes,
    sizes_to_offsets,
    releasing_memory,
)
from quotemill.llm.frames import text_or_empty
from quotemill.llm.vocabularies import ChunkTokenCache, Tokenizer
from quotemill.scratch import materialize
from quotemill.sources.store import Store

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_documents", "n_tokens", "n_bytes"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long, n_bytes long"
_TABLE_SCHEMAS = {
    "entries": f"doc_id long, {_TOTALS_SCHEMA}",
    "totals": _TOTALS_SCHEMA,
    "batches": "batch_id string",
}


@releasing_memory
def _count_tokens(
    tokenizer: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = ChunkTokenCache(tokenizer.segment)
    for batch in rebatch_by_bytes(batches, size=4 << 20):
        chunks, offsets = tokenizer.chunks(batch["text"])
        token_counts = np.diff(
            sizes_to_offsets(list_sizes(cache.ids_of(chunks)))[offsets]
        )
        with_counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(token_counts)
        )
        yield with_counts.append_column(
            "n_bytes", pa.array(byte_sizes(batch["text"]), pa.int64())
        )


def build_upserts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build change records that upsert ``docs``, which must also have ``source`` and ``lang`` columns.

    Counts cover the full text and exclude special tokens. A null or empty text counts as a document with zero tokens.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(tokenizer.version).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_documents"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(
        partial(_count_tokens, tokenizer), _TABLE_SCHEMAS["entries"]
    )


def build_deletions(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build change records that delete documents by ``doc_id``. Unknown ids are ignored."""
    null_columns = [
        F.lit(None).cast("string").alias(column) for column in ("source", "lang")
    ]
    zero_measures = [
        F.lit(0).cast("long").alias(measure) for measure in MEASURE_COLUMNS
    ]
    return docs.select(
        F.col("doc_id").cast("long"),
        *null_columns,
        F.lit(tokenizer.version).alias("tokenizer"),
        *zero_measures,
    )


def _compute_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by ``keys``, dropping groups whose measures all net to zero."""
    sums = entries.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS]
    )
    return sums.filter(F.exists(F.array(*MEASURE_COLUMNS), lambda total: total != 0))


class TokenLedger:
    """A token count ledger and its totals, stored in a folder that is initialized on first use."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = Store(spark, folder)
        with self._store.transaction() as txn:
            for name, schema in _TABLE_SCHEMAS.items():
                txn.create_if_absent(name, StructType.fromDDL(schema))

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a union of changes from ``build_upserts`` and ``build_deletions``.

        Idempotent: if ``batch_id`` was already applied, this does nothing and returns False.

        For each (``doc_id``, ``tokenizer``) key in the batch, the upserted rows replace all existing counts. Rows
        with duplicate ids are therefore all counted, an upsert takes precedence over a deletion in the same batch,
        and null ids are treated as a single id. A null source or language forms its own group.
        """
        with self._store.transaction() as txn:
            if not txn.read("batches").filter(F.col("batch_id") == batch_id).isEmpty():
                return False
            changes = materialize(changes, "changes")
            join_key = F.struct("doc_id", "tokenizer").alias("document")
            existing = (
                txn.read("entries")
                .select("*", join_key)
                .join(changes.select(join_key), "document", "left_semi")
            )
            reversals = existing.select(
                "doc_id",
                *GROUP_COLUMNS,
                *[(-F.col(measure)).alias(measure) for measure in MEASURE_COLUMNS],
            )
            deltas = txn.append(
                "entries",
                _compute_net_totals(
                    reversals.unionByName(changes), "doc_id", *GROUP_COLUMNS
                ),
            )
            txn.replace(
                "totals",
                _compute_net_totals(
                    txn.read("totals").unionByName(deltas.drop("doc_id")),
                    *GROUP_COLUMNS,
                ),
            )
            txn.append(
                "batches", self._store.spark.sql("SELECT ? AS batch_id", [batch_id])
            )
        return True

    def totals(self) -> DataFrame:
        """Return document, token and byte counts for each non-empty (source, language, tokenizer version) group."""
        return self._store.read("totals")

    def compact(self) -> None:
        """Collapse each document's entries to net counts so later batches scan no reversals. Totals are unchanged."""
        with self._store.transaction() as txn:
            txn.replace(
                "entries",
                _compute_net_totals(txn.read("entries"), "doc_id", *GROUP_COLUMNS),
            )
            txn.replace("batches", txn.read("batches").coalesce(1))

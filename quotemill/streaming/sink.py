"""Commit micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.session import ROCKSDB_STATE_CONFIG
from quotemill.sources.store import Store, Transaction


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` in one transaction per batch. The caller sets a trigger and starts it.

    The batch ID is committed with its changes, so a batch that Spark replays after a restart is detected
    and skipped. The checkpoint is kept inside the store, since neither is valid without the other.
    """
    last_batch_key = f"last_batch_of_{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id > txn.marks.get(last_batch_key, -1):
                process_batch(txn, batch_df)
                txn.marks[last_batch_key] = batch_id
            else:
                # Spark commits aggregation state only after the batch has been fully consumed.
                batch_df.write.save(format="noop", mode="append")

    checkpoint = f"{store.folder.location}/_streams/{stream_name}"
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
    )


def start_stream(writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream, defaulting to the RocksDB state store. The session config takes precedence and is preserved."""
    conf = SparkSession.active().conf
    unset_keys = [key for key in ROCKSDB_STATE_CONFIG if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, ROCKSDB_STATE_CONFIG[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def run_available(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available files, and stop."""
    query = start_stream(writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()

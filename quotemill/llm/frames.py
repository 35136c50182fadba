"""Shared DataFrame helpers for the corpus operators: row keys, filtering by key and skew-aware joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import skew_join
from quotemill.scratch import materialize

ROW_KEY_SCHEMA = "row_key struct<doc_id: long, text_hash: long>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Only rows with the same ID and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and a non-null ``text`` column."""
    return docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its ``row_key`` to avoid column name collisions."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def exclude_rows_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on ``row_key``, preserving all columns."""
    return (
        _wrap_rows_in_struct(docs)
        .join(excluded_keys.select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )


def select_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``row_key`` marked ``kept`` in ``keep_flags``.

    ``keep_flags`` has one row per input row. Only dropped or duplicated keys are joined to the documents. As long as
    those keys are small enough to broadcast, only the text of duplicated rows is shuffled.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    exception_keys = materialize(
        key_stats.filter("NOT kept OR copies > 1").drop("copies"), "exceptions"
    )
    unique_rows = exclude_rows_by_key(docs, exception_keys)
    duplicate_keys = exception_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = _wrap_rows_in_struct(docs).join(
        duplicate_keys, "row_key", "left_semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["row_key"]).select("row.*"))


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, on: list[str], spread_by: Column | str
) -> DataFrame:
    """Left join to a ``lookup`` table with one row per key, materializing it first so that its size is known."""
    return skew_join(df, materialize(lookup, "lookup"), on, spread_by, "left")

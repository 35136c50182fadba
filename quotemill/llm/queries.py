"""Predefined queries that run each corpus operator over a full table in an input directory.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``. When an operator outputs large texts or
token id lists, its query returns their digests, which is enough to compare two runs or two systems.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import toxicity, warc
from quotemill.llm.decontamination import flag_contamination
from quotemill.llm.exact_dedup import duplicate_groups
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.jaccard_join import similarity_classes
from quotemill.llm.pieces import encode_and_decode
from quotemill.llm.substring_dedup import remove_duplicate_substrings
from quotemill.llm.token_files import TokenFiles
from quotemill.llm.vocabularies import (
    BytePairTokenizer,
    SentencePieceTokenizer,
    tokenizer_file,
)
from quotemill.scratch import new_scratch_folder
from quotemill.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN first_id END AS refers_to
FROM payloads
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``ids`` with the CRC-32 of each list, serialized as little-endian unsigned 32-bit integers."""
    for batch in batches:
        ids, offsets = (
            batch["ids"].values.to_numpy().astype("<u4"),
            batch["ids"].offsets.to_pylist(),
        )
        checksums = pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece with BOS and EOS ids, returning token counts and digests."""
    model = SentencePieceTokenizer(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        (F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 35 words, returning word counts and a digest of each remaining text."""
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token files with EOS id 0, then read them back and return their offsets and checksums."""
    token_files = TokenFiles(spark, new_scratch_folder(spark, "tokens"))
    tokenizer = BytePairTokenizer(tokenizer_file(BYTE_PAIR_MODEL, tokenizer_dir))
    token_files.write(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, end_id=0
    )
    return token_files.documents().mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read them back through their indexes."""
    scratch_dir = new_scratch_folder(spark, "warc")
    streams_dir = f"{scratch_dir}/streams"
    seekable_dir = f"{scratch_dir}/seekable"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), streams_dir, datetime.now(UTC)
    )
    warc.normalise_archives(spark, streams_dir, seekable_dir)
    return warc.describe_captures(
        warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
    ).drop("url")


def is_held_out() -> Column:
    """Return a predicate selecting the third of document ids held out to evaluate the toxicity classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train_classifier(docs, training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity.toxicity_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    groups = duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

"""Write pages as WARC 1.1 archives, make archives seekable, and read records through their indexes.

An archive compressed as a single gzip stream, as produced by Spark's writers and the ``gzip`` command, can only be
read sequentially. ``normalise_archives`` decompresses such a file once, rewrites each record as a separate gzip
member, and stores the member offsets in a sidecar index. This gives every task random access to any record.
"""

import gzip
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader, BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.arrays import BLOCK_BYTES, split_by_budget
from quotemill.llm.frames import left_join_lookup, text_or_empty
from quotemill.scratch import materialize
from quotemill.sources.files import Folder

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".index.jsonl"

_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "archive string, offset long, length long, record_bytes long, record_type string, record_id string, url string"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def _format_headers(*fields: str | tuple[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting fields with null values."""
    lines = [
        (
            F.lit(f)
            if isinstance(f, str)
            else F.concat(F.lit(f"{f[0]}: "), f[1].cast("string"))
        )
        for f in fields
    ]
    return F.concat_ws(_CRLF, *lines, F.lit(_CRLF))


def _record_id(*columns: str) -> Column:
    """Derive a deterministic version 8 UUID from the columns, so record ids are stable across reruns."""
    return F.regexp_replace(
        F.md5(F.to_json(F.struct(*columns))),
        "(.{8})(.{4}).(.{3}).(.{3})(.+)",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``digest``, ``record_id`` and, for duplicate payloads, the ``original`` record id."""
    url = F.regexp_replace(
        F.regexp_replace(F.col("url").cast("string"), "\r", "%0D"), "\n", "%0A"
    )
    hashed_pages = (
        pages.select(
            F.col("page_id").cast("long"),
            url.alias("url"),
            text_or_empty("html").alias("payload"),
        )
        .withColumns(
            {
                "digest": F.sha2("payload", 256),
                "payload_bytes": F.octet_length("payload"),
            }
        )
        .withColumn("record_id", _record_id("page_id", "url", "digest"))
    )
    originals = (
        hashed_pages.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id")).alias(
                "first"
            ),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .select("digest", F.col("first.record_id").alias("original"))
    )
    return left_join_lookup(hashed_pages, originals, ["digest"], spread_by="page_id")


def _build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    is_revisit = F.col("original") != F.col("record_id")
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        ("Content-Length", F.col("payload_bytes")),
    )
    warc_headers = _format_headers(
        "WARC/1.1",
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.col("record_id")),
        f"WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        ("WARC-Target-URI", F.coalesce("url", F.lit("about:blank"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(is_revisit, F.col("original"))),
        ("Page-ID", F.col("page_id")),
        "Content-Type: application/http; msgtype=response",
        ("Content-Length", F.octet_length("block")),
    )
    block = F.concat(http_headers, F.when(is_revisit, "").otherwise(F.col("payload")))
    return (
        _with_originals(pages, min_revisit_bytes)
        .withColumn("block", block)
        .select(F.concat(warc_headers, "block"))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder, one gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id (nulls last) is the response and
    the rest are revisits without a payload. Exact duplicate rows produce identical records. A null ``html`` becomes
    an empty payload, a null ``url`` becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    """
    writer = _build_warc_records(pages, captured_at, min_revisit_bytes).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(folder, compression="gzip", lineSep=_RECORD_END.decode())


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


@contextmanager
def _open_atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden per-attempt file and rename it on success, so a lost executor leaves no partial output."""
    fs, path = _resolve_filesystem(location)
    temp_path = posixpath.join(posixpath.dirname(path), f".pending-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_COPY_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _read_record_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Return the next record's raw header and its fields keyed by lowercase name. Both are empty at EOF."""
    version = next((line for line in stream if line.strip()), b"")
    if not version:
        return b"", {}
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:40]!r}")
    lines, fields, name = [version], {}, ""
    for line in stream:
        lines.append(line)
        text = line.decode(errors="replace").rstrip(_CRLF)
        if not text:
            return b"".join(lines), fields
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    raise EOFError("it ends within a header")


def _write_gzip_members(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> Iterator[dict]:
    """Write each record as a gzip member, without buffering the whole record, and yield its index entry."""
    while (parsed_header := _read_record_header(stream))[0]:
        header, fields = parsed_header
        offset = archive.tell()
        remaining = int(fields["content-length"])
        record_bytes = len(header) + remaining + len(_RECORD_END)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        archive.write(compressor.compress(header))
        while remaining > 0:
            chunk = stream.read(min(remaining, _COPY_BYTES))
            if not chunk:
                raise EOFError("it ends within a record")
            archive.write(compressor.compress(chunk))
            remaining -= len(chunk)
        archive.write(compressor.compress(_RECORD_END) + compressor.flush())
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "record_bytes": record_bytes,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }


def _normalise_archive_batches(
    target: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        stem = posixpath.basename(source).removesuffix(".gz")
        name = f"{stem}.gz" if stem.endswith(".warc") else f"{stem}.warc.gz"
        fs, path = _resolve_filesystem(source)
        record_count = 0
        # Commit the index after its archive, because readers discover records through the index.
        with (
            _open_atomic_output(f"{target}/{name}{INDEX_SUFFIX}") as index,
            _open_atomic_output(f"{target}/{name}") as archive,
            fs.open_input_stream(path, compression=None) as compressed,
        ):
            try:
                for entry in _write_gzip_members(
                    BufferedReader(gzip.open(compressed), _COPY_BYTES), archive, level
                ):
                    index.write(json.dumps({"archive": name, **entry}).encode() + b"\n")
                    record_count += 1
            except (
                ValueError,
                KeyError,
                EOFError,
                zlib.error,
                gzip.BadGzipFile,
            ) as error:
                raise ValueError(
                    f"{source} is not a sound WARC archive: {error}"
                ) from error
        yield pa.record_batch(
            {"source": [source], "archive": [name], "records": [record_count]}
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite each ``.gz`` archive in ``source`` to ``target``, with one gzip member per record and an index.

    Each file is streamed by one task, regardless of its gzip member layout. A corrupt file fails the job with an
    error naming it. Reruns are idempotent. Returns each ``source`` with its new ``archive`` and ``records`` count.
    """
    destination = Folder(spark, target)
    if destination.location == Folder(spark, source).location:
        raise ValueError("Archives cannot be normalised in place.")
    destination.create()
    files = spark.read.load(source, "binaryFile", pathGlobFilter="*.gz").select("path")
    normalise = partial(_normalise_archive_batches, destination.location, level)
    return materialize(
        files.mapInArrow(normalise, "source string, archive string, records long"),
        "archives",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, type, id and URL of each record in the normalised archives in ``folder``."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    record = BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = _read_record_header(record)
    block = record.read(int(fields["content-length"]))
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_headers, _, payload = block.partition(_RECORD_END)
    return fields, http_headers, payload


def _fetch_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for batch in batches:
        entries = list(
            zip(
                *(
                    batch[column].to_pylist()
                    for column in ("archive", "offset", "length")
                ),
                strict=True,
            )
        )
        for start, stop in split_by_budget(
            batch["record_bytes"].to_numpy(), BLOCK_BYTES
        ):
            for name, members in groupby(entries[start:stop], itemgetter(0)):
                with fs.open_input_file(f"{root}/{name}") as archive:
                    rows = [
                        (name, offset, *_parse_record(archive.read_at(length, offset)))
                        for _, offset, length in members
                    ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_RECORD_SCHEMA))
                )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read and decompress only the records listed in ``index``, which may be filtered first.

    Returns ``archive``, ``offset``, ``headers`` (keyed by lowercase name), a nullable ``http_head`` and ``payload``.
    """
    entries = index.select("archive", "offset", "length", "record_bytes")
    return entries.mapInArrow(
        partial(_fetch_records, Folder(index.sparkSession, folder).location),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and SHA-256 of its full payload, computed from the stored bytes.

    A revisit inherits both from the response it ``refers_to``; they are null if that response is not in ``records``.
    """
    headers = F.col("headers")
    captures = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
        F.struct(
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        ).alias("stored"),
    )
    captures = materialize(captures, "captures")
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids = captures.where(is_revisit).select("response_id").distinct()
    revisited = captures.where(~is_revisit).join(referenced_ids, "response_id")
    responses = revisited.select(
        "response_id",
        F.col("page_id").alias("refers_to"),
        F.col("stored").alias("full"),
    )
    resolved = left_join_lookup(
        captures,
        responses.dropDuplicates(["response_id"]),
        ["response_id"],
        spread_by="page_id",
    )
    return resolved.withColumn(
        "full", F.when(is_revisit, F.col("full")).otherwise(F.col("stored"))
    ).select(
        "page_id",
        "full.*",
        "record_type",
        F.when(is_revisit, F.col("refers_to")).alias("refers_to"),
        "url",
    )

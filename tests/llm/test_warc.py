import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quotemill.llm import warc
from tests.llm.corpora import prose, to_row_multiset


def round_trip(spark, base_dir, rows):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumn("payload", F.lit("extra"))
    warc.write_archives(pages, f"{base_dir}/in", datetime(2025, 1, 2, tzinfo=UTC))
    warc.normalise_archives(spark, f"{base_dir}/in", f"{base_dir}/out")
    return warc.read_records(
        warc.read_index(spark, f"{base_dir}/out"), f"{base_dir}/out"
    )


def record(record_id, block):
    header = f"WARC/1.0\nwarc-type: resource\nWARC-Target-URI: file:\n {record_id}\nContent-Length: {len(block)}\n\n"
    return header.replace("\n", "\r\n").encode() + block + b"\r\n\r\n"


def test_round_trip_stores_duplicate_pages_as_revisit_records(
    spark, as_if_large, tmp_path
):
    at_min_size, below_min_size = "é" * 50, "x" * 99
    warc_like_html = (
        f"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00{prose(0, 300_000)}"
    )
    expected = [
        (7, at_min_size, 3),
        (3, at_min_size, None),
        (None, at_min_size, 3),
        *((page_id, at_min_size, 3) for page_id in range(100, 200)),
        (4, below_min_size, None),
        (5, below_min_size, None),
        (6, None, None),
        (8, "", None),
        (9, warc_like_html, None),
        (9, warc_like_html, None),
        (10, warc_like_html, 9),
    ]
    urls = {6: None, 8: "http://a.example/\r\nWARC-Type: revisit"}
    records = round_trip(
        spark,
        tmp_path,
        [(n, urls.get(n, f"http://a.example/{n}"), html) for n, html, _ in expected],
    )
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, html, original_id in expected
    ]
    assert to_row_multiset(warc.describe_captures(records).drop("url")) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, payload, original_id in payloads
    )
    assert (
        records.filter(
            "headers['warc-type'] = 'revisit' AND length(payload) > 0"
        ).count()
        == 0
    )


@pytest.mark.parametrize("members", [1, 3])
def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path, members):
    records = [
        record(n, random.Random(n).randbytes(size))
        for n, size in enumerate([0, 10, 3_000_000, 5])
    ]
    uncompressed = b"".join(records)
    chunk_size = len(uncompressed) // members + 1
    source = tmp_path / "my crawl"
    target = tmp_path / "out"
    source.mkdir()
    streams = [
        gzip.compress(uncompressed[i : i + chunk_size])
        for i in range(0, len(uncompressed), chunk_size)
    ]
    (source / "a.warc.gz").write_bytes(b"".join(streams))

    for _ in range(2):
        report = warc.normalise_archives(spark, str(source), str(target))
    assert to_row_multiset(report, "archive", "records") == {("a.warc.gz", 4): 1}
    assert sorted(file.name for file in target.iterdir()) == [
        "a.warc.gz",
        "a.warc.gz.index.jsonl",
    ]
    index = warc.read_index(spark, str(target))
    archive_bytes = (target / "a.warc.gz").read_bytes()
    assert gzip.decompress(archive_bytes) == uncompressed
    entries = index.orderBy("offset").collect()
    assert [
        gzip.decompress(archive_bytes[entry.offset :][: entry.length])
        for entry in entries
    ] == records
    (matched_record,) = warc.read_records(
        index.filter("url = 'file: 3'"), str(target)
    ).collect()
    assert matched_record.payload == random.Random(3).randbytes(5)


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "content",
    [gzip.compress(record(0, b"cut short")[:-8]), gzip.compress(b"hello"), b"not gzip"],
)
def test_corrupt_archive_raises_with_filename_and_is_not_published(
    spark, tmp_path, content
):
    (tmp_path / "broken.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="broken.warc.gz is not a sound"):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list((tmp_path / "out").glob("broken*"))


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert warc.describe_captures(round_trip(spark, tmp_path, [])).count() == 0

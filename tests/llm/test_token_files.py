from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.errors import AnalysisException

from quotemill.llm.token_files import TokenFileLayout, TokenFiles
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, to_row_multiset

ROWS = [*EDGE_CASE_DOCUMENTS, *((i * 37 % 1000, prose(i, 40)) for i in range(1000))]
SMALL_PAGES = {"row_group_bytes": 8 << 10, "page_bytes": 4 << 10, "page_rows": 8}


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def folder(request, spark, byte_pairs, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param)
    TokenFiles(spark, str(path)).write(
        documents(spark, ROWS),
        byte_pairs,
        0,
        TokenFileLayout(request.param, **SMALL_PAGES),
    )
    return path


@pytest.fixture
def files(spark, folder):
    return TokenFiles(spark, str(folder))


def test_stored_token_ids_match_reference_tokenizer(files, byte_pairs):
    tokenizer = tokenizers.Tokenizer.from_buffer(byte_pairs.content)
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in ROWS
    ]
    assert to_row_multiset(files.documents(), "doc_id", "ids") == Counter(expected)


def test_documents_are_sorted_by_id_with_contiguous_offsets(files):
    rows = files.documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in ROWS if doc_id is not None
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert all(row.n_tokens == len(row.ids) for row in rows)


def test_parquet_layout_matches_config(folder):
    footers = [pq.read_metadata(file) for file in (folder / "tokens").glob("*.parquet")]
    assert max(footer.num_row_groups for footer in footers) > 1
    for row_group in (
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ):
        doc_id_column = row_group.column(0)
        ids_column = row_group.column(4)
        assert doc_id_column.has_column_index and ids_column.has_offset_index
        assert (
            "DELTA_BINARY_PACKED"
            if folder.name.startswith("delta")
            else "RLE_DICTIONARY"
        ) in ids_column.encodings


def test_metadata_lookup_reads_one_page_and_prunes_ids_column(files, configure):
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = files.documents().filter("doc_id = 500").select("start", "n_tokens")
    assert len(lookup_df.collect()) == 1
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= SMALL_PAGES["page_rows"]
    assert "ids" not in list(scan.requiredSchema().fieldNames())


def test_range_read_matches_token_stream_slice(files):
    stream = [
        token
        for row in files.documents().orderBy("start").collect()
        for token in row.ids
    ]
    for start, stop in [
        (0, 1),
        (5_000, 60_000),
        (len(stream) - 3, len(stream) + 9),
        (7, 7),
    ]:
        rows = files.between(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.ids] == stream[start:stop]


def test_existing_files_are_not_overwritten(spark, files, byte_pairs):
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(documents(spark, []), byte_pairs, 0)


def test_empty_input(spark, byte_pairs, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), byte_pairs, 0)
    assert files.documents().count() == files.between(0, 10).count() == 0

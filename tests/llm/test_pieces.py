from collections import Counter

import numpy as np
import pytest

from quotemill.llm.pieces import decode_pieces, encode_and_decode, encode_pieces
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, to_row_multiset


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_token_ids_and_decoded_text_match_sentencepiece(spark, pieces, block_bytes):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, prose(i % 5, 30)) for i in range(20)),
        (20, "b a"),
        (21, "b a a b"),
    ]
    encoded_df = encode_pieces(documents(spark, rows), pieces, block_bytes=block_bytes)
    expected = [
        (doc_id, pieces.processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert to_row_multiset(
        encoded_df.withColumn("decoded", decode_pieces("ids", pieces))
    ) == Counter(
        (doc_id, tuple(ids), pieces.processor.decode(ids)) for doc_id, ids in expected
    )


def test_encode_and_decode_matches_sentencepiece(spark, pieces):
    expected = [
        (doc_id, [1, *pieces.processor.encode(text or ""), 2])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_row_multiset(
        encode_and_decode(documents(spark, EDGE_CASE_DOCUMENTS), pieces)
    ) == Counter(
        (doc_id, np.array(ids, "<u4").tobytes(), pieces.processor.decode(ids))
        for doc_id, ids in expected
    )


def test_null_text_encodes_to_empty_array_without_bos_and_eos(spark, pieces):
    encoded_df = encode_pieces(
        documents(spark, [(1, None), (2, "word")]), pieces, framed=False
    )
    assert dict(encoded_df.collect()) == {1: [], 2: pieces.processor.encode("word")}


def test_null_and_empty_arrays_decode_to_empty_string(spark, pieces):
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert to_row_multiset(ids_df.select(decode_pieces("ids", pieces))) == {("",): 2}


def test_empty_input(spark, pieces):
    assert encode_pieces(documents(spark, []), pieces).count() == 0

"""Tests that chunked encoding matches whole-text encoding by the reference tokenizer libraries."""

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.vocabularies import (
    BytePairTokenizer,
    ChunkTokenCache,
    SentencePieceTokenizer,
    concat_chunk_ids,
    tokenizer_file,
)

FRAGMENTS = [
    *" \n\t\r\xa0\x85 　▁\x1f'a1.éЖ日😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    max_size=6,
)


def encode(tokenizer, texts, cache=None):
    chunks, offsets = tokenizer.chunks(pa.array(texts, pa.string()))
    return concat_chunk_ids(
        (cache or ChunkTokenCache(tokenizer.segment)).ids_of(chunks), offsets
    ).to_pylist()


@pytest.fixture(scope="module")
def library(byte_pairs):
    return tokenizers.Tokenizer.from_buffer(byte_pairs.content)


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_sentencepiece_encoding_matches_reference_tokenizer(pieces, texts):
    assert encode(pieces, texts) == [pieces.processor.encode(text) for text in texts]


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_bpe_encoding_matches_reference_tokenizer(byte_pairs, library, texts):
    assert encode(byte_pairs, texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_is_tokenized_once_regardless_of_trailing_punctuation(byte_pairs, library):
    cache_misses = []
    text = " größte, größte. größte\n\nx größte's größte<|endoftext|> größte_1 größte"
    cache = ChunkTokenCache(
        lambda chunks: cache_misses.extend(chunks.to_pylist())
        or byte_pairs.segment(chunks)
    )
    assert encode(byte_pairs, [text], cache) == [
        library.encode(text, add_special_tokens=False).ids
    ]
    assert sum(chunk.startswith(b" gr") for chunk in cache_misses) == 3
    assert byte_pairs._merger is not None


def test_model_with_multiword_tokens_falls_back_to_whole_text_encoding(
    pieces, tmp_path
):
    piece = "▁of▁the".encode()
    entry = bytes([0x0A, len(piece)]) + piece
    (tmp_path / "spanning.model").write_bytes(
        pieces.content + bytes([0x0A, len(entry)]) + entry
    )
    multiword_tokenizer = SentencePieceTokenizer(tmp_path / "spanning.model")
    assert pieces.stays_within_words and not multiword_tokenizer.stays_within_words
    assert encode(multiword_tokenizer, ["top of the hill"]) == [
        multiword_tokenizer.processor.encode("top of the hill")
    ]
    assert (
        multiword_tokenizer.processor.piece_to_id("▁of▁the")
        in encode(multiword_tokenizer, ["top of the hill"])[0]
    )


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize(("max_bytes", "segmented"), [(1 << 20, 3), (0, 5)])
def test_cache_retokenizes_chunks_only_after_exceeding_max_bytes(
    pieces, max_bytes, segmented
):
    cache_misses = []
    cache = ChunkTokenCache(
        lambda chunks: cache_misses.extend(chunks) or pieces.segment(chunks), max_bytes
    )
    for text in ("to be to be", "be or to"):
        assert encode(pieces, [text], cache) == [pieces.processor.encode(text)]
    assert len(cache_misses) == segmented

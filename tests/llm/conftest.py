import pytest

from quotemill.llm.queries import BYTE_PAIR_MODEL, PIECE_MODEL
from quotemill.llm.vocabularies import (
    BytePairTokenizer,
    SentencePieceTokenizer,
    tokenizer_file,
)


@pytest.fixture(scope="session")
def pieces():
    return SentencePieceTokenizer(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="session")
def byte_pairs():
    return BytePairTokenizer(tokenizer_file(BYTE_PAIR_MODEL))

"""Pretrained tokenizer wrappers that split texts into chunks at guaranteed token boundaries and encode each chunk.

Each tokenizer holds its model file's bytes and is serialised with the tasks, so executors need no copy of the file.
"""

import hashlib
import json
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from quotemill.llm.arrays import (
    strings_to_buffers,
    binary_array_from_buffers,
    list_sizes,
    build_list_array,
    sizes_to_offsets,
)

_SPACE_MARKER = "▁"
# Appending this protobuf message to a SentencePiece model clears its character map and disables the dummy prefix
# and whitespace trimming. The resulting model encodes already normalised text without modifying it.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# UTF-8 lead bytes of all characters that may count as whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_CHUNKS_PER_CALL = 100
_WORDS_PER_CALL = 30
# A space followed by characters that are letters in every Unicode version. The pre-tokenizer never splits this.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-žА-я]+$"
# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to U+0100 onwards.
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = np.arange(0x100, 0x144)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class Tokenizer(ABC):
    """Base class for tokenizers that encode a text by concatenating the token ids of its chunks."""

    def __init__(self, path: str | Path) -> None:
        self.content = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(self.content).hexdigest()[:12]}"
        )

    def __getstate__(self) -> dict:
        return {"content": self.content, "version": self.version}

    def chunks(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the chunks of all texts as a flat array, and each text's offset into that array."""
        data, offsets = strings_to_buffers(self._normalised(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._cuts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array_from_buffers(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        return texts

    @abstractmethod
    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries: byte offsets in UTF-8 text that no token can span."""

    @abstractmethod
    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode each chunk as a list of token ids."""


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer for a SentencePiece model. A chunk is a word with its leading whitespace markers.

    If any vocabulary piece spans a word and the following marker, the whole text is treated as one chunk.
    """

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _segmenter(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.content + _NO_NORMALISER
        )

    @cached_property
    def stays_within_words(self) -> bool:
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        return _SPACE_MARKER in pieces and not any(
            map(re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search, pieces)
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.processor.normalize, texts.to_pylist()), pa.string())

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        if not self.stays_within_words:
            return np.empty(0, int)
        first, second, third = _SPACE_MARKER.encode()
        markers = np.flatnonzero(data == first)
        markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
        return markers[np.diff(markers, prepend=-4) > 3]

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        return pa.array(
            self._segmenter.encode(words, num_threads=1), pa.list_(pa.int32())
        )


class BytePairTokenizer(Tokenizer):
    """Tokenizer for a byte-level BPE model in the Hugging Face ``tokenizers`` format.

    A chunk starts at the last space before a word, and at a punctuation mark or newline after a word.
    """

    def __init__(self, path: str | Path) -> None:
        super().__init__(path)
        config = json.loads(self.content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = any(
            config[step] for step in ("normalizer", "truncation", "padding")
        )
        has_unsupported_tokens = any(
            token["lstrip"] or token["rstrip"] or re.search("[^!-~]", token["content"])
            for token in config["added_tokens"]
        )
        if (
            not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or alters_text
            or has_unsupported_tokens
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE, so its texts cannot be encoded word by word."
            )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizers.Tokenizer.from_buffer(self.content)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary represents every byte as one character."""
        return np.array(
            [
                len(self._library.id_to_token(i) or "")
                for i in range(self._library.get_vocab_size())
            ]
        )

    @cached_property
    def _merger(self) -> tokenizers.Tokenizer | None:
        """The BPE model without its pre-tokenizer, or None if concatenating words could change their tokens."""
        model = self._library.model
        added_tokens = self._library.get_added_tokens_decoder().values()
        needs_word_boundaries = (
            model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        inner_space_tokens = [
            token for token in self._library.get_vocab() if "Ġ" in token[1:]
        ]
        spans_words = not all(
            tokenizers.decoders.ByteLevel().decode([token]).isspace()
            for token in inner_space_tokens
        )
        has_added_words = any(token.content.isalpha() for token in added_tokens)
        return (
            None
            if needs_word_boundaries or spans_words or has_added_words
            else tokenizers.Tokenizer(model)
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """A lookup table of the byte values that always start a new token after a letter."""
        added_chars = "".join(
            token.content for token in self._library.get_added_tokens_decoder().values()
        )
        return np.isin(
            np.arange(256),
            [
                ord(char)
                for char in set(string.punctuation + "\n") - set(added_chars + "_")
            ],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES, kind="table")]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        delimiters = np.flatnonzero(self._ends_word[data[1:]]) + 1
        after_letter = np.isin(
            data[delimiters - 1], list(string.ascii_letters.encode()), kind="table"
        )
        return np.concatenate([self._word_starts(data), delimiters[after_letter]])

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode each chunk. Plain words skip the pre-tokenizer, which never splits them and costs more than BPE."""
        if self._merger is None:
            return self._split_and_merge(chunks)
        is_plain = pc.match_substring_regex(
            chunks.cast(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._merge(chunks.filter(is_plain)),
                self._split_and_merge(chunks.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = strings_to_buffers(words)
        mapped = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        lines = (
            mapped[start:stop]
            for start, stop in pairwise(
                [*offsets[:-1:_WORDS_PER_CALL].tolist(), len(data)]
            )
        )
        return self._encode_lines(self._merger, lines, offsets)

    def _split_and_merge(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Pre-tokenize and encode chunks, concatenating those that start a word to reduce per-call overhead."""
        data, offsets = strings_to_buffers(chunks)
        starts = offsets[:-1]
        can_concat = np.isin(starts, self._word_starts(data)) & (np.diff(offsets) > 1)
        can_concat[::_CHUNKS_PER_CALL] = False
        lines = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise([*starts[~can_concat], len(data)])
        )
        return self._encode_lines(self._library, lines, offsets)

    def _encode_lines(
        self, encoder: tokenizers.Tokenizer, lines: Iterable[str], offsets: np.ndarray
    ) -> pa.ListArray:
        encodings = (
            encoder.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return build_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


class ChunkTokenCache:
    """Per-task cache of the token ids of each distinct chunk. Cleared once it exceeds ``max_bytes``."""

    def __init__(
        self,
        segment: Callable[[pa.BinaryArray], pa.ListArray],
        max_bytes: int = 48 << 20,
    ) -> None:
        self._segment = segment
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, chunks: pa.BinaryArray) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        requested = chunks.dictionary_encode()
        # Build the hash table on the requested chunks and probe it with the much larger cache to keep it small.
        request_indices = pc.index_in(self._chunks, requested.dictionary)
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            self._chunks = pa.concat_arrays(
                [self._chunks, requested.dictionary.take(misses)]
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._segment(self._chunks[-len(misses) :])]
            )
        return self._ids.take(cache_indices).take(requested.indices)


def concat_chunk_ids(
    chunk_ids: pa.ListArray, offsets: np.ndarray, begin: int = -1, end: int = -1
) -> pa.ListArray:
    """Concatenate the token ids of each text's chunks, adding ``begin`` (BOS) and ``end`` (EOS) unless negative."""
    ids = chunk_ids.flatten().to_numpy()
    bounds = sizes_to_offsets(list_sizes(chunk_ids))[offsets]
    for special_id, side in ((begin, slice(None, -1)), (end, slice(1, None))):
        if special_id >= 0:
            ids = np.insert(ids, bounds[side], special_id)
            bounds = bounds + np.arange(len(bounds))
    return build_list_array(ids, bounds)

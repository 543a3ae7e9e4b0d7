"""Tokenization with a word cache, so each distinct word is encoded once per worker rather than once per occurrence."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, factorize, concat_ranges
from tillhouse.llm.words import hash_byte_ranges, concat_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_WORDS = 2**22
MAX_CACHED_IDS = 2**23

_SPACE, _LINE_FEED, _PERHAPS_SPACE, _LETTER, _MARK, _OTHER = range(6)
# The bytes in each class except _OTHER. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_BYTE_CLASSES = [
    b" ",
    b"\n",
    bytes([*range(32), 0xC2, 0xE1, 0xE2, 0xE3]),
    ascii_letters.encode(),
    punctuation.encode(),
]
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _OTHER,
    )
    for byte in range(256)
)

# This cannot occur inside a word, because words are split wherever punctuation follows a letter.
_SEPARATOR = "\x01z|\x02"
_WORDS_PER_CALL = 64

# If encoding this text word by word changes its token ids, the cache falls back to encoding whole texts.
_PROBE_TEXT = "It's a  test of\nthe cuts, in the U.S. :\n\n 12 345\tété   and ( more ) 'of the' end "


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer definition and its end-of-document token id. Tasks need no access to the tokenizer file."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Encoder:
        """Load and broadcast a Hugging Face tokenizer file. Relative paths are resolved against $TOKENIZER_DIR."""
        definition = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text(
            encoding="utf-8"
        )
        return cls(spark.sparkContext.broadcast(definition), end_id)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids followed by `end_id`. Special tokens in the input are encoded as plain text."""
        ids = _get_word_cache(self.definition.value).encode(texts)
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], self.end_id),
            sizes_to_offsets(ids.sizes + 1),
        )


class WordCache:
    """A fixed-size, direct-mapped cache of token ids by word. A slot collision evicts the older entry."""

    def __init__(
        self, definition: str, words: int = MAX_CACHED_WORDS, ids: int = MAX_CACHED_IDS
    ) -> None:
        self._hashes = np.zeros(words, np.uint64)
        self._places = np.zeros((words, 2), np.int32)
        self._ids = np.empty(ids, np.int32)
        self._used = 0
        self._capacity = ids
        self._tokenizer = _load_tokenizer(definition)
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        expected = self._tokenizer.encode(probe, add_special_tokens=False).ids

        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._by_word = True
        if self.encode(pa.array([probe])).values.tolist() != expected:
            self._tokenizer, self._by_word, self._hashes[:] = (
                _load_tokenizer(definition),
                False,
                0,
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, identical to those from tokenizing the whole text."""
        buffer = concat_texts(texts)
        starts, ends = self._cut(buffer.data, buffer.bounds)
        hashes = hash_byte_ranges(np.frombuffer(buffer.data, np.uint8), starts, ends)
        slots = (hashes % len(self._hashes)).astype(np.int64)
        id_spans = self._places.take(slots, axis=0)

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        codes, first_indices = factorize(hashes[misses])
        unique_misses = misses[first_indices]
        words = [
            buffer.data[start:end]
            for start, end in zip(
                starts[unique_misses].tolist(),
                ends[unique_misses].tolist(),
                strict=True,
            )
        ]
        id_spans[misses] = self._append(self._tokenize(words))[codes]
        self._hashes[slots[unique_misses]] = hashes[unique_misses]
        unique_misses = unique_misses[
            self._hashes[slots[unique_misses]] == hashes[unique_misses]
        ]
        self._places[slots[unique_misses]] = id_spans[unique_misses]

        ids = self._ids[concat_ranges(id_spans[:, 0], id_spans[:, 1])]
        if self._used > 0.9 * self._capacity:
            self._hashes[:], self._ids, self._used = (
                0,
                np.empty(self._capacity, np.int32),
                0,
            )
        return RaggedArray(
            ids,
            sizes_to_offsets(id_spans[:, 1])[np.searchsorted(starts, buffer.bounds)],
        )

    def _cut(
        self, data: bytes, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets, splitting only where the tokenizer would also split.

        Splits occur before a space or around a line feed that ends a whitespace run, and where punctuation follows a
        letter.
        """
        is_boundary = np.zeros(len(data), bool)
        if self._by_word:
            byte_classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
            current_class = byte_classes[:-1]
            next_class = byte_classes[1:]
            ends_whitespace = (current_class <= _LINE_FEED) & (next_class >= _LETTER)
            is_boundary[:-1] = ends_whitespace
            is_boundary[1:] |= (ends_whitespace & (current_class == _LINE_FEED)) | (
                (current_class == _LETTER) & (next_class == _MARK)
            )
        is_boundary[text_bounds - 1] = is_boundary[text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_text = np.ones(len(boundaries) - 1, bool)
        is_text[np.searchsorted(boundaries, text_bounds - 1)] = False
        return boundaries[:-1][is_text], boundaries[1:][is_text]

    def _tokenize(self, words: list[bytes]) -> RaggedArray:
        if not self._by_word:
            return self._tokenize_texts(words)
        # Batch words, since the overhead of a call is as high as the cost of encoding a word. The tokenizer treats
        # segments between added tokens as separate texts.
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = self._tokenize_texts(
            [_SEPARATOR.encode().join([*batch, b""]) for batch in batches]
        ).values
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        return RaggedArray(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(words))),
        )

    def _tokenize_texts(self, texts: list[bytes]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets([len(row) for row in ids]),
        )

    def _append(self, ids: RaggedArray) -> np.ndarray:
        """Append token id lists to the cache buffer and return the offset and length of each."""
        start, self._used = self._used, self._used + len(ids.values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids.values
        return np.column_stack([start + ids.bounds[:-1], ids.sizes])


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> WordCache:
    return WordCache(definition)


def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer

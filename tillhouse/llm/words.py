"""Vectorized word splitting for batches of texts. Downstream operators process the words as 64-bit hashes."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, hash64, concat_ranges

_WHITESPACE = b"\t\n\v\f\r"
_PUNCTUATION_AND_CONTROL = bytes(range(32)) + string.punctuation.encode() + b"\x7f"
_WHITESPACE_TO_SPACES = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_PUNCTUATION_AND_CONTROL_TO_SPACES = bytes.maketrans(
    _PUNCTUATION_AND_CONTROL, b" " * len(_PUNCTUATION_AND_CONTROL)
)
_SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Any odd number can be the base of a polynomial hash modulo 2**64, because it has a modular inverse.
_HASH_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous byte buffer of texts, each followed by a space. Text `i` starts at `bounds[i]`."""

    data: bytes
    bounds: np.ndarray


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a text buffer.

    Word `j` is `folded[starts[j]:ends[j]]`, where `folded` is the buffer with all separators replaced by spaces.
    """

    joined: TextBuffer
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.joined.bounds)

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text."""
        return RaggedArray(
            hash_byte_ranges(self.folded, self.starts, self.ends), self.bounds
        )


def concat_texts(texts: pa.Array) -> TextBuffer:
    """Concatenate texts into one buffer, padded to allow an 8-byte read from any position in a text."""
    data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 7])
    return TextBuffer(
        data, 1 + sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalizing the words."""
    buffer = concat_texts(texts)
    return _find_word_spans(
        buffer, np.frombuffer(buffer.data.translate(_WHITESPACE_TO_SPACES), np.uint8)
    )


def split_lowercase_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    buffer = concat_texts(texts)
    return _find_word_spans(
        buffer,
        np.frombuffer(buffer.data.translate(_WHITESPACE_TO_SPACES.lower()), np.uint8),
    )


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words without punctuation, for comparisons that ignore formatting."""
    buffer = concat_texts(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        bytearray(buffer.data.translate(_PUNCTUATION_AND_CONTROL_TO_SPACES)), np.uint8
    )
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes start with E2 80.
    c2_offsets = np.flatnonzero(normalized == 0xC2)
    e2_offsets = np.flatnonzero(normalized == 0xE2)
    normalized[c2_offsets[:, None] + np.arange(2)] = _SPACE
    normalized[e2_offsets[normalized[e2_offsets + 1] == 0x80, None] + np.arange(3)] = (
        _SPACE
    )
    return _find_word_spans(buffer, normalized)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each `data[start:end]` in 8-byte blocks. `data` must have seven bytes of trailing padding."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = hash64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_indices] - 1) // 8
    offsets = RaggedArray(
        8 * concat_ranges(1, tail_block_counts), sizes_to_offsets(tail_block_counts)
    )
    range_indices = long_indices[offsets.owners]
    tail_blocks = (
        blocks[starts[range_indices] + offsets.values]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - offsets.values, 8)]
    )
    hashes[long_indices] += offsets.sums(hash64(tail_blocks ^ hash64(offsets.values)))
    return hash64(hashes)


def hash_phrases(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `words[start:end]` in constant time per phrase, using polynomial prefix sums."""
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        len(words) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    return hash64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def get_ngram_starts(words: RaggedArray, width: int) -> RaggedArray:
    """Return the batch-level start indices of each text's n-grams of `width` words."""
    counts = np.maximum(words.sizes - width + 1, 0)
    return RaggedArray(
        concat_ranges(words.bounds[:-1], counts), sizes_to_offsets(counts)
    )


def _find_word_spans(buffer: TextBuffer, normalized: np.ndarray) -> WordSpans:
    is_word_byte = normalized != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return WordSpans(buffer, normalized, boundaries[0::2] + 1, boundaries[1::2] + 1)

"""Split a batch of texts into words and character n-grams without allocating a Python object for each."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachmart.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    mix64,
    lengths_to_segment_ids,
    segment_sum,
)

SPACE = ord(" ")

_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte translation tables that map separators to spaces. Non-ASCII characters are always word characters.
WHITESPACE_TRANSLATION = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWER_ALPHANUMERIC_TRANSLATION = bytes.maketrans(
    _NOT_ALPHANUMERIC + string.ascii_uppercase.encode(),
    b" " * len(_NOT_ALPHANUMERIC) + string.ascii_lowercase.encode(),
)


@dataclass(frozen=True)
class Words:
    """The words of a text batch, as alternating start and end ``bounds`` in ``data``, with word ``counts`` per text."""

    data: bytes
    bounds: np.ndarray
    counts: np.ndarray

    def strings(self) -> pa.Array:
        words_and_separators = bytes_to_texts(
            self.data, np.append(self.bounds, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self.bounds), 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based index in ``vocabulary``, or 0 if it is out of vocabulary."""
        return pc.index_in(self.strings(), vocabulary).fill_null(-1).to_numpy() + 1

    def hashes(self) -> np.ndarray:
        return _hash_ranges(self.data, self.bounds[::2], self.bounds[1::2])


def split_words(
    texts: pa.Array, translation: bytes = LOWER_ALPHANUMERIC_TRANSLATION
) -> Words:
    """Split texts on the bytes that ``translation`` maps to spaces. A null text has no words."""
    data, offsets = texts_to_bytes(surround(texts, "", " "))
    data = data.translate(translation)
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    return Words(data, bounds, np.diff(np.searchsorted(bounds, offsets)) // 2)


def surround(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()), suffix, "", null_handling="replace"
    )


def texts_to_bytes(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def bytes_to_texts(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``texts_to_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the length of each text."""
    codepoints = np.frombuffer(
        texts_to_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return codepoints, pc.utf8_length(texts).to_numpy()


def hash_strings(texts: pa.StringArray) -> np.ndarray:
    """Return a deterministic, platform-independent 64-bit hash of each non-empty text."""
    data, offsets = texts_to_bytes(texts)
    return _hash_ranges(data, offsets[:-1], offsets[1:])


def character_ngrams(
    words: pa.StringArray, orders: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each order with the word indices and hashes of its n-grams. Words are space-padded for orders above 1."""
    codepoints, lengths = code_points(surround(words, " ", " "))
    word_indices = lengths_to_segment_ids(lengths)
    hashes = np.zeros(len(codepoints), np.uint64)
    for order in range(1, orders.stop):
        last_chars = codepoints[order - 1 :]
        hashes = mix64(hashes[: len(last_chars)] + last_chars)
        if order in orders:
            within_word = (
                word_indices[: len(last_chars)] == word_indices[order - 1 :]
                if order > 1
                else last_chars != SPACE
            )
            yield order, word_indices[: len(last_chars)][within_word], hashes[
                within_word
            ]


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing the hashes of its 8-byte blocks, each salted with its distance from the end."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    block_counts = (ends - starts + 7) >> 3
    positions = np.repeat(starts, block_counts) + (expand_ranges(0, block_counts) << 3)
    remaining_bytes = (np.repeat(ends, block_counts) - positions).view(np.uint64)
    values = uint64_view[positions] << (64 - (np.minimum(remaining_bytes, 8) << 3))
    return segment_sum(mix64(values + remaining_bytes * GOLDEN_GAMMA), block_counts)

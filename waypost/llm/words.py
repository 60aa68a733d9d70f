"""Vectorised tokenisation, word hashing and case folding for batches of texts, using NumPy."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waypost.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the whitespace-delimited words in a text."""
    data = np.frombuffer(b" %b " % text, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


class HashedWords(NamedTuple):
    """One 64-bit hash per word. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: list[bytes]) -> HashedWords:
    """Tokenise a batch of texts and hash all words at once, in 8-byte chunks."""
    data = b" ".join([*texts, b" " * 8])
    starts, ends = word_bounds(data)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) >> 3
    word_idx = np.repeat(long_words, extra_chunks)
    offset = concat_ranges(1, extra_chunks) * 8
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offset, lengths[word_idx] - offset),
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return HashedWords(hashes, np.searchsorted(starts, text_starts))


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a space after each text, and the text offsets."""
    encoded = " ".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


@cache
def folding_table(digits: bool) -> np.ndarray:
    """Build a case-folding lookup table indexed by code point.

    Letters map to lower case, digits are kept if ``digits`` is true, and everything else maps to 0.
    """
    points = np.arange(0x110000, dtype="<u4")
    characters = points.view("<U1")
    table = np.where(
        (np.strings.isalnum if digits else np.strings.isalpha)(characters), points, 0
    )
    is_cased = (table > 0) & (
        np.strings.istitle(characters) | np.strings.islower(characters)
    )
    for point in np.flatnonzero(is_cased).tolist():
        folded = chr(point).casefold()
        table[point] = ord(folded if len(folded) == 1 else chr(point).lower()[0])
    return table

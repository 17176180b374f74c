"""Splitting many texts into words at once, inside a task.

Words come back as numbers into a vocabulary, so later work is done once per distinct word.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderhouse.llm.arrays import slices_within

# How much text a task works on at a time. This is what bounds its memory.
CHUNK_BYTES = 6 << 20


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# The UTF-8 bytes that words are made of. Both classes take in all characters beyond ASCII.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """The words of some texts: those of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )


def chunks_of(texts: pa.Array) -> Iterator[slice]:
    """Cut texts into runs of at most ``CHUNK_BYTES``. A longer text stays whole."""
    return slices_within(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def utf8_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as Python bytes, whose ``split``, ``strip`` and ``lower`` heed only ASCII."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split non-null texts into their longest runs of ``word_bytes``."""
    data, text_bounds = utf8_of(texts)
    inside = np.frombuffer(data.tobytes().translate(word_bytes), dtype=bool)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    text_starts = text_bounds[text_bounds < len(data)]
    opens[text_starts] = inside[text_starts]

    letters = data[inside]
    offsets = np.append(np.flatnonzero(opens[inside]), len(letters))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(opens), text_bounds)
    return Words(words.dictionary, words.indices.to_numpy(), bounds)


def fold(texts: pa.Array) -> pa.Array:
    """Lower-case texts and blank their non-ASCII punctuation. Every character keeps its place."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into terms: lower-cased runs of letters and digits of any script."""
    return split_words(fold(texts), ALPHANUMERIC)


def hashes_of(words: pa.Array) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, as_bytes(words)), np.uint64, len(words)
    )

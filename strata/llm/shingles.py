"""Word and shingle hashing over whole Arrow text columns with NumPy.

Words are runs of bytes outside a separator set. A word's 64-bit hash is a polynomial of
random per-byte values, taken from prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes hashed at a time; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """Hashes the words of texts; A-Z count as a-z."""

    def __init__(self, separators: bytes = WHITESPACE) -> None:
        self._in_word = np.ones(256, dtype=bool)
        self._in_word[list(separators)] = False
        self._grow(CHUNK_BYTES)

    def _grow(self, size: int) -> None:
        self._up, self._down = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and for each text the index of its first word.

        ``offsets`` holds the byte where each text starts, then the end of the last one.
        """
        if len(data) >= len(self._up):
            self._grow(len(data))
        inside = self._in_word[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=sums[1:])
        words = mix64((sums[last] - sums[first]) * self._down[first])
        return words, np.searchsorted(first, offsets)


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and offsets of consecutive texts, about CHUNK_BYTES at a time; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        yield data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        at = upto


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words (or null) has none.
    """
    weights = mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for data, offsets in text_chunks(texts):
        words, begins = hasher(data, offsets)
        total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            total += words[k : k + len(total)] * weights[k]
        total = mix64(total)
        for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
            if end - begin >= width:
                own = np.sort(total[begin : end - width + 1])
                fresh = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=fresh[1:])
                yield own[fresh]
            elif end > begin:
                short = words[begin:end] * weights[: end - begin]
                yield mix64(np.atleast_1d(short.sum(dtype=np.uint64)) + np.uint64(end - begin))
            else:
                yield np.empty(0, dtype=np.uint64)

"""Vectorised words, word hashes and shingles of Arrow text columns.

A batch of texts is handled as one byte array, a few megabytes at a time, so no
Python code runs per character or per word. Words are runs of bytes that are
not separators; all separators are ASCII, so UTF-8 letters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 2_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 2**64)

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_upto(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers, from a cached table of the next power of two."""
    return _powers(base, 1 << max(20, (n - 1).bit_length()))[:n]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, and where each begins, with the end of the last; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, bounds if len(column) else np.zeros(1, np.int64)


def text_slices(
    column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows, a bounded number of bytes at a time."""
    data, bounds = text_buffer(column)
    row = 0
    while row < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(bounds) - 1)
        yield row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of each run without separators; runs end where a text ends."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
    cut[offsets] = True
    begins = inside[1:] & (~inside[:-1] | cut)
    ends = inside[:-1] & (~inside[1:] | cut)
    return np.flatnonzero(begins), np.flatnonzero(ends)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each span of bytes, after mapping every byte by ``fold``."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[fold[data]] * _powers_upto(_MULTIPLIER, n + 1)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _powers_upto(_INVERSE, n + 1)[start])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of several texts.

    Returns the hash, first byte and end byte of each word, and the bounds of
    each text's words: text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    start, end = word_spans(data, offsets, separators)
    return span_hashes(data, start, end), start, end, np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; of the whole sequence if it is shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_MULTIPLIER) + words[k : k + n]
    return mix(out)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text."""
    for row, data, offsets in text_slices(column):
        words, _, _, bounds = word_hashes(data, offsets)
        for i in range(len(offsets) - 1):
            yield row + i, np.unique(shingle_hashes(words[bounds[i] : bounds[i + 1]], size))

"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A text column is a byte buffer plus offsets, so one vectorised pass finds the
words of many documents at once. A word's hash comes from prefix sums of a
polynomial over its bytes: the hash of any substring costs two look-ups.
Columns are cut into slices of half a megabyte, so memory follows the slice
(or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 512 << 10
# White space: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words that spreads every input bit over the result."""
    x = x.astype(U64)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_powers: dict[int, np.ndarray] = {_BASE: np.ones(1, U64), _BASE_INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=U64)
    return _powers[base][:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES,
                rows: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` with their bytes and offsets: at most ``rows`` rows, and ``limit`` bytes or one row. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + rows)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class PrefixHashes:
    """Hashes of any substrings of one buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, U64)
        values = BYTE_VALUES[data]
        values *= powers(_BASE, len(data))
        np.cumsum(values, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = powers(_BASE_INVERSE, len(self.sums))[starts]
        return mix((self.sums[ends] - self.sums[starts]) * shift + (ends - starts).astype(U64))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each document's first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    first_byte = np.zeros(len(data) + 1, bool)
    first_byte[offsets] = True
    starts = np.flatnonzero(inside[1:] & (first_byte | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (first_byte | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with A-Z in lower case, and each document's first word."""
    starts, ends, first = find_words(data, offsets)
    return PrefixHashes(LOWER[data]).of(starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``width`` words, and each document's first shingle.

    A document with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.repeat(np.arange(len(counts)), sizes)
    at = first[rows] + np.arange(begins[-1]) - begins[rows]
    padded = np.concatenate([words, np.zeros(width, U64)])
    total = np.minimum(counts, width).astype(U64)[rows]
    short = counts[rows] < width
    for k in range(width):
        part = padded[at + k] * U64(pow(_BASE, k + 1, 1 << 64))
        if short.any():
            part[short & (counts[rows] <= k)] = 0
        total += part
    return mix(total), begins


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the ascending distinct hashes of its shingles."""
    for _, _, data, offsets in text_slices(texts):
        shingles, begins = shingle_hashes(*word_hashes(data, offsets), width)
        for a, b in zip(begins[:-1], begins[1:]):
            found = np.sort(shingles[a:b])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) > 1 else found

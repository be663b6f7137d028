"""Hashes of whole batches of words and word n-grams with NumPy.

A word is a run of bytes other than ASCII white space (space, \\t to \\r);
A-Z count as a-z.  Hashes are sums of random 64-bit byte codes times powers
of an odd number, so all words of a batch are hashed with one running sum.
They do not depend on the process or the batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

from gustline.session import ship_by_value

_BLOCK = 1 << 18  # bytes hashed at once, to stay in the processor's cache
_BASE = 0x9E3779B97F4A7C15
_MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def _byte_codes() -> np.ndarray:
    codes = np.random.Generator(np.random.PCG64(20_240_607)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


CODES = _byte_codes()
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(_MIX[0])
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(_MIX[1])
    return h ^ (h >> np.uint64(33))


def smaller(batches, most_bytes: int = 1 << 20):
    """The same rows in batches of about ``most_bytes``, which bounds the
    memory of work on single bytes; a longer text is a batch of its own."""
    for batch in batches:
        rows = max(1, int(len(batch) * most_bytes / max(batch.nbytes, 1)))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary Arrow column as one byte array and n + 1 row offsets (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)  # positions where a word may not go on
    first[offsets] = True
    edge = np.ones(1, bool)
    starts = np.flatnonzero(inside & (np.concatenate((edge, ~inside[:-1])) | first[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], edge)) | first[1:])) + 1
    return starts, ends


def hash_words(
    data: np.ndarray,
    offsets: np.ndarray,
    spans: tuple[np.ndarray, np.ndarray] | None = None,
    codes: np.ndarray = CODES,
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows, and n + 1 offsets of each row's words."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = spans or word_spans(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    longest = int((ends - starts).max()) if len(starts) else 0
    up, down = powers(_BASE, _BLOCK + longest), powers(pow(_BASE, -1, 2**64), _BLOCK + longest)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        a, b = starts[i], ends[j - 1]
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * up[: b - a], out=total[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        hashes[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def hash_grams(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles; a row with fewer words has its
    whole sequence as one shingle, a row without words has none."""
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(n)))
    weights = powers(0xD1342543DE82EF95, size + 1)[1:]
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for k, w in enumerate(weights):
        total += padded[k : k + len(words)] * w
    position = np.repeat(offsets[:-1] - at[:-1], n) + np.arange(at[-1])
    grams = total[position]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[offsets[row] : offsets[row + 1]]
        grams[at[row]] = np.sum(own * weights[: len(own)]) + np.uint64(len(own))
    return mix(grams), at


ship_by_value(sys.modules[__name__])

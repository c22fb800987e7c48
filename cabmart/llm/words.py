"""Hashes of words, worked out for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cabmart.llm.common import byte_parts, release_memory

# A word is a run of ASCII letters, digits and underscores and of non-ASCII characters.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789_abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SLICE = 1 << 20
_POWERS = np.ones((2, 1), np.uint64)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, as the arrays of :func:`word_hashes` are larger than the texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each unsigned 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, up to ``size`` of each."""
    global _POWERS
    if _POWERS.shape[1] < size:
        steps = np.empty((2, size), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _BASE, pow(_BASE, -1, 1 << 64)
        _POWERS = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _POWERS


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts, and where each text's words begin (one more entry than texts).

    Words are hashed from running sums of the bytes times powers of a base, so no
    word is ever a Python object.
    """
    data, at = byte_parts(texts)
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    begins[at[:-1][filled]] = inside[at[:-1][filled]]
    ends[at[1:][filled] - 1] = inside[at[1:][filled] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        low = begins[i]
        j = int(np.searchsorted(begins, low + _SLICE))
        size = int(ends[j - 1] - low)
        power, inverse = _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low : low + size] + np.uint64(1)) * power[:size], out=sums[1:])
        hashes[i:j] = mix((sums[ends[i:j] - low] - sums[begins[i:j] - low]) * inverse[begins[i:j] - low])
        i = j
    return hashes, np.searchsorted(begins, at)

"""Hashes of the words of many texts at once, computed on the bytes of an Arrow column.

A word is a run of bytes other than space and the control characters 9 to 13.  Its hash is a
polynomial over 64-bit codes of its bytes, taken from running sums, so a whole batch of texts
costs a few numpy passes and no Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STEP = 1 << 18  # bytes hashed at a time, which keeps the running sums in cache
_BASE = 0x9E3779B97F4A7C15
_codes = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_folded = _codes.copy()
_folded[65:91] = _codes[97:123]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string column without nulls, and where each value starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int) -> Iterator[slice]:
    """Parts of a column of about ``size`` bytes at most, one value at least, so that work on it needs little memory."""
    offsets, at = column_bytes(column)[1], 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield slice(at, stop)
        at = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each text has."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= ~inside[:-1]
    after = edge[1:].copy()
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    return starts, np.flatnonzero(inside & after) + 1, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, text after text, and each text's number of words.

    ``fold_case`` gives A-Z the hashes of a-z.
    """
    starts, ends, counts = word_spans(data, offsets)
    codes = _folded if fold_case else _codes
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + STEP, "right")))
        part = data[first:ends[stop - 1]]
        up, down = _powers(max(STEP, 1 << int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        begin = starts[at:stop] - first
        out[at:stop] = (sums[ends[at:stop] - first] - sums[begin]) * down[begin]
        at = stop
    return mix(out), counts

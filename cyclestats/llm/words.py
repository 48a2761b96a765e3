"""Words of a whole Arrow text column as 64-bit keys, without a Python loop over rows.

Two equal words always get the same key, in every process. Different words share a key with a
chance of about 2**-64 per pair; operators that count or compare words work on these keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd, and 3 modulo 8, so that short swaps of characters can't cancel out modulo 2**64.
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_BYTE_KEYS = np.random.Generator(np.random.PCG64(20240901)).integers(
    0, 1 << 64, 256, dtype=np.uint64
)[_LOWER]

#: Bytes of words that end at white space (space, tab, line feed, VT, FF, CR).
SPACED = ~np.isin(_BYTES, (9, 10, 11, 12, 13, 32))
#: Bytes of words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (
    (_BYTES >= 128) | ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
)


@dataclass(frozen=True)
class Words:
    """The words of a column: `keys[offsets[i]:offsets[i + 1]]` are those of row i."""

    keys: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values after which every bit depends on every bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.ones(size, np.uint64), np.ones(size, np.uint64)
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(_BASE_INVERSE)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _runs(
    data: np.ndarray, bounds: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of `letters` in each row, and the rows' offsets in these."""
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds).astype(np.int64)


def words_of(column: pa.Array, letters: np.ndarray = SPACED) -> Words:
    """Keys of the words of each row, A-Z as a-z; `letters` says which bytes make up words."""
    data, bounds = text_bytes(column)
    starts, ends, offsets = _runs(data, bounds, letters)
    keys = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        keys[at:to] = _word_keys(data[starts[at] : ends[to - 1]], starts[at:to], ends[at:to])
        at = to
    return Words(keys, offsets)


def longest_runs(column: pa.Array, letters: np.ndarray) -> np.ndarray:
    """Bytes in each row's longest run of `letters`."""
    starts, ends, offsets = _runs(*text_bytes(column), letters)
    longest = np.zeros(len(column), np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        longest[filled] = np.maximum.reduceat(ends - starts, offsets[filled])
    return longest


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(max(_BLOCK, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * up[: len(data)], out=sums[1:])
    starts, ends = starts - starts[0], ends - starts[0]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles_of(words: Words, size: int) -> list[np.ndarray]:
    """Each row's distinct runs of `size` words as sorted keys; a shorter row is one run."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(words.keys), np.uint64)
    for j, factor in enumerate(factors[: len(total)]):
        total[: len(total) - j] += words.keys[j:] * factor
    total = mix(total)
    sets = []
    for start, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if end - start >= size:
            found = np.sort(total[start : end - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            short = words.keys[start:end]
            whole = (short * factors[: len(short)]).sum(dtype=np.uint64) ^ np.uint64(len(short))
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets

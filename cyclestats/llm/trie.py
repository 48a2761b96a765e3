"""A compact n-gram trie: sorted levels in Elias-Fano form, read straight from a mapped file."""

from __future__ import annotations

import json

import numpy as np

_U = np.uint64


class EliasFano:
    """A rising sequence of n numbers in about 2 + log2(largest / n) bits each.

    The low bits of all numbers stand side by side; the high ones are written in unary: for every
    value of theirs, a 1 for each number that has it, then a 0.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, width: int, size: int):
        self.low, self.high, self.zeros = low, high, zeros
        self.width, self.size = width, size

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = np.zeros(n * width + 128, np.uint8)
        for bit in range(width):
            bits[bit : n * width : width] = (values >> _U(bit)) & _U(1)
        unary = np.zeros((n + (top >> width) + 2 + 63) // 64 * 64, np.uint8)
        unary[(values >> _U(width)).astype(np.int64) + np.arange(n)] = 1
        low, high = (
            np.packbits(x[: len(x) // 64 * 64], bitorder="little").view(_U) for x in (bits, unary)
        )
        zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))))
        return cls(low, high, zeros.astype(np.uint32), width, n)

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have smaller high bits."""
        nth = np.maximum(high - 1, 0)  # the zero that ends the value before
        word = np.searchsorted(self.zeros, nth, "right") - 1
        left = nth - self.zeros[word]
        bits, at = ~self.high[word], np.zeros(len(high), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & _U((1 << half) - 1)).astype(np.int64)
            up = left >= below
            left, at = left - below * up, at + half * up
            bits = np.where(up, bits >> _U(half), bits)
        return np.where(high > 0, word * 64 + at - nth, 0)

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), _U)
        word, shift = np.divmod(i * self.width, 64)
        value = self.low[word] >> shift.astype(_U)
        over = shift + self.width > 64
        value[over] |= self.low[word[over] + 1] << (64 - shift[over]).astype(_U)
        return value & _U((1 << self.width) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """Numbers by place: the i-th 1 of the unary part gives the high bits."""
        ones = np.arange(len(self.zeros)) * 64 - self.zeros
        word = np.searchsorted(ones, i, "right") - 1
        left, bits, at = i - ones[word], self.high[word], np.zeros(len(i), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & _U((1 << half) - 1)).astype(np.int64)
            up = left >= below
            left, at = left - below * up, at + half * up
            bits = np.where(up, bits >> _U(half), bits)
        return (word * 64 + at - i).astype(_U) << _U(self.width) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 if it isn't there."""
        high = np.minimum(values >> _U(self.width), _U(1 << 62)).astype(np.int64)
        top = int(self.zeros[-1]) - 1
        inside = high < top
        start, end = np.zeros((2, len(values)), np.int64)
        start[inside], end[inside] = self._before(high[inside]), self._before(high[inside] + 1)
        end = np.minimum(end, self.size)
        wanted = values & _U((1 << self.width) - 1)
        stop = end.copy()
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) // 2
            less = self._low(middle) < wanted[open_]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[start[open_] < end[open_]]
        found = np.flatnonzero(start < stop)
        found = found[self._low(start[found]) == wanted[found]]
        places = np.full(len(values), -1)
        places[found] = start[found]
        return places

    def parts(self) -> dict[str, np.ndarray]:
        sizes = np.array([self.width, self.size])
        return {"low": self.low, "high": self.high, "zeros": self.zeros, "sizes": sizes}


def to_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays in one piece, each at a multiple of 64 bytes after a line that lists them."""
    listed, at = {}, 0
    for name, array in arrays.items():
        listed[name] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 64) * 64
    head = json.dumps(listed).encode()
    head += b" " * (-(len(head) + 1) % 64) + b"\n"
    return head + b"".join(x.tobytes() + bytes(-x.nbytes % 64) for x in arrays.values())


def open_mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of such a file, mapped into memory rather than read."""
    data = np.memmap(path, np.uint8, "r")
    start = 64
    while data[start - 1] != ord("\n"):
        start += 64
    return {
        name: data[start + at : start + at + size * np.dtype(kind).itemsize].view(kind)
        for name, (kind, size, at) in json.loads(bytes(data[:start])).items()
    }

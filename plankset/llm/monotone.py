"""Elias-Fano coding of rising numbers, searched without decoding; and compact number lists."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in few bytes: all lowest bytes first, then the next ones, compressed."""
    values = np.ascontiguousarray(values, np.uint64)
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    data = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(values).to_bytes(8, "little") + bytes([width]) + (pa.compress(data, "zstd", asbytes=True) if data else b"")


def unpack(data: bytes) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), data[8]
    values = np.zeros((size, 8), np.uint8)
    if size * width:
        plain = pa.decompress(data[9:], size * width, "zstd", asbytes=True)
        values[:, :width] = np.frombuffer(plain, np.uint8).reshape(width, size).T
    return values.view(np.int64).reshape(-1)


def _select(words: np.ndarray, before: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The position of the set bit number ``which`` in ``words``; ``before`` counts those before each word."""
    at = np.searchsorted(before, which, side="right") - 1
    left, word = which - before[at], words[at]
    position = at * 64
    for half in (32, 16, 8, 4, 2, 1):
        lower = np.bitwise_count(word & np.uint64((1 << half) - 1)).astype(np.int64)
        up = left >= lower
        left = np.where(up, left - lower, left)
        word = np.where(up, word >> np.uint64(half), word)
        position += np.where(up, half, 0)
    return position


class Monotone(NamedTuple):
    """Strictly rising numbers from 0: low bits side by side, the rest as gaps in a bit map."""

    size: int
    low_bits: int
    low: np.ndarray  # bytes, with eight more at the end
    high: np.ndarray  # 64-bit words: for each value of the high part its numbers as ones, then a zero
    ones: np.ndarray  # set bits before each word
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> tuple[int, int, bytes, bytes]:
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        low = np.empty((size, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = values >> bit & 1
        high = np.zeros((top >> low_bits) + size + 1, np.uint8)
        high[(values >> low_bits) + np.arange(size)] = 1
        bits = np.packbits(high, bitorder="little").tobytes()
        return size, low_bits, np.packbits(low.reshape(-1), bitorder="little").tobytes() + bytes(8), bits + bytes(-len(bits) % 8)

    @classmethod
    def load(cls, size: int, low_bits: int, low: bytes, high: bytes) -> Monotone:
        """Over the given buffers, which are not copied."""
        words = np.frombuffer(high, np.uint64)
        ones = np.bitwise_count(words).astype(np.int64)
        before = np.cumsum(ones) - ones
        return cls(size, low_bits, np.frombuffer(low, np.uint8), words, before, np.arange(len(words)) * 64 - before)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        value = np.zeros(len(at), np.uint64)
        for k in range(8):
            value |= self.low[(bit >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
        return (value >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        return (_select(self.high, self.ones, at) - at << self.low_bits) + self._low(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 where it is missing."""
        place = np.full(len(values), -1)
        if not self.size:
            return place
        top = int(self.get(np.array([self.size - 1]))[0])
        inside = np.flatnonzero((values >= 0) & (values <= top))
        high, low = values[inside] >> self.low_bits, values[inside] & (1 << self.low_bits) - 1
        end = _select(~self.high, self.zeros, high) - high
        first = np.where(high > 0, _select(~self.high, self.zeros, np.maximum(high - 1, 0)) - high + 1, 0)
        last = end.copy()
        while (open_ := np.flatnonzero(first < last)).size:  # halves the numbers with the same high part
            middle = (first[open_] + last[open_]) // 2
            less = self._low(middle) < low[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            last[open_] = np.where(less, last[open_], middle)
        there = np.flatnonzero(first < end)
        there = there[self._low(first[there]) == low[there]]
        place[inside[there]] = first[there]
        return place

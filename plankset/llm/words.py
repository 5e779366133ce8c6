"""Words of whole texts as arrays: one Arrow batch is split and hashed at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; the letters A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
SLICE_WORDS = 50_000
PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(PRIME), -1, 2**64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each number (the finaliser of SplitMix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


VALUES = mix(np.arange(256, dtype=np.uint64), 7)
VALUES[np.arange(65, 91)] = VALUES[np.arange(97, 123)]
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold up to ``size`` bytes together; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each begins (one bound more than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray  # byte where each word begins in the texts on end
    ends: np.ndarray
    bounds: np.ndarray  # first word of each text, one bound more than texts


def split_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """All words of the texts in ``data``, hashed over their lower-cased bytes.

    ``separators`` says for each byte value whether it stands between words.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    space = separators[data]
    of_byte = np.where(separators, np.uint64(0), VALUES)
    edge = np.empty(len(data), dtype=bool)
    edge[0], edge[1:] = True, space[:-1]
    edge[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge & ~space)
    edge[-1], edge[:-1] = True, space[1:]
    edge[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(edge & ~space) + 1
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), SLICE_WORDS):
        first = starts[i:i + SLICE_WORDS]
        values = of_byte[data[first[0]:ends[i + len(first) - 1]]]
        powers = np.full(len(values), PRIME)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        values *= powers
        # Dividing by the power at its start makes a word's hash the same wherever it stands.
        back = np.full(len(values), INVERSE)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        hashes[i:i + len(first)] = np.add.reduceat(values, first - first[0]) * back[first - first[0]]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; of the whole sequence where it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total + words[k:len(words) - size + k + 1]) * PRIME
    return mix(total, size)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values

"""Texts as flat numpy byte arrays: word boundaries and rolling hashes without Python strings.

An Arrow string column already holds all its texts in one buffer. These helpers read that
buffer directly, in slices of about a megabyte, so that tasks on long or many documents
keep a small and steady memory use. A text longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, data, offsets)`` for runs of rows; null texts read as empty.

    ``data[offsets[i]:offsets[i + 1]]`` holds the UTF-8 bytes of row ``first_row + i``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x + np.uint64((int(seed) + 1) * BASE % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64), 1)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """``BASE ** (sign * i)`` modulo 2**64 for ``i`` below ``n``."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), BASE if sign == 1 else pow(BASE, -1, 2**64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


class RollingHash:
    """Hashes of any substring of a byte (or code) array from one prefix sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:stop]`` for each pair; equal substrings hash alike."""
        return mixed((self.sums[stops] - self.sums[starts]) * powers(len(self.sums), -1)[starts])


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, stops, first)``: the words of all texts, cut at the bytes marked in ``gaps``.

    Words of text ``i`` are numbers ``first[i]`` to ``first[i + 1]``.
    """
    inside = ~gaps[data]
    starts_here, stops_here = inside.copy(), inside.copy()
    starts_here[1:] &= ~inside[:-1]
    stops_here[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[edges] = inside[edges]
    stops_here[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(starts_here), np.flatnonzero(stops_here) + 1
    return starts, stops, np.searchsorted(starts, offsets)

"""Vectorised byte-level text helpers that run inside tasks.

A column of texts becomes one flat byte array plus row offsets, so hashing and
word splitting are a few NumPy passes per slice instead of a loop per row. Only
ASCII bytes separate words, so working on UTF-8 bytes never splits a character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Word bytes when only white space (tab to carriage return, space) separates words.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of texts per vectorised step; its 64-bit arrays stay within a CPU cache.
STEP_BYTES = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_TABLE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def give_back() -> None:
    """Return freed memory to the system, which a reused worker would otherwise hold on to beside the next task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and its n + 1 row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def steps(offsets: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each; a longer row is a range of its own."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, min(end, last)
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps_ = np.full(max(n, STEP_BYTES + 2), base, np.uint64)
            steps_[0] = 1
            _powers[i] = np.cumprod(steps_, dtype=np.uint64)
    return _powers[0], _powers[1]


class Spans:
    """Hashes of any byte span of `data` in constant time each, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * up[: len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Hash of the `size` bytes from every position that has so many."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; no word spans two rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of `size` words; a row of fewer words is one shingle, one without words has none."""
    starts, ends, row = words(data, offsets)
    word = Spans(data).hash(starts, ends)
    count = np.bincount(row, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    n = max(0, len(word) - size + 1)
    full = np.zeros(n, np.uint64)
    for i in range(size):
        full = mix(full + word[i : i + n])
    same = row[:n] == row[size - 1 : size - 1 + n]
    hashes, rows = [full[same]], [row[:n][same]]
    for r in np.flatnonzero((count > 0) & (count < size)):
        h = np.full(1, count[r], np.uint64)
        for w in word[first[r] : first[r] + count[r]]:
            h = mix(h * _MIX + w)
        hashes.append(h)
        rows.append(np.array([r]))
    return np.concatenate(hashes), np.concatenate(rows)


def distinct(keys: np.ndarray) -> np.ndarray:
    """First positions of runs of equal values in a sorted array."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)


class Lookup:
    """Vectorised hash table from distinct 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray):
        self.tables = []
        place = np.arange(len(keys), dtype=np.int32)
        while len(keys):
            bits = max(4, int(len(keys) * 2).bit_length())
            slot = self._slot(keys, bits)
            table = np.full(1 << bits, -1, np.int32)
            table[slot] = np.arange(len(keys))
            held = np.full(1 << bits, ~keys[0], np.uint64)
            won = table[slot]
            held[slot] = keys[won]
            table[slot] = place[won]
            self.tables.append((bits, held, table))
            left = won != np.arange(len(keys))
            keys, place = keys[left], place[left]

    @staticmethod
    def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
        h = keys * np.uint64(0xC2B2AE3D27D4EB4F)
        return ((h ^ (h >> np.uint64(31))) * _MIX >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 where it is unknown."""
        out = np.full(len(keys), -1, np.int32)
        left = None
        for bits, held, at in self.tables:
            asked = keys if left is None else keys[left]
            slot = self._slot(asked, bits)
            hit = held[slot] == asked
            if left is None:
                out = np.where(hit, at[slot], -1)
                left = np.flatnonzero(~hit)
            else:
                out[left[hit]] = at[slot[hit]]
                left = left[~hit]
            if not len(left):
                break
        return out

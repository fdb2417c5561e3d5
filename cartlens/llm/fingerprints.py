"""Document fingerprints by one-permutation MinHash, four bits for each bin.

Every run of `words` words is hashed once. The hash's upper bits choose a bin and each
bin keeps its smallest hash. A bin that stays empty takes the value of another, trying
all bins in an order of its own that is the same for every document (optimal
densification), so two documents fill it from the same bin where they are alike. Of each
value only the four lowest bits are stored, as one hexadecimal digit. Unequal values
share those bits once in sixteen times, which `likeness` corrects for.

The estimate is of the Jaccard similarity of the two sets of word runs. Its standard
error is at most 0.024 with 512 bins, more for texts of few words. Only words count,
without regard to the case of A-Z; a text of fewer than `words` words is one run.
Texts without words, and null, have an empty fingerprint, which is like other empty ones
and unlike all others.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.llm.text import LOWER, flat, mix, shingles, steps

BINS = 512
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_EMPTY = np.uint64((1 << 64) - 1)


@cache
def _turns(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which each bin tries all bins, itself first, and the turn at which it comes to each."""
    place = mix(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
    np.fill_diagonal(place, 0)
    order = np.argsort(place, 1)
    return order.astype(np.int16), np.argsort(order, 1).astype(np.int16)


def _densified(lowest: np.ndarray) -> np.ndarray:
    """Rows of bins, each with at least one filled, with every bin filled."""
    bins = lowest.shape[1]
    order, turn = _turns(bins)
    filled = lowest != _EMPTY
    count = filled.sum(1)
    out = lowest.copy()
    few = int(bins**0.5)
    # Where many bins are filled, a few tries find one.
    row, place = np.nonzero(~filled & (count > few)[:, None])
    for k in range(1, bins):
        if not len(row):
            break
        tried = order[place, k]
        found = filled[row, tried]
        out[row[found], place[found]] = lowest[row[found], tried[found]]
        row, place = row[~found], place[~found]
    # Where few are filled, the one whose turn comes first is found among them.
    sparse = np.flatnonzero(count <= few)
    held = np.argsort(~filled[sparse], 1, kind="stable")[:, :few]
    best, first = np.full((len(sparse), bins), bins, np.int16), np.zeros((len(sparse), bins), np.int64)
    for k in range(int(count[sparse].max(initial=0))):
        turns = np.where((count[sparse] > k)[:, None], turn[:, held[:, k]].T, bins)
        first = np.where(turns < best, held[:, k, None], first)
        best = np.minimum(best, turns)
    out[sparse] = np.take_along_axis(lowest[sparse], first, 1)
    return out


def fingerprint(text: Column, words: int = 5, bins: int = BINS) -> Column:
    """The fingerprint of a text: one hexadecimal digit for each bin. `bins` is a power of two."""
    shift = np.uint64(65 - bins.bit_length())

    @F.arrow_udf("string")
    def make(texts: pa.Array) -> pa.Array:
        data, offsets = flat(texts)
        out = []
        for i, j in steps(offsets):
            hashes, row = shingles(LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i], words)
            lowest = np.full((j - i) * bins, _EMPTY)
            np.minimum.at(lowest, row * bins + (hashes >> shift).astype(np.int64), hashes)
            lowest = lowest.reshape(-1, bins)
            some = np.flatnonzero(np.bincount(row, minlength=j - i))
            digits = _DIGITS[(_densified(lowest[some]) & np.uint64(15)).astype(np.int64)].tobytes().decode()
            made = [""] * (j - i)
            for k, r in enumerate(some.tolist()):
                made[r] = digits[k * bins : (k + 1) * bins]
            out += made
        return pa.array(out, pa.string())

    return make(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints of equal length; null if either is null."""

    @F.arrow_udf("double")
    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        (a, at), (b, bt) = flat(one), flat(other)
        size, same_size = np.diff(at), np.diff(at) == np.diff(bt)
        both = same_size & (size > 0)
        equal = a[np.repeat(both, size)] == b[np.repeat(both, np.diff(bt))]
        share = np.where(same_size, 1.0, 0.0)  # two empty ones, or one
        if both.any():
            share[both] = equal.reshape(both.sum(), -1).mean(1)
            share[both] = np.clip((share[both] - 1 / 16) / (1 - 1 / 16), 0, 1)
        missing = np.array(one.is_null()) | np.array(other.is_null())
        return pa.array(share, pa.float64(), mask=missing)

    return compare(one, other)

"""Packing of tokenised documents into training sequences of a fixed window.

Documents are cut into whole windows and a rest. Only the histogram of piece
lengths, with one entry per length, goes to the driver. There shallow combinations
of two to four lengths that fill a window exactly are enumerated, non-negative
least squares finds how often to use each so that together they use up the
histogram, and the rounded counts become a plan. What is left is packed greedily,
longest pieces first. Pieces of one length are interchangeable, so the plan is
applied by numbering the pieces of each length, in parallel.

Null and empty texts are one closing id. Every row is a document of its own, also
where ids repeat.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.numbering import number_within
from cartlens.llm.text import give_back
from cartlens.llm.tokens import Tokens


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most `window` ids: id column, start, length, doc_tokens, ids_crc32 and ids (little-endian, 32 bits each).

    `tokenizer` is the path of a byte-level BPE tokenizer.json on every machine.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                row, start, length, total, pieces = [], [], [], [], []
                for i, text in enumerate(part.column(1)):
                    ids = tokens.ids(text.as_py() or "") + end
                    n = len(ids) // 4
                    for s in range(0, n, window):
                        row.append(i)
                        start.append(s)
                        length.append(min(window, n - s))
                        total.append(n)
                        pieces.append(ids[4 * s : 4 * (s + window)])
                columns = [part.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, total, map(zlib.crc32, pieces))), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "start", "length", "doc_tokens", "ids_crc32", "ids"])
        del tokens
        give_back()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, docs[text_col].cast("string")).mapInArrow(cut, f"`{id_col}` {kind}, start long, length long, doc_tokens long, ids_crc32 long, ids binary")


def combinations(window: int) -> np.ndarray:
    """Length combinations that fill the window exactly: all pairs, and for each length some triples and quadruples. Rows are padded with 0."""
    found = {(window, 0, 0, 0)} | {(a, window - a, 0, 0) for a in range((window + 1) // 2, window)}
    for a in range(1, window - 1):
        for part in (2, 3, 4, 6):
            b = max(1, (window - a) // part)
            if (c := window - a - b) > 0:
                found.add((*sorted((a, b, c), reverse=True), 0))
        if (b := (window - a) // 3) > 0:
            found.add(tuple(sorted((a, b, b, window - a - 2 * b), reverse=True)))
    return np.array(sorted(found, reverse=True))


def repeat_counts(columns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often each combination should occur, by accelerated projected gradients."""
    n = len(histogram)
    use = lambda x: np.bincount(columns.ravel(), np.repeat(x, columns.shape[1]), n) * (np.arange(n) > 0)
    x = y = np.zeros(len(columns))
    # Row sums times column sums bound the largest eigenvalue.
    step = 1 / (np.bincount(columns.ravel(), minlength=n)[1:].max() * columns.shape[1])
    for k in range(1, rounds + 1):
        rest = use(y) - histogram
        rest[0] = 0
        new = np.maximum(0, y - step * rest[columns].sum(1))
        y, x = new + (k - 1) / (k + 2) * (new - x), new
    return x


def plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences as (piece lengths, how many such sequences), using every piece of the histogram once. Index 0 is unused."""
    window = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    columns = combinations(window)
    wanted = np.floor(repeat_counts(columns, left.astype(float))).astype(np.int64)
    out = []
    for i in np.argsort(-wanted, kind="stable"):
        lengths = columns[i][columns[i] > 0]
        kinds, each = np.unique(lengths, return_counts=True)
        times = int(min(wanted[i], (left[kinds] // each).min()))
        if times > 0:
            left[kinds] -= times * each
            out.append((lengths.tolist(), times))
    while left.any():  # the longest piece, then always the longest that still fits
        room, lengths, spare = window, [], left.copy()
        while room > 0 and (fits := np.flatnonzero(spare[: room + 1])).size:
            lengths.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= int(fits[-1])
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((left[kinds] // each).min())
        left[kinds] -= times * each
        out.append((lengths, times))
    return out


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """`pieces` (with a long column `length`, 1 to `window`) with sequence_id and offset, both from 0."""
    numbered = number_within(pieces, "length", "_rank")
    histogram = np.zeros(window + 1, np.int64)
    for r in numbered.groupBy("length").count().collect():  # at most `window` rows
        histogram[r.length] = r["count"]
    used, rows, first = np.zeros(window + 1, np.int64), [], 0
    for lengths, times in plan(histogram):
        offset = 0
        for n in lengths:
            rows.append((n, int(used[n]), int(used[n]) + times, first, offset))
            used[n] += times
            offset += n
        first += times
    # The plan's size depends on the window alone, not on the number of pieces.
    places = pieces.sparkSession.createDataFrame(rows, "length long, _from long, _to long, _first long, offset long")
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = numbered.join(F.broadcast(places), "length").where(inside)
    return placed.select(*pieces.columns, (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")

"""Compression of vectors to one byte for each of their parts (product quantisation), in exact integers.

Every component becomes floor(scale * x). Vectors are cut into equal consecutive
parts, and each part position learns a codebook of `entries` points: it starts from
the vectors with the smallest ids, and every round moves each entry to the floored
mean of the parts nearest to it. A vector's code names the nearest entry of each part.

Parts are stored once as flat blocks, sorted along a Hilbert curve so that a block's
points lie close together, with the smallest box around them and their sum. A round
compares boxes with entries first: an entry that is farther from the whole box than
another is from its farthest corner cannot be nearest to any point in it. Blocks left
with one entry are added by their stored sum; the others compare their points with the
few entries left. All of it is integer arithmetic, so results do not depend on how
Spark deals the rows, and only sums per entry (a fixed number) leave the tasks.

Vectors that are null, or hold null or non-finite components, are left out; so are
vectors whose length differs from that of the smallest id or does not divide into
parts. With fewer vectors than `entries` the codebooks are shorter. Scaled components
are held within a bound at which sums of squares stay exact (134 million for 64 of them).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartlens.llm.blocks import join_parts, opened, pack, split_parts, unpack
from cartlens.session import materialize

#: Points in a block: fewer make tighter boxes, more make fewer of them.
BLOCK = 32


def _scaled(values: np.ndarray, scale: int, dims: int) -> np.ndarray:
    """Rows of `dims` components as integers."""
    most = math.isqrt((1 << 62) // dims) // 2
    return np.floor(values.astype(np.float64).reshape(-1, dims) * scale).clip(-most, most).astype(np.int64)


def _hilbert(points: np.ndarray) -> np.ndarray:
    """Places of integer points along a Hilbert curve through the box around them."""
    axes = min(points.shape[1], 16)  # further axes would get under four bits of the place
    bits = 63 // axes if axes > 1 else 62
    x = (points[:, :axes] - points[:, :axes].min(0)).T
    x = x >> max(0, int(x.max()).bit_length() - bits)
    # From the largest cubes to the smallest: turn each so that the curve enters where it left the last.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(axes):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            place = place << 1 | ((x[i] ^ turned) >> level & 1)
    return place


def _blocks(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """One part's points in curve order: order, points, and each block's smallest and largest corner and sum."""
    order = np.argsort(_hilbert(points), kind="stable")
    points = points[order]
    at = np.arange(0, len(points), BLOCK)
    return order, points, np.minimum.reduceat(points, at), np.maximum.reduceat(points, at), np.add.reduceat(points, at)


def _shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each block, the entries that can be nearest to a point of its box."""
    below, above = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.minimum(below, above) ** 2).sum(2)
    return nearest <= farthest.min(1, keepdims=True)


def _nearest(points: np.ndarray, allowed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry on its block's shortlist, ties to the lower one, and the squared distance."""
    full = np.concatenate([points, np.repeat(points[-1:], -len(points) % BLOCK, 0)]).reshape(-1, BLOCK, points.shape[1])
    best = np.full(full.shape[:2], np.iinfo(np.int64).max)
    found = np.zeros(full.shape[:2], np.int64)
    block, entry = np.nonzero(allowed)
    count = allowed.sum(1)
    turn = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    for k in range(int(count.max(initial=0))):  # every block's k-th candidate at once
        b, e = block[turn == k], entry[turn == k]
        distance = ((full[b] - book[e][:, None]) ** 2).sum(2)
        closer = distance < best[b]
        best[b] = np.where(closer, distance, best[b])
        found[b] = np.where(closer, e[:, None], found[b])
    return found.ravel()[: len(points)], best.ravel()[: len(points)]


def _stored(data: bytes, parts: int, width: int) -> tuple[pa.Table, Iterator[tuple[np.ndarray, ...]]]:
    """The other columns of a stored batch, and each part's blocks."""
    rows, *arrays = split_parts(data)

    def blocks():
        for p in range(parts):
            order, *rest = (unpack(x, np.int64) for x in arrays[5 * p : 5 * p + 5])
            yield order, *(x.reshape(-1, width) for x in rest)

    return opened(rows), blocks()


def _usable(vector: Column, parts: int) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & ~F.coalesce(broken, F.lit(True))


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as integers (part, entry, position).

    The codes have the id column, the columns named in `keep`, code (two hex digits for
    each part) and error (squared distance to what the code stands for, in scaled units).
    `entries` is at most 256.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col(vector_col), parts)).select(id_col, *keep, F.col(vector_col).alias("_vector"))
    first = usable.orderBy(F.col(id_col).asc_nulls_last(), "_vector")
    schema = StructType([*usable.schema.fields[:-1], StructField("code", StringType()), StructField("error", LongType())])
    head = first.select(F.size("_vector")).first()
    if head is None:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    dims = head[0]
    width = dims // parts
    seeds = first.where(F.size("_vector") == dims).limit(entries).select("_vector").collect()  # at most `entries` rows
    books = _scaled(np.array([r[0] for r in seeds]), scale, dims).reshape(-1, parts, width).transpose(1, 0, 2).copy()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _scaled(batch.column("_vector").flatten().to_numpy(zero_copy_only=False), scale, dims)
            sink = pa.BufferOutputStream()
            others = pa.Table.from_batches([batch]).drop_columns("_vector")
            with pa.ipc.new_stream(sink, others.schema) as out:
                out.write_table(others)
            arrays = [pack(x.ravel()) for p in range(parts) for x in _blocks(points[:, p * width : (p + 1) * width])]
            yield pa.record_batch([pa.array([join_parts(sink.getvalue().to_pybytes(), *arrays)], pa.binary())], names=["data"])

    blocks = materialize(usable.where(F.size("_vector") == dims).mapInArrow(store, "data binary"))

    def moved(books: np.ndarray) -> DataFrame:
        """Count and sum, component by component, of the parts nearest to each entry: one set of rows for each task."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for data in batch.column("data"):
                    for p, (_, points, low, high, sums) in enumerate(_stored(data.as_py(), parts, width)[1]):
                        allowed = _shortlists(low, high, books[p])
                        sizes = np.full(len(low), BLOCK)
                        sizes[-1] = len(points) - BLOCK * (len(low) - 1)
                        sole = allowed.sum(1) == 1
                        only = allowed[sole].argmax(1)
                        np.add.at(total[p], only, sums[sole])
                        np.add.at(count[p], only, sizes[sole])
                        if not sole.all():
                            rest = points[np.repeat(~sole, sizes)]
                            found, _ = _nearest(rest, allowed[~sole], books[p])
                            np.add.at(total[p], found, rest)
                            np.add.at(count[p], found, 1)
            place = np.arange(total.size)
            yield pa.record_batch([pa.array(place), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), width))], names=["place", "total", "count"])

        return blocks.mapInArrow(add, "place long, total long, count long")

    for _ in range(rounds):
        sums = moved(books).groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("count"))
        new = books.ravel().copy()
        for place, total, count in sums.collect():  # one row for each component of the codebooks
            if count:
                new[place] = int(total) // count
        books = new.reshape(books.shape)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                others, stored = _stored(data.as_py(), parts, width)
                codes, error = np.zeros((len(others), parts), np.uint8), np.zeros(len(others), np.int64)
                for p, (order, points, low, high, _) in enumerate(stored):
                    found, distance = _nearest(points, _shortlists(low, high, books[p]), books[p])
                    codes[order, p] = found
                    error[order] += distance
                text = codes.tobytes().hex()
                code = pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string())
                yield from others.append_column("code", code).append_column("error", pa.array(error)).combine_chunks().to_batches()

    return blocks.mapInArrow(assign, schema), books


def restore(code: Column, books: np.ndarray, scale: int = 256) -> Column:
    """The vector that a code stands for: the middle of each scaled component's unit."""
    middle = (books + 0.5) / scale

    @F.arrow_udf("array<double>")
    def look_up(codes: pa.Array) -> pa.Array:
        entry = [None if c is None else np.frombuffer(bytes.fromhex(c), np.uint8) for c in codes.to_pylist()]
        return pa.array([None if e is None else middle[np.arange(len(e)), e].ravel() for e in entry], pa.list_(pa.float64()))

    return look_up(code)

"""Approximate nearest neighbours: neighbour graphs by NN-descent, searched greedily.

Rows are dealt to parts by a hash of their vector, and every part has a graph of its
own, so each vector is shuffled once and no edge leaves its task. A graph starts from
several random directions: nodes are sorted along each, and every short stretch of that
order is compared within itself. Then, in each round, every node looks at the neighbours
of its neighbours and of the nodes that have it as one; these are likely to be near.
Rounds go on until few edges change. A query visits all parts. In each it walks along
edges in both directions, always on from the nearest nodes found so far, until nothing
nearer turns up. Its nearest rows of all parts together are the result.

Parts grow with the square root of the table, and so does their number: a task holds one
part and some of the queries. Every row is in a graph; `degree` bounds a node's list,
not what a search can reach. Equal vectors are one node.

Vectors that are null, all zero, or hold null or non-finite numbers take no part, nor
do those whose length is not the most common one. Distances are Euclidean, in double
precision on the original numbers. Ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.joins import join_dimension

_EDGE = "a long, b long, d double"
_FOUND = "name long, check int, id long, d double"
#: A table of n vectors has parts of about this many times the square root of n.
_PART_ROOTS = 32


def _part_count(n: int) -> int:
    return max(1, math.isqrt(n) // _PART_ROOTS)


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _nearest(x: np.ndarray, at: np.ndarray, own: np.ndarray, candidates: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The `keep` nearest distinct candidates of each point in `at`, and their squared distances; the node `own` is none."""
    c = np.sort(candidates, 1)
    d = x[c] - at[:, None]
    d = np.einsum("ijk,ijk->ij", d, d)
    d[c == own[:, None]] = np.inf
    d[:, 1:][c[:, 1:] == c[:, :-1]] = np.inf
    best = np.argpartition(d, keep - 1, 1)[:, :keep] if keep < c.shape[1] else np.arange(c.shape[1])[None].repeat(len(c), 0)
    return np.take_along_axis(c, best, 1), np.take_along_axis(d, best, 1)


def _backwards(near: np.ndarray, keep: int, random: np.random.Generator) -> np.ndarray:
    """Up to `keep` of the nodes that have each node as a neighbour; places left over hold the node itself."""
    n = len(near)
    a, b = np.arange(n).repeat(near.shape[1]), near.ravel()
    mixed = random.permutation(len(b))
    order = mixed[np.argsort(b[mixed], kind="stable")]
    a, b = a[order], b[order]
    place = np.arange(len(b)) - np.searchsorted(b, np.arange(n))[b]
    back = np.arange(n)[:, None].repeat(keep, 1)
    back[b[place < keep], place[place < keep]] = a[place < keep]
    return back


def _descend(x: np.ndarray, degree: int, settled: float, directions: int, stretch: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest others found and their squared distances; a place left over holds the vector itself, infinitely far."""
    n, random = len(x), np.random.default_rng(seed)
    every = np.arange(n)
    alike = np.empty((n, directions, min(stretch, n)), np.int64)
    for way in range(directions):
        order = np.argsort(x @ random.standard_normal(x.shape[1]).astype(x.dtype))
        first = np.minimum(every // alike.shape[2] * alike.shape[2], n - alike.shape[2])
        alike[order, way] = order[first[:, None] + np.arange(alike.shape[2])]

    def improved(candidates) -> tuple[np.ndarray, np.ndarray]:
        chunks = [_nearest(x, x[i], i, candidates(i), degree) for i in np.array_split(every, -(-n // 24))]
        near, far = (np.concatenate(part) for part in zip(*chunks, strict=True))
        return np.where(np.isinf(far), every[:, None], near), far

    near, far = improved(lambda i: alike[i].reshape(len(i), -1))
    while True:
        both = np.concatenate([near, _backwards(near, degree, random)], 1)
        some = near[:, random.permutation(near.shape[1])[: -(-near.shape[1] // 2)]]  # others each round
        better, far = improved(lambda i: np.concatenate([near[i], some[both[i]].reshape(len(i), -1)], 1))
        changed = sum(int((~(b[:, :, None] == a[:, None]).any(2)).sum()) for a, b in zip(np.array_split(near, -(-n // 1024)), np.array_split(better, -(-n // 1024)), strict=True))
        near = better
        if changed <= settled / 2 * near.size:  # half of the neighbours were looked at
            return near, far


def _walk(x: np.ndarray, links: np.ndarray, asked: np.ndarray, pool: int, at_once: int = 4) -> np.ndarray:
    """The nearest `pool` nodes that a walk along `links` finds for each point asked for."""
    n, pool = len(x), min(pool, len(x))
    first = np.unique(np.linspace(0, n - 1, min(n, max(pool, 256))).astype(np.int64))
    near, far = _nearest(x, asked, np.full(len(asked), -1), first[None].repeat(len(asked), 0), pool)
    seen = np.zeros((len(asked), n), bool)
    seen[:, first] = True
    ahead = np.ones(near.shape, bool)  # nodes whose neighbours were not looked at yet
    while len(on := np.flatnonzero(ahead.any(1))):
        ids, d, todo = near[on], far[on], ahead[on]
        step = np.argsort(np.where(todo, d, np.inf), 1)[:, :at_once]
        np.put_along_axis(todo, step, False, 1)
        c = np.sort(links[np.take_along_axis(ids, step, 1)].reshape(len(on), -1), 1)
        new = ~seen[on[:, None], c]
        new[:, 1:] &= c[:, 1:] != c[:, :-1]
        seen[on[:, None], c] = True
        apart = x[c[new]] - asked[on[np.nonzero(new)[0]]]
        reached = np.full(c.shape, np.inf, d.dtype)
        reached[new] = np.einsum("ij,ij->i", apart, apart)
        ids, d, todo = np.concatenate([ids, c], 1), np.concatenate([d, reached], 1), np.concatenate([todo, new], 1)
        best = np.argpartition(d, pool - 1, 1)[:, :pool]
        near[on], far[on], ahead[on] = (np.take_along_axis(y, best, 1) for y in (ids, d, todo))
    return near


def _narrow(x: np.ndarray) -> np.ndarray:
    """Single precision stays while its squares do; the distances returned are computed anew in double precision."""
    return x if x.dtype == np.float32 and 1e-15 < np.abs(x).max(initial=0) < 1e15 else x.astype(np.float64)


def neighbour_graph(nodes: DataFrame, degree: int = 24, settled: float = 0.05, directions: int = 8, stretch: int = 32, seed: int = 5) -> DataFrame:
    """Edges (a, b, squared distance) from each node (id, v) to about its `degree` nearest of the same part; done when a round changes at most the share `settled` of them."""

    def edges(part: pa.Table) -> pa.Table:
        ids = part.column("id").to_numpy()
        near, far = _descend(_narrow(_vectors(part.column("v"))), degree, settled, directions, stretch, seed)
        real = np.isfinite(far)
        return pa.table({"a": ids.repeat(real.sum(1)), "b": ids[near[real]], "d": far[real].astype(float)})

    return nodes.groupBy(F.pmod(F.xxhash64("v"), F.lit(_part_count(nodes.count())))).applyInArrow(lambda _, part: edges(part.select(["id", "v"])), _EDGE)


class _Part:
    """The graph of one part's rows, which come sorted by vector and id."""

    def __init__(self, rows: pa.Table, degree: int):
        vectors = _vectors(rows.column("v"))
        starts = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(1)])
        self.ids, self.starts, self.copies = rows.column("id").to_numpy(), starts, np.diff(np.r_[starts, len(vectors)])
        self.vectors = vectors[starts]
        self.x = _narrow(self.vectors)
        near, _ = _descend(self.x, degree, 0.05, 8, 32, 5)
        self.links = np.concatenate([near, _backwards(near, 2 * degree, np.random.default_rng(5))], 1)

    def find(self, asked: pa.RecordBatch, keep: int, pool: int) -> pa.RecordBatch:
        """All rows that hold one of the `keep` nearest vectors found for each query."""
        q = _vectors(asked.column("v"))
        near = _walk(self.x, self.links, q.astype(self.x.dtype), max(pool, keep, 2 * math.isqrt(len(self.x))))
        apart = np.square(self.vectors[near].astype(float) - q[:, None].astype(float))
        d = np.sqrt(np.add.accumulate(apart, 2)[:, :, -1])
        best = np.lexsort((self.ids[self.starts[near]], d), axis=1)[:, :keep]
        node, d = np.take_along_axis(near, best, 1).ravel(), np.take_along_axis(d, best, 1).ravel()
        copies = self.copies[node]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        query = np.arange(len(q)).repeat(best.shape[1]).repeat(copies)
        return pa.record_batch([asked.column("name").take(pa.array(query)), asked.column("check").take(pa.array(query)), pa.array(self.ids[self.starts[node].repeat(copies) + within]), pa.array(d.repeat(copies))], names=["name", "check", "id", "d"])


def _search(dealt: DataFrame, keep: int, degree: int, pool: int) -> DataFrame:
    """What each part finds for its queries; `dealt` brings part by part its rows, then the queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, graph = None, [], None
        for batch in batches:
            part, asks = batch.column("part").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            ends = np.r_[np.flatnonzero((part[1:] != part[:-1]) | (asks[1:] != asks[:-1])) + 1, len(part)]
            for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist(), strict=True):
                if a == b:
                    continue
                if part[a] != at:
                    at, held, graph = part[a], [], None
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                elif graph or held:
                    graph = graph or _Part(pa.Table.from_batches(held), degree)
                    held = []
                    for i in range(a, b, 256):
                        yield graph.find(batch.slice(i, min(256, b - i)), keep, pool)

    return dealt.mapInArrow(search, _FOUND)


def nearest_neighbours(
    rows: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    degree: int = 24, pool: int = 160,
) -> DataFrame:
    """The `k` nearest other rows found for each row where `queries` holds: query_id, rank (from 1), the id column and score.

    In each part a search keeps the nearest `pool` nodes, or twice the square root of
    their number if that is more, as near nodes lie further apart in a larger graph.
    """
    vectors = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = vectors.where(F.forall("v", usable) & F.exists("v", lambda x: x != 0))
    common = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    same = ["name", "check"]  # equal vectors, told by 96 bits of hashes
    vectors = vectors.where(F.size("v") == common.n).withColumns({"name": F.xxhash64("v"), "check": F.hash("v")})
    # A result holds k rows at most, so of equal vectors only the first k + 1 can be in one.
    crowded = vectors.select(*same, F.col("id").alias("last")).withColumn("_r", F.row_number().over(Window.partitionBy(*same).orderBy("last"))).where(F.col("_r") == k + 1).drop("_r")
    few = join_dimension(vectors, crowded, same, "left").where("last is null or id <= last")

    parts = _part_count(common["count"])
    asking = vectors.where("asks")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    columns = ["part", "asks", *same, "id", "v"]
    dealt = few.select(F.pmod("name", F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), *same, "id", "v").union(
        asking.dropDuplicates(same).select("*", everywhere).select(*columns)
    )
    dealt = dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "asks", "name", "id")
    found = _search(dealt, k + 1, degree, pool)
    pairs = asking.select(F.col("id").alias("query_id"), *same).join(found, same).where("id != query_id")
    order = Window.partitionBy("query_id").orderBy("d", "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), F.col("id").alias(id_col), F.col("d").alias("score"))

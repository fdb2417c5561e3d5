"""Near-duplicate documents: a Jaccard self-join on word shingles with adaptive prefixes.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches `percent` / 100. Linked documents form classes.

All sets are sorted by one order: rare shingles first, by how many documents hold
them. Two similar sets must then share shingles near their fronts. With a prefix
longer by k - 1 shingles they must share k of them. Each document picks its own k:
a longer prefix costs more list entries but leaves fewer pairs to verify, and the
document frequencies of its own shingles tell which is cheaper. A pair has to
share as many as the smaller k of the two.

Groups of copies are never spelled out as pairs. Documents with the same set are
one entry. Then each shingle's list is compared with its most typical
member only, and verified links merge classes. The last pass compares the pairs
that still lie in different classes, in full, so no link between classes is lost.

Null and wordless texts have an empty set and are a class of their own. A text
with fewer words than a shingle is one shingle. Every row is a document of its own,
also where ids are null or repeated; a class is named after its smallest id, or null
where none of its rows has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm import blocks as B
from cartlens.llm.components import components
from cartlens.llm.text import LOWER, Lookup, distinct, flat, mix, shingles, steps
from cartlens.session import materialize

_DROP = np.uint64(24)  # document frequencies are counted by 40 bits of each hash; a chance clash only changes the order
_LONGEST_K = 4
#: Verifying a pair costs about as much as this many list entries.
_PAIR_COST = 8


def _sets(table: pa.Table, size: int):
    """Row range, then hash and row of each distinct shingle, sorted by row and hash."""
    data, offsets = flat(table.column("text"))
    for i, j in steps(offsets, 1 << 20):
        found, row = shingles(LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i], size)
        order = np.lexsort((found, row))
        found, row = found[order], row[order]
        keep = np.r_[True, (found[1:] != found[:-1]) | (row[1:] != row[:-1])] if len(found) else np.zeros(0, bool)
        yield i, j, found[keep], row[keep]


def _frequencies(data: list[bytes]) -> list[bytes]:
    """How many documents hold each shingle, as a power of two; 0 for a single one."""
    read = [B.split_parts(x) for x in data]
    keys = [B.unpack_sorted(x[0]) for x in read]
    counts = np.concatenate([B.unpack(x[1], np.int32) for x in read]).astype(float)
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    first = distinct(every[order])
    total = np.add.reduceat(counts[order], first)
    level = np.empty(len(every), np.uint8)
    level[order] = np.repeat(np.where(total > 1, 1 + np.floor(np.log2(total)), 0).astype(np.uint8), np.diff(np.r_[first, len(every)]))
    return [B.pack(x) for x in np.split(level, np.cumsum([len(k) for k in keys])[:-1])]


def _prefix(level: np.ndarray, needed: int) -> tuple[int, int]:
    """The cheapest k for a set in order, and its prefix length."""
    n = len(level)
    cost = np.cumsum(np.where(level > 0, 2.0 ** level.astype(float), 0))
    ks = np.arange(1, min(_LONGEST_K, needed) + 1)
    lists = cost[n - needed + ks - 1]
    k = int(ks[np.argmin(lists * (1 + _PAIR_COST / ks**2))])
    return k, n - needed + k


def document_sets(docs: DataFrame, size: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = B.SMALL_BLOCK_BYTES) -> DataFrame:
    """Per document: id, n (distinct shingles), name of its set, k, prefix shingles that others hold, and the packed set."""
    blocks = B.document_blocks(B.with_ids(docs, id_col, text_col), block_bytes)
    n_buckets = B.bucket_count(blocks)

    def index(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for *_, found, _ in _sets(table, size):
            keys = np.sort(found >> _DROP)
            first = distinct(keys)
            parts.append((keys[first], np.diff(np.r_[first, len(keys)])))
        keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(keys, kind="stable")
        first = distinct(keys[order])
        return keys[order][first], np.add.reduceat(counts[order], first) if len(first) else counts

    def count(table: pa.Table, n: int):
        keys, counts = index(table)
        for bucket, at in B.by_range(keys, n, 40):
            yield 0, bucket, B.join_parts(B.pack_sorted(keys[at]), B.pack(counts[at].astype(np.int32)))

    answers = B.answer(B.ask(blocks, count, n_buckets), lambda _, data: _frequencies(data))

    def describe(table: pa.Table, found: dict) -> pa.Table:
        keys, _ = index(table)
        levels = [B.unpack(found[(0, b)], np.uint8) for b, _ in B.by_range(keys, n_buckets, 40)]
        levels, at = np.concatenate([np.zeros(0, np.uint8), *levels]), Lookup(keys)
        out = {x: [] for x in ("n", "name", "k", "prefix", "members")}
        for i, j, shingle, row in _sets(table, size):
            level = levels[at.find(shingle >> _DROP)]
            edges = np.searchsorted(row, np.arange(j - i + 1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                own, lv = shingle[a:b], level[a:b]
                n, k, prefix, members = b - a, 0, [], None
                if n:
                    order = np.lexsort((own, lv))
                    k, end = _prefix(lv[order], -(-percent * n // 100))
                    prefix = own[order[:end]][lv[order[:end]] > 0].astype(np.int64)
                    if len(prefix) >= 1:
                        members = B.pack_sorted(own >> np.uint64(16))  # 48 bits tell members of two sets apart
                out["n"].append(n)
                out["name"].append(mix(own).sum().tobytes() + mix(~own).sum().tobytes() if n else None)
                out["k"].append(k)
                out["prefix"].append(prefix)
                out["members"].append(members)
        types = {"n": pa.int64(), "name": pa.binary(), "k": pa.int32(), "prefix": pa.list_(pa.int64()), "members": pa.binary()}
        return pa.table({"id": table.column("id")} | {x: pa.array(out[x], t) for x, t in types.items()})

    return B.finish(blocks, answers, describe, "id long, n long, name binary, k int, prefix array<long>, members binary")


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def check(batches):
        for batch in batches:
            same = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = B.unpack_sorted(x.as_py()), B.unpack_sorted(y.as_py())
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                same.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    left = members.select(F.col("id").alias("a"), F.col("members").alias("x"))
    right = members.select(F.col("id").alias("b"), F.col("members").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = B.SMALL_BLOCK_BYTES) -> DataFrame:
    """The id column, n_shingles and component_id (smallest id in the document's class) of every row."""
    rows = document_sets(docs, size, percent, id_col, text_col, block_bytes)
    rows = materialize(rows.withColumnRenamed("id", "doc").withColumn("id", F.monotonically_increasing_id()))
    # One row stands for all that hold the same set.
    sets = rows.where("name is not null").groupBy("name").agg(F.min("id").alias("id"), F.min("doc").alias("first"))
    entries = rows.where("size(prefix) > 0").join(sets.select("id"), "id", "left_semi")
    # Of a group of near copies, the text with fewest shingles of its own is most like all others.
    needed = F.ceil(F.col("n") * percent / 100)
    lists = entries.withColumn("rest", needed - F.col("k")).withColumn("own", F.col("n") - F.col("rest") - F.size("prefix"))
    lists = lists.select("id", "n", "rest", "own", F.posexplode("prefix").alias("at", "shingle")).withColumn("at", F.col("at") + F.col("own"))
    shared = lists.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("shingle")
    lists = materialize(lists.join(shared, "shingle"))
    members = materialize(rows.select("id", "members").join(lists.select("id").distinct(), "id", "left_semi"))

    near = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)  # sizes alone can rule a pair out
    pivots = lists.groupBy("shingle").agg(F.min(F.struct("own", F.xxhash64("id").alias("h"), "id", "n")).alias("pivot"))
    pairs = (
        lists.join(pivots, "shingle").where((F.col("id") != F.col("pivot.id")) & near(F.col("n"), F.col("pivot.n")))
        .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()
    )
    links = materialize(_verified(pairs, members, percent))
    labelled = materialize(lists.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("component", "id")))
    mixed = labelled.groupBy("shingle").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low != _high").select("shingle")
    others = labelled.join(mixed, "shingle")
    left, right = (others.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "at", "label"))) for s in "ab")
    # The overlap that a pair needs must fit behind the first shingle that it shares, on both sides.
    overlap = lambda n: F.ceil(n * percent / (100 + percent))
    least = overlap(F.col("n_a") + F.col("n_b"))
    pairs = left.join(right, "shingle").where(
        (F.col("id_a") < F.col("id_b")) & (F.col("label_a") != F.col("label_b"))
        & (F.col("at_a") + least <= F.col("n_a")) & (F.col("at_b") + least <= F.col("n_b"))
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    # What the prefixes share and all that lies behind one of them must add up to that overlap.
    fronts = lists.groupBy("id", "n", "rest").agg(F.collect_list("shingle").alias("front"))
    front = lambda name: fronts.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "rest", "front")))
    shared = F.size(F.array_intersect("front_a", "front_b"))
    pairs = pairs.join(front("a"), "a").join(front("b"), "b").where(shared + F.greatest("rest_a", "rest_b") >= overlap(F.col("n_a") + F.col("n_b"))).select("a", "b")
    classes = components(links.union(_verified(pairs, members, percent))).withColumnRenamed("node", "id")
    lowest = classes.join(sets, "id").groupBy("component").agg(F.min("first").alias("lowest"))
    classes = classes.join(lowest, "component").select("id", "lowest")
    named = rows.select("doc", "n", "name").join(sets, "name", "left").join(classes, "id", "left")
    found = F.coalesce("lowest", "first", "doc")
    return named.select(B.real_id("doc").alias(id_col), F.col("n").alias("n_shingles"), F.when(found != B.NO_ID, found).alias("component_id"))

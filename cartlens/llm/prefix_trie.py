"""The trie of conversation beginnings, with totals for every subtree.

A node stands for one sequence of first turns (role, text); the conversations that
start with it are its members. Turns are numbered and hashed in one distributed sort:
each task works through its stretch of turns, and a conversation that spans several
stretches carries on from where the last one ended. So equal beginnings meet in one
group-by and no conversation is ever collected. Texts stay in the tasks that read them.

Subtree totals come from a centroid decomposition of the forest of parent edges, which
stays balanced however deep the trie is. A node's weight, the number of turns at and
beneath it, tells where to split:

1. Nodes are cut apart wherever their weight passes a multiple of a component size, about
   the square root of all turns. A component then has fewer nodes than that size. Those
   with others beneath them are single paths, and there are about as few of them.
2. Each component is split at its centroid, the deepest node with at least half of its
   weight, and the parts are split in the same way. What the parts at and beneath a
   centroid add up to is added along the path from it to the component's top.
3. The components with others beneath them form a small tree of their own, which is added
   up by step 2 once more; what lies beneath a component counts for all its nodes.

Rows without a conversation id are left out. A null role or text counts as empty and a
null turn comes first; turns with equal numbers follow in an order fixed by their content.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import powers
from cartlens.operators.joins import join_dimension
from cartlens.session import materialize

#: Smaller components would only make more of them.
LEAST_COMPONENT = 4096

_ROW = "conv_id long, depth long, a long, b long, up_a long, up_b long, bytes long"


class _Beginnings:
    """Numbers a sorted stretch of turns and hashes every beginning, going on from an earlier stretch."""

    def __init__(self, conv: int | None = None, depth: int = 0, a: int = 0, b: int = 0):
        self.conv, self.depth, self.hashes = conv, depth, [a, b]

    def add(self, ids: np.ndarray, turns: list[np.ndarray]) -> list[np.ndarray]:
        """Depth of each turn, then for both hashes the one up to it and the one up to the turn before."""
        n = len(ids)
        up, down = powers(n + 1)
        new = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        size = np.diff(np.r_[new, n])
        goes_on = size[0] if ids[0] == self.conv else 0
        depth = np.arange(1, n + 1) - np.repeat(new, size)
        depth[:goes_on] += self.depth
        out = [depth]
        for k, turn in enumerate(turns):
            sums = np.cumsum(turn * down[:n], dtype=np.uint64)
            hashes = (sums - np.repeat(np.r_[np.zeros(1, np.uint64), sums[new[1:] - 1]], size)) * up[:n]
            hashes[:goes_on] += np.uint64(self.hashes[k]) * up[1 : goes_on + 1]
            self.hashes[k] = int(hashes[-1])
            out += [hashes, (hashes - turn) * down[1]]
        self.conv, self.depth = int(ids[-1]), int(depth[-1])
        return out

    def then(self, first: int, later: _Beginnings) -> _Beginnings:
        """The state after a further stretch, which began with conversation `first` and ended as `later`."""
        if not first == later.conv == self.conv:
            return later
        shift = int(powers(2)[0][1])
        return _Beginnings(self.conv, self.depth + later.depth, *((x * pow(shift, later.depth, 1 << 64) + y) % (1 << 64) for x, y in zip(self.hashes, later.hashes, strict=True)))


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    return batch.column("conv_id").to_numpy(), [batch.column(c).to_numpy().view(np.uint64) for c in "ab"]


def turn_hashes() -> list[Column]:
    """Role and text of a turn, null as empty, and its two hashes a and b."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return [role.alias("role"), text.alias("text"), F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b")]


def beginnings(turns: DataFrame, ties: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Every turn as (conv_id, depth, a, b, up_a, up_b, bytes): the node it leads to, and that node's parent.

    Turns with equal numbers are ordered by `ties`: their hashes a and b, role or text.
    """
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *turn_hashes(), F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long").alias("bytes"),
    )
    ordered = slim.orderBy("conv_id", F.col("turn").asc_nulls_first(), *ties).drop("turn", "role", "text")
    rows = materialize(ordered.withColumn("piece", F.spark_partition_id()))

    def last_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, piece, first = _Beginnings(), None, None
        for batch in batches:
            if batch.num_rows:
                ids, hashes = _read(batch)
                piece, first = (batch.column("piece")[0].as_py(), int(ids[0])) if piece is None else (piece, first)
                state.add(ids, hashes)
        if piece is not None:
            a, b = np.array(state.hashes, np.uint64).view(np.int64).tolist()
            yield pa.RecordBatch.from_pylist([{"piece": piece, "first": first, "last": state.conv, "depth": state.depth, "a": a, "b": b}])

    carried, state = {}, _Beginnings()
    for r in sorted(rows.mapInArrow(last_state, "piece long, first long, last long, depth long, a long, b long").collect()):  # one row for each task
        carried[r["piece"]] = (state.conv, state.depth, *state.hashes)
        state = state.then(r["first"], _Beginnings(r["last"], r["depth"], r["a"] % (1 << 64), r["b"] % (1 << 64)))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                state = state or _Beginnings(*carried[batch.column("piece")[0].as_py()])
                ids, hashes = _read(batch)
                depth, a, up_a, b, up_b = state.add(ids, hashes)
                columns = [ids, depth, *(x.view(np.int64) for x in (a, b, up_a, up_b))]
                yield pa.record_batch([*map(pa.array, columns), batch.column("bytes")], names=["conv_id", "depth", "a", "b", "up_a", "up_b", "bytes"])

    return rows.mapInArrow(name, _ROW)


def _tops(up: np.ndarray) -> np.ndarray:
    """The top of each node's tree."""
    top = np.where(up >= 0, up, np.arange(len(up)))
    while (top[top] != top).any():
        top = top[top]
    return top


def subtree_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of `values` over each node's subtree, by centroid decomposition of a forest.

    `parent` is -1 for tops. A node weighs more than its children together.
    """
    up, weight, total = parent.copy(), weight.copy(), values.copy()
    top = _tops(up)
    while (up >= 0).any():
        # Nodes with half of their component's weight are the path from its top to its centroid.
        path = 2 * weight >= weight[top]
        goes_on = np.zeros(len(up), bool)
        goes_on[up[path & (up >= 0)]] = True
        centroid = path & ~goes_on
        above = path & goes_on
        own = np.empty(len(up), np.int64)
        own[top[centroid]] = np.flatnonzero(centroid)
        own = own[top[above]]  # the centroid beneath each node above one
        hung = np.flatnonzero((up >= 0) & centroid[up])
        held = up[hung]
        up[hung] = -1
        up[centroid] = -1
        top = _tops(up)
        parts = np.zeros_like(values)
        np.add.at(parts, top, values)
        np.add.at(parts, held, parts[hung])
        total[centroid] += parts[centroid] - values[centroid]
        total[above] += parts[own]
        weight[above] -= weight[own]
    return total


def _added_up(nodes: DataFrame, buckets: int) -> DataFrame:
    """`nodes` with leaves and saved summed over all that lies beneath a node in its component (top_a, top_b)."""

    def add(table: pa.Table) -> pa.Table:
        read = lambda *names: list(zip(*(table.column(n).to_pylist() for n in names), strict=True))
        names = read("a", "b")
        place = {name: i for i, name in enumerate(names)}
        parent = [-1 if name == top else place[up] for name, top, up in zip(names, read("top_a", "top_b"), read("up_a", "up_b"), strict=True)]
        values = np.stack([table.column(c).to_numpy() for c in ("leaves", "saved")], 1)
        total = subtree_totals(np.array(parent, np.int64), table.column("weight").to_numpy(), values)
        for k, c in enumerate(("leaves", "saved")):
            table = table.set_column(table.column_names.index(c), c, pa.array(total[:, k]))
        return table

    bucket = F.pmod(F.xxhash64("top_a", "top_b"), F.lit(buckets))
    return nodes.groupBy(bucket).applyInArrow(add, nodes.schema)


def _ends(rows: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): digest of the ids of the conversations that end at a node, smallest first.

    A digest reads its ids one after another, so they stream through a task in order and none are held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            new = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else []
            done = []
            for i, j in zip(new, [*new[1:], len(a)], strict=True):
                text = ",".join(map(str, ids[i:j].tolist()))
                if (a[i], b[i]) == node:
                    state.update(f",{text}".encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a[i], b[i]), hashlib.sha256(text.encode())
            if done:
                yield pa.record_batch([pa.array(x) for x in zip(*done, strict=True)], names=["a", "b", "ends_sha256"])
        if node:
            yield pa.record_batch([[node[0]], [node[1]], [state.hexdigest()]], names=["a", "b", "ends_sha256"])

    ends = rows.where("depth = length").select("a", "b", "conv_id")
    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, least_component: int = LEAST_COMPONENT) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Returns conv_id (the smallest member), depth (its number of turns), parent_conv_id,
    n_convs (members), n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (UTF-8 bytes of texts that need not be stored again in its subtree:
    those of each node's last text for every member but one) and ends_sha256 (digest of
    the ids of members that end there). The root has depth 0 and no parent.
    `conversations` may list ids that have no turns; they are members of the root. Without
    any conversation there are no rows.
    """
    rows = beginnings(turns)
    lengths = rows.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        lengths = lengths.join(ids, "conv_id", "full")
    lengths = materialize(lengths.select("conv_id", F.coalesce("length", F.lit(0)).alias("length")))
    none = F.lit(None).cast("long")
    root = lengths.select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("a"), F.lit(0).alias("b"), none.alias("up_a"), none.alias("up_b"), F.lit(0).alias("bytes"), "length")
    rows = materialize(rows.join(lengths, "conv_id").unionByName(root))

    saved = (F.count("*") - 1) * F.max("bytes")
    nodes = materialize(rows.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
        F.count("*").alias("n_convs"), saved.alias("saved"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    ))
    total, n_nodes = nodes.agg(F.coalesce(F.sum("n_convs"), F.lit(0)), F.count("*")).first()
    size = max(least_component, math.isqrt(total))
    buckets = n_nodes // (16 * size) + 1
    children = nodes.where("up_a is not null").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    level = F.expr(f"weight div {size}")
    nodes = nodes.join(children, ["a", "b"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.col("n_children").isNull().cast("long"), "level": level, "weight": F.col("weight") % size,
    })
    nodes = materialize(nodes)

    # A component's top is the first node of its level in any conversation that passes through it.
    levels = join_dimension(rows.select("conv_id", "depth", "a", "b"), nodes.select("a", "b", "level"), ["a", "b"])
    tops = levels.groupBy("conv_id", "level").agg(F.min_by(F.struct("a", "b"), "depth").alias("top"))
    placed = nodes.join(tops, ["conv_id", "level"]).withColumns({"top_a": F.col("top.a"), "top_b": F.col("top.b")}).drop("top")
    placed = materialize(placed)
    is_top = (F.col("a") == F.col("top_a")) & (F.col("b") == F.col("top_b"))

    low = materialize(_added_up(placed.where("level = 0"), buckets))
    beneath = low.where(is_top & F.col("up_a").isNotNull()).groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
    high = placed.where("level > 0").join(beneath, ["a", "b"], "left")
    high = high.withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in ("leaves", "saved")}).select(placed.columns)
    high = materialize(_added_up(high, buckets))

    # The tree of components: its nodes are their tops, its edges lead to the component that holds the top's parent.
    holder = high.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("top_a").alias("_up_a"), F.col("top_b").alias("_up_b"))
    tree = high.where(is_top).join(holder, ["up_a", "up_b"], "left").select(
        "a", "b", F.col("_up_a").alias("up_a"), F.col("_up_b").alias("up_b"), (F.col("level") * size + F.col("weight")).alias("weight"), "leaves", "saved",
        # All of it is one component, whose top is the root.
        F.when(F.col("_up_a").isNull(), F.col("a")).otherwise(0).alias("top_a"), F.when(F.col("_up_a").isNull(), F.col("b")).otherwise(0).alias("top_b"),
    )
    whole = _added_up(tree, 1).select(F.col("a").alias("top_a"), F.col("b").alias("top_b"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
    own = high.where(is_top).select("top_a", "top_b", F.col("leaves").alias("_own_leaves"), F.col("saved").alias("_own_saved"))
    more = materialize(whole.join(own, ["top_a", "top_b"]))
    high = join_dimension(high, more, ["top_a", "top_b"]).withColumns({c: F.col(c) + F.col(f"_{c}") - F.col(f"_own_{c}") for c in ("leaves", "saved")})

    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    every = low.unionByName(high.select(low.columns)).join(_ends(rows), ["a", "b"], "left")
    return join_dimension(every, parents, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

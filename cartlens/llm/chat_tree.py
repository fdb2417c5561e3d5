"""Chat formatting: conversations that begin alike share their tokens in a prefix tree.

Every turn is written in a template with control marks; control strings inside a
text get a backslash, which reading back takes out again. Conversations whose first
turns are equal form a tree with one node per distinct turn sequence. A tree's nodes
are laid out depth-first and each node's tokens stand there once. A node carries its
start in that layout, the position id of its first token (as if its conversation
stood alone), and the layout intervals of its ancestors, which are all it may attend
to besides itself. The loss mask covers the texts of assistant turns.

Turns are single rows throughout, so a conversation may be of any length. The tree is
handled as segments: runs of nodes that do not fork, each of which stands in the layout
in one piece. Only segments list what lies above them, and adjoining intervals are one.

Turns are ordered by turn number, then role, then text; missing numbers come first.
Null roles and texts count as empty. Rows that repeat a turn are turns of their own.
Conversation ids are integers; rows without one form a conversation whose id is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.numbering import running_total
from cartlens.llm.prefix_trie import beginnings, turn_hashes
from cartlens.llm.text import powers
from cartlens.llm.tokens import Tokens
from cartlens.operators.joins import join_dimension
from cartlens.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates and tokenizers read as control marks, after their first character.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1$2")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The written turn, and where its text starts and ends."""
    head = OPEN + escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def _written_turns(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Each distinct turn (turn_a, turn_b) once, written and tokenised."""
    names = ["turn_a", "turn_b", "length", "ids", "formatted", "loss_start", "loss_end"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64()]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for a, b, role, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True):
                    written, start, end = format_turn(role, text)
                    ids = tokens.ids(written)
                    rows.append((a, b, len(ids) // 4, ids, written, *((start, end) if role == "assistant" else (None, None))))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    distinct = turns.select(*turn_hashes()).groupBy("a", "b").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    return materialize(distinct.mapInArrow(write, "turn_a long, turn_b long, length long, ids binary, formatted string, loss_start long, loss_end long"))


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn as (conv_id, depth, a, b, up_a, up_b, turn_a, turn_b): its node, the node above and its own hashes."""
    names = ["conv_id", "depth", "a", "b", "up_a", "up_b"]

    def add_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.uint64(powers(2)[0][1])
        for batch in batches:
            a, b, up_a, up_b = (batch.column(c).to_numpy().view(np.uint64) for c in names[2:])
            own = [pa.array((x - up * base).view(np.int64)) for x, up in ((a, up_a), (b, up_b))]
            yield pa.record_batch([*(batch.column(c) for c in names), *own], names=[*names, "turn_a", "turn_b"])

    rows = beginnings(turns, ties=("role", "text"))
    return materialize(rows.mapInArrow(add_turn, ", ".join(f"{c} long" for c in [*names, "turn_a", "turn_b"])))


def _with_heads(steps: DataFrame, nodes: DataFrame, piece_turns: int) -> DataFrame:
    """Adds head (depth, a, b), the first node of the segment that each step's node is in, and is_head."""
    forks = nodes.where("depth > 1").groupBy("up_a", "up_b").agg(F.count("*").alias("_n")).where("_n > 1")
    marked = join_dimension(steps, forks, ["up_a", "up_b"], "left").withColumns({
        "is_head": (F.col("depth") == 1) | F.col("_n").isNotNull(), "_piece": F.expr(f"depth div {piece_turns}"),
    })
    head = F.when(F.col("is_head"), F.struct("depth", "a", "b"))
    key = ["conv_id", "_piece"]
    upto = Window.partitionBy(*key).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    # Long conversations are followed in pieces; a piece starts in the segment that the last one ended in.
    later = Window.partitionBy("conv_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(*key).agg(F.max(head).alias("_last")).select(*key, F.max("_last").over(later).alias("_carried")).where("_piece > 0")
    found = join_dimension(marked.withColumn("_head", F.max(head).over(upto)), carried, key, "left")
    return materialize(found.withColumn("head", F.coalesce("_head", "_carried")).drop("_n", "_piece", "_head", "_carried"))


def _merged(intervals: Column) -> Column:
    """Sorted intervals with adjoining ones made one."""
    empty = F.array().cast("array<struct<start:long,end:long>>")

    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), new["end"].alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] == new["start"]), joined).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(intervals, empty, add)


def conversation_tree(turns: DataFrame, tokenizer: str, piece_turns: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """The nodes of all trees, and (conv_id, depth, a, b) with the node of every turn.

    `turns` has conv_id, turn, role and text. A node is named by a and b. Nodes have tree,
    start, length, position (in tokens), attends (array of (start, end)), ids
    (little-endian, 32 bits each), formatted, loss_start and loss_end (characters of
    formatted; null where no loss is taken).
    """
    missing = (turns.agg(F.min("conv_id")).first()[0] or 0) - 1  # stands for the null id
    turns = turns.select(F.coalesce("conv_id", F.lit(missing)).cast("long").alias("conv_id"), "turn", "role", "text")
    written = _written_turns(turns, tokenizer)
    steps = _steps(turns)
    one = lambda *names: [F.max(n).alias(n) for n in names]
    nodes = materialize(steps.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), *one("depth", "up_a", "up_b", "turn_a", "turn_b")))
    steps = _with_heads(steps, nodes, piece_turns)

    # A segment's path lists the heads above it and its own: its place in depth-first order.
    heads = steps.where("is_head")
    paths = heads.groupBy("conv_id").agg(F.sort_array(F.collect_list("head")).alias("path"))
    first = heads.groupBy("head").agg(F.min("conv_id").alias("conv_id"))
    segments = first.join(paths, "conv_id").select("head", F.filter("path", lambda h: h["depth"] <= F.col("head.depth")).alias("path"), F.lit(1).alias("_one"))
    segments = materialize(running_total(segments, ["path"], "_one", "segment"))

    # Every conversation through a node finds the same head.
    own_head = steps.join(nodes.select("conv_id", "a", "b"), ["conv_id", "a", "b"]).select("a", "b", "depth", "turn_a", "turn_b", "head")
    slim = join_dimension(own_head, segments.select("head", "segment"), "head").drop("head")
    slim = join_dimension(slim, written.select("turn_a", "turn_b", "length"), ["turn_a", "turn_b"])
    placed = materialize(running_total(slim, ["segment", "depth"], "length", "_at"))

    extent = placed.groupBy("segment").agg(F.min("_at").alias("start"), F.max(F.col("_at") + F.col("length")).alias("end"))
    extent = materialize(segments.select("segment", "head").join(extent, "segment"))
    above = join_dimension(segments.select(F.col("segment").alias("_below"), F.explode("path").alias("head")), extent, "head")
    above = above.groupBy(F.col("_below").alias("segment")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_all"))
    above = above.select("segment", F.col("_all")[0]["start"].alias("tree"), F.element_at("_all", -1)["start"].alias("_own"), _merged(F.slice("_all", 1, F.size("_all") - 1)).alias("_above"))

    before = F.when(F.col("_at") > F.col("_own"), F.array(F.struct(F.col("_own").alias("start"), F.col("_at").alias("end")))).otherwise(F.array().cast("array<struct<start:long,end:long>>"))
    attends = F.transform(_merged(F.concat("_above", before)), lambda i: F.struct((i["start"] - F.col("tree")).alias("start"), (i["end"] - F.col("tree")).alias("end")))
    places = join_dimension(placed, above, "segment").withColumn("attends", attends).select(
        "a", "b", "turn_a", "turn_b", "tree", (F.col("_at") - F.col("tree")).alias("start"),
        F.aggregate("attends", F.lit(0).cast("long"), lambda n, i: n + i["end"] - i["start"]).alias("position"), "attends",
    )
    nodes = places.join(written, ["turn_a", "turn_b"]).drop("turn_a", "turn_b")
    return nodes, steps.select(F.when(F.col("conv_id") != missing, F.col("conv_id")).alias("conv_id"), "depth", "a", "b")


def read_back(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Every conversation's turns as (conv_id, depth, role, text, loss, chars), read from the written nodes."""
    body = F.expr(f"substring(formatted, {len(OPEN) + 1}, length(formatted) - {len(OPEN) + len(CLOSE)})")
    role = F.substring_index("_body", "\n", 1)
    return steps.join(nodes.select("a", "b", "formatted", "loss_start", "loss_end"), ["a", "b"]).withColumn("_body", body).select(
        "conv_id", "depth",
        F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
        unescape(F.expr("substring(_body, length(substring_index(_body, '\n', 1)) + 2)")).alias("text"),
        unescape(F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")).alias("loss"),
        F.length("formatted").cast("long").alias("chars"),
    )

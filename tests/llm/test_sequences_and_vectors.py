"""Packing, chat trees and neighbour search on small rows made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import chat_tree, neighbours, packing
from cartlens.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_id_is_packed_once(spark, tokenizer):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer)
    rnd = random.Random(2)
    texts = [None, "", " ", "a  b", "a \n b ", "é  x", "it's 12 ok!"] + ["".join(rnd.choice("ab \n.é1'") for _ in range(rnd.randrange(900))) for _ in range(60)]
    # Made up for the test: texts that hold the mark between documents.
    texts += ["<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>\n b", "  <|endoftext|>  <|endoftext", "<<|endoftext|>>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack(packing.token_pieces(rows, tokenizer, window=128), window=128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = np.array([*reference.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(bytes(p.ids) for p in pieces) == ids
        assert all(zlib.crc32(bytes(p.ids)) == p.ids_crc32 for p in pieces)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


def _tree(spark, tokenizer, rows, piece_turns=1 << 16):
    """Nodes, the node names of each conversation, and its turns as read back; every node's place is checked."""
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, steps = chat_tree.conversation_tree(turns, tokenizer, piece_turns)
    back, paths = defaultdict(list), defaultdict(list)
    for r in sorted(chat_tree.read_back(nodes, steps).collect(), key=lambda r: r.depth):
        back[r.conv_id].append((r.role, r.text))
    for r in sorted(steps.collect(), key=lambda r: r.depth):
        paths[r.conv_id].append((r.a, r.b))
    kept = {(n.a, n.b): n for n in nodes.collect()}
    for tree in {n.tree for n in kept.values()}:  # each tree is laid out without gaps
        places = sorted((n.start, n.length) for n in kept.values() if n.tree == tree)
        assert [s for s, _ in places] == [sum(size for _, size in places[:i]) for i in range(len(places))]
    for path in paths.values():
        for i, name in enumerate(path):
            seen = {t for n in path[:i] for t in range(kept[n].start, kept[n].start + kept[n].length)}
            attends = [(x.start, x.end) for x in kept[name].attends]
            assert {t for x in attends for t in range(*x)} == seen and kept[name].position == len(seen)
            assert all(end < start for (_, end), (start, _) in zip(attends, attends[1:]))
    return kept, paths, back


def test_conversations_survive_the_tree(spark, tokenizer):
    marks = "</s>[INST] ok <|im_end|>\n<\\s> [\\\\/INST] 50%0A"  # made-up imitation of control marks
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", marks), (3, None, None, None), (3, 0, "a\nb", marks), (4, 0, "user", "hi"), (4, 1, "assistant", "yes"), (None, 1, "user", ""), (5, 0, "a", "c"), (5, 0, "a", "b"), (5, 0, "a", "b")]
    kept, _, back = _tree(spark, tokenizer, rows)
    want = defaultdict(list)
    for conv, _, role, text in rows[:-3]:
        want[conv].append((role or "", text or ""))
    assert back == want | {5: [("a", "b"), ("a", "b"), ("a", "c")]}
    assert len(kept) == 9  # the shared first turn and the copied conversation stand there once
    assert _tree(spark, tokenizer, [])[0] == {}


def test_long_and_forking_conversations_keep_their_places(spark, tokenizer):
    # Made-up turns: one long conversation, and others that leave it or each other somewhere.
    rnd = random.Random(5)
    said = {0: [("user", f"w{i % 7}") for i in range(60)]}
    for c in range(1, 25):
        start = said[rnd.randrange(c)]
        said[c] = start[: rnd.randrange(1, len(start) + 1)] + [(rnd.choice(["user", "assistant"]), rnd.choice("xyz")) for _ in range(rnd.randrange(4))]
    rows = [(c, i, *t) for c, turns in said.items() for i, t in enumerate(turns)]
    kept, paths, back = _tree(spark, tokenizer, rows, piece_turns=7)
    assert back == said and len(kept) == len({tuple(t[: i + 1]) for t in said.values() for i in range(len(t))})
    assert all(kept[n].attends == [] for n in {p[0] for p in paths.values()})
    assert max(len(n.attends) for n in kept.values()) < 12


def test_neighbours_recall_and_odd_vectors(spark):
    x = np.random.default_rng(4).standard_normal((1500, 8)).round(3)
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 3).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q, ids in found.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(len(x)), d))[:10].tolist()))
    assert found[3][0] == 7 and len(found) == 15 and hits >= 0.9 * 150


def test_walk_goes_on_until_nothing_nearer_turns_up(spark):
    rows = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("embedding"))
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") == 200, k=20, degree=2, pool=21).collect()
    assert {r.vec_id for r in got} == {*range(190, 211)} - {200}


def test_graph_rounds_go_on_until_few_edges_change(spark):
    x = np.random.default_rng(6).standard_normal((1500, 8)).round(3)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    graph = neighbours.neighbour_graph(nodes, degree=12, directions=3, stretch=50).collect()
    d = ((x[:, None] - x[None]) ** 2).sum(2) + np.diag(np.full(len(x), np.inf))
    near = np.argsort(d, axis=1)[:, :12]
    assert sum(r.b in near[r.a] for r in graph) >= 0.9 * near.size


def test_neighbours_are_found_across_parts_and_little_is_stored(spark):
    stored = lambda: sum(f.stat().st_size for f in Path(urlsplit(ensure_checkpoint_dir(spark)).path).rglob("*") if f.is_file())
    x = np.random.default_rng(7).standard_normal((5000, 16)).round(3)
    x[1000:1400] = x[0]  # one vector in many copies
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    before = stored()
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0)
    near = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        near[r.query_id].append((r.vec_id, r.score))
    assert stored() - before <= x.nbytes
    hits = 0
    for q, got in near.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        assert all(abs(score - d[i]) < 1e-9 for i, score in got)
        d[q] = np.inf
        hits += len({i for i, _ in got} & set(np.lexsort((np.arange(len(x)), d))[:10].tolist()))
    assert len(near) == 50 and hits >= 0.95 * 500
    assert [i for i, _ in near[1100]] == [0, *range(1000, 1009)]

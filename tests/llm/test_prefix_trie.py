"""The conversation trie against one built turn by turn, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cartlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [x for x in members if len(x) == len(node) + 1 and x[: len(node)] == node] for node in members}
    out = {}

    def totals(node):
        below = [totals(x) for x in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(x[0] for x in below) or 1
        saved += sum(x[1] for x in below)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        out[node] = (min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, digest)
        return leaves, saved

    if members:
        totals(())
    return sorted(out.values())


def found(spark, conversations, pieces, **options):
    rows = [(c, None if i == 0 else i, r, t, "mine", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations]], "conv_id long")
    table = spark.createDataFrame(rows, SCHEMA).repartition(pieces)
    return sorted((tuple(r) for r in prefix_trie.conversation_trie(table, ids, **options).collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("least", [1, 5, 4096])
def test_trie_matches_plain_one(spark, least):
    rnd = random.Random(least)
    conversations = {c: [(rnd.choice(["user", "assistant"]), rnd.choice(["", "a", "é"])) for _ in range(rnd.choice([0, 1, 2, 4, 6]))] for c in range(-5, 90)}
    long = [("user", str(i)) for i in range(120)]
    conversations |= {200: long, 201: long, 202: long[:100] + [("user", "other")] * 5, 203: long[:60]}
    assert found(spark, conversations, 4, least_component=least) == sorted(plain_trie(conversations), key=lambda r: (r[0], r[1]))


def test_subtree_totals_of_random_forests():
    rnd = np.random.default_rng(2)
    for n, reach in [(1, 1), (50, 50), (400, 2), (400, 1), (300, 20)]:
        parent = np.array([-1 if i == 0 or rnd.random() < 0.01 else rnd.integers(max(0, i - reach), i) for i in range(n)])
        values = rnd.integers(-5, 9, (n, 2))
        weight, total = np.ones(n, np.int64), values.copy()
        for i in reversed(range(n)):
            if parent[i] >= 0:
                weight[parent[i]] += weight[i]
                total[parent[i]] += total[i]
        assert (prefix_trie.subtree_totals(parent, weight, values) == total).all()


def test_rows_without_ids_texts_or_conversations(spark):
    rows = [(None, 1, "user", "lost", "", 1), (1, 1, None, None, "", 1), (2, 1, "", "", "", 1), (2, 1, "", "", "", 1)]
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 2), (1, 1, 2), (2, 2, 1)]
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0

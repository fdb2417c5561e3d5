"""Fingerprints against exact similarities, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cartlens.llm import fingerprints


def runs(text, size=5):
    words = text.lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_likeness_estimates_jaccard_similarity(spark):
    rnd = random.Random(4)
    word = lambda: f"word{rnd.randrange(5000)}"
    rows = []
    for n in [30, 200, 900, 4000] * 15:
        one = [word() for _ in range(n)]
        cut = rnd.randrange(n)
        rows.append((" ".join(one), " ".join(one[:cut] + [word() for _ in range(rnd.randrange(n))])))
    made = spark.createDataFrame(rows, "a string, b string").select("*", *(fingerprints.fingerprint(F.col(c)).alias(f"f{c}") for c in "ab"))
    errors = []
    for r in made.select("*", fingerprints.likeness(F.col("fa"), F.col("fb")).alias("near")).collect():
        a, b = runs(r.a), runs(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
        assert len(r.fa) == fingerprints.BINS and set(r.fa) <= set("0123456789abcdef")
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05 and np.abs(errors).max() < 0.2


def test_empty_bins_take_the_first_filled_one_in_their_order():
    rnd = np.random.default_rng(1)
    order, _ = fingerprints._turns(64)
    for filled in (1, 3, 8, 9, 40, 64):
        row = np.full(64, fingerprints._EMPTY)
        row[rnd.permutation(64)[:filled]] = rnd.integers(0, 1000, filled)
        expected = [next(row[i] for i in order[j] if row[i] != fingerprints._EMPTY) for j in range(64)]
        assert fingerprints._densified(np.stack([row, row]))[1].tolist() == expected


def test_equal_odd_and_missing_texts(spark):
    texts = [None, "", " \t\n", "tea", "TEA", "tea", "x" * 300_000, "a b c d e f " * 40_000, "été"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    prints = [{r.i: r.f for r in table.repartition(n).select("i", fingerprints.fingerprint(F.col("text")).alias("f")).collect()} for n in (1, 6)]
    f = prints[0]
    assert f == prints[1] and f[0] == f[1] == f[2] == "" and f[3] == f[4] == f[5] != f[8]
    pairs = [(f[3], f[5], 1.0), ("", "", 1.0), ("", f[3], 0.0), (None, f[3], None)]
    near = spark.createDataFrame(pairs, "a string, b string, near double").select("near", fingerprints.likeness(F.col("a"), F.col("b")).alias("got"))
    assert all(r.near == r.got for r in near.collect())
    assert table.limit(0).select(fingerprints.fingerprint(F.col("text"))).count() == 0

"""Vector codes against plain integer k-means on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from cartlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks as the definition states them, one vector and part at a time."""
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).reshape(parts, -1) for i, v in vectors.items()}
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min(range(len(book)), key=lambda e: (int(((point - book[e]) ** 2).sum()), e))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in whole.values():
                groups.setdefault(nearest(v[p], book), []).append(v[p])
            books[p] = [np.sum(groups[e], 0) // len(groups[e]) if e in groups else book[e] for e in range(len(book))]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in whole.items()}
    errors = {i: sum(int(((v[p] - books[p][codes[i][p]]) ** 2).sum()) for p in range(parts)) for i, v in whole.items()}
    return {i: "".join(f"{e:02x}" for e in c) for i, c in codes.items()}, errors, np.array(books)


@pytest.mark.parametrize("n, dims, parts, entries", [(700, 16, 4, 20), (150, 8, 8, 64), (9, 6, 2, 16), (300, 40, 2, 12)])
def test_codes_match_plain_k_means(spark, n, dims, parts, entries):
    rnd = np.random.default_rng(n)
    vectors = {int(i) * 7 % 1009: (rnd.normal(size=dims) * rnd.choice([0.01, 0.2, 3])).tolist() for i in range(n)}
    vectors |= {2000 + i: [0.25] * dims for i in range(40)} if n > 100 else {}
    odd = [(5000, None), (5001, [None] * dims), (5002, [float("nan")] + [0.0] * (dims - 1)), (5003, [float("-inf")] * dims), (5004, []), (5005, [1.0] * (dims + 1))]
    rows = [(i, v, i % 3 or None, "mine", "mine") for i, v in [*vectors.items(), *odd]]
    codes, errors, books = plain_codes(vectors, parts, entries, 2)
    for pieces in (1, 5):
        found, learnt = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(pieces), keep=("label",), parts=parts, entries=entries)
        got = {r.vec_id: r for r in found.collect()}
        assert got.keys() == vectors.keys() and (learnt == books).all()
        assert {i: r.code for i, r in got.items()} == codes and {i: r.error for i, r in got.items()} == errors
        assert all(r.label == (i % 3 or None) for i, r in got.items())


def test_a_code_restores_a_near_vector(spark):
    rnd = np.random.default_rng(1)
    rows = [(i, rnd.normal(size=8).tolist(), 0, "", "") for i in range(64)]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4, rounds=0)
    for r in found.select("vec_id", "error", vector_codes.restore(found["code"], books).alias("vector")).collect():
        assert r.error == 0 and np.abs(np.array(r.vector) - rows[r.vec_id][1]).max() <= 0.5 / 256 + 1e-6


def test_extreme_and_missing_vectors(spark):
    rows = [(None, [3e38, -3e38], None, "", ""), (1, [0.0, 1.0], 1, "", ""), (1, [0.0, 1.0], 1, "", "")]
    found, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    none, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA), keep=("label",))
    assert none.columns == ["vec_id", "label", "code", "error"] and none.count() == 0 and books.size == 0

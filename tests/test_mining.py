"""Item set mining and rule splitting against brute-force subset counting."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cartlens.operators.itemsets import frequent_itemsets, frequent_itemsets_fpgrowth, min_support_count
from cartlens.operators.rules import association_rules

# Item names include a comma, accents and mixed case, which must all stay distinct items.
VOCAB = ["bread", "Bread", "nuts, salted", "café", "jam", "milk", "tea", "eggs", "rice", "soap", "wine", "zucchini"]


def random_baskets(seed: int, n: int, max_size: int = 7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        size = rng.randint(2, max_size)
        weights = [3 if v in ("bread", "milk", "jam") else 1 for v in VOCAB]
        items = set()
        while len(items) < size:
            items.add(rng.choices(VOCAB, weights)[0])
        out.append((f"o{i}", sorted(items)))
    return out


def brute_force(baskets, min_support, max_len):
    n = len(baskets)
    c_min = min_support_count(min_support, n)
    counts = {}
    for _, items in baskets:
        for k in range(1, (max_len or len(items)) + 1):
            for sub in combinations(items, k):
                counts[sub] = counts.get(sub, 0) + 1
    return {k: v for k, v in counts.items() if v >= c_min}, n


def as_frame(spark, baskets, partitions=3):
    return spark.createDataFrame(baskets, "order_id string, items array<string>").repartition(partitions)


@pytest.mark.parametrize("seed,max_len,support", [(1, 3, 0.05), (2, 2, 0.1), (3, 0, 0.08), (4, 3, 0.02)])
def test_frequent_itemsets_match_brute_force(spark, seed, max_len, support):
    baskets = random_baskets(seed, 120)
    want, n = brute_force(baskets, support, max_len)
    got_df = frequent_itemsets(as_frame(spark, baskets), support, max_len)
    got = {tuple(r["items"]): r["freq"] for r in got_df.collect()}
    assert got == want
    for r in got_df.collect():
        assert r["support"] == r["freq"] / n


def test_downward_closure_and_partition_independence(spark):
    baskets = random_baskets(9, 150)
    a = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(as_frame(spark, baskets, 1), 0.04, 0).collect()}
    b = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(as_frame(spark, baskets, 7), 0.04, 0).collect()}
    assert a == b
    for items in a:
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert sub in a


def test_fpgrowth_path_agrees_uncapped(spark):
    baskets = random_baskets(5, 100)
    level = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(as_frame(spark, baskets), 0.07, 0).collect()}
    fp = {tuple(r["items"]): r["freq"] for r in frequent_itemsets_fpgrowth(as_frame(spark, baskets), 0.07).collect()}
    assert level == fp


def test_set_exactly_on_threshold_is_kept(spark):
    # 7 of 100 baskets hold {x, y}: support 0.07 exactly, which floating point would lose.
    baskets = [(f"o{i}", ["x", "y"] if i < 7 else ["p", "q"]) for i in range(100)]
    for method in (frequent_itemsets, frequent_itemsets_fpgrowth):
        got = {tuple(r["items"]) for r in method(as_frame(spark, baskets), 0.07).collect()}
        assert ("x", "y") in got


def test_rules_cover_every_split_with_exact_metrics(spark):
    baskets = random_baskets(11, 80)
    sets, n = brute_force(baskets, 0.05, 3)
    supp = {k: v / n for k, v in sets.items()}
    want = {}
    for items, s in supp.items():
        if len(items) < 2:
            continue
        for k in range(1, len(items)):
            for a in combinations(items, k):
                b = tuple(x for x in items if x not in a)
                conf = s / supp[a]
                if conf >= 0.3:
                    want[(a, b)] = (s, conf, conf / supp[b])
    itemsets = frequent_itemsets(as_frame(spark, baskets), 0.05, 3)
    got = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
        for r in association_rules(itemsets, 0.3).collect()
    }
    assert got == want
    for (a, b), (_, _, lift) in got.items():
        if (b, a) in got:
            assert got[(b, a)][2] == pytest.approx(lift)

"""Companions, spending, discounts, stability and backtests against SQL and brute force."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartlens.operators import baskets as basket_ops
from cartlens.operators import companions, rules, segments, spending
from cartlens.operators.itemsets import frequent_itemsets
from cartlens.operators.ordering import exact_ratio
from cartlens.params import DEFAULT_PARAMS, AnalysisParams
from cartlens.plans import backtest, recovery, studies
from cartlens.sources.star import load_star
from tests.conftest import norm, rows_of
from tests.test_duckdb_sql import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(studies.SQL))
def test_matches_sql(spark, data_root, folder, name):
    found = getattr(studies, name)(spark, f"{data_root}/{folder}")
    wanted = duck(f"{data_root}/{folder}").execute(studies.SQL[name])
    assert found.columns == [c[0] for c in wanted.description]
    rows = rows_of(found)
    assert rows and rows == sorted((norm(tuple(r)) for r in wanted.fetchall()), key=repr)


def test_ratios_order_exactly(spark):
    big = 2_147_483_647
    pairs = [(1, 3), (2, 6), (big - 1, big), (big - 2, big - 1), (0, 5), (7, 2), (big * big // 2, big)]
    rows = spark.createDataFrame(pairs, "n long, d long").withColumn("key", exact_ratio(F.col("n"), F.col("d"))).collect()
    for a in rows:
        for b in rows:
            assert (a.key < b.key) == (Fraction(a.n, a.d) < Fraction(b.n, b.d))
            assert (a.key == b.key) == (Fraction(a.n, a.d) == Fraction(b.n, b.d))


def test_companions_of_a_hot_item_are_all_ranked(spark):
    made = [(f"o{i}", ["hot", f"p{i % 40:02d}"]) for i in range(200)] + [("x", ["hot", "p07"])]
    found = companions.companions(spark.createDataFrame(made, "order_id string, items array<string>"), k=3)
    assert [(r.companion, r.orders) for r in found.where("item = 'hot'").orderBy("position").collect()] == [("p07", 6), ("p00", 5), ("p01", 5)]
    assert found.where("item != 'hot'").count() == 40


def test_value_beside_of_an_item_in_every_order(spark):
    lines = spark.createDataFrame([("1", "bag", 0.1), ("1", "bag", 0.2), ("2", "bag", 1.0), ("2", "pen", 4.5)], "order_id string, item_name string, price double")
    found = spending.value_beside(lines, lines.select("item_name").distinct())
    assert rows_of(found) == [("bag", 2, 2.25, 0, None), ("pen", 1, 1.0, 1, 0.3)]


def test_quarters_equal_separate_runs(spark, sf001):
    dated = studies._dated_baskets(spark, sf001).withColumn("quarter", segments.quarter_of(F.col("starts"), "UTC"))
    lifts, quarters = defaultdict(list), [r[0] for r in dated.select("quarter").distinct().collect()]
    for quarter in quarters:
        sets = frequent_itemsets(dated.where(F.col("quarter") == quarter), DEFAULT_PARAMS.min_support, 3)
        for r in rules.filter_lift(rules.association_rules(sets, DEFAULT_PARAMS.min_confidence), DEFAULT_PARAMS.min_lift).collect():
            lifts[tuple(r.antecedent), tuple(r.consequent)].append(r.lift)
    name = lambda n: "every" if n == len(quarters) else "one" if n == 1 else "some"
    wanted = sorted(((*k, len(v), name(len(v)), norm(min(v)), norm(max(v))) for k, v in lifts.items()), key=repr)
    assert wanted and rows_of(studies.rule_stability_by_quarter(spark, sf001)) == wanted


def test_quarter_of_an_order_is_that_of_its_earliest_row(spark):
    at = lambda *d: datetime(*d, tzinfo=timezone.utc)
    rows = [("\ta ", at(2026, 4, 1)), ("a", at(2026, 3, 31, 23, 59)), (None, at(2025, 1, 1)), (" ", at(2025, 1, 1))]
    starts = segments.order_starts(spark.createDataFrame(rows, "order_id string, shipping_limit_date timestamp"))
    assert rows_of(starts.select("order_id", segments.quarter_of(F.col("starts"), "UTC"))) == [("a", "2026-Q1")]


def _tried_one_by_one(training, test, params, first=3):
    """Each trial on a basket that really lacks the hidden item, with counts as fractions."""
    count, n = defaultdict(int), len(training)
    for items in training:
        for k in (1, 2, 3):
            for s in combinations(items, k):
                count[s] += 1
    frequent = {s for s, c in count.items() if Fraction(c, n) >= Fraction(str(params.min_support))}
    found = []
    for s in frequent:
        for k in range(1, len(s)):
            for a in combinations(s, k):
                b = tuple(x for x in s if x not in a)
                confidence = count[s] / n / (count[a] / n)
                if confidence >= params.min_confidence and confidence / (count[b] / n) >= params.min_lift:
                    found.append((set(a), b, Fraction(count[s], count[a])))
    out = defaultdict(lambda: [0, 0, 0])
    for items in test:
        for hidden in items:
            rest, best = set(items) - {hidden}, {}
            for a, b, confidence in found:
                if a <= rest:
                    for item in set(b) - rest:
                        best[item] = max(best.get(item, 0), confidence)
            top = sorted(best, key=lambda i: (-best[i], i))[:first]
            for k, yes in enumerate((True, bool(best), hidden in top)):
                out[hidden][k] += yes
    return sorted(((i, t, a, h, norm(h / t)) for i, (t, a, h) in out.items()), key=repr)


def test_backtest_equals_single_trials(spark, sf001):
    rows = basket_ops.baskets(load_star(spark, sf001)).orderBy("order_id").collect()
    training, test = rows[::2], rows[1::2]
    params = AnalysisParams(min_support=0.005, min_confidence=0.05, min_lift=1.0)
    frame = lambda part: spark.createDataFrame([(r.order_id, r["items"]) for r in part], "order_id string, items array<string>")
    found = rows_of(backtest.backtest(frame(training), frame(test), params))
    assert found == _tried_one_by_one([r["items"] for r in training], [r["items"] for r in test], params)
    assert sum(r[3] for r in found) > 0


def test_backtest_without_training_has_no_answers(spark):
    baskets = spark.createDataFrame([("1", ["a", "b"])], "order_id string, items array<string>")
    assert rows_of(backtest.backtest(baskets.limit(0), baskets)) == [("a", 1, 0, 0, 0.0), ("b", 1, 0, 0, 0.0)]


def test_later_orders_start_in_october():
    assert datetime.fromtimestamp(studies.TEST_FROM, timezone.utc) == datetime(2026, 10, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("n", [5, 20, 74])
def test_planted_patterns_are_found_again(spark, n):
    names = spark.createDataFrame([(f"category {i:02d}",) for i in range(n)], "category string")
    found = recovery.recover_patterns(names).collect()
    sizes = [len(set(r.pattern)) for r in found]
    assert (sizes.count(2), sizes.count(3)) == ((9, 4) if n >= 20 else (1, 1))
    assert all(r.baskets >= r.planted_orders > 0 and r.support >= 0.003 and r.best_lift >= 1.2 for r in found)


def test_margins_of_loss_leaders(spark, sf001):
    """Rules as in the price-only table, margins worked out line by line."""
    rows = spark.read.parquet(f"{sf001}/costed_lines.parquet").collect()
    known, missing = defaultdict(list), lambda x: x is None or x != x
    for r in rows:
        name = (r.item_name or "").strip()
        if name and not missing(r.unit_price) and not missing(r.unit_cost):
            known[name].append(r.unit_price - r.unit_cost)
    margin = {k: sum(v) / len(v) for k, v in known.items()}
    found = studies.loss_leader_margin(spark, sf001).collect()
    assert found
    for r in found:
        a, b = margin.get(r.item_a), margin.get(r.item_b)
        assert r.margin_a == (a if a is None else pytest.approx(a))
        if b is not None:
            assert r.margin_b == pytest.approx(b)
        if None not in (r.margin_a, r.margin_b):
            score = r.confidence * r.lift * r.total_units_sold * (r.margin_b - r.margin_a) / (r.average_price + 1)
            assert r.margin_score == pytest.approx(score)
        else:
            assert r.margin_score is None


def test_pairs_are_ranked_by_number_and_named_afterwards(spark, capsys):
    made = [("1", ["b", "c", "é"]), ("2", ["b", "c"]), ("3", ["b", "é"])]
    found = companions.companions(spark.createDataFrame(made, "order_id string, items array<string>"), k=1)
    assert sorted((r["item"], r.companion, r.orders) for r in found.collect()) == [("b", "c", 2), ("c", "b", 2), ("é", "b", 2)]
    found.explain()
    assert "hashpartitioning(at" in capsys.readouterr().out

"""A twelve-order example small enough to check by hand.

Prices: bread 2, milk 3, butter 6, jam 8, cheese 12, wine 20. Support 0.2,
confidence 0.3, lift 1.2, at most 3 items, 25th price percentile.
"""

from __future__ import annotations

import pytest

from cartlens.functions.numeric import lift_tier
from cartlens.params import AnalysisParams
from cartlens.plans.analysis import Analysis, AnalysisError

PRICES = {"bread": 2.0, "milk": 3.0, "butter": 6.0, "jam": 8.0, "cheese": 12.0, "wine": 20.0}
ORDERS = {
    "1": ["bread", "butter", "jam"],
    "2": ["bread", "butter", "jam"],
    "3": ["bread", "butter"],
    "4": ["bread", "bread", "milk"],
    "5": ["bread", "butter", "milk"],
    "6": ["cheese", "wine"],
    "7": ["cheese", "wine"],
    "8": ["cheese", "milk"],
    "9": ["jam", "milk"],
    "10": ["bread", "milk"],
    "11": ["bread"],
    "12": ["wine", "wine"],
}
PARAMS = AnalysisParams(min_support=0.2, min_confidence=0.3, min_lift=1.2, low_price_percentile=25, max_len=3)

# (item_a, item_b, support, confidence, lift, loss_leader_score or None), in rule order.
RULES = [
    ("wine", "cheese", 0.2, 1.0, 3.3333, None),
    ("cheese", "wine", 0.2, 0.6667, 3.3333, None),
    ("bread, jam", "butter", 0.2, 1.0, 2.5, None),
    ("butter", "bread, jam", 0.2, 0.5, 2.5, None),
    ("butter", "bread", 0.4, 1.0, 1.6667, None),
    ("butter, jam", "bread", 0.2, 1.0, 1.6667, None),
    ("bread", "butter", 0.4, 0.6667, 1.6667, 4.07),
    ("jam", "bread, butter", 0.2, 0.6667, 1.6667, None),
    ("jam", "butter", 0.2, 0.6667, 1.6667, None),
    ("bread, butter", "jam", 0.2, 0.5, 1.6667, None),
    ("butter", "jam", 0.2, 0.5, 1.6667, None),
    ("bread", "butter, jam", 0.2, 0.3333, 1.6667, 2.04),
]

ITEMSET_COUNTS = {
    ("bread",): 6, ("milk",): 5, ("butter",): 4, ("cheese",): 3, ("jam",): 3, ("wine",): 2,
    ("bread", "butter"): 4, ("bread", "milk"): 3, ("bread", "jam"): 2, ("butter", "jam"): 2,
    ("cheese", "wine"): 2, ("bread", "butter", "jam"): 2,
}


def golden_lines(spark):
    rows = []
    for order, items in ORDERS.items():
        for i, item in enumerate(items):
            qty = 4.0 if order == "11" else 1.0
            rows.append((order, item, PRICES[item], qty, f"{order}:{i}"))
    return spark.createDataFrame(rows, "order_id string, item_name string, price double, quantity double, order_item_id string")


@pytest.fixture(scope="module")
def run(spark):
    return Analysis(golden_lines(spark), PARAMS)


def test_baskets_and_prices(run):
    assert run.lines.count() == 27
    assert run.basket_count == 10
    assert run.cutoff.first()["low_price_cutoff"] == pytest.approx(3.75)
    bread = run.prices.where("item_name = 'bread'").first()
    assert bread["total_units_sold"] == 11.0
    assert bread["total_revenue"] == 16.0


def test_itemsets(run):
    got = {tuple(r["items"]): r["freq"] for r in run.itemsets.collect()}
    assert got == ITEMSET_COUNTS


def test_rule_table_in_rule_order(run):
    got = [tuple(r)[1:] for r in run.rule_table.orderBy("position").collect()]
    assert got == [r[:5] for r in RULES]


def test_loss_leaders(run):
    got = [(r["item_a"], r["item_b"], r["loss_leader_score"], r["position"]) for r in run.loss_leaders.collect()]
    assert sorted(got, key=lambda r: r[3]) == [("bread", "butter", 4.07, 1), ("bread", "butter, jam", 2.04, 2)]


def test_graph(run):
    edges = run.rule_graph_edges.collect()
    assert len(edges) == 6
    degrees = {r["item"]: r["degree"] for r in run.item_degrees.collect()}
    assert len(degrees) == 5
    assert degrees["butter"] == 4
    assert all(d == 2 for item, d in degrees.items() if item != "butter")


def test_recommendation_columns(run):
    recs = run.recommendations.orderBy("position").collect()
    cats = [r["category"] for r in recs]
    assert cats == ["Cross-Sell"] * 5 + ["Loss Leader"] * 2 + ["Bundle"] * 3 + ["Inventory"] * 3 + ["Multi-Bundle"]
    assert [r["position"] for r in recs] == list(range(1, 15))
    inventory = [r for r in recs if r["category"] == "Inventory"]
    assert inventory[0]["metrics"]["lift"] is None and inventory[0]["metrics"]["support"] == 0.6


def test_strict_mode_reports_each_empty_stage(spark):
    single = spark.createDataFrame(
        [("1", "a", 1.0, 1.0, "1:0"), ("2", "b", 1.0, 1.0, "2:0")],
        "order_id string, item_name string, price double, quantity double, order_item_id string",
    )
    with pytest.raises(AnalysisError, match="multi-item"):
        Analysis(single, PARAMS, strict=True).itemsets
    relaxed = Analysis(single, PARAMS)
    assert relaxed.itemsets.count() == 0
    assert relaxed.rule_table.count() == 0
    assert relaxed.loss_leaders.count() == 0
    lines = golden_lines(spark)
    with pytest.raises(AnalysisError, match="min_support"):
        Analysis(lines, AnalysisParams(min_support=0.9), strict=True).itemsets
    with pytest.raises(AnalysisError, match="min_confidence"):
        Analysis(lines, AnalysisParams(min_support=0.2, min_confidence=1.0, max_len=1), strict=True).confident_rules
    with pytest.raises(AnalysisError, match="min_lift"):
        Analysis(lines, AnalysisParams(min_support=0.2, min_lift=50.0), strict=True).rules


def test_run_summary(run):
    got = run.run_summary.first().asDict()
    assert "wine" in got["top_rule"] and "cheese" in got.pop("top_rule")
    assert got == {
        "total_records": 27, "unique_orders": 12, "unique_categories": 6, "basket_orders": 10,
        "frequent_itemsets": 12, "association_rules": 12, "low_price_cutoff": 3.75, "loss_leaders": 2,
        "graph_rules": 6, "itemset_sizes": {"1": 6, "2": 5, "3": 1},
    }


def test_strongest_rule_and_digest(run):
    top = run.strongest_rule.collect()
    assert [tuple(r)[:5] for r in top] == [("wine", "cheese", 0.2, 1.0, 3.3333)]
    text = {r["section"]: r["text"] for r in run.findings_digest.collect()}
    assert set(text) == {"itemsets", "rules", "strongest_rules", "loss_leaders"}
    assert text["itemsets"].startswith(
        "12 frequent item sets (size 1: 6, size 2: 5, size 3: 1).\nLeading sets:\nbread (support 0.600)\nmilk (support 0.500)"
    )
    wine = "wine -> cheese (support 0.200, confidence 1.00, lift 3.33)"
    assert text["rules"].startswith(f"12 association rules. First rules:\n{wine}")
    assert text["strongest_rules"].startswith(f"Strongest rules by lift:\n{wine}")
    assert "price cutoff of 3.75" in text["loss_leaders"] and "bread -> butter (average price 2.00, score 4.07)" in text["loss_leaders"]


def test_recommendations(run):
    def rows(df, *columns):
        return [tuple(r) for r in df.orderBy("rank").select(*columns).collect()]

    pair = ("rank", "item_a", "item_b", "category", "priority", "lift", "confidence", "support")
    assert rows(run.rec_cross_sell, *pair) == [
        (1, "wine", "cheese", "Cross-Sell", "High", 3.333, 1.0, 0.2),
        (2, "cheese", "wine", "Cross-Sell", "High", 3.333, 0.667, 0.2),
        (3, "butter", "bread", "Cross-Sell", "Medium", 1.667, 1.0, 0.4),
        (4, "bread", "butter", "Cross-Sell", "Medium", 1.667, 0.667, 0.4),
        (5, "jam", "butter", "Cross-Sell", "Medium", 1.667, 0.667, 0.2),
    ]
    assert rows(run.rec_bundle, *pair) == [
        (1, "butter", "bread", "Bundle", "Medium", 1.667, 1.0, 0.4),
        (2, "bread", "butter", "Bundle", "Medium", 1.667, 0.667, 0.4),
        (3, "wine", "cheese", "Bundle", "High", 3.333, 1.0, 0.2),
    ]
    assert rows(run.rec_loss_leader, *pair, "average_price", "units", "loss_leader_score") == [
        (1, "bread", "butter", "Loss Leader", "High", 1.667, 0.667, 0.4, 2.0, 11, 4.07),
        (2, "bread", "butter, jam", "Loss Leader", "High", 1.667, 0.333, 0.2, 2.0, 11, 2.04),
    ]
    single = ("rank", "item", "category", "priority", "support")
    assert rows(run.rec_inventory, *single) == [
        (1, "bread", "Inventory", "Low", 0.6), (2, "milk", "Inventory", "Low", 0.5), (3, "butter", "Inventory", "Low", 0.4),
    ]
    assert rows(run.rec_multi_bundle, "rank", "itemset_label", "item_count", "category", "priority", "support") == [
        (1, "bread, butter, jam", 3, "Multi-Bundle", "Medium", 0.2)
    ]
    for df in (run.rec_cross_sell, run.rec_bundle, run.rec_loss_leader, run.rec_inventory, run.rec_multi_bundle):
        assert df.where("action is null or why is null or action = '' or why = ''").isEmpty()


def test_lift_tiers_at_their_limits(spark):
    lifts = spark.createDataFrame([(1.4999,), (1.5,), (1.9999,), (2.0,)], "lift double")
    assert [r[0] for r in lifts.select(lift_tier("lift")).collect()] == ["Low", "Medium", "Medium", "High"]


@pytest.mark.parametrize(
    "bad",
    [
        dict(min_support=0),
        dict(min_confidence=0),
        dict(min_confidence=1.5),
        dict(min_lift=0.9),
        dict(low_price_percentile=0),
        dict(low_price_percentile=101),
        dict(graph_limit=0),
        dict(max_len=-1),
    ],
)
def test_parameters_are_checked_before_work(spark, bad):
    with pytest.raises(ValueError):
        Analysis(golden_lines(spark), AnalysisParams(**bad))

"""Edge cases of the analysis semantics, each on a few rows built here."""

from __future__ import annotations

import pytest

from cartlens.operators import profiles, sampling
from cartlens.params import AnalysisParams
from cartlens.plans.analysis import Analysis
from cartlens.sources.csv_folder import load_csv_folder
from cartlens.sources.star import star_lines

LINES = "order_id string, item_name string, price double, quantity double, order_item_id string"
LOOSE = AnalysisParams(min_support=0.1, min_confidence=0.1, min_lift=1.0, max_len=3)


def lines_of(spark, baskets, prices=None):
    rows = []
    for order, items in baskets.items():
        for i, item in enumerate(items):
            rows.append((order, item, (prices or {}).get(item, 1.0), 1.0, f"{order}:{i}"))
    return spark.createDataFrame(rows, LINES)


def test_an_item_with_a_comma_is_one_item(spark):
    baskets = {"1": ["nuts, salted", "beer"], "2": ["nuts, salted", "beer"], "3": ["beer", "chips"], "4": ["chips", "salsa"]}
    run = Analysis(lines_of(spark, baskets, {"nuts, salted": 1.0, "beer": 5.0, "chips": 3.0, "salsa": 4.0}), LOOSE)
    pairs = {(r["item_a"], r["item_b"]) for r in run.pair_rules.collect()}
    assert ("nuts, salted", "beer") in pairs
    leaders = {(r["item_a"], r["item_b"]) for r in run.loss_leaders.collect()}
    assert ("nuts, salted", "beer") in leaders


def test_without_prices_every_single_antecedent_rule_is_a_loss_leader(spark):
    baskets = {str(i): ["a", "b"] if i % 2 else ["b", "c"] for i in range(10)}
    run = Analysis(lines_of(spark, baskets), LOOSE)
    assert run.cutoff.first()["low_price_cutoff"] == 1.0
    single = run.priced_rules.count()
    assert single > 0 and run.loss_leaders.count() == single


def test_average_price_of_minus_one_gives_a_null_score_ranked_last(spark):
    baskets = {str(i): ["a", "b"] for i in range(6)}
    baskets.update({"x": ["b", "c"], "y": ["b", "c"]})
    run = Analysis(lines_of(spark, baskets, {"a": -1.0, "b": 5.0, "c": -1.0}), LOOSE)
    leaders = run.loss_leaders.orderBy("position").collect()
    scores = [r["loss_leader_score"] for r in leaders]
    assert None in scores
    assert scores.index(None) == len([s for s in scores if s is not None])


def test_null_product_ids_match_nothing(spark):
    oi = spark.createDataFrame([("o1", 1, None, 1.0), ("o1", 2, "p", 1.0)], "order_id string, order_item_id int, product_id string, price double")
    products = spark.createDataFrame([(None, "ghost"), ("p", "real")], "product_id string, product_category_name string")
    tr = spark.createDataFrame([], "product_category_name string, product_category_name_english string")
    assert [r["item_name"] for r in star_lines(oi, products, tr).collect()] == ["real"]


def test_order_keys_keep_their_text(spark, tmp_path):
    # Invented till file: '007' and '7' must stay two orders, 'NA' is a missing key.
    (tmp_path / "sales.csv").write_text("order_id,item\n007,tea\n007,milk\n7,tea\n7,jam\nNA,tea\n")
    lines = load_csv_folder(spark, str(tmp_path))
    orders = {r["order_id"] for r in lines.collect()}
    assert orders == {"007", "7"}


def test_constant_metrics_scale_to_half_and_have_no_correlation(spark):
    rules = spark.createDataFrame(
        [(i + 1, f"a{i}", f"b{i}", 0.1, 0.5, 2.0) for i in range(5)],
        "position int, item_a string, item_b string, support double, confidence double, lift double",
    )
    scaled = profiles.normalized_metrics(rules).collect()
    assert {(r["support_scaled"], r["confidence_scaled"], r["lift_scaled"]) for r in scaled} == {(0.5, 0.5, 0.5)}
    sample = sampling.representative_rules(rules, 5, None)
    corr = sampling.metric_correlation(sample).first()
    assert corr["rules"] == 5 and corr["pearson_r"] is None


def test_small_rule_sets_are_kept_whole_in_the_sample(spark):
    rules = spark.createDataFrame(
        [(i + 1, f"a{i}", f"b{i}", 0.1 + i / 1000, 0.5, 2.0 - i / 100) for i in range(260)],
        "position int, item_a string, item_b string, support double, confidence double, lift double",
    )
    sample = sampling.representative_rules(rules, 260, None)
    assert [r["sample_no"] for r in sample.orderBy("sample_no").collect()] == list(range(1, 261))
    marked = sampling.highlighted_rules(sample).where("highlighted").count()
    assert marked == 24


def test_budget_stops_mining_instead_of_truncating(spark):
    from cartlens.operators.itemsets import MiningBudgetExceeded, frequent_itemsets

    baskets = spark.createDataFrame([(str(i), [f"i{j:02d}" for j in range(12)]) for i in range(5)], "order_id string, items array<string>")
    with pytest.raises(MiningBudgetExceeded):
        frequent_itemsets(baskets, 0.5, max_len=0, candidate_budget=100)

"""Queries without DuckDB SQL, checked against plain-Python versions of their definitions."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.operators import sampling
from cartlens.plans import approx, jobs, quality
from cartlens.plans.applied import basket_recommendations
from cartlens.sources.tables import read_table


@pytest.fixture(scope="module")
def analysis(spark, sf001):
    return jobs.star_analysis(spark, sf001)


def test_representative_sample_follows_its_definition(analysis):
    rules = [r.asDict() for r in analysis.rule_table.collect()]
    n = len(rules)
    assert n > sampling.SAMPLE_SIZE
    b = min(12, max(2, n))

    def bins(key):
        order = sorted(rules, key=lambda r: (r[key], r["position"]))
        return {r["position"]: max(0, math.ceil((i * b) / (n - 1)) - 1) for i, r in enumerate(order)}

    sb, cb = bins("support"), bins("confidence")
    got_bins = {r["position"]: (r["support_bin"], r["confidence_bin"]) for r in analysis.rule_bins.collect()}
    assert got_bins == {p: (sb[p], cb[p]) for p in sb}
    cells = {}
    for r in rules:
        cells.setdefault((sb[r["position"]], cb[r["position"]]), []).append(r)
    picked = set()
    for members in cells.values():
        for r in sorted(members, key=lambda r: (-r["lift"], r["position"]))[:2]:
            picked.add(r["position"])
    assert {r["position"] for r in analysis.top_rules_per_bin.collect()} == picked
    rest = sorted(
        (r for r in rules if r["position"] not in picked),
        key=lambda r: (r["support"], r["confidence"], r["lift"], r["position"]),
    )
    needed = sampling.SAMPLE_SIZE - len(picked)
    stride = set()
    if needed > 0 and rest:
        step = max(len(rest) / needed, 1)
        stride = {rest[min(int(i * step), len(rest) - 1)]["position"] for i in range(min(needed, len(rest)))}
    assert {r["position"] for r in analysis.stride_sample.collect()} == stride
    union = [r for r in rules if r["position"] in picked | stride]
    union.sort(key=lambda r: (r["support"], r["confidence"], -r["lift"], r["position"]))
    want = [(i + 1, r["position"]) for i, r in enumerate(union[: sampling.SAMPLE_SIZE])]
    got = sorted((r["sample_no"], r["position"]) for r in analysis.representative_rules.collect())
    assert got == want
    hl = analysis.highlighted_rules.collect()
    assert sum(r["highlighted"] for r in hl) == (len(hl) if len(hl) <= 35 else 24)
    corr = analysis.metric_correlation.first()
    sample = pd.DataFrame([r.asDict() for r in analysis.representative_rules.collect()])
    assert corr["rules"] == len(sample)
    assert corr["pearson_r"] == pytest.approx(sample["support"].corr(sample["confidence"]))


def test_basket_recommendations_by_brute_force(spark, analysis):
    baskets = {r["order_id"]: set(r["items"]) for r in analysis.baskets.collect()}
    rules = [(set(r["antecedent"]), r["consequent"], r["confidence"]) for r in analysis.rules.collect()]
    want = {}
    for order, items in baskets.items():
        for ante, cons, conf in rules:
            if ante <= items:
                for c in cons:
                    if c not in items:
                        best, count = want.get((order, c), (0.0, 0))
                        want[(order, c)] = (max(best, conf), count + 1)
    got = {
        (r["order_id"], r["item"]): (r["confidence"], r["rules"])
        for r in basket_recommendations(analysis.baskets, analysis.rules).collect()
    }
    assert got == want and got


def test_approximate_answers_within_their_bounds(spark, sf01):
    exact = jobs.star_analysis(spark, sf01)
    n = exact.basket_count
    pairs = {}
    for r in exact.baskets.collect():
        items = r["items"]
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                pairs[(items[i], items[j])] = pairs.get((items[i], items[j]), 0) + 1
    est = {(r["item_x"], r["item_y"]): r["support_estimate"] for r in approx.approx_pair_support_job(spark, sf01).collect()}
    for pair, c in pairs.items():
        s = c / n
        if s >= 0.01:
            assert pair in est
        if s < 0.009:
            assert pair not in est
        if pair in est:
            assert abs(est[pair] - s) <= 0.001
    counts = approx.approx_basket_count_job(spark, sf01).first()
    lines = exact.lines
    unique = lines.select("order_id").distinct().count()
    assert abs(counts["unique_orders_estimate"] - unique) <= 0.02 * unique
    assert abs(counts["basket_orders_estimate"] - n) <= 0.02 * n
    cutoff = approx.approx_low_price_cutoff_job(spark, sf01).first()["low_price_cutoff"]
    till_prices = sorted(
        r["average_price"]
        for r in jobs.load_line_files(spark, sf01).groupBy("item_name").agg(F.avg("price").alias("average_price")).collect()
    )
    m = len(till_prices)
    assert till_prices[math.floor(0.24 * (m - 1))] <= cutoff <= till_prices[math.ceil(0.26 * (m - 1))]


def test_quarantine_counts_by_first_reason(spark, odd):
    oi = read_table(spark, odd, "order_items").toPandas()
    products = read_table(spark, odd, "products").toPandas()
    tr = read_table(spark, odd, "category_translation").toPandas()
    english = dict(zip(tr["product_category_name"], tr["product_category_name_english"]))
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

    def item_of(cat):
        name = english.get(cat, cat) if cat is not None else None
        if name is None:
            return None
        name = name.strip(ws)
        return None if name in ("", "nan", "None") else name

    has_item = {}
    for pid, cat in zip(products["product_id"], products["product_category_name"]):
        has_item[pid] = has_item.get(pid, False) or item_of(cat) is not None
    want = dict.fromkeys(quality.REASONS, 0)
    for oid, pid in zip(oi["order_id"], oi["product_id"]):
        if oid.strip(ws) == "":
            want["blank_order_id"] += 1
        elif pid is None:
            want["null_product_id"] += 1
        elif pid not in has_item:
            want["unknown_product"] += 1
        elif not has_item[pid]:
            want["no_category"] += 1
        else:
            want["clean"] += 1
    want["price_defaulted"] = int(oi["price"].isna().sum())
    want["repeated_row"] = int(oi.duplicated(keep="first").sum())
    got = {r["reason"]: r["rows"] for r in quality.validate_star_lines(
        read_table(spark, odd, "order_items"), read_table(spark, odd, "products"), read_table(spark, odd, "category_translation")
    ).collect()}
    assert got == want


def test_order_ids_that_stand_for_missing_ones_are_quarantined(spark, odd):
    tables = [read_table(spark, odd, t) for t in ("order_items", "products", "category_translation")]
    one = tables[0].limit(1)
    # Made-up ids: the last is an ordinary one.
    rows = [one.withColumn("order_id", F.lit(i)) for i in ("nan", " None\t", "", "None1")]
    lines = rows[0].union(rows[1]).union(rows[2]).union(rows[3])
    found = {r["reason"]: r["rows"] for r in quality.validate_star_lines(lines, *tables[1:]).collect()}
    assert found["blank_order_id"] == 3 and sum(found[r] for r in quality.REASONS[:5]) == 4


def test_merge_keeps_latest_delivery_and_is_idempotent(spark, odd, tmp_path):
    delivered = read_table(spark, odd, "order_items")
    first = quality.upsert(None, delivered)
    again = quality.upsert(first, delivered)
    a = sorted(map(repr, (tuple(r) for r in first.collect())))
    assert a == sorted(map(repr, (tuple(r) for r in again.collect())))
    pdf = delivered.toPandas()
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    pdf["order_id"] = pdf["order_id"].str.strip(ws)
    pdf = pdf[pdf["order_id"] != ""]
    latest = pdf.groupby(["order_id", "order_item_id"])["ingested_at"].max().reset_index()
    got = {(r["order_id"], r["order_item_id"]): r["ingested_at"] for r in first.collect()}
    assert len(got) == len(latest)
    for oid, line, ts in latest.itertuples(index=False):
        assert got[(oid, line)] == ts.to_pydatetime().replace(tzinfo=None) or got[(oid, line)].replace(tzinfo=None) == ts.to_pydatetime().replace(tzinfo=None)


def test_small_delivery_rewrites_only_its_buckets(spark, odd, tmp_path):
    delivered = read_table(spark, odd, "order_items")
    table = quality.BucketTable(spark, str(tmp_path / "lines"), 16)
    assert table.read() is None and table.merge(delivered.limit(0)) == []
    assert table.merge(delivered) == list(range(16))
    before = table.folders()
    some = table.read().orderBy("order_id", "order_item_id").limit(1)
    # A made-up later delivery of one line, and one that came earlier and must lose.
    later = some.withColumns({"price": F.lit(123.0), "ingested_at": F.expr("ingested_at + interval 1 day")})
    earlier = some.withColumns({"price": F.lit(7.0), "ingested_at": F.expr("ingested_at - interval 1 day")})
    batch = later.union(earlier)
    want = quality.upsert(delivered, batch).collect()
    touched = table.merge(batch)
    # A version that was broken off before it was complete does not count.
    (tmp_path / "lines" / "buckets=16" / "version=2" / "bucket=0").mkdir(parents=True)
    after = table.folders()
    assert len(touched) == 1 and {b for b in before if before[b] != after[b]} == set(touched)
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, want))
    with pytest.raises(ValueError):
        quality.BucketTable(spark, str(tmp_path / "lines"), 8)


def test_merge_breaks_ties_by_the_stated_columns(spark):
    from datetime import datetime

    t = datetime(2025, 3, 1, 12, 0, 0)
    rows = [
        # Made-up deliveries of one order line: same ingested_at, different prices.
        (" A1\t", 1, "p1", "s1", 5.0, 1.0, t, t),
        ("A1", 1, "p1", "s1", float("nan"), 1.0, t, t),
        ("A1", 1, "p1", "s1", None, 1.0, t, t),
        ("A1", 2, None, "s1", 1.0, 1.0, t, t),
        ("A1", 2, "p0", "s1", 1.0, 1.0, t, t),
        ("   ", 1, "p1", "s1", 1.0, 1.0, t, t),
    ]
    df = spark.createDataFrame(
        rows,
        "order_id string, order_item_id int, product_id string, seller_id string, price double, "
        "freight_value double, shipping_limit_date timestamp, ingested_at timestamp",
    )
    got = {(r["order_id"], r["order_item_id"]): r for r in quality.upsert(None, df).collect()}
    assert set(got) == {("A1", 1), ("A1", 2)}
    assert math.isnan(got[("A1", 1)]["price"])
    assert got[("A1", 2)]["product_id"] == "p0"


def test_pair_support_keeps_its_bounds_with_a_small_sketch(spark, sf01, monkeypatch):
    # A sketch of 64 places (48 tracked) is much smaller than the number of pairs.
    monkeypatch.setattr(approx, "TRACKED_PAIRS", 48)
    monkeypatch.setattr(approx, "SKETCH_ERROR", 3.5 / 64)
    run = jobs.star_analysis(spark, sf01)
    n = run.basket_count
    est = {
        (r["item_x"], r["item_y"]): r["support_estimate"]
        for r in approx.approx_pair_support(run.baskets, must_include=0.05, max_error=0.02).collect()
    }
    counts = {}
    for r in run.baskets.collect():
        items = r["items"]
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                counts[(items[i], items[j])] = counts.get((items[i], items[j]), 0) + 1
    for pair, c in counts.items():
        s = c / n
        if s >= 0.05:
            assert pair in est
        if s < 0.03:
            assert pair not in est
    for pair, e in est.items():
        assert abs(e - counts[pair] / n) <= 0.02


def test_multi_item_share_from_a_sample_of_orders(spark):
    # 40,000 orders, three quarters with two items; about 10,000 of them are looked at.
    lines = spark.range(80_000).selectExpr(
        "cast(id div 2 as string) as order_id", "if(id div 2 % 4 = 0, 'a', concat('i', id % 2)) as item_name"
    )
    got = approx.approx_basket_count(lines, sampled_orders=10_000).first()
    assert abs(got["basket_orders_estimate"] - 30_000) <= 900
    assert tuple(approx.approx_basket_count(lines.limit(0)).first()) == (0, 0)


def test_repeated_delivery_rewrites_no_bucket(spark, sf001, tmp_path):
    delivered = read_table(spark, sf001, "order_items")
    table = quality.BucketTable(spark, str(tmp_path / "lines"), 8)
    assert table.merge(delivered) == list(range(8))
    assert table.merge(delivered) == []
    # Made up for the test: price and freight change places with a null.
    line = table.read().where("price is not null").limit(1)
    first = line.withColumns({"order_id": F.lit("z"), "price": F.lit(None).cast("double"), "freight_value": F.lit(5.0)})
    assert len(table.merge(first)) == 1
    assert len(table.merge(first.withColumns({"price": F.lit(5.0), "freight_value": F.lit(None).cast("double")}))) == 1
    assert table.read().where("order_id = 'z'").first().price == 5.0


def test_repeated_rows_are_not_counted_by_product(spark, odd, capsys):
    tables = [read_table(spark, odd, t) for t in ("order_items", "products", "category_translation")]
    quality.validate_star_lines(*tables).explain()
    assert "hashpartitioning(_a" in capsys.readouterr().out  # equal rows meet, not all rows of a product

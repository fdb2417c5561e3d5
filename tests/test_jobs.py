"""Whole jobs: generators, exports, layout detection and the union of layouts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartlens.params import AnalysisParams
from cartlens.plans import generate, jobs
from cartlens.plans.analysis import Analysis
from cartlens.plans.export import EmptyExportError, export_csv, export_json
from cartlens.sources.folder import load_folder
from cartlens.sources.tables import read_table


@pytest.mark.parametrize("n_categories,min_lift", [(5, 1.05), (20, 1.5), (37, 1.5)])
def test_generated_orders_carry_the_planted_pairs(spark, sf001, n_categories, min_lift):
    categories = read_table(spark, sf001, "category_translation").orderBy("product_category_name").limit(n_categories)
    catalog = generate.generate_catalog(categories)
    assert catalog.select("product_id").distinct().count() == catalog.count()
    per_cat = {r["product_category_name"]: r["n"] for r in catalog.groupBy("product_category_name").agg(F.count("*").alias("n")).collect()}
    assert len(per_cat) == n_categories and set(per_cat.values()) <= {12, 20}
    orders = generate.generate_orders(catalog, 4000)
    again = generate.generate_orders(catalog.repartition(5), 4000)
    assert sorted(map(tuple, orders.collect())) == sorted(map(tuple, again.collect()))
    lines = orders.join(catalog.select("product_id", F.col("product_category_name").alias("item_name")), "product_id").select(
        "order_id", "item_name", "price", F.lit(1.0).alias("quantity"), F.col("order_item_id").cast("string")
    )
    run = Analysis(lines, AnalysisParams(min_support=0.01, min_lift=min_lift))
    pairs = {(r["item_a"], r["item_b"]) for r in run.pair_rules.collect()}
    planted = generate.default_patterns(catalog).where("size(items) = 2").collect()
    assert planted
    for r in planted:
        a, b = r["items"]
        assert (a, b) in pairs and (b, a) in pairs


def test_csv_export_round_trips_and_refuses_empty(spark, sf001, tmp_path):
    table = jobs.rule_table(spark, sf001)
    back = export_csv(table, str(tmp_path / "rules"), "rules")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in table.orderBy("position").collect()]
    header = open(sorted((tmp_path / "rules").glob("part-*.csv"))[0]).readline().strip()
    assert header == "position,item_a,item_b,support,confidence,lift"
    with pytest.raises(EmptyExportError):
        export_csv(table.limit(0), str(tmp_path / "none"), "rules")
    assert not (tmp_path / "none").exists()


def test_json_export_counts_records_and_writes_empty_sets(spark, sf001, tmp_path):
    table = jobs.itemset_table(spark, sf001)
    counts = {r["dataset"]: r["records"] for r in export_json({"itemsets": table, "empty": table.limit(0)}, str(tmp_path)).collect()}
    assert counts == {"itemsets": table.count(), "empty": 0}
    assert os.path.isdir(tmp_path / "empty")


def test_layouts_are_tried_in_order(spark, sf001, tmp_path):
    star = load_folder(spark, sf001)
    assert star.count() == jobs.load_star(spark, sf001).count()
    till = tmp_path / "till"
    for name in ("pos_lines", "sku_catalog"):
        read_table(spark, sf001, name).write.parquet(str(till / f"{name}.parquet"))
    assert sorted(map(tuple, load_folder(spark, str(till)).collect())) == sorted(
        map(tuple, jobs.load_with_catalog(spark, str(till)).collect())
    )
    text = tmp_path / "text"
    read_table(spark, sf001, "basket_text").write.parquet(str(text / "basket_text.parquet"))
    assert load_folder(spark, str(text)).count() == jobs.load_basket_lines(spark, sf001).count()


def test_union_keeps_every_row_of_each_layout(spark, sf001):
    union = jobs.union_sources(spark, sf001)
    got = {r["layout"]: r["n"] for r in union.groupBy("layout").agg(F.count("*").alias("n")).collect()}
    assert got == {
        "star": jobs.load_star(spark, sf001).count(),
        "line_files": jobs.load_line_files(spark, sf001).count(),
        "basket_text": jobs.load_basket_lines(spark, sf001).count(),
    }


def test_uncapped_mining_is_a_superset_closed_under_subsets(spark, sf001):
    capped = {tuple(r["items"]) for r in jobs.frequent_itemsets(spark, sf001).collect()}
    uncapped = {tuple(r["items"]) for r in jobs.frequent_itemsets_uncapped(spark, sf001).collect()}
    assert capped == {s for s in uncapped if len(s) <= 3}
    for s in uncapped:
        for i in range(len(s)):
            if len(s) > 1:
                assert s[:i] + s[i + 1 :] in uncapped


def test_generated_star_folder_loads_back(spark, sf001, tmp_path):
    from cartlens.sources.folder import load_folder

    catalog = generate.generate_catalog(read_table(spark, sf001, "category_translation"))
    orders = generate.generate_orders(catalog, 300)
    generate.write_star_tables(catalog, orders, str(tmp_path / "gen"))
    lines = load_folder(spark, str(tmp_path / "gen"))
    assert lines.count() == orders.count()


def test_wide_lift_matrix_matches_long_form(spark, sf001):
    from cartlens.operators.graph import lift_matrix_wide

    long = jobs.lift_matrix(spark, sf001)
    wide = lift_matrix_wide(long).collect()
    cells = {(r["item_a"], r["item_b"]): r["lift"] for r in long.collect()}
    for row in wide:
        for col, value in row.asDict().items():
            if col != "item_a":
                assert cells[(row["item_a"], col)] == value


def test_basket_size_profile_counts_every_order_once(spark, sf001):
    lines = jobs.union_sources(spark, sf001).toPandas()
    sizes = lines.groupby(["layout", "order_id"])["item_name"].nunique().reset_index(name="k")
    want = sizes.groupby(["layout", "k"]).size().to_dict()
    got = {(r["layout"], r["distinct_items"]): r["orders"] for r in jobs.basket_size_profile(spark, sf001).collect()}
    assert got == want
    shares = {}
    for r in jobs.basket_size_profile(spark, sf001).collect():
        shares[r["layout"]] = shares.get(r["layout"], 0) + r["share"]
    assert all(abs(v - 1.0) < 0.01 for v in shares.values())


def test_command_line_writes_the_five_tables(spark, sf001, tmp_path):
    from cartlens.__main__ import main

    out = tmp_path / "analysis"
    main([sf001, str(out), "--format", "json", "--min-support", "0.01"])
    written = sorted(p.name for p in out.iterdir())
    assert written == ["itemsets", "loss_leaders", "recommendations", "rules", "summary"]
    summary = spark.read.json(str(out / "summary")).first()
    assert summary["total_records"] == jobs.load_star(spark, sf001).count()

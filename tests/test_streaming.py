"""Streams count lines that arrive long after their order started."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from cartlens.streaming.basket_state import BasketSink, completed_sets
from cartlens.streaming.pair_counts import stream_pair_counts


def test_a_line_long_after_its_order_still_makes_a_pair(spark, tmp_path):
    columns = "order_id string, order_item_id int, product_id string, price double, ingested_at timestamp"
    products = spark.createDataFrame([("p1", "cha"), ("p2", "doce"), ("p3", "copo")], "product_id string, product_category_name string")
    names = spark.createDataFrame(
        [("cha", "tea"), ("doce", "jam"), ("copo", "cup")], "product_category_name string, product_category_name_english string"
    )
    batches = [
        [("o1", 1, "p1", 2.0, "2024-01-01"), ("o2", 1, "p1", 2.0, "2024-01-01"), ("o2", 2, "p2", 2.0, "2024-01-01")],
        [("o3", 1, "p3", 2.0, "2024-06-01")],
        [("o1", 2, "p2", 2.0, "2024-09-27"), ("o1", 3, "p2", 2.0, "2024-09-27"), ("o3", 2, "p1", 2.0, "2024-09-27")],
    ]
    for rows in batches:  # one run for each, so that every run resumes from the checkpoint
        lines = spark.createDataFrame(rows, columns.replace("timestamp", "string"))
        lines = lines.withColumn("ingested_at", lines.ingested_at.cast("timestamp"))
        lines.coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
        counts = stream_pair_counts(spark, str(tmp_path / "source"), lines.schema, products, names, str(tmp_path / "state"))
    assert sorted(map(tuple, counts.collect())) == [("cup", "tea", 1), ("jam", "tea", 2)]
    assert not (tmp_path / "state" / "checkpoint" / "state").exists()  # orders lie in a table, not in the state of the stream


def _sets(items):
    return [c for k in range(4) for c in combinations(sorted(items), k)] if len(items) > 1 else []


def test_orders_gain_the_sets_that_new_items_complete(spark):
    orders = [([], ["a"]), (["a"], ["b"]), ([], ["c", "a", "b"]), (["d", "a"], ["c", "b"]), (["d", "a"], ["b", "c"]), (["b", "c"], ["a"])]
    got = completed_sets(spark.createDataFrame(orders, "held array<string>, added array<string>"), max_len=3)
    want = Counter()
    for held, added in orders:
        want.update(_sets(held + added))
        want.subtract(_sets(held))
    found = Counter()
    for r in got.collect():
        found[tuple(r["items"])] += r.delta
    assert found == +want


def test_a_batch_run_again_counts_once(spark, tmp_path):
    sink = BasketSink(str(tmp_path), None, None, max_len=3, compact_every=2)
    batches = [
        [("o1", "tea"), ("o1", "tea"), ("o2", "jam"), ("o2", "tea")],
        [("o1", "jam"), ("o3", "cup")],
        [("o1", "cup"), ("o2", "tea")],
        [("o3", "tea"), ("o1", "jam")],
        [("o4", "cup")],
    ]
    orders = {}
    for at, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "order_id string, item_name string")
        sink(batch, at)
        sink(batch, at)  # as after a stop before the batch was committed
        for order, item in rows:
            orders.setdefault(order, set()).add(item)
        n, counts = sink.totals(spark, at + 1)
        want = Counter(s for items in orders.values() for s in _sets(items))
        assert n == want.pop((), 0)
        assert {tuple(r["items"]): r.freq for r in counts.collect()} == want

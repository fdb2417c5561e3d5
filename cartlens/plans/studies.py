"""Jobs that look behind the mined rules: companions, stability, discounts, spending and backtests.

Each takes (spark, data_dir) and returns a DataFrame. The DuckDB SQL beside a job states
what it returns, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import clean_key, measure_or_one
from cartlens.operators import baskets as basket_ops
from cartlens.operators import companions, segments, spending
from cartlens.operators.loss_leaders import item_margins, margin_scores
from cartlens.params import DEFAULT_PARAMS
from cartlens.plans import recovery
from cartlens.plans.analysis import Analysis
from cartlens.plans.backtest import backtest
from cartlens.plans.duckdb_sql import ITEM_PRICES_SQL, LOW_PRICE_CUTOFF_SQL, PAIR_RULES_SQL, STAR_LINES, _clean
from cartlens.plans.jobs import star_analysis
from cartlens.session import materialize
from cartlens.sources import star as star_src
from cartlens.sources.headers import order_lines
from cartlens.sources.tables import read_table

#: Orders that start at this second (2026-10-01 00:00 UTC) or later test the recommendations.
TEST_FROM = 1_790_812_800


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten most closely bought together with it, without a least support."""
    order_items = read_table(spark, data_dir, "order_items").select("order_id", "product_id", "price", "order_item_id")
    lines = order_lines(order_items, F.col("order_item_id").cast("string"), item_roles=("item", "product_id"))
    found = companions.companions(materialize(basket_ops.baskets(lines)))
    return found.withColumnsRenamed({"item": "product_id", "companion": "companion_id"})


def _dated_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of the star layout with the time at which their order starts."""
    starts = segments.order_starts(read_table(spark, data_dir, "order_items"))
    return materialize(basket_ops.baskets(star_src.load_star(spark, data_dir)).join(starts, "order_id"))


def rule_stability_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many quarters each rule passes the default thresholds, and how far its lift spreads."""
    quarter = segments.quarter_of(F.col("starts"), spark.conf.get("spark.sql.session.timeZone"))
    dated = _dated_baskets(spark, data_dir).withColumn("quarter", quarter)
    return segments.rule_stability(*segments.segmented_rules(dated, "quarter", DEFAULT_PARAMS))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often rules mined on earlier orders recommend an item hidden from a later one."""
    dated = _dated_baskets(spark, data_dir)
    later = F.col("starts") >= F.timestamp_seconds(F.lit(TEST_FROM))
    return backtest(dated.where(~later), dated.where(later))


def low_price_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What else is spent in orders with each low-priced item, against orders without it."""
    analysis = star_analysis(spark, data_dir)
    cheap = analysis.prices.crossJoin(F.broadcast(analysis.cutoff)).where("average_price <= low_price_cutoff")
    return spending.value_beside(analysis.lines, cheap)


def discount_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence of each one-to-one rule where its first item sold below list price, and otherwise."""
    order_items = read_table(spark, data_dir, "order_items").withColumn("_paid", F.col("price"))
    products, translation = (read_table(spark, data_dir, name) for name in ("products", "category_translation"))
    lines = star_src.star_lines(order_items, products, translation, keep=("_paid",), keep_product=("base_price",))
    below = (F.col("_paid") < F.col("base_price")) & ~F.isnan("base_price")
    rules = Analysis(lines).rules.where("size(antecedent) = 1 and size(consequent) = 1")
    pairs = rules.select(F.col("antecedent")[0].alias("item_a"), F.col("consequent")[0].alias("item_b"))
    return spending.discount_pull(lines.withColumn("discounted", F.coalesce(below, F.lit(False))), pairs)


def loss_leader_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss leaders of lines that carry a cost, scored by the margin that they pull in."""
    rows = read_table(spark, data_dir, "costed_lines").withColumn("item_name", clean_key("item_name"))
    rows = rows.where("item_name is not null and order_id is not null")
    measure = lambda name: measure_or_one(F.col(name).cast("double"))
    run = Analysis(rows.select(
        F.col("order_id").cast("string").alias("order_id"), "item_name", measure("unit_price").alias("price"),
        measure("quantity").alias("quantity"), F.col("line_no").cast("string").alias("order_item_id"),
    ))
    return margin_scores(run.priced_rules, run.cutoff, materialize(item_margins(rows)))


def planted_pattern_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns planted in stand-in orders over the folder's categories, and how the miner finds them again."""
    translation = read_table(spark, data_dir, "category_translation")
    return recovery.recover_patterns(translation.select(F.col("product_category_name_english").alias("category")))


PRODUCT_COMPANIONS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT {_clean('order_id')} AS o, {_clean('product_id')} AS p FROM order_items
), held AS (
    SELECT o, p FROM bought WHERE o IS NOT NULL AND p IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY o) > 1
), n AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (SELECT a.p, b.p AS q, count(*) AS both_ FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY ALL),
ranked AS (
    SELECT pairs.*, x.n AS n_p, y.n AS n_q,
           row_number() OVER (PARTITION BY pairs.p ORDER BY CAST(both_ * both_ AS DOUBLE) / y.n DESC, q) AS position
    FROM pairs JOIN n x ON x.p = pairs.p JOIN n y ON y.p = pairs.q
)
SELECT p AS product_id, CAST(position AS INTEGER) AS position, q AS companion_id, both_ AS orders,
       both_ / n_p AS confidence, CAST(both_ * both_ AS DOUBLE) / (n_p * n_q) AS score
FROM ranked WHERE position <= 10"""

LOW_PRICE_BASKET_VALUE_SQL = f"""
WITH {STAR_LINES},
cheap AS (
    SELECT item_name FROM ({ITEM_PRICES_SQL}) WHERE average_price <= (SELECT low_price_cutoff FROM ({LOW_PRICE_CUTOFF_SQL}))
), orders_ AS (SELECT DISTINCT order_id FROM lines),
each AS (
    SELECT c.item_name, o.order_id, coalesce(bool_or(l.item_name = c.item_name), false) AS holds,
           coalesce(sum(l.price) FILTER (l.item_name <> c.item_name), 0) AS beside
    FROM cheap c CROSS JOIN orders_ o JOIN lines l ON l.order_id = o.order_id GROUP BY ALL
)
SELECT item_name, count(*) FILTER (holds) AS orders_with, avg(beside) FILTER (holds) AS other_value_with,
       count(*) FILTER (NOT holds) AS orders_without, avg(beside) FILTER (NOT holds) AS value_without
FROM each GROUP BY item_name"""

DISCOUNT_PULL_SQL = f"""
WITH named AS (
    SELECT p.product_id, p.base_price, {_clean('coalesce(t.product_category_name_english, p.product_category_name)')} AS item
    FROM products p LEFT JOIN category_translation t USING (product_category_name)
), sold AS (
    SELECT {_clean('o.order_id')} AS o, item,
           bool_or(coalesce(NOT isnan(o.price) AND NOT isnan(base_price) AND o.price < base_price, false)) AS cheaper
    FROM order_items o JOIN named USING (product_id)
    WHERE item IS NOT NULL AND {_clean('o.order_id')} IS NOT NULL GROUP BY ALL
), held AS (SELECT * FROM sold QUALIFY count(*) OVER (PARTITION BY o) > 1),
tried AS (
    SELECT r.item_a, r.item_b, a.cheaper, b.o IS NOT NULL AS both_
    FROM ({PAIR_RULES_SQL}) r JOIN held a ON a.item = r.item_a LEFT JOIN held b ON b.o = a.o AND b.item = r.item_b
)
SELECT item_a, item_b, count(*) FILTER (cheaper) AS baskets_discounted,
       avg(CAST(both_ AS INTEGER)) FILTER (cheaper) AS confidence_discounted,
       count(*) FILTER (NOT cheaper) AS baskets_full_price,
       avg(CAST(both_ AS INTEGER)) FILTER (NOT cheaper) AS confidence_full_price
FROM tried GROUP BY item_a, item_b"""

#: SQL by the name of the job that it checks.
SQL = {
    "product_companions": PRODUCT_COMPANIONS_SQL,
    "low_price_basket_value": LOW_PRICE_BASKET_VALUE_SQL,
    "discount_pull": DISCOUNT_PULL_SQL,
}

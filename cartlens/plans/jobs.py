"""Ready-to-run jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A job reads the folder's tables, runs one analysis or one step of it with the
default parameters, and returns the table a user asked for. Jobs that write
results put them in a fresh folder inside the session's shared checkpoint
folder and return what was written.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.operators import baskets as basket_ops
from cartlens.operators import pricing
from cartlens.operators import rules as rule_ops
from cartlens.operators.loss_leaders import PRICED_RULE_COLUMNS
from cartlens.functions import round_half_even
from cartlens.operators.segments import order_quarter, segment_pair_counts, segmented_pair_rules
from cartlens.params import DEFAULT_PARAMS, AnalysisParams
from cartlens.plans.analysis import Analysis
from cartlens.plans.export import export_csv, export_json
from cartlens.session import run_output_dir
from cartlens.sources import basket_text as basket_text_src
from cartlens.sources import folder as folder_src
from cartlens.sources import star as star_src
from cartlens.sources import till as till_src
from cartlens.sources.headers import order_lines
from cartlens.sources.tables import read_table

# -- sources -------------------------------------------------------------------


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-layout order lines as the standard lines table."""
    return star_src.load_star(spark, data_dir)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines left-joined to their product rows' category."""
    return star_src.join_products(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products"))


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row with its English display category where one exists."""
    return star_src.translate_categories(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "category_translation")
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till export keys cleaned, lines with a missing key dropped."""
    return till_src.clean_lines(read_table(spark, data_dir, "pos_lines"))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till export price and quantity parsed from text."""
    return till_src.coerce_measures(read_table(spark, data_dir, "pos_lines"))


def load_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till export lines with the description as the item."""
    return till_src.load_till_files(spark, data_dir)


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """First catalog row per stock code."""
    return till_src.dedupe_catalog(read_table(spark, data_dir, "sku_catalog"))


def load_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till export lines with the catalog category as the item."""
    return till_src.load_with_catalog(spark, data_dir)


def decode_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket text lines decoded per file as UTF-8 or Latin-1."""
    return basket_text_src.decode_text_files(read_table(spark, data_dir, "basket_text"))


def load_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket text lines as order lines, one per listed item."""
    return basket_text_src.load_basket_lines(spark, data_dir)


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which header of each input table plays each line role."""
    return folder_src.resolve_headers(spark, data_dir)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the star, till-file and basket-text layouts appended, marked by layout."""
    return folder_src.union_sources(spark, data_dir)


def load_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the first input layout found in the folder."""
    return folder_src.load_folder(spark, data_dir)


# -- basket building ---------------------------------------------------------------


def distinct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.distinct_order_items(star_src.load_star(spark, data_dir))


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.basket_sizes(star_src.load_star(spark, data_dir))


def multi_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.multi_item_lines(star_src.load_star(spark, data_dir))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.baskets(star_src.load_star(spark, data_dir))


def item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.item_prices(star_src.load_star(spark, data_dir))


def low_price_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).cutoff


# -- star-layout analysis ------------------------------------------------------------


def star_analysis(spark: SparkSession, data_dir: str, params: AnalysisParams = DEFAULT_PARAMS) -> Analysis:
    """An analysis of the star-layout tables of `data_dir`."""
    return Analysis(star_src.load_star(spark, data_dir), params)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).itemsets


def frequent_itemsets_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir, AnalysisParams(max_len=0)).itemsets


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).confident_rules


def filter_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rules


def single_antecedent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_ops.single_antecedent_rules(star_analysis(spark, data_dir).rules)


def itemset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).itemset_table


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rule_table


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).pair_rules


def priced_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).priced_rules.select(*PRICED_RULE_COLUMNS)


def loss_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).loss_leaders


def rec_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rec_cross_sell


def rec_loss_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rec_loss_leader


def rec_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rec_bundle


def rec_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rec_inventory


def rec_multi_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rec_multi_bundle


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).recommendations


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).run_summary


def itemset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).itemset_sizes


def findings_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).findings_digest


def rule_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rule_endpoints


def hub_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).hub_items


def hub_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).hub_rules


def lift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).lift_matrix


def rule_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rule_graph_edges


def item_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).item_degrees


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).top_itemsets


def strongest_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).strongest_rule


def metric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).metric_ranges


def normalized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).normalized_metrics


def lift_weighted_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).lift_weighted_rules


def rule_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).rule_bins.select(
        "position", "item_a", "item_b", "support_bin", "confidence_bin"
    )


def top_rules_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).top_rules_per_bin


def unsampled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).unsampled_rules


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).stride_sample


def union_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).union_samples


def representative_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).representative_rules


def highlighted_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).highlighted_rules


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_analysis(spark, data_dir).metric_correlation


# -- whole analyses -----------------------------------------------------------------


def write_analysis(analysis: Analysis, output_dir: str) -> dict[str, DataFrame]:
    """Write the five displayed tables of a run as Parquet and return them read back."""
    tables = {
        "itemsets": analysis.itemset_table,
        "rules": analysis.rule_table,
        "loss_leaders": analysis.loss_leaders,
        "summary": analysis.run_summary,
        "recommendations": analysis.recommendations,
    }
    spark = analysis.spark
    out = {}
    for name, df in tables.items():
        path = f"{output_dir}/{name}"
        df.write.mode("error").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def analyze(
    lines: DataFrame,
    params: AnalysisParams = DEFAULT_PARAMS,
    output_dir: str | None = None,
    strict: bool = False,
) -> Analysis:
    """Validate the parameters, mine once, and optionally write the displayed tables.

    Returns the analysis, whose stages (item sets, rules, loss leaders, summary,
    recommendations and the rest) all reuse the same mined item sets.
    """
    analysis = Analysis(lines, params, strict=strict)
    if output_dir is not None:
        analysis.written = write_analysis(analysis, output_dir)
    return analysis


def analyze_star_tables(
    order_items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    params: AnalysisParams = DEFAULT_PARAMS,
    output_dir: str | None = None,
    strict: bool = False,
) -> Analysis:
    """The star-layout analysis from its three input tables and the six parameters.

    The parameters are checked before any work; the item sets are mined once and
    every displayed table is built from them.
    """
    params.validate()
    return analyze(star_src.star_lines(order_items, products, translation), params, output_dir, strict)


def analyze_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole star-layout analysis; returns the written loss-leader table."""
    run = analyze_star_tables(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
        DEFAULT_PARAMS,
        run_output_dir(spark, "analyze_star"),
    )
    return run.written["loss_leaders"].orderBy("position")


def analyze_till_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole analysis of till exports joined to the catalog; returns the written rule table."""
    run = analyze(till_src.load_with_catalog(spark, data_dir), DEFAULT_PARAMS, run_output_dir(spark, "analyze_till"))
    return run.written["rules"].orderBy("position")


def analyze_basket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole analysis of basket text files; returns the written item set table."""
    run = analyze(
        basket_text_src.load_basket_lines(spark, data_dir), DEFAULT_PARAMS, run_output_dir(spark, "analyze_basket_text")
    )
    return run.written["itemsets"].orderBy("position")


def till_loss_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss leaders of till exports joined to the catalog."""
    return Analysis(till_src.load_with_catalog(spark, data_dir)).loss_leaders


def product_level_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule table with individual products as items, from order lines alone.

    order_items is read as a line file without an item column, so the product id
    stands in for the item; ids missing from the catalog still count.
    """
    order_items = read_table(spark, data_dir, "order_items").select("order_id", "product_id", "price", "order_item_id")
    lines = order_lines(order_items, F.col("order_item_id").cast("string"), item_roles=("item", "product_id"))
    return Analysis(lines).rule_table


def pair_rules_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one rules of the star layout mined separately for each quarter in which orders started.

    Shows how category affinities move over time; each quarter has its own
    basket count N and support threshold, with the default parameters.
    """
    lines = star_src.star_lines(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
        keep=("ingested_at",),
    )
    quarter = order_quarter(spark.conf.get("spark.sql.session.timeZone"))
    rules = segmented_pair_rules(
        lines.withColumn("quarter", quarter),
        "quarter",
        DEFAULT_PARAMS.min_support,
        DEFAULT_PARAMS.min_confidence,
        DEFAULT_PARAMS.min_lift,
    )
    return rules.withColumnRenamed("segment", "quarter")


def seller_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one category rules within each seller's own orders.

    A basket is what one order bought from one seller; each seller has its own
    N and support threshold, with the default parameters. A few sellers carry
    most lines, so their segments are hot keys; every step is a grouped count
    that combines map-side.
    """
    lines = star_src.star_lines(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
        keep=("seller_id",),
    )
    rules = segmented_pair_rules(
        lines,
        "seller_id",
        DEFAULT_PARAMS.min_support,
        DEFAULT_PARAMS.min_confidence,
        DEFAULT_PARAMS.min_lift,
    )
    return rules.withColumnRenamed("segment", "seller_id")


def till_cancellation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs that cancelled invoices hold together more often than sales do.

    Till lines are joined to the catalog; invoices starting with 'C' are
    cancellations, the rest sales, and each kind has its own basket count.
    A pair is kept when at least the default minimum share (0.003) of cancellation
    baskets holds it, and its share among
    cancellations exceeds its share among sales. `ratio` is the cancellation
    share over the sales share (null when no sale holds the pair).
    """
    lines = till_src.load_with_catalog(spark, data_dir)
    kind = F.when(F.col("order_id").startswith("C"), F.lit("cancel")).otherwise(F.lit("sale"))
    counts = segment_pair_counts(lines.withColumn("kind", kind), "kind")
    cancel = counts.where(F.col("kind") == "cancel")
    sale = counts.where(F.col("kind") == "sale").select(
        "item_x", "item_y", (F.col("freq") / F.col("n").cast("double")).alias("sale_support")
    )
    threshold = F.ceil(F.lit(Decimal(repr(DEFAULT_PARAMS.min_support))) * F.col("n")).cast("long")
    kept = cancel.where(F.col("freq") >= threshold).select(
        "item_x", "item_y", F.col("freq").alias("cancel_baskets"), (F.col("freq") / F.col("n").cast("double")).alias("cancel_support")
    )
    joined = kept.join(sale, ["item_x", "item_y"], "left").select(
        "item_x",
        "item_y",
        "cancel_baskets",
        "cancel_support",
        F.coalesce("sale_support", F.lit(0.0)).alias("sale_support"),
    ).where(F.col("cancel_support") > F.col("sale_support"))
    return joined.select(
        "item_x",
        "item_y",
        F.col("cancel_baskets").cast("long").alias("cancel_baskets"),
        round_half_even("cancel_support", 4).alias("cancel_support"),
        round_half_even("sale_support", 4).alias("sale_support"),
        F.when(F.col("sale_support") > 0, round_half_even(F.col("cancel_support") / F.col("sale_support"), 4)).alias(
            "ratio"
        ),
    )


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of distinct items, per input layout, with their share of the layout's orders.

    Orders of one distinct item (size 1) are the share that every support
    leaves out; the rest are the baskets. One grouped count per (layout,
    order), then per (layout, size); the share divides by the layout's total.
    """
    lines = folder_src.union_sources(spark, data_dir)
    per_order = lines.groupBy("layout", "order_id").agg(F.size(F.collect_set("item_name")).cast("long").alias("distinct_items"))
    sizes = per_order.groupBy("layout", "distinct_items").agg(F.count(F.lit(1)).alias("orders"))
    # A layout has as many size rows as its largest basket, so this window is small.
    total = F.sum("orders").over(Window.partitionBy("layout"))
    return sizes.select(
        "layout",
        F.col("distinct_items").cast("long").alias("distinct_items"),
        F.col("orders").cast("long").alias("orders"),
        round_half_even(F.col("orders") / total, 4).alias("share"),
    )


def desktop_rule_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped mining of star lines; the rule table written as a CSV folder and read back."""
    analysis = star_analysis(spark, data_dir, AnalysisParams(max_len=0))
    return export_csv(analysis.rule_table, run_output_dir(spark, "rules_csv"), "rules")


def desktop_loss_leader_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped mining of star lines; the loss-leader table written as a CSV folder and read back."""
    analysis = star_analysis(spark, data_dir, AnalysisParams(max_len=0))
    return export_csv(analysis.loss_leaders, run_output_dir(spark, "loss_leaders_csv"), "loss leaders")


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star analysis written as five JSON record datasets; returns records per dataset."""
    analysis = star_analysis(spark, data_dir)
    tables = {
        "summary": analysis.run_summary,
        "rules": analysis.rule_table,
        "loss_leaders": analysis.loss_leaders,
        "itemsets": analysis.itemset_table,
        "recommendations": analysis.recommendations,
    }
    return export_json(tables, run_output_dir(spark, "results_json"))


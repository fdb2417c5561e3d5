"""One analysis run: prices, baskets, item sets, rules, loss leaders and more.

`Analysis` composes the operators over one order-lines table and one set of
parameters. Each stage is built once, on first use, and reused by every later
stage, so a run mines once however many tables are read from it. The per-item
prices, the per-order item sets (which mining scans several times), each
mining level, the confident rules and every numbered table are checkpointed;
later stages are cheap projections of those. The order lines are not, because
re-reading their pruned columns is cheaper than writing them all out.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators import baskets as basket_ops
from cartlens.operators import display, graph, itemsets, pricing, profiles, recommend, rules, sampling, summary
from cartlens.operators.loss_leaders import LOSS_LEADER_COLUMNS, loss_leaders, priced_rules
from cartlens.params import DEFAULT_PARAMS, AnalysisParams
from cartlens.session import materialize


class AnalysisError(ValueError):
    """Raised in strict mode when a run yields no baskets, item sets or rules."""


class Analysis:
    """Lazily built, shared stages of one market-basket analysis.

    lines: order lines (order_id, item_name, price, quantity, order_item_id).
    params: thresholds, validated before any work.
    strict: raise AnalysisError for no baskets, no item sets, no rules at the
        confidence threshold, or no rules at the lift threshold; otherwise
        those stages are typed empty tables.
    """

    def __init__(self, lines: DataFrame, params: AnalysisParams = DEFAULT_PARAMS, strict: bool = False):
        self.params = params.validate()
        self.lines = lines
        self.strict = strict
        self.spark = lines.sparkSession

    # -- prices ---------------------------------------------------------------
    @cached_property
    def prices(self) -> DataFrame:
        """Per-item price facts, with the item's line count kept for the run summary."""
        return materialize(pricing.item_facts(self.lines))

    @cached_property
    def cutoff(self) -> DataFrame:
        """One row, column low_price_cutoff (null with no lines)."""
        return pricing.low_price_cutoff(self.prices, self.params.low_price_percentile)

    # -- baskets --------------------------------------------------------------
    @cached_property
    def order_sets(self) -> DataFrame:
        """Every order with its sorted distinct items; the one shuffle of lines by order."""
        return materialize(basket_ops.order_item_sets(self.lines))

    @property
    def baskets(self) -> DataFrame:
        return self.order_sets.where(F.size("items") >= 2)

    @cached_property
    def basket_count(self) -> int:
        n = self.baskets.count()
        if n == 0 and self.strict:
            raise AnalysisError("no multi-item orders: mining needs orders with at least two distinct items")
        return n

    # -- mining ---------------------------------------------------------------
    @cached_property
    def itemsets(self) -> DataFrame:
        # Each mining level is checkpointed inside; their union needs no copy.
        found = (
            itemsets.frequent_itemsets(
                self.baskets,
                self.params.min_support,
                self.params.length_cap,
                n_baskets=self.basket_count,
            )
        )
        if self.strict and found.isEmpty():
            raise AnalysisError("no frequent item sets: try a lower min_support")
        return found

    @cached_property
    def confident_rules(self) -> DataFrame:
        found = materialize(rules.association_rules(self.itemsets, self.params.min_confidence))
        if self.strict and found.isEmpty():
            raise AnalysisError("no association rules reach min_confidence: try a lower min_confidence")
        return found

    @cached_property
    def rules(self) -> DataFrame:
        """Rules passing both the confidence and the lift threshold (unrounded)."""
        kept = rules.filter_lift(self.confident_rules, self.params.min_lift)
        if self.strict and kept.isEmpty():
            raise AnalysisError("no association rules reach min_lift: try a lower min_lift")
        return kept

    # -- displayed tables -----------------------------------------------------
    @cached_property
    def itemset_table_full(self) -> DataFrame:
        return display.itemset_table(self.itemsets)

    @property
    def itemset_table(self) -> DataFrame:
        return self.itemset_table_full.select(*display.ITEMSET_TABLE_COLUMNS)

    @cached_property
    def rule_table_full(self) -> DataFrame:
        """Rule table with the side arrays kept for set-size filters."""
        return display.rule_table(self.rules)

    @property
    def rule_table(self) -> DataFrame:
        return self.rule_table_full.select(*display.RULE_TABLE_COLUMNS)

    @property
    def pair_rules(self) -> DataFrame:
        return display.pair_rules(self.rule_table_full).select(*display.RULE_TABLE_COLUMNS)

    @property
    def priced_rules(self) -> DataFrame:
        return priced_rules(self.rule_table_full, self.prices)

    @cached_property
    def loss_leaders(self) -> DataFrame:
        return loss_leaders(self.priced_rules, self.cutoff).select(*LOSS_LEADER_COLUMNS)

    # -- counts ---------------------------------------------------------------
    def line_counts(self) -> DataFrame:
        """One row: total_records, unique_orders, unique_categories of the lines.

        Derived from the per-item and per-order tables the run already holds, so
        the lines are not scanned again.
        """
        per_item = self.prices.agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("total_records"),
            F.count(F.lit(1)).alias("unique_categories"),
        )
        per_order = self.order_sets.agg(F.count(F.lit(1)).alias("unique_orders"))
        return per_item.crossJoin(per_order).select("total_records", "unique_orders", "unique_categories")

    # -- recommendations ------------------------------------------------------
    @property
    def rec_cross_sell(self) -> DataFrame:
        return recommend.rec_cross_sell(self.pair_rules)

    @property
    def rec_loss_leader(self) -> DataFrame:
        return recommend.rec_loss_leader(self.loss_leaders)

    @property
    def rec_bundle(self) -> DataFrame:
        return recommend.rec_bundle(self.pair_rules)

    @property
    def rec_inventory(self) -> DataFrame:
        return recommend.rec_inventory(self.itemset_table)

    @property
    def rec_multi_bundle(self) -> DataFrame:
        return recommend.rec_multi_bundle(self.itemset_table)

    @property
    def recommendations(self) -> DataFrame:
        return recommend.recommendations(
            self.rec_cross_sell, self.rec_loss_leader, self.rec_bundle, self.rec_inventory, self.rec_multi_bundle
        )

    # -- graph ----------------------------------------------------------------
    @property
    def rule_endpoints(self) -> DataFrame:
        return graph.rule_endpoints(self.pair_rules)

    @cached_property
    def hub_items(self) -> DataFrame:
        return graph.hub_items(self.rule_endpoints)

    @property
    def hub_rules(self) -> DataFrame:
        return graph.hub_rules(self.pair_rules, self.hub_items)

    @property
    def lift_matrix(self) -> DataFrame:
        return graph.lift_matrix(self.hub_rules)

    @cached_property
    def rule_graph_edges(self) -> DataFrame:
        return graph.rule_graph_edges(self.pair_rules, self.params.graph_limit)

    @property
    def item_degrees(self) -> DataFrame:
        return graph.item_degrees(self.rule_graph_edges)

    # -- profiles -------------------------------------------------------------
    @property
    def top_itemsets(self) -> DataFrame:
        return profiles.top_itemsets(self.itemset_table)

    @property
    def strongest_rule(self) -> DataFrame:
        return profiles.strongest_rule(self.rule_table)

    @property
    def metric_ranges(self) -> DataFrame:
        return profiles.metric_ranges(self.rule_table)

    @property
    def normalized_metrics(self) -> DataFrame:
        return profiles.normalized_metrics(self.rule_table)

    @property
    def lift_weighted_rules(self) -> DataFrame:
        return profiles.lift_weighted_rules(self.rule_table)

    # -- representative sample -------------------------------------------------
    @cached_property
    def rule_count(self) -> int:
        return self.rule_table_full.count()

    @cached_property
    def rule_bins(self) -> DataFrame:
        return sampling.rule_bins(self.rule_table)

    @cached_property
    def top_rules_per_bin(self) -> DataFrame:
        return materialize(sampling.top_rules_per_bin(self.rule_bins))

    @property
    def unsampled_rules(self) -> DataFrame:
        return sampling.unsampled_rules(self.rule_table, self.top_rules_per_bin)

    @cached_property
    def stride_sample(self) -> DataFrame:
        return sampling.stride_sample(self.unsampled_rules, self.top_rules_per_bin.count())

    @property
    def union_samples(self) -> DataFrame:
        return sampling.union_samples(self.top_rules_per_bin, self.stride_sample)

    @cached_property
    def representative_rules(self) -> DataFrame:
        if self.rule_count <= sampling.SAMPLE_SIZE:
            return sampling.representative_rules(self.rule_table, self.rule_count, None)
        return materialize(sampling.representative_rules(self.rule_table, self.rule_count, self.union_samples))

    @property
    def highlighted_rules(self) -> DataFrame:
        return sampling.highlighted_rules(self.representative_rules)

    @property
    def metric_correlation(self) -> DataFrame:
        return sampling.metric_correlation(self.representative_rules)

    # -- summaries --------------------------------------------------------------
    @property
    def itemset_sizes(self) -> DataFrame:
        return summary.itemset_sizes(self.itemset_table)

    @property
    def run_summary(self) -> DataFrame:
        return summary.run_summary(
            self.line_counts(),
            self.baskets,
            self.itemsets,
            self.rule_table,
            self.cutoff,
            self.loss_leaders,
            self.rule_graph_edges,
            self.itemset_sizes,
        )

    @property
    def findings_digest(self) -> DataFrame:
        return summary.findings_digest(
            self.itemset_table, self.itemset_sizes, self.rule_table, self.loss_leaders, self.cutoff
        )

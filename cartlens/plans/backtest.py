"""Testing recommendations on later orders: hide an item of a basket and see whether the rules bring it back.

Every item of every test basket is hidden once. The rules are applied to whole baskets
only once, without a copy for each hidden item, because hiding an item changes little:
rules that need it no longer apply, and it becomes an item that may be recommended.
Both can be read off the rules that the whole basket matches. Equal baskets are tried
once and count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.itemsets import frequent_itemsets
from cartlens.operators.joins import join_dimension
from cartlens.operators.ordering import exact_ratio
from cartlens.operators.rules import association_rules, filter_lift
from cartlens.params import DEFAULT_PARAMS, AnalysisParams
from cartlens.plans.applied import antecedents_held
from cartlens.session import materialize


def suggestions(rules: DataFrame, n_baskets: int) -> DataFrame:
    """(antecedent, item, strength): the best confidence with which an antecedent suggests an item.

    Confidences are brought back to the two counts behind them, so that equal ones tie exactly.
    """
    both = F.round(F.col("support") * n_baskets)
    strength = exact_ratio(both, F.round(both / F.col("confidence")))
    spread = rules.select("antecedent", F.explode("consequent").alias("item"), strength.alias("strength"))
    return spread.groupBy("antecedent", "item").agg(F.max("strength").alias("strength"))


def backtest(training: DataFrame, test: DataFrame, params: AnalysisParams = DEFAULT_PARAMS, first: int = 3) -> DataFrame:
    """(item_name, trials, answered, hits, hit_rate) of each item of the test baskets.

    Both tables hold order_id and items. Rules come from `training` alone. A trial is
    answered if anything is recommended, and a hit if the hidden item is among the
    `first` recommendations: highest confidence first, ties by name.
    """
    n = training.count()
    sets = frequent_itemsets(training, params.min_support, params.length_cap, n_baskets=n)
    rules = materialize(filter_lift(association_rules(sets, params.min_confidence), params.min_lift))
    baskets = materialize(test.groupBy("items").agg(F.min("order_id").alias("order_id"), F.count(F.lit(1)).alias("weight")))
    matched = join_dimension(
        antecedents_held(baskets.select("order_id", "items"), rules).select("order_id", "subset"),
        suggestions(rules, n).withColumnRenamed("antecedent", "subset"), "subset",
    )
    found = matched.groupBy("order_id").agg(F.collect_list(F.struct("subset", "item", "strength")).alias("found"))

    def trial(hidden):
        # A rule that suggests the hidden item never needs it.
        usable = F.filter("found", lambda s: ~F.array_contains(s["subset"], hidden) & ((s["item"] == hidden) | ~F.array_contains("items", s["item"])))
        own = F.array_max(F.transform(F.filter("found", lambda s: s["item"] == hidden), lambda s: s["strength"]))
        ahead = F.filter(usable, lambda s: (s["strength"] > own) | ((s["strength"] == own) & (s["item"] < hidden)))
        place = F.size(F.array_distinct(F.transform(ahead, lambda s: s["item"])))
        return F.struct(
            hidden.alias("item_name"),
            F.coalesce(F.size(usable) > 0, F.lit(False)).alias("answered"),
            F.coalesce(own.isNotNull() & (place < first), F.lit(False)).alias("hit"),
        )

    trials = baskets.join(found, "order_id", "left").select("weight", F.inline(F.transform("items", trial)))
    count = lambda which: F.coalesce(F.sum(F.when(F.col(which), F.col("weight"))), F.lit(0)).alias(which)
    counted = trials.groupBy("item_name").agg(F.sum("weight").alias("trials"), count("answered"), count("hit"))
    return counted.select("item_name", "trials", "answered", F.col("hit").alias("hits"), (F.col("hit") / F.col("trials")).alias("hit_rate"))

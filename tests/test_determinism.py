"""Results, positions included, do not depend on input order or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlens.plans.analysis import Analysis
from cartlens.sources.star import load_star
from tests.conftest import rows_of


def _tables(run):
    return {
        "rules": sorted(tuple(r) for r in run.rule_table.collect()),
        "itemsets": sorted(tuple(r) for r in run.itemset_table.collect()),
        "leaders": rows_of(run.loss_leaders),
        "bins": sorted(tuple(r) for r in run.rule_bins.collect()),
        "sample": sorted(tuple(r) for r in run.representative_rules.collect()),
    }


def test_shuffled_and_repartitioned_input_gives_identical_tables(spark, sf001):
    lines = load_star(spark, sf001)
    shuffled = lines.repartition(11).orderBy(F.rand(seed=3)).repartition(5)
    assert _tables(Analysis(lines)) == _tables(Analysis(shuffled))

"""cartlens: market-basket analytics on Spark.

Turns retail order data in several layouts into one table of order lines, mines
frequent item sets and association rules, ranks cheap items that draw other
purchases, and derives cross-sell, bundle and inventory recommendations, item
graphs, lift matrices and representative rule samples. Every step is a
DataFrame-to-DataFrame function that runs on Spark.
"""

from cartlens.params import DEFAULT_PARAMS, AnalysisParams

__all__ = ["AnalysisParams", "DEFAULT_PARAMS"]

"""Analysis parameters and their validation."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisParams:
    """The six knobs of an analysis run.

    min_support: least share of multi-item baskets for a frequent item set (> 0).
    min_confidence: least rule confidence, in (0, 1].
    min_lift: least rule lift (>= 1).
    low_price_percentile: percentile of item average prices that marks an item as
        cheap, in [1, 100].
    graph_limit: how many one-to-one rules become graph edges (> 0).
    max_len: largest item set size; 0 means no cap.
    """

    min_support: float = 0.003
    min_confidence: float = 0.30
    min_lift: float = 1.20
    low_price_percentile: float = 25.0
    graph_limit: int = 20
    max_len: int = 3

    def validate(self) -> AnalysisParams:
        if not self.min_support > 0:
            raise ValueError(f"min_support must be > 0, got {self.min_support}")
        if not 0 < self.min_confidence <= 1:
            raise ValueError(f"min_confidence must be in (0, 1], got {self.min_confidence}")
        if not self.min_lift >= 1:
            raise ValueError(f"min_lift must be >= 1, got {self.min_lift}")
        if not 1 <= self.low_price_percentile <= 100:
            raise ValueError(f"low_price_percentile must be in [1, 100], got {self.low_price_percentile}")
        if not (isinstance(self.graph_limit, int) and self.graph_limit > 0):
            raise ValueError(f"graph_limit must be a positive integer, got {self.graph_limit}")
        if not (isinstance(self.max_len, int) and self.max_len >= 0):
            raise ValueError(f"max_len must be an integer >= 0 (0 means no cap), got {self.max_len}")
        return self

    @property
    def length_cap(self) -> int | None:
        return self.max_len or None


DEFAULT_PARAMS = AnalysisParams()

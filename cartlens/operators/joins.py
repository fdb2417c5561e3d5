"""Joining a large fact table (order lines) to a dimension (products, catalogs, files).

Catalyst picks a broadcast side from file-size statistics, and a small sample
of order lines can look smaller than a joined dimension, which would broadcast
the growing fact table. Here the dimension is measured first: it is broadcast
only under a limit of rows and bytes, and beyond it both sides are shuffled by key, with the
dimension as the hash-build side. Adaptive execution then splits the fact
partition of a hot key (one product on a tenth of all lines) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows, and their bytes written as JSON, that may be broadcast to every executor.
DIMENSION_BROADCAST_ROWS = 500_000
DIMENSION_BROADCAST_BYTES = 64 << 20


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on,
    how: str = "inner",
    broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
) -> DataFrame:
    """fact JOIN dimension, never broadcasting the fact side.

    The size check reads at most broadcast_rows + 1 rows of the dimension, so a
    huge dimension is not counted in full just to learn that it is too big.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = dimension.limit(broadcast_rows + 1).agg(F.count(F.lit(1)), size).first()
    if rows <= broadcast_rows and (size or 0) <= DIMENSION_BROADCAST_BYTES:
        return fact.join(F.broadcast(dimension), on, how)
    return fact.hint("merge").join(dimension, on, how)

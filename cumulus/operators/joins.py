"""Joins whose small side is broadcast only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows.

    The row count is one cheap job over the small side. Beyond the limit the
    join is left to the planner, which shuffles both sides (and adaptive
    execution may still pick a broadcast from runtime sizes).
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)

"""Join helpers that only broadcast a side whose size is known to be small.

Unbounded sides are left to the planner: with adaptive execution on, Spark
measures the shuffled sizes at run time, turns a small side into a broadcast
join by itself, and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows we are willing to ship to every executor for a narrow (key, value) lookup:
# two short strings per row, so about 50 MB at the limit.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction.

    Use only where the bound is structural, e.g. five-character zip codes
    (at most 161,051 values) or one row per calendar day.
    """
    return F.broadcast(df)


def lookup_join(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "left",
                right_rows: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a lookup side, broadcasting it only when its counted size is under the limit.

    ``right_rows`` is an exact count the caller already has (for instance from
    key assignment); without it the planner decides at run time.
    """
    if right_rows is not None and right_rows <= max_broadcast_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)

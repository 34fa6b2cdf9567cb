"""Gap-free, ordered surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Here
the rows are range-partitioned on the sort key instead, sorted inside each
partition, and written to the shared folder together with their partition number
and their position in it.  Then

1. the rows per partition are counted (one small aggregate; at most one row per
   partition reaches the driver, which turns the counts into running offsets);
2. each row is numbered ``offset[partition] + position within partition``.

Both steps read what was written, so the partition borders, which Spark samples
anew whenever it plans a range partitioning, cannot change between them, and
numbers do not depend on anything cached in the session.

The sort must be a total order for the keys to be deterministic, so callers pass
a unique tie-breaker after the business ordering.  Because the range partitioner
samples the full composite key, a value shared by a third of all rows still
spreads over many partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import format_key
from martwright.session import stored

# bytes of stored input per range partition; sorted in memory, packed columns take some fifteen times as much
TARGET_PARTITION_BYTES = 32 * 1024 * 1024

_PART = "__key_part"
_POS = "__key_pos"
_BEFORE = "__key_before"


@dataclass
class Keyed:
    """A DataFrame with a key column, and its exact row count (known from the offsets)."""

    df: DataFrame
    rows: int


def _ordering(order_by: list[Column | str]) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for a frame, bounded by the size of the tables it scans.

    Without cost-based statistics a join is estimated as the product of its
    sides, so the sum of the leaf scans is the tighter bound for key-preserving
    lookups.  Returns None when no estimate is available.
    """
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        total = int(str(plan.stats().sizeInBytes()))
        leaves = plan.collectLeaves()
        leaf_sum = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
        return min(total, leaf_sum) if leaf_sum > 0 else total
    except Exception:
        return None


def range_partitions(df: DataFrame) -> int:
    """How many range partitions to sort ``df`` into: about 32 MB of input each.

    A small input gets one partition, which needs no sampling pass; an input
    with no usable estimate gets the session's shuffle width.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    if size is None or size >= 1 << 60:
        return width
    return max(1, math.ceil(size / TARGET_PARTITION_BYTES))


def add_rows_before(df: DataFrame, part_col: str, counts: dict[int, int], out_col: str) -> tuple[DataFrame, int]:
    """Add how many rows lie in the partitions before each row's own; also returns the number of all rows.

    ``counts`` has the rows of each partition, one entry for about 32 MB of
    data, so it is joined as a small table.
    """
    parts = sorted(counts)
    before = [0, *accumulate(counts[part] for part in parts)]
    if len(parts) < 2:
        return df.withColumn(out_col, F.lit(0).cast("long")), before[-1]
    kinds = {f.name: f.dataType for f in df.schema}
    offsets = df.sparkSession.createDataFrame(pa.table({part_col: parts, out_col: before[:-1]})).select(
        F.col(part_col).cast(kinds[part_col]).alias(part_col), out_col)
    return df.join(F.broadcast(offsets), part_col), before[-1]


def number_rows(df: DataFrame, order_by: list[Column | str], position_col: str = "position",
                partitions: int | None = None) -> Keyed:
    """Add ``position_col`` = 1..n in the given order (NULLs last), computed without one-task windows.

    Returns the numbered frame and the exact row count.
    """
    ordering = _ordering(order_by)
    ranged = df.repartitionByRange(partitions or range_partitions(df), *ordering).sortWithinPartitions(*ordering)
    # the low 33 bits of the generated id count the rows inside a partition
    located = stored(ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)), "numbered")
    counts = {r[0]: r[1] for r in located.groupBy(_PART).count().collect()}
    placed, rows = add_rows_before(located, _PART, counts, _BEFORE)
    return Keyed(placed.withColumn(position_col, F.col(_BEFORE) + F.col(_POS) + 1).drop(_PART, _POS, _BEFORE), rows)


def assign_ordered_keys(df: DataFrame, order_by: list[Column | str], prefix: str, key_col: str,
                        partitions: int | None = None) -> Keyed:
    """Add ``key_col`` = ``prefix`` + 8-digit position (1..n, no gaps) in the given order.

    ``order_by`` entries are column names (ascending, NULLs last) or sort
    expressions.  The key becomes the first column.
    """
    numbered = number_rows(df, order_by, "__position", partitions)
    keyed = numbered.df.withColumn(key_col, format_key(prefix, F.col("__position")))
    cols = [key_col] + [c for c in df.columns if c != key_col]
    return Keyed(keyed.select(*cols), numbered.rows)


def surrogate_keys_for(df: DataFrame, value_col: str, prefix: str, key_col: str) -> Keyed:
    """Key every distinct non-NULL value of one column by its rank in byte order."""
    distinct_values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    return assign_ordered_keys(distinct_values, [value_col], prefix, key_col)

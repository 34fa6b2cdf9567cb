"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled by
itself; each round a node takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Labels only decrease and stay
inside the component, so at the fixed point every node carries the smallest
node id of its component.  Pointer jumping shortens long chains, so the number
of rounds grows with the logarithm of the component diameter rather than the
diameter itself.

Each round is two joins and a grouped minimum (partial aggregation, so a node
with millions of neighbours is combined before the shuffle).  Labels are
written to the shared folder every round, so a lost executor only repeats
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.session import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has an edge; ``component`` is its smallest node id."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both = stored(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        offered = both.join(labels.select(F.col("node").alias("a"), F.col("label").alias("l")), "a").select(
            F.col("b").alias("node"), F.col("l").alias("label"))
        best = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jumped = stored(best.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce("label2", "label")).alias("label")), "labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))

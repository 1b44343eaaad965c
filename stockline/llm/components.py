"""Connected components of a link table of any size, as Spark joins.

Each round re-hangs every node on the smallest node it can see, first from the
larger side of its links and then from the smaller side. The number of rounds
grows with the logarithm of the longest path. Links stay distributed; only
a count reaches the driver, to see whether all components are settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rehang(links: DataFrame, smaller_side: bool) -> DataFrame:
    """One half round: links (node, parent) with parent < node."""
    both = links.select("node", F.col("parent").alias("seen"))
    if not smaller_side:
        both = both.union(links.select(F.col("parent").alias("node"), F.col("node").alias("seen")))
    lowest = both.groupBy("node").agg(F.least(F.min("seen"), F.col("node")).alias("lowest"))
    moved = both.join(lowest, "node")
    kept = F.col("seen") <= F.col("node") if smaller_side else F.col("seen") > F.col("node")
    hung = moved.where(kept).select(F.col("seen").alias("node"), F.col("lowest").alias("parent"))
    own = lowest.select("node", F.col("lowest").alias("parent"))
    return hung.union(own).where("parent < node").distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node hangs on one parent only, which hangs on none: then each component is a star."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        links.select("parent", F.lit(0), F.lit(1)))
    open_ends = ends.groupBy("end").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs > 1 - holds")
    return open_ends.agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    `links` has columns `a` and `b` of one orderable type. Returns (node,
    component) with the smallest node of the component; nodes whose links all
    lead to themselves, and nulls, do not appear. Works for an empty table.
    """
    current = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
               .where("a is not null and b is not null and a <> b").distinct().checkpoint())
    while not _is_settled(current):
        current = _rehang(_rehang(current, False), True).checkpoint()
    roots = current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return current.select("node", F.col("parent").alias("component")).union(roots)

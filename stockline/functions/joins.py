"""Join helpers that hold at any size of their sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.session import new_workspace
from stockline.sources.tables import materialize


def attach_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a (usually) small side without assuming that it is small.

    The small side is written once, so Spark knows its size in bytes. Below
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and ``big`` isn't
    shuffled; above it a shuffle join runs, whose skewed keys adaptive
    execution splits.
    """
    return big.join(materialize(small, new_workspace(small.sparkSession, "small")), on, how)


def null_safe_anti_join(new: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``new`` with no equal row in ``stored`` (nulls compare equal)."""
    cond = None
    for c in cols:
        eq = new[c].eqNullSafe(stored[c])
        cond = eq if cond is None else cond & eq
    return new.join(stored, cond, "left_anti")


def align_concat(frames: list[DataFrame], key: str) -> DataFrame:
    """Combine result frames that share a key column into one row per key.

    Equivalent to a chain of full outer joins on ``key`` keeping, for every
    column, the value of the first frame that has it — but done as one union
    and one aggregation (a single shuffle, however many frames), with
    ``min_by`` over the frame position so the choice is deterministic.
    """
    tagged = [f.withColumn("_frame", F.lit(i)) for i, f in enumerate(frames)]
    stacked = tagged[0]
    for f in tagged[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    value_cols = [c for c in stacked.columns if c not in (key, "_frame")]
    return stacked.groupBy(key).agg(*[
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_frame"))).alias(c) for c in value_cols
    ])

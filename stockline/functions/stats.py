"""Statistical column expressions and grouped fits.

* ``normal_cdf``: standard normal distribution function as a JVM expression
  (complementary error function, fractional error below 1.2e-7), so scoring
  needs no Python worker.
* ``yeo_johnson``: the Yeo-Johnson power transform.
* ``fit_yeo_johnson``: maximum-likelihood lambda per group by a grid that is
  refined twice; in every pass the tasks add up their own rows on Arrow batches,
  so a group holding a third of all rows never lands in one task.
* ``hash_fraction``: a stable pseudo-random number in [0, 1) from key columns,
  used for reproducible train/test splits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockline.functions.joins import attach_small
from stockline.session import new_workspace
from stockline.sources.tables import materialize

# Coefficients of the Chebyshev-fitted complementary error function
# (Numerical Recipes "erfcc"), innermost term last.
_ERFC_COEFFS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]


def erfc(x: Column) -> Column:
    a = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * a)
    poly = F.lit(_ERFC_COEFFS[-1])
    for coef in reversed(_ERFC_COEFFS[:-1]):
        poly = F.lit(coef) + t * poly
    ans = t * F.exp(-a * a + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) * erfc(-z / F.lit(math.sqrt(2.0)))


def yeo_johnson(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform of ``x`` with power ``lam``."""
    lam = lam.cast("double") if isinstance(lam, Column) else F.lit(float(lam))
    eps = 1e-12
    pos = F.when(F.abs(lam) > eps, (F.pow(x + 1.0, lam) - 1.0) / lam).otherwise(F.log1p(x))
    two = F.lit(2.0) - lam
    neg = F.when(F.abs(two) > eps, -(F.pow(F.lit(1.0) - x, two) - 1.0) / two).otherwise(-F.log1p(-x))
    return F.when(x >= 0, pos).otherwise(neg)


def inverse_yeo_johnson(y: Column, lam: float) -> Column:
    """Inverse of ``yeo_johnson`` for a fixed power (used to return predictions to scale)."""
    eps = 1e-12
    if abs(lam) > eps:
        pos = F.pow(y * lam + 1.0, 1.0 / lam) - 1.0
    else:
        pos = F.exp(y) - 1.0
    if abs(2.0 - lam) > eps:
        neg = F.lit(1.0) - F.pow(F.lit(1.0) - y * (2.0 - lam), 1.0 / (2.0 - lam))
    else:
        neg = F.lit(1.0) - F.exp(-y)
    return F.when(y >= 0, pos).otherwise(neg)


def hash_fraction(*cols: str | Column) -> Column:
    """Stable value in [0, 1) from the key columns (53 bits of xxhash64)."""
    h = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return h.cast("double") / F.lit(float(1 << 53))


def _power_sums(step: float, half: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task-side sums for one grid: per group and candidate power, the transformed values' first two moments.

    A row stands for ``_c`` equal values (one, without that column). Moments are taken around the transformed
    ``_low``, so equal values give exactly 0.
    """
    ks = np.arange(-half, half + 1)

    def transform(x: np.ndarray, lam: np.ndarray) -> np.ndarray:
        size, power = np.log1p(np.abs(x)), np.where(x >= 0, lam, 2.0 - lam)
        flat = np.abs(power) <= 1e-12
        return np.where(x >= 0, 1.0, -1.0) * np.where(flat, size, np.expm1(power * size) / np.where(flat, 1.0, power))

    def batch_rows(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        found = np.stack(list(sums.values()))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(list(sums), len(ks))), pa.array(np.tile(ks, len(sums)).astype(np.int32)),
             pa.array(found[:, 0].ravel()), pa.array(found[:, 1].ravel())], names=["_id", "_k", "_d", "_dd"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x, low, center = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_id", "_x", "_low", "_center"))
            count = batch.column("_c").to_numpy(zero_copy_only=False) if "_c" in batch.schema.names else np.ones(len(x))
            order = np.argsort(ids, kind="stable")
            ids, first = np.unique(ids[order], return_index=True)
            lam = center[order, None] + ks * step
            with np.errstate(all="ignore"):
                lows = transform(low[order][first, None], lam[first])
                d = transform(x[order, None], lam) - np.repeat(lows, np.diff(np.r_[first, len(x)]), axis=0)
                counted = d * count[order, None]
                found = np.stack([np.add.reduceat(counted, first), np.add.reduceat(counted * d, first)], axis=1)
            for group, values in zip(ids.tolist(), found, strict=True):
                sums[group] = sums[group] + values if group in sums else values
            if len(sums) > 10_000:  # a task's memory doesn't grow with the number of groups
                yield batch_rows(sums)
                sums = {}
        if sums:
            yield batch_rows(sums)

    return add_up


def _grid_pass(values: DataFrame, groups: DataFrame, group_cols: list[str], step: float, half: int,
               lo: float, hi: float) -> DataFrame:
    """The groups with ``_center`` moved to the best of the candidates _center + k * step (|k| <= half, inside [lo, hi])."""
    groups = materialize(groups, new_workspace(groups.sparkSession, "powers"))
    near = values.join(groups, group_cols).select("_id", "_x", "_c", "_low", "_center")
    sums = near.mapInArrow(_power_sums(step, half), "_id bigint, _k int, _d double, _dd double")
    n = F.col("_n")
    v = F.col("_dd") / n - F.pow(F.col("_d") / n, 2)
    lam = F.col("_center") + F.col("_k").cast("double") * F.lit(step)
    # Equal values have no spread at any power; the smallest candidate distance from 1 (no change) wins.
    spread = F.when(v > 0, -n / 2.0 * F.log(v) + (lam - 1.0) * F.col("_s"))
    found = sums.groupBy("_id", "_k").agg(F.sum("_d").alias("_d"), F.sum("_dd").alias("_dd")).join(groups, "_id")
    found = found.withColumn("_lam", lam).filter((F.col("_lam") >= lo - 1e-12) & (F.col("_lam") <= hi + 1e-12))
    best = found.withColumn("_llf", F.coalesce(spread, -F.abs(F.col("_lam") - 1.0))).groupBy("_id").agg(
        F.max_by("_lam", "_llf").alias("_best"))
    return groups.join(best, "_id").withColumn("_center", F.col("_best")).drop("_best")


def fit_powers(values: DataFrame, group_cols: list[str], lo: float = -5.0, hi: float = 5.0,
               points: int = 41, rounds: int = 3) -> DataFrame:
    """Per group: ``lambda`` maximising the Yeo-Johnson normal log-likelihood (population variance) in [lo, hi].

    ``values`` has a row for each value ``_x`` (a double, not null) that occurs ``_c`` times.

    The first pass scans ``points`` even candidates over [lo, hi]; each later
    pass scans as many candidates around the best value so far, on a grid
    (points - 1) / 2 times finer, so the search error after the last pass is
    half of the last step.
    """
    x = F.col("_x")
    groups = values.groupBy(*group_cols).agg(
        F.sum("_c").alias("_n"), F.min("_x").alias("_low"), F.sum(F.col("_c") * F.signum(x) * F.log1p(F.abs(x))).alias("_s"))
    groups = groups.select("*", F.monotonically_increasing_id().alias("_id"), F.lit((lo + hi) / 2.0).alias("_center"))
    half = (points - 1) // 2
    step = (hi - lo) / (points - 1)
    for _ in range(rounds):
        groups = _grid_pass(values, groups, group_cols, step, half, lo, hi)
        step = step / half
    return groups.select(*group_cols, F.coalesce("_center", F.lit(1.0)).alias("lambda"))


def fit_yeo_johnson(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group: the best power (``fit_powers``), and the mean and population deviation of the transformed values."""
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_x"), F.lit(1).alias("_c")).filter(F.col("_x").isNotNull())
    fitted = attach_small(values, fit_powers(values, group_cols), group_cols, how="inner")
    y = yeo_johnson(F.col("_x"), F.col("lambda"))
    return fitted.groupBy(*group_cols).agg(
        F.max("lambda").alias("lambda"),
        F.avg(y).alias("mean_transformed"),
        F.stddev_pop(y).alias("std_transformed"),
    )


def exact_quantiles(df: DataFrame, group_col: str, value_col: str, probs: list[float],
                    accuracy: int = 10000) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics
    (position (n - 1) p, 0-based). Returns one row per (group, p) with ``quantile``.

    Equal values are counted first, so a value that fills a whole group is one
    row. An approximate quantile then brackets each target (its rank error is at
    most n / accuracy), and only the distinct values inside the bracket are put
    in order. One aggregation gives what lies below the bracket and the nearest
    value on each side of it.
    """
    values = df.select(F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = values.groupBy("_g", "_v").agg(F.count("*").alias("_c"))
    margin = 3.0 / accuracy
    cuts = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    targets = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("_cuts")[2 * i].alias("lo"), F.col("_cuts")[2 * i + 1].alias("hi"))
                        for i, p in enumerate(probs)])
    brackets = (values.groupBy("_g").agg(F.count("*").alias("_n"), F.percentile_approx("_v", cuts, accuracy).alias("_cuts"))
                .select("_g", "_n", F.inline(targets)))
    placed = attach_small(counts, brackets, ["_g"], how="inner")
    v, below, above = F.col("_v"), F.col("_v") < F.col("lo"), F.col("_v") > F.col("hi")
    around = placed.groupBy("_g", "p").agg(
        F.sum(F.when(below, F.col("_c")).otherwise(0)).alias("_below"),
        F.max(F.when(below, v)).alias("_previous"), F.min(F.when(above, v)).alias("_next"))
    inside = placed.filter(~below & ~above).withColumn(
        "_upto", F.sum("_c").over(Window.partitionBy("_g", "p").orderBy("_v")))
    position = (F.col("_n") - 1) * F.col("p")
    ranked = inside.join(around, ["_g", "p"]).withColumn("_last", F.col("_below") + F.col("_upto") - 1)

    def at(rank: Column) -> Column:
        """The value at a 0-based rank."""
        covers = (rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_c"))
        outside = F.max(F.when(rank < F.col("_below"), F.col("_previous")).otherwise(F.col("_next")))
        return F.coalesce(F.max(F.when(covers, v)), outside)

    ranked = ranked.withColumn("_floor", F.floor(position)).withColumn("_ceil", F.ceil(position))
    picked = ranked.groupBy("_g", "p", "_n", "_floor", "_ceil").agg(
        at(F.col("_floor")).alias("_v1"), at(F.col("_ceil")).alias("_v2"))
    return picked.select(F.col("_g").alias(group_col), "p",
                         (F.col("_v1") + (position - F.col("_floor")) * (F.col("_v2") - F.col("_v1"))).alias("quantile"))

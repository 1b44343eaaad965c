"""Per-part time-series measures over the in-row monthly columns.

A part's whole series lives in one row (the wide extract), so no measure needs a
shuffle or a window, whatever the number of parts.  Trend, volatility and months
without sale are row expressions; the matrix profile is computed on Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def clip_negative(c: Column) -> Column:
    """Negative values become 0; null stays null (``greatest`` would turn null into 0)."""
    return F.when(c < 0, F.lit(0)).otherwise(c)


def null_safe_sum(cols: list[Column]) -> Column:
    """Horizontal sum with nulls counting as 0."""
    return _sum([F.coalesce(c, F.lit(0)) for c in cols])


def months_without_sale(active: list[Column], all_months: list[Column], reported: Column) -> Column:
    """Months since the last sale, reconciled with the dealer system's figure.

    computed = zero months counted back from the last active month (negative
    sales count as 0, a null month ends the run, all zero gives L).
    A reported value above L wins; a series with no sale in any month gives L.
    """
    n = len(active)
    zero_flags = F.array(*[F.coalesce(clip_negative(c) == 0, F.lit(False)) for c in reversed(active)])
    first_non_zero = F.array_position(zero_flags, False)
    computed = F.when(first_non_zero == 0, F.lit(n)).otherwise(first_non_zero - 1)
    total = _sum([F.coalesce(F.when(c > 0, c), F.lit(0)) for c in all_months])
    return (
        F.when(reported > n, reported)
        .when(total == 0, F.lit(n))
        .otherwise(computed)
        .cast("bigint")
    )


def ols_slope(ys: list[Column]) -> Column:
    """Least-squares slope of y on x = 0..n-1 (closed form)."""
    n = len(ys)
    x_mean = (n - 1) / 2.0
    sxx = sum((i - x_mean) ** 2 for i in range(n))
    return _sum([F.lit(i - x_mean) * c.cast("double") for i, c in enumerate(ys)]) / F.lit(sxx)


def coefficient_of_variation(ys: list[Column]) -> Column:
    """Sample standard deviation over mean; 0 when the mean is 0."""
    n = len(ys)
    mean = _sum([c.cast("double") for c in ys]) / F.lit(float(n))
    var = _sum([(c - mean) * (c - mean) for c in ys]) / F.lit(float(n - 1))
    return F.when(mean == 0, F.lit(0.0)).otherwise(F.sqrt(var) / mean)


def recent_slope(ys: list[Column]) -> Column:
    """Slope over the last three points: (y[-1] - y[-3]) / 2."""
    return (ys[-1] - ys[-3]).cast("double") / F.lit(2.0)


SCORES = ["seasonality_strength", "consistency", "anomaly_score", "recurrence_score"]


def _profile_scores(window: int, exclusion: int) -> Callable[..., pa.Array]:
    """A function from monthly columns to the four seasonality scores of each row.

    For every window start i, p_i is the smallest z-normalised Euclidean distance
    sqrt(2 m (1 - r)) to a window j with |i - j| > exclusion.  Two constant
    windows are at distance 0, a constant and a varying one at sqrt(m).
    Window starts without an admissible partner are left out.
    """
    def profile(ys: list[np.ndarray]) -> list[np.ndarray]:
        m, starts = window, range(len(ys) - window + 1)
        centred = []
        for i in starts:
            mean = sum(ys[i + 1:i + m], ys[i]) / m
            centred.append([y - mean for y in ys[i:i + m]])
        squares = [sum(c * c for c in cs) for cs in centred]
        nearest: dict[int, np.ndarray] = {}
        for i in starts:
            for j in starts[i + exclusion + 1:]:
                r = sum(a * b for a, b in zip(centred[i], centred[j], strict=True)) / np.sqrt(squares[i] * squares[j])
                flat_i, flat_j = squares[i] == 0, squares[j] == 0
                distance = np.sqrt(np.fmax(0.0, 2.0 * m * (1.0 - r)))
                distance = np.where(flat_i & flat_j, 0.0, np.where(flat_i | flat_j, math.sqrt(m), distance))
                for k in (i, j):
                    nearest[k] = np.minimum(nearest[k], distance) if k in nearest else distance
        if not nearest:
            return [np.zeros(len(ys[0]))] * 4
        p = [nearest[k] for k in sorted(nearest)]
        mean = sum(p) / len(p)
        deviation = np.sqrt(sum((x - mean) * (x - mean) for x in p) / len(p))
        variation = np.where(mean == 0, 0.0, deviation / mean)
        ordered = np.sort(np.stack(p), axis=0)
        half = len(p) // 2
        median = ordered[half] if len(p) % 2 else (ordered[half - 1] + ordered[half]) / 2.0
        return [1.0 / (ordered[0] + 0.1), 1.0 / (variation + 0.1), ordered[-1], (ordered < median).sum(axis=0) / len(p)]

    def scores(*months: pa.Array) -> pa.Array:
        ys = [month.cast(pa.float64()).to_numpy(zero_copy_only=False) for month in months]
        with np.errstate(all="ignore"):
            return pa.StructArray.from_arrays([pa.array(s) for s in profile(ys)], names=SCORES)

    return scores


def matrix_profile_scores(df: DataFrame, series: list[str], all_months: list[str], window: int = 12,
                          exclusion: int = 3) -> DataFrame:
    """Add seasonality_strength, consistency, anomaly_score, recurrence_score from the series' matrix profile.

    Parts with no positive sale in ``all_months`` get 0 for all four.  The
    hundreds of sums per part run on whole Arrow batches: as column expressions
    they make one method too long for the JVM to compile.
    """
    no_sales = null_safe_sum([F.greatest(F.col(c), F.lit(0)) for c in all_months]) == 0
    found = F.arrow_udf(_profile_scores(window, exclusion), ", ".join(f"{name} double" for name in SCORES))(*[F.col(c) for c in series])
    return df.withColumn("_mp", found).withColumns(
        {name: F.when(no_sales, F.lit(0.0)).otherwise(F.col(f"_mp.{name}")) for name in SCORES}).drop("_mp")

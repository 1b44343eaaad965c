import math

import numpy as np
from pyspark.sql import functions as F

from stockline.functions.series import coefficient_of_variation, matrix_profile_scores, ols_slope, recent_slope

COLS = [f"y{i}" for i in range(20)]


def _frame(spark, series):
    rows = [(i, *[int(v) for v in s]) for i, s in enumerate(series)]
    return spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} bigint" for c in COLS))


def brute_force_scores(y, m=12, excl=3):
    y = np.asarray(y, dtype=float)
    if not (y > 0).any():
        return [0.0, 0.0, 0.0, 0.0]
    windows = [y[i:i + m] for i in range(len(y) - m + 1)]

    def dist(a, b):
        sa, sb = a.std(), b.std()
        if sa == 0 and sb == 0:
            return 0.0
        if sa == 0 or sb == 0:
            return math.sqrt(m)
        r = np.corrcoef(a, b)[0, 1]
        return math.sqrt(max(0.0, 2 * m * (1 - r)))

    n = len(windows)
    d = np.full((n, n), np.inf)
    for i in range(n):
        for j in range(i + excl + 1, n):
            d[i, j] = d[j, i] = dist(windows[i], windows[j])
    p = d.min(axis=1)
    mean = p.mean()
    cv = 0.0 if mean == 0 else p.std() / mean
    return [1 / (p.min() + 0.1), 1 / (cv + 0.1), p.max(), float((p < np.median(p)).mean())]


def test_trend_volatility_closed_forms(spark):
    series = [list(range(20)), [3] * 20, [0] * 20, [0] * 17 + [1, 0, 5]]
    df = _frame(spark, series)
    ys = [F.col(c) for c in COLS]
    out = df.orderBy("id").select(ols_slope(ys).alias("t"), coefficient_of_variation(ys).alias("v"),
                                  recent_slope(ys).alias("r")).collect()
    assert abs(out[0].t - 1.0) < 1e-12
    assert out[1].t == 0 and out[1].v == 0 and out[2].v == 0
    assert out[3].r == 2.0
    y = np.array(series[3], dtype=float)
    assert abs(out[3].v - y.std(ddof=1) / y.mean()) < 1e-12
    assert abs(out[3].t - np.polyfit(np.arange(20), y, 1)[0]) < 1e-12


def test_matrix_profile_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    series = [rng.integers(0, 9, 20) for _ in range(12)]
    series += [np.array([0] * 19 + [4]), np.array([2] * 20), np.zeros(20, dtype=int),
               np.array([1, 0] * 10), np.array([0] * 10 + [5] * 10)]
    df = _frame(spark, series)
    out = matrix_profile_scores(df, COLS, COLS).orderBy("id").collect()
    for s, r in zip(series, out):
        got = [r.seasonality_strength, r.consistency, r.anomaly_score, r.recurrence_score]
        assert np.allclose(got, brute_force_scores(s), rtol=1e-9, atol=1e-9), (list(s), got, brute_force_scores(s))


def test_matrix_profile_is_computed_on_batches(spark):
    """As column expressions its sums make a method that the JVM only interprets."""
    plan = matrix_profile_scores(_frame(spark, [range(20)]), COLS, COLS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1

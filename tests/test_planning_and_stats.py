import math

import numpy as np
from pyspark.sql import functions as F

from stockline.functions.stats import fit_yeo_johnson, normal_cdf, yeo_johnson
from stockline.operators.planning import part_status, reorder_plan


def test_status_grid(spark):
    rows = [(m, d) for m in [0, 3, 4, 6, 7, 12, 13, None] for d in [0.74, 0.75, None]]
    df = spark.createDataFrame(rows, "m bigint, d double")
    got = {(r.m, r.d): r.s for r in df.select("m", "d", part_status(F.col("m"), F.col("d")).alias("s")).collect()}
    for (m, d), s in got.items():
        if m is not None and m <= 3 and d is not None and d >= 0.75:
            assert s == "essential"
        elif m is not None and 4 <= m <= 6:
            assert s == "active"
        elif m is not None and m > 12:
            assert s == "obsolete"
        else:
            assert s == "idle"


def test_normal_cdf_accuracy(spark):
    zs = [-8.0, -3.0, -1.0, -0.1, 0.0, 0.6744897501960817, 1.5, 4.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf(F.col("z"))).collect()]
    for z, g in zip(zs, got):
        assert abs(g - 0.5 * math.erfc(-z / math.sqrt(2))) < 2e-7


def _llf(x, lam):
    y = np.where(x >= 0, ((x + 1) ** lam - 1) / lam if abs(lam) > 1e-12 else np.log1p(x), 0.0)
    return -len(x) / 2 * np.log(y.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_yeo_johnson_fit_matches_fine_grid(spark):
    rng = np.random.default_rng(3)
    groups = {1: rng.lognormal(0.0, 0.8, 400), 2: rng.gamma(2.0, 1.5, 300), 3: np.array([0.5, 0.5, 2.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g bigint, x double")
    fit = {r.g: r for r in fit_yeo_johnson(df, ["g"], "x").collect()}
    coarse = np.linspace(-5, 5, 2001)
    for g, x in groups.items():
        best = coarse[np.argmax([_llf(x, lam) for lam in coarse])]
        fine = np.linspace(max(-5, best - 0.01), min(5, best + 0.01), 2001)
        best = fine[np.argmax([_llf(x, lam) for lam in fine])]
        assert abs(fit[g]["lambda"] - best) < 1e-3, (g, fit[g]["lambda"], best)
        y = ((x + 1) ** fit[g]["lambda"] - 1) / fit[g]["lambda"]
        assert abs(fit[g].mean_transformed - y.mean()) < 1e-9
        assert abs(fit[g].std_transformed - y.std()) < 1e-9


def test_yeo_johnson_negative_branch(spark):
    df = spark.createDataFrame([(-2.0,), (3.0,)], "x double")
    got = [r[0] for r in df.select(yeo_johnson(F.col("x"), F.lit(0.5))).collect()]
    assert abs(got[0] - (-((3.0 ** 1.5 - 1) / 1.5))) < 1e-12
    assert abs(got[1] - ((4.0 ** 0.5 - 1) / 0.5)) < 1e-12


def test_reorder_plan_rules(spark):
    rows = [(1, "a", 365, 1.0, 0), (1, "b", 730, 0.5, 2), (1, "c", 100, 0.9, 8), (1, "d", 50, 0.2, 12),
            (2, "e", 365, 1.0, 1)]
    df = spark.createDataFrame(rows, "dealer_id bigint, part_number string, rolling_12m_sales bigint, demand double, "
                                     "months_no_sale bigint")
    out = {r.part_number: r for r in reorder_plan(df).collect()}
    daily = np.array([365 / 365 * 1.0, 730 / 365 * 0.5, 100 / 365 * 0.9, 50 / 365 * 0.2])
    sigma = daily.std(ddof=1)
    z = 0.6744897501960817
    expected_a = int(z * (sigma / 365 * math.sqrt(50) + daily[0] * 80 / math.sqrt(12)))
    assert out["a"].safety_stock == expected_a
    assert out["a"].reorder_point == int(daily[0] * 50 + expected_a)
    assert out["c"].safety_stock == 0 and out["c"].reorder_point == int(daily[2] * 50)
    assert out["d"].safety_stock == 0 and out["d"].reorder_point == 0
    assert out["e"].safety_stock is None and out["e"].reorder_point is None


def test_exact_quantiles_match_numpy(spark):
    from stockline.functions.stats import exact_quantiles

    rng = np.random.default_rng(1)
    groups = {"a": rng.normal(size=20001), "b": np.round(rng.gamma(2, 3, size=3000), 2), "c": np.array([5.0]),
              "d": np.array([1.0, 2.0]), "e": np.array([3.0, 3.0, 3.0, 7.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.5, 0.25, 0.75]
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "g", "v", probs, accuracy=500).collect()}
    for g, vals in groups.items():
        for p in probs:
            assert abs(got[(g, p)] - np.quantile(vals, p)) < 1e-12, (g, p)

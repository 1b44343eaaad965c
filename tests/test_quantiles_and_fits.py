"""Exact quantiles and the power-transform fit on columns with many equal values."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockline.functions.stats import _power_sums, exact_quantiles, fit_powers, fit_yeo_johnson

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("accuracy", [100, 10000])
def test_quantiles_equal_numpy(spark, accuracy):
    rng = np.random.default_rng(3)
    groups = {
        "same": np.zeros(4000), "few": rng.integers(0, 3, 3000).astype(float), "real": rng.normal(size=5000),
        "mostly": np.r_[np.zeros(2999), rng.normal(size=1001)], "one": np.array([7.0]), "two": np.array([1.0, 2.0]),
    }
    rows = spark.createDataFrame([(g, float(x)) for g, v in groups.items() for x in v] + [("few", None), ("none", None)], "g string, v double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(rows, "g", "v", PROBS, accuracy).collect()}
    assert got == pytest.approx({(g, p): np.quantile(v, p) for g, v in groups.items() for p in PROBS})


def test_equal_values_are_counted_before_they_are_ordered(spark):
    """So a value held by all rows is one row for the task that puts values in order."""
    rows = spark.range(1000).selectExpr("id % 2 AS g", "0D * id AS v")
    plan = exact_quantiles(rows, "g", "v", [0.5])._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[_g#\d+L?, _v#\d+\]", plan[plan.index("Window"):])


def test_every_group_has_a_fit(spark):
    rows = spark.createDataFrame([(1, 5.0), (2, 3.0), (2, 3.0), *[(3, float(x * x)) for x in range(30)]], "d int, x double")
    got = {r.d: r for r in fit_yeo_johnson(rows, ["d"], "x").collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].std_transformed == pytest.approx(0, abs=1e-9) == got[2].std_transformed and got[3].std_transformed > 0
    assert -5 <= got[1]["lambda"] <= 5 and 0 < got[3]["lambda"] < 1


def test_tasks_add_up_their_rows_for_each_power():
    """A task hands on one row per group and power, however many rows and batches it reads."""
    rng = np.random.default_rng(5)
    ids, x = rng.integers(0, 3, 5000), rng.normal(size=5000)
    low = np.array([x[ids == g].min() for g in range(3)])[ids]
    batch = pa.RecordBatch.from_arrays([pa.array(v) for v in (ids, x, low, np.full(5000, 1.0))], names=["_id", "_x", "_low", "_center"])
    found = pa.Table.from_batches(_power_sums(0.5, 2)([batch.slice(0, 1200), batch.slice(1200)])).to_pylist()
    assert sorted((r["_id"], r["_k"]) for r in found) == [(g, k) for g in range(3) for k in range(-2, 3)]
    for r in found:
        if r["_k"] == 0:  # power 1 changes nothing
            away = (x - low)[ids == r["_id"]]
            assert (r["_d"], r["_dd"]) == pytest.approx((away.sum(), (away ** 2).sum()))


def test_power_of_counted_values(spark):
    """A value with its number of occurrences counts as much as its repeats."""
    rng = np.random.default_rng(4)
    values = np.repeat(np.round(rng.lognormal(size=60), 1), rng.integers(1, 9, 60)).tolist()
    rows = spark.createDataFrame([("g", v, 1) for v in values], "g string, _x double, _c bigint")
    counted = rows.groupBy("g", "_x").agg(F.sum("_c").alias("_c"))
    found = [fit_powers(x, ["g"]).first()["lambda"] for x in (rows, counted)]
    assert counted.count() < len(values) and found[0] == pytest.approx(found[1], abs=1e-9)

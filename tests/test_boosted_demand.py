"""Boosted trees for sales counts: contributions against their definition, and forecasts on made-up sales."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockline.operators.boosted_demand import (
    BoostedTrees,
    BoostSettings,
    explain_forecasts,
    fit_boosted_trees,
    load_boosted_trees,
    save_boosted_trees,
)

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up parts: sales depend on a and b together, c is noise.
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, (4000, 3)).round(1)
    label = rng.poisson(np.where(x[:, 0] > 5, 2 + 3 * x[:, 1], 4)).astype(float)
    return spark.createDataFrame(np.c_[x, label].tolist(), "a double, b double, c double, label double")


@pytest.fixture(scope="module")
def model(sales, tmp_path_factory):
    return fit_boosted_trees(sales, NAMES, str(tmp_path_factory.mktemp("rounds")), BoostSettings(trees=10, depth=3, rate=0.4))


def known_value(model, row, known):
    """Expected logarithm when only the features in `known` are given."""
    total = model.start
    for leaf in model.leaves:
        part = leaf.value
        for name, (low, high, share) in leaf.conditions.items():
            part *= low < row[name] <= high if name in known else share
        total += part
    return total


def test_contributions_are_shapley_values(sales, model):
    rows = explain_forecasts(sales.limit(40), model).collect()
    for r in rows:
        got = {x.feature: x.attribution for x in r.attributions}
        assert list(got) == NAMES
        for name in NAMES:
            others = [x for x in NAMES if x != name]
            expected = sum(factorial(k) * factorial(2 - k) / 6 * (known_value(model, r, {*s, name}) - known_value(model, r, set(s)))
                           for k in range(3) for s in combinations(others, k))
            assert got[name] == pytest.approx(expected, abs=1e-9)
        assert r.base_value + sum(got.values()) == pytest.approx(np.log(r.predicted)) == pytest.approx(known_value(model, r, set(NAMES)))


def test_shares_are_those_of_training_rows(sales, model):
    # The mean forecast over training rows with nothing known is what the leaves hold on average.
    rows = explain_forecasts(sales, model).select(F.avg(F.log("predicted")), F.avg("predicted"), F.avg("label")).first()
    assert rows[1] == pytest.approx(rows[2], rel=0.1)
    assert all(0 < share <= 1 for leaf in model.leaves for *_, share in leaf.conditions.values())


def test_forecasts_follow_the_sales(spark, sales, model, scratch):
    save_boosted_trees(spark, model, BoostSettings(), f"{scratch}/model")
    assert load_boosted_trees(spark, f"{scratch}/model") == model
    error = explain_forecasts(sales, model).select(F.avg(F.pow(F.col("predicted") - F.col("label"), 2)), F.var_pop("label")).first()
    assert error[0] < 0.3 * error[1]


def test_nothing_sold(spark, scratch):
    rows = spark.createDataFrame([(1.0, 0.0)] * 3, "a double, label double")
    model = fit_boosted_trees(rows, ["a"], scratch)
    assert model == BoostedTrees(["a"], model.start, []) and explain_forecasts(rows, model).first().predicted < 1e-5
    assert explain_forecasts(rows.limit(0), model).collect() == []

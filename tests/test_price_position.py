"""Price summaries: merged quantiles stay within the stated share of positions."""

import math

import numpy as np

from stockline.operators.price_position import merged_quantiles, price_position, summarise_prices


def test_positions_after_merging(spark, scratch):
    rng = np.random.default_rng(8)
    # Made-up prices: a large dealer with many equal ones, a middling one and one with a single part.
    prices = {1: np.r_[rng.lognormal(3, 1, 6000).round(2), np.full(4000, 9.99)], 2: rng.lognormal(4, 0.5, 3000).round(2), 3: np.array([7.0])}
    rows = [(dealer, "Brake pad", float(x)) for dealer, some in prices.items() for x in some] + [(3, None, 1.0), (3, "Clip", None), (4, "Clip x", 2.0)]
    parts = spark.createDataFrame(rows, "dealer_id bigint, description string, price double")
    got = {(r.dealer_id, r.category.lower()): r for r in price_position(parts, f"{scratch}/summaries").collect()}
    assert set(got) == {(1, "brake"), (2, "brake"), (3, "brake"), (4, "clip")}

    def near(price, values, share):
        values = np.sort(values)
        first, last = np.searchsorted(values, price) + 1, np.searchsorted(values, price, side="right")
        target, slack = math.ceil(len(values) * share), len(values) / 500
        return first <= last and first - slack <= target <= last + slack

    everything = np.concatenate(list(prices.values()))
    for dealer, some in prices.items():
        r = got[dealer, "brake"]
        assert (r.parts, r.all_parts) == (len(some), len(everything))
        assert near(r.median_price, some, 0.5) and near(r.p75_price, some, 0.75)
        assert near(r.all_median_price, everything, 0.5) and near(r.all_p75_price, everything, 0.75)
    assert max(len(r.prices) for r in summarise_prices(parts).collect()) <= 1001


def test_small_groups_are_exact(spark):
    rows = [(d, "clip", float(x)) for d in range(3) for x in range(d, 40, 3)]
    parts = spark.createDataFrame(rows, "dealer_id bigint, description string, price double")
    r = merged_quantiles(summarise_prices(parts), ["category"]).first()
    assert (r.parts, r.median_price, r.p75_price) == (40, 19.0, 29.0)

"""Whole inventory build on generated tables: model laws, scores, star tables and reports."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockline.operators.star import STAR_TABLES, quality_report
from stockline.plans import assistant_jobs, catalog_jobs, inventory_jobs


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return inventory_jobs.inventory_run(spark, os.path.join(data_dir, "sf0.01"))


def test_demand_model_laws(run):
    preds = run.demand_model.predictions.toPandas()
    assert (preds.predicted > 0).all()
    share = (preds.split == "test").mean()
    assert abs(share - 0.3) <= 0.01
    test, train = preds[preds.split == "test"], preds[preds.split == "train"]
    sse = ((test.actual - test.predicted) ** 2).sum()
    mean_model_sse = ((test.actual - train.actual.mean()) ** 2).sum()
    assert sse < mean_model_sse


def test_attribution_sums_to_log_prediction(spark, run):
    model = run.demand_model
    attr = assistant_jobs.demand_attribution(spark, run.tables_dir).groupBy("dealer_id", "part_number").agg(
        F.sum("attribution").alias("s"))
    preds = model.pipeline.transform(run.features.filter(F.col("months_no_sale") < 12).dropna(
        subset=model.features)).select("dealer_id", "part_number", "prediction")
    joined = attr.join(preds, ["dealer_id", "part_number"]).toPandas()
    assert len(joined) > 0
    lhs = model.base_value + joined.s
    assert np.allclose(lhs, np.log(joined.prediction), rtol=1e-6, atol=1e-9)


def test_demand_scores(run):
    d = run.demand.toPandas()
    assert d.demand.between(0, 1).all()
    assert (d[d.months_no_sale >= 12].demand == 0).all()
    for _, g in d[d.months_no_sale < 12].groupby("dealer_id"):
        g = g.sort_values(["attribution_total", "demand"])
        assert (np.diff(g.demand.values) >= -1e-12).all()


def test_star_tables_pass_checks(run):
    star = run.star
    assert set(star) == set(STAR_TABLES)
    checks = {r.check_name: r.violations for r in quality_report(star).collect()}
    assert len(checks) == 10
    for name in ["parts_key", "sales_key", "foreign_key", "price_positive", "status_domain", "risk_range"]:
        assert checks[name] == 0, name
    n = run.cleaned.count()
    assert star["sales"].count() == 20 * n and star["parts"].count() == n


def test_status_and_reorder_consistent(spark, run):
    scored = run.scored.toPandas()
    ess = scored[scored.part_status == "essential"]
    assert ((ess.months_no_sale <= 3) & (ess.demand >= 0.75)).all()
    old = scored[scored.months_no_sale >= 12]
    assert (old.reorder_point == 0).all()


def test_reports_run_over_whole_tables(spark, run):
    tables = run.tables_dir
    perf = inventory_jobs.performance_summary(spark, tables).toPandas()
    assert len(perf) == run.cleaned.select("dealer_id").distinct().count()
    top = inventory_jobs.top_profit_brands_fewest_obsolete(spark, tables).toPandas()
    assert top.fewest_obsolete.sum() == 1 and list(top["rank"]) == list(range(1, len(top) + 1))
    hist = inventory_jobs.demand_histogram(spark, tables).toPandas()
    assert len(hist) == 50 and hist.part_count.sum() == (run.demand.toPandas().demand > 0).sum()
    near = assistant_jobs.table_description_retrieval(spark, tables).toPandas()
    assert set(near.groupby("query_id").size()) == {3}
    fits = catalog_jobs.bulk_upload_star(spark, tables)
    assert fits.count() > 0


def test_pseudonymise_round_trip(spark, run):
    from stockline.operators.reports import pseudonymise, reveal

    rows, mapping = pseudonymise(run.cleaned, run.table("dealers"))
    back = reveal(rows, mapping, "part_hash")
    joined = back.join(run.cleaned.select("dealer_id", "part_number", "quantity"),
                       (back.dealer_id == run.cleaned.dealer_id) & (back.part_hash_value == run.cleaned.part_number))
    assert joined.count() == run.cleaned.count()
    assert not math.isnan(rows.count())


def test_price_model_beats_the_median(spark, run):
    preds = assistant_jobs.price_model_training(spark, run.tables_dir).toPandas()
    assert (preds.predicted_price > 0).all()
    train, test = preds[preds.split == "train"], preds[preds.split == "test"]
    assert abs(len(test) / len(preds) - 0.3) <= 0.01
    mape = (abs(test.price - test.predicted_price) / test.price).mean()
    median_mape = (abs(test.price - train.price.median()) / test.price).mean()
    assert mape < median_mape
    gaps = assistant_jobs.price_gap_outliers(spark, run.tables_dir).toPandas()
    assert ((gaps.price_diff > 50) & (gaps.months_no_sale > 6)).all()
    assert np.allclose(gaps.percent_error, gaps.price_diff / gaps.price * 100)

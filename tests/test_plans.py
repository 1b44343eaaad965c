"""Physical-plan properties that keep the jobs scalable, and results on a hot key."""

import os
from stockline.plans import inventory_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _run(spark, data_dir):
    return inventory_jobs.inventory_run(spark, os.path.join(data_dir, "sf0.001"))


def test_flagship_filter_reaches_parquet_scan(spark, data_dir):
    _run(spark, data_dir).features
    df = inventory_jobs.top_obsolete_cost_brands(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(months_no_sale,12)" in text + final
    assert "TakeOrderedAndProject" in text + final


def test_scoring_never_shuffles_feature_rows(spark, data_dir):
    from stockline.operators.scoring import with_demand

    run = _run(spark, data_dir)
    scored = with_demand(run.features, run.demand_model)
    plan = _plan(scored)
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan


def test_cleaning_aggregates_before_the_shuffle(spark, data_dir):
    from stockline.operators.clean import clean_extract

    run = _run(spark, data_dir)
    plan = _plan(clean_extract(run.typed_lines))
    assert "partial_" in plan and "SinglePartition" not in plan

"""An extract as it was a month ago, and how demand moved since."""

import datetime as dt

from pyspark.sql import functions as F

from stockline.operators.snapshots import demand_drift, lines_as_seen
from stockline.plans import inventory_jobs as jobs


def test_drift_of_made_up_parts(spark):
    schema = "dealer_id long, part_number string, months_no_sale long, demand double"
    before = spark.createDataFrame([(1, "a", 11, 0.5), (1, "b", 0, 0.2), (1, "gone", 3, 0.9), (2, "a", 1, 0.1)], schema)
    after = spark.createDataFrame([(1, "a", 12, 0.0), (1, "b", 0, 0.5), (1, "new", 0, 0.9), (3, "a", 1, 0.1)], schema)
    row, = demand_drift(before, after).collect()
    assert (row.dealer_id, row.parts, row.lapsed_parts) == (1, 2, 1)
    assert [round(x, 9) for x in (row.demand_before, row.demand_after, row.demand_change, row.mean_abs_change)] == [0.35, 0.25, -0.1, 0.4]


def test_month_ago(spark, data_dir):
    lines = jobs.ingest_stock_extract(spark, f"{data_dir}/sf0.001")
    old = lines_as_seen(lines, dt.date(2026, 6, 30), dt.date(2026, 8, 31))
    assert old.schema.names == lines.schema.names
    pairs = old.select("line_no", F.struct(*old.columns).alias("o")).join(lines.select("line_no", F.struct(*lines.columns).alias("n")), "line_no").collect()
    changed = {"sales_jul", "sales_aug", "months_no_sale"}
    for r in pairs:
        o, n = r.o.asDict(), r.n.asDict()
        assert o["sales_jul"] == o["sales_aug"] == 0 and o["months_no_sale"] == (None if n["months_no_sale"] is None else n["months_no_sale"] - 2)
        assert all(o[c] == n[c] for c in n if c not in changed)
    drift = jobs.demand_score_drift(spark, f"{data_dir}/sf0.001").collect()
    assert drift and sum(r.lapsed_parts for r in drift) > 0
    for r in drift:
        assert 0 <= r.demand_before <= 1 and 0 <= r.demand_after <= 1 and r.mean_abs_change >= abs(r.demand_change) - 1e-12

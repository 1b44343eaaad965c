"""Cost of reorder alerts beside obsolete stock."""

from stockline.operators.reports import reorder_budget


def test_reorder_budget(spark):
    # Made-up parts: dealer 1 has two alerts, one without a cost; dealer 2 has none.
    rows = [(1, 10.0, 4, 2.5, 10.0, 3), (1, 5.0, 5, None, None, 20), (1, 0.0, 0, 9.0, 30.0, 13), (1, None, 0, 1.0, 1.0, 1), (2, 2.0, 3, 1.0, 3.0, 14)]
    scored = spark.createDataFrame(rows, "dealer_id bigint, reorder_point double, quantity int, cost_per_unit double, total_cost double, months_no_sale int")
    assert sorted(map(tuple, reorder_budget(scored).collect())) == [(1, 2, 15.0, 30.0, 2.0), (2, 0, 0.0, 3.0, None)]

"""Questions about stock, prices and published tables on hand-computed rows."""
from stockline.operators.catalog import integrity_issues
from stockline.operators.reports import (
    at_risk_not_obsolete,
    dealer_status_mix,
    essential_parts_safety_stock,
    price_quantiles_by_category,
    reorder_alerts,
    supplier_fill_rate,
    surplus_part_transfers,
)
from stockline.operators.star import REQUIRED_FIELDS, published_field_check


def test_supplier_fill_rate(spark):
    rows = spark.createDataFrame([
        ("acme", 5, 10.0, 5), ("acme", 5, 10.0, 4), ("acme", 10, 10.0, 0), ("acme", 11, 10.0, 9), ("acme", 1, None, 9),
        ("bolt", 3, 0.0, 1), (None, 1, 5.0, 9)], "supplier_name string, quantity long, reorder_point double, quantity_ordered_ytd long")
    assert {tuple(r) for r in supplier_fill_rate(rows).collect()} == {("acme", 5, 3, 1, 1 / 3), ("bolt", 1, 0, 0, None)}


def test_surplus_part_transfers(spark):
    rows = spark.createDataFrame([
        ("p", 1, 13, 5, 0, 2.0), ("p", 2, 1, 3, 10, 9.0), ("p", 3, 0, 1, 3, 9.0), ("p", 4, 20, 0, 0, 1.0), ("q", 1, 14, 5, 0, None),
        ("q", 2, 12, 1, 9, 1.0), ("r", 1, 30, 4, 9, 1.0)],
        "part_number string, dealer_id long, months_no_sale long, quantity long, rolling_12m_sales long, cost_per_unit double")
    assert {tuple(r) for r in surplus_part_transfers(rows).collect()} == {
        ("p", 1, 2, 5, 10.0), ("p", 1, 3, 2, 4.0), ("q", 1, 2, 5, None)}


def test_published_field_check(spark):
    tables = {name: spark.createDataFrame([(None,) * len(f), ("",) * len(f)], ", ".join(f"{c} string" for c in f)) for name, f in REQUIRED_FIELDS.items()}
    tables["sales"] = tables["sales"].drop("year")
    got = {(r.table_name, r.field_name): (r.present, r.missing_values) for r in published_field_check(tables).collect()}
    assert len(got) == 32 and got.pop(("sales", "year")) == (False, None) and set(got.values()) == {(True, 1)}


def test_alerts_and_status_mix(spark):
    rows = spark.createDataFrame([
        (1, "a", "acme", "active", 2, 1.0, 5.0, 10.0), (1, "b", "acme", "active", 6, 1.0, 5.0, 20.0), (1, "c", "acme", "idle", 0, 0.0, 0.0, None)],
        "dealer_id long, part_number string, supplier_name string, part_status string, quantity long, safety_stock double, reorder_point double, total_cost double")
    assert [(r.part_number, r.shortfall) for r in reorder_alerts(rows).collect()] == [("a", 3.0)]
    assert {tuple(r) for r in dealer_status_mix(rows).collect()} == {(1, "active", 2, 8, 30.0), (1, "idle", 1, 0, None)}


def test_risk_and_essential_parts(spark):
    rows = spark.createDataFrame([
        (2, "a", "idle", 0.5), (1, "b", "active", 0.5), (1, "a", "essential", 0.9), (1, "z", "obsolete", 1.0)],
        "dealer_id long, part_number string, part_status string, obsolescence_risk double")
    assert [(r.rank, r.dealer_id, r.part_number) for r in at_risk_not_obsolete(rows, 2).collect()] == [(1, 1, "a"), (2, 1, "b")]
    stock = rows.selectExpr("*", "7L quantity", "2L safety_stock", "4L reorder_point")
    assert [tuple(r) for r in essential_parts_safety_stock(stock).collect()] == [(1, "a", 7, 2, 4)]


def test_price_quantiles_by_category(spark):
    rows = [("Hose  left", float(x)) for x in range(1, 102)] + [("\tclip", 3.0), (" ", 1.0), (None, 2.0)]
    got = {r.category: r for r in price_quantiles_by_category(spark.createDataFrame(rows, "description string, price double")).collect()}
    assert set(got) == {"Hose", "clip"} and got["Hose"].part_count == 101
    assert abs(got["Hose"].median_price - 51) <= 1 and abs(got["Hose"].p75_price - 76) <= 1 and got["clip"].median_price == 3


def test_integrity_issues(spark):
    rows = spark.createDataFrame([("a", -1.0, 2), ("b", 1.0, -1), ("c", -2.0, -1), ("d", 0.0, 0), ("e", None, None)],
                                 "part_number string, price double, months_no_sale int")
    assert {r.part_number: r.issue for r in integrity_issues(rows).collect()} == {
        "a": "negative price", "b": "negative months_no_sale", "c": "negative price, negative months_no_sale"}

"""Merged fitment, listing sheets and sourcing of repair orders, against plain Python versions of the same rules."""

import re
from collections import defaultdict

from stockline.operators.vehicles import listing_sheet, merge_fitment
from stockline.plans import catalog_jobs, inventory_jobs

COLUMNS = "part_number string, make string, model string, year string"


def test_spellings_fall_together(spark):
    sheet = spark.createDataFrame([("AB-1", "Grand Vista", "Grand Vista  Cr-V", "2019"), ("ab-1 ", "grand vista", "CRV", "2019"),
                                   ("ab-1", "Halden", "Various", "2019"), ("ab-1", "Halden", "X", "Various"), ("ab-1", None, "X", "2019"),
                                   ("ab-1", "Halden", "Halden", "2018"), ("ab-1", "Halden", "-", "2018")], COLUMNS)
    items = spark.createDataFrame([("AB-1", "GRAND VISTA", "crv", 2019), ("ab-1", "Halden", "Haldena", 2019)] * 2,
                                  COLUMNS.replace("year string", "year int"))
    got = sorted(tuple(r) for r in merge_fitment(sheet, items).collect())
    assert got == [("ab-1", "grand vista", "crv", 2019, True, True), ("ab-1", "halden", "halden", 2018, True, False),
                   ("ab-1", "halden", "haldena", 2019, False, True)]
    assert merge_fitment(sheet.limit(0), items.limit(0)).collect() == []


def test_listing_has_every_cleaned_part_once(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    cleaned = inventory_jobs.clean_stock_extract(spark, tables)
    part = cleaned.orderBy("part_number").first()
    fits = spark.createDataFrame([(part.part_number, make, "m", year, True, False) for make, year in (("b", 2020), ("a", 2020), ("a", 1999))],
                                 "part_number string, make string, model string, year int, in_sheet boolean, in_catalog boolean")
    rows = {(r.dealer_id, r.part_number): r for r in listing_sheet(cleaned, fits).collect()}
    assert len(rows) == cleaned.count() == listing_sheet(cleaned, fits).count()
    for key, r in rows.items():
        assert (r.make, r.model, r.year) == (("a, b", "m", "1999, 2020") if key[1] == part.part_number else (r.category, "", ""))
    assert catalog_jobs.stock_listing_sheet(spark, tables).count() == len(rows)


def test_sourcing_plan(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    stock = defaultdict(int)
    for r in inventory_jobs.clean_stock_extract(spark, tables).collect():
        stock[r.part_number.replace("-", ""), r.dealer_id] += r.quantity
    orders = spark.read.parquet(f"{tables}/repair_orders.parquet").select("ro_id", "dealer_id", "text")
    # Made-up orders: one asks for more than the own dealer holds, one for more than anybody does.
    (code, dealer), most = max(stock.items(), key=lambda x: x[1])
    text = "{0} {1}.00 brake pad $5.00\n{0} 1.00 brake pad $5.00\n"
    extra = [(-1, dealer, text.format(code, most - 1)), (-2, -9, text.format(code, most - 1)), (-3, dealer, text.format(code, most))]
    orders = orders.union(spark.createDataFrame(extra, orders.schema))
    needs = defaultdict(float)
    parsed = {r.ro_id: r for r in catalog_jobs.repair_orders.parse_repair_orders(orders).collect()}
    for r in orders.collect():
        kept = {p.part_number for p in parsed[r.ro_id].parts}
        for number, amount, rest in re.findall(r"(\w+)[ \t]+(\d+\.\d+)((?:(?!\$\d+\.\d+)[^\n])*)", r.text or ""):
            if number in kept and rest.strip():
                needs[r.ro_id, r.dealer_id, number.lower()] += float(amount)
    expected = {}
    for (order, own, number), needed in needs.items():
        others = sorted((-n, d) for (c, d), n in stock.items() if c == number and d != own and n >= needed)
        have = stock.get((number, own), 0)
        found = ("own", own, have) if have >= needed else ("other", others[0][1], -others[0][0]) if others else ("none", None, None)
        expected[order, number] = (own, needed, *found)
    got = {(r.ro_id, r.part_code): (r.dealer_id, r.needed, r.source, r.supplier_dealer_id, r.in_stock)
           for r in catalog_jobs.repair_orders.sourcing_plan(orders, inventory_jobs.clean_stock_extract(spark, tables)).collect()}
    assert got == expected
    assert [got[order, code.lower()][2] for order in (-1, -2, -3)] == ["own", "other", "none"]

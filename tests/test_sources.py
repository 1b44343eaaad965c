import json
import os

import pytest
from pyspark.sql import functions as F

from stockline.functions.joins import align_concat
from stockline.sources.foreign import map_foreign_csv, match_headers


def test_foreign_headers_in_odd_spelling():
    found = match_headers(["PART-NO.", "Desc", "Unit  Cost", "O.H.", "VALUE", "M.N.S", "Manufacturer", "Model_Year", "Colour"])
    assert found == {"part_number": "PART-NO.", "description": "Desc", "cost_per_unit": "Unit  Cost", "quantity": "O.H.",
                     "price": "VALUE", "months_no_sale": "M.N.S", "supplier_name": "Manufacturer", "year": "Model_Year"}
    with pytest.raises(ValueError, match="cost_per_unit"):
        match_headers(["part number", "desc"])


def test_best_of_several_foreign_headers():
    headers = ["Item", "ItemNumber", "Retail Price USD", "Purchase Price", "Price", "retail price", "Part Name", "Stock", "Qty on hand",
               "Months since last sale", "Vendor"]
    assert match_headers(headers) == {
        "part_number": "ItemNumber", "description": "Part Name", "cost_per_unit": "Purchase Price", "quantity": "Qty on hand",
        "price": "retail price", "months_no_sale": "Months since last sale", "supplier_name": "Vendor"}


def test_foreign_rows(spark, scratch):
    # Made-up export of another dealer system.
    path = os.path.join(scratch, "foreign.csv")
    with open(path, "w") as file:
        file.write("Part Number,DESC,Cost,Qty,Price,MNS,Brand\nA-1,one two three four five six,2.5,3,9,1,Acme\nB-2,,x,many,4,,\n")
    rows = {r.part_number: r for r in map_foreign_csv(spark, path).collect()}
    assert rows["A-1"].name == "one two three four five - A-1" and rows["A-1"].types_ok
    assert (rows["A-1"].quantity, rows["A-1"].cost_per_unit, rows["A-1"].make, rows["A-1"].year) == (3.0, 2.5, "Acme", "")
    assert not rows["B-2"].types_ok and rows["B-2"].name == "No description - B-2"


def test_align_concat(spark):
    a = spark.createDataFrame([("p1", 1.0), ("p2", None)], "k string, demand double")
    b = spark.createDataFrame([("p1", "idle"), ("p3", "active")], "k string, status string")
    c = spark.createDataFrame([("p2", 0.5, "obsolete")], "k string, demand double, status string")
    got = {r.k: (r.demand, r.status) for r in align_concat([a, b, c], "k").collect()}
    assert got == {"p1": (1.0, "idle"), "p2": (0.5, "obsolete"), "p3": (None, "active")}


def test_month_helpers(spark):
    import datetime as dt

    from stockline.functions.dates import days_in_month, month_end, month_name, month_number

    df = spark.createDataFrame([("Jan", 2024, 2), ("february", 2025, 2), (" DEC ", 2026, 12), ("Janu", 2026, 1),
                                (None, 2026, 13)], "n string, y int, m int")
    out = df.select(month_number(F.col("n")).alias("num"), month_end(F.col("y"), F.col("m")).alias("end"),
                    month_name(F.col("m")).alias("full"), month_name(F.col("m"), full=False).alias("abbr"),
                    days_in_month(F.col("y"), F.col("m")).alias("days")).collect()
    assert [r.num for r in out] == [1, 2, 12, None, None]
    assert out[0].end == dt.date(2024, 2, 29) and out[0].days == 29 and out[1].days == 28
    assert (out[2].full, out[2].abbr) == ("December", "Dec")

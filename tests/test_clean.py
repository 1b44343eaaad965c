import datetime as dt


from stockline.operators.clean import CLEAN_COLUMNS, clean_extract, duplicate_part_report
from stockline.operators.ingest import ingest_lines, line_months_without_sale, validate_part_numbers
from stockline.schema import SALES_COLS, STOCK_EXTRACT

AS_OF = dt.date(2026, 8, 31)


def line(line_no, pn, price="10.00", margin="2.00", qty=1, months=None, sales=None, dealer=1, supplier="Acme  Parts",
         desc="Brake  PAD"):
    s = dict.fromkeys(SALES_COLS, 0)
    s.update(sales or {})
    return (line_no, dealer, "f.csv", dt.datetime(2026, 9, 1), pn, desc, supplier, qty, price, margin, months, 1, 0,
            *[s[c] for c in SALES_COLS])


def frame(spark, rows):
    return spark.createDataFrame(rows, STOCK_EXTRACT)


def test_ingest_drops_banners_and_null_part_numbers(spark):
    rows = [line(1, "AB-1"), line(2, "Parts Inventory: 3 records"), line(3, None), line(4, " parts inventory: 12 RECORDS "),
            line(5, "AB-2", price="N/A")]
    out = ingest_lines(frame(spark, rows)).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [1, 5]
    assert out[1].price is None and out[1].money_ok is False and out[0].money_ok is True


def test_part_number_rules(spark):
    pns = ["AB-1", "AB-1\n", "A B1", "AB", "A" * 2 + "1" * 14, "ABC1", "", "ab/1", "12a-0001-b1"]
    rows = [line(i, pn) for i, pn in enumerate(pns)]
    got = {r.part_number: r.reject_reason for r in validate_part_numbers(ingest_lines(frame(spark, rows))).collect()}
    assert got == {"AB-1": None, "AB-1\n": "format", "A B1": "format", "AB": "format", "AA" + "1" * 14: "format",
                   "ABC1": "letters", "": "missing", "ab/1": "format", "12a-0001-b1": None}


def test_months_without_sale_rules(spark):
    all_zero = {}
    last_two_zero = {"sales_jun": 3}
    null_gap = {"sales_aug": None, "sales_jul": 0, "sales_jun": 4}
    rows = [line(1, "P-1", months=5, sales=all_zero), line(2, "P-2", months=25, sales=last_two_zero),
            line(3, "P-3", months=9, sales=last_two_zero), line(4, "P-4", months=None, sales=last_two_zero),
            line(5, "P-5", months=3, sales=null_gap), line(6, "P-6", months=None, sales=all_zero),
            line(7, "P-7", months=1, sales={"sales_aug": -2, "sales_may": 1}),
            line(8, "P-8", months=7, sales={"sales_nov": 5})]
    got = {r.line_no: r.months_no_sale for r in line_months_without_sale(ingest_lines(frame(spark, rows)), AS_OF).collect()}
    # P-8 sold only in November (after as_of): no zero run ends it, so all 20 active months count.
    assert got == {1: 20, 2: 25, 3: 2, 4: 2, 5: 0, 6: 20, 7: 3, 8: 20}


def test_clean_merges_case_duplicates_and_normalises(spark):
    rows = [
        line(1, "ab-1", price="12.50", margin="2.50", qty=-2, months=4, sales={"sales_aug": 2, "sales_jan": -1}),
        line(2, "AB-1", price="99.00", margin=None, qty=None, months=None, sales={"sales_aug": None, "sales_jan": 5},
             desc="other", supplier=None),
        line(3, "ZZ-9", price="0.00", qty=3),
        line(4, "QQ-1", price="5.00", qty=0, sales={}),
        line(5, "QQ-2", price="5.00", qty=-1, sales={}),
    ]
    out = {r.part_number: r for r in clean_extract(ingest_lines(frame(spark, rows)), AS_OF).collect()}
    assert set(out) == {"ab-1", "qq-2"}
    r = out["ab-1"]
    assert r.first_line_no == 1 and r.price == 12.5 and r.margin == 2.5
    assert r.description == "brake pad" and r.supplier_name == "acme parts"
    assert r.quantity == 0 and r.negative_on_hand == 2
    assert r.sales_aug == 2 and r.sales_jan == 4
    assert r.months_no_sale == 0
    assert out["qq-2"].negative_on_hand == 1
    assert list(clean_extract(ingest_lines(frame(spark, rows)), AS_OF).columns) == CLEAN_COLUMNS


def test_duplicate_report_keeps_first_price_even_null(spark):
    rows = [line(1, "ab-1", price=None, qty=None), line(2, " AB-1", price="3.00", qty=None),
            line(3, "a b-1", price="4.00", qty=2, sales={"sales_jan": 3}), line(4, "solo-1")]
    out = duplicate_part_report(ingest_lines(frame(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.part_key, r.line_count, r.first_line_no, r.quantity, r.sales_total, r.price) == ("ab-1", 3, 1, 2, 3, None)

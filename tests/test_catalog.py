
from pyspark.sql import functions as F

from stockline.operators.catalog import bulk_fits, bulk_parts, fitment_lists, full_coverage_popularity, is_prime_whole, search_parts
from stockline.operators.crawl import navigation_links, page_listings, parse_catalog_url
from stockline.operators.fitment import fitment_rows
from stockline.schema import BULK_UPLOAD, CATALOG_PAGES, FITMENT_SHEET


def _bulk(spark, rows):
    full = [(r[0], "n", "cat", r[1], r[2], None, 1, r[3], r[4], r[5], r[6], r[7], 1.0) for r in rows]
    return spark.createDataFrame(full, BULK_UPLOAD)


def test_bulk_fits_and_lists(spark):
    rows = [
        (1, "P1", "desc", 10.0, "2018 - 2020, 2022", "Arvane, Belcor", "Kestrel, Sable", 3),
        (2, "P1", "later row", 99.0, "2001", "Istra", "Ember", 1),
        (3, "P2", "d", 5.0, "2020-2018", " Belcor ,", "Lumen", 1),
        (4, "P3", None, None, None, None, None, None),
        (5, None, "x", 1.0, "2010", "Arvane", "Orbit", 1),
    ]
    parts = bulk_parts(_bulk(spark, rows))
    assert sorted(r.part_number for r in parts.collect()) == ["P1", "P2", "P3"]
    fits = {(r.part_number, r.dimension, r.value) for r in bulk_fits(parts).collect()}
    assert ("P1", "year", "2019") in fits and ("P1", "year", "2021") not in fits and ("P1", "year", "2022") in fits
    assert not any(p == "P2" and d == "year" for p, d, _ in fits)
    assert ("P2", "make", "Belcor") in fits and ("P1", "make", "Istra") not in fits
    lists = {r.part_number: r for r in fitment_lists(parts, bulk_fits(parts)).collect()}
    assert lists["P1"].years == "2018, 2019, 2020, 2022" and lists["P1"].makes == "Arvane, Belcor"
    assert lists["P3"].makes is None and lists["P3"].years is None


def test_search_treats_text_as_data(spark):
    rows = [(1, "P-1", "d", 10.0, "2020", "Arvane", "Kestrel", 3)]
    parts = bulk_parts(_bulk(spark, rows))
    fits = bulk_fits(parts)
    assert search_parts(parts, fits, "'; DROP TABLE parts; --").count() == 0
    assert search_parts(parts, fits, "p-1", 2020).count() == 1
    assert search_parts(parts, fits, "p-1", 2031).count() == 0


def test_prime_prices(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 9.0, 97.0, 97.5, 1009.0, 1001.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(is_prime_whole(F.col("p"))).collect()]
    assert [bool(g) for g in got] == [False, True, True, False, False, True, False, True, False, False]


def _title(s):
    return s.title()


def test_fitment_rows(spark):
    rows = [
        (1, "mount HOUSING", "Elvaro", "45D-1", "Elvaro Orbit 2006-2008\nTor-V8 - 2011", "fits rear", None, "u1, u2",
         4.5, 3),
        (2, "x", "Arvane", "P-2", "2020-2018 Arvane Sable", None, "note", None, 1.0, 1),
        (3, "y", "Belcor", "P-3", None, None, None, None, 2.0, 2),
        (4, "z", "Belcor", "Unknown", "2019 Belcor Lumen", None, None, None, 2.0, 2),
    ]
    out = fitment_rows(spark.createDataFrame(rows, FITMENT_SHEET)).collect()
    got = {(r.part_number, r.model, r.year) for r in out}
    assert got == {("45D-1", m, y) for m in ["Orbit", "Torv8"] for y in ["2006", "2007", "2008", "2011"]} | {
        ("P-3", "Various", "Various")}
    r = [o for o in out if o.part_number == "45D-1"][0]
    assert (r.name, r.brand, r.make, r.description) == ("Mount housing", "Elvaro", "Elvaro", "fits rear mount HOUSING")


def test_catalog_pages(spark):
    html = ('<a href="/en/catalog/a,2001,m,e,1,c,s,9">this page</a><a href="/en/catalog/b">B</a>'
            '<a href="/en/catalog/b">B</a><a href="/en/help">h</a>'
            '<tbody class="listing-inner"><span class="pn-cell"> X1 </span><span class="desc-cell">d one</span></tbody>'
            '<tbody class="listing-inner"><span class="pn-cell">X2</span><span class="desc-cell">  </span></tbody>'
            '<tbody class="listing-inner"><span class="pn-cell"> X1 </span><span class="desc-cell">d one</span></tbody>')
    import datetime as dt
    pages = spark.createDataFrame([(1, "https://h.example/en/catalog/a,2001,m,e,1,c,s,9", dt.datetime(2026, 1, 1), 200,
                                    html), (2, "https://h.example/en/catalog/b", dt.datetime(2026, 1, 1), 404, html)],
                                  CATALOG_PAGES)
    links = navigation_links(pages).collect()
    assert [(r.page_id, r.href, r.level) for r in links] == [(1, "/en/catalog/b", 1)]
    listings = page_listings(pages).collect()
    assert [(r.part_number, r.description, r.year, r.subcategory_id) for r in listings] == [("X1", "d one", 2001, 9)] * 2


def test_url_parse(spark):
    df = spark.createDataFrame([("https://c.example/en/catalog/grand+vista,20x1,lark,3.5l+v6",)], "url string")
    r = df.select(*parse_catalog_url(F.col("url"))).first()
    assert (r.make, r.year, r.model, r.engine, r.engine_id) == ("grand vista", None, "lark", "3.5l v6", None)


def test_popularity_at_minus_one_months(spark):
    rows = [(i, f"P{i}", "d", 200.0, "2000-2024", "Arvane", "Kestrel, Sable", months) for i, months in enumerate([-1, 0, 3, None])]
    parts = bulk_parts(_bulk(spark, rows))
    found = {r.part_number: r.popularity for r in full_coverage_popularity(parts, bulk_fits(parts)).collect()}
    assert found == {"P0": None, "P1": 2.0, "P2": 0.5, "P3": None}

"""Parts-catalogue crawl output: URL lineage, navigation links and part listings.

Pages and URLs are parsed with Spark's regular-expression and URL functions;
each page is processed inside its own row, so the work spreads over all
partitions of the pages table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATALOG_PREFIX = "/en/catalog/"

# URL path parts after the catalogue prefix, in order.
URL_FIELDS = ["make", "year", "model", "engine", "engine_id", "category", "subcategory", "subcategory_id"]
INTEGER_FIELDS = {"year": "int", "engine_id": "bigint", "subcategory_id": "bigint"}

ITEM_COLUMNS = ["make", "year", "model", "engine", "category", "subcategory", "part_number", "description"]


def catalog_parts(path: Column) -> Column:
    """Comma-separated parts of a catalogue path after the prefix (null when not a catalogue path)."""
    rest = F.when(path.startswith(CATALOG_PREFIX), F.substring(path, len(CATALOG_PREFIX) + 1, 1 << 30))
    return F.split(rest, ",")


def parse_catalog_url(url: Column) -> list[Column]:
    """make, year, model, engine, engine_id, category, subcategory, subcategory_id of a URL."""
    parts = catalog_parts(F.try_parse_url(url, F.lit("PATH")))
    out = []
    for i, name in enumerate(URL_FIELDS):
        raw = F.replace(F.try_element_at(parts, F.lit(i + 1)), F.lit("+"), F.lit(" "))
        if name in INTEGER_FIELDS:
            value = F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast(INTEGER_FIELDS[name]))
        else:
            value = raw
        out.append(value.alias(name))
    return out


def url_lineage(items: DataFrame) -> DataFrame:
    """One row per distinct URL with its parsed lineage."""
    return items.select("url").filter(F.col("url").isNotNull()).distinct().select("url", *parse_catalog_url(F.col("url")))


# An anchor's href value that points into the catalogue.
HREF_PATTERN = r"""<a\s[^>]*?href\s*=\s*["'](/en/catalog/[^"']*)["']"""


def navigation_links(pages: DataFrame) -> DataFrame:
    """Distinct (page_id, href, level) catalogue links of fetched pages, excluding self links."""
    ok = pages.filter(F.col("http_status") == 200)
    links = ok.select("page_id", F.try_parse_url(F.col("url"), F.lit("PATH")).alias("_self"),
                      F.explode(F.regexp_extract_all(F.col("html"), F.lit(HREF_PATTERN), 1)).alias("href"))
    links = links.filter(F.col("href") != F.coalesce(F.col("_self"), F.lit(""))).select("page_id", "href").distinct()
    return links.withColumn("level", F.size(catalog_parts(F.col("href"))).cast("int"))


BLOCK_PATTERN = r"(?s)<tbody class=\"listing-inner\">(.*?)</tbody>"
PART_SPAN = r"(?s)<span class=\"pn-cell\">(.*?)</span>"
DESC_SPAN = r"(?s)<span class=\"desc-cell\">(.*?)</span>"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def page_listings(pages: DataFrame) -> DataFrame:
    """Listing blocks of subcategory pages (eight path parts) with the page's URL lineage."""
    path = F.try_parse_url(F.col("url"), F.lit("PATH"))
    deepest = pages.filter((F.col("http_status") == 200) & (F.size(catalog_parts(path)) == 8))
    blocks = deepest.select("page_id", "url", F.posexplode(
        F.regexp_extract_all(F.col("html"), F.lit(BLOCK_PATTERN), 1)).alias("block_no", "block"))
    parsed = blocks.select(
        "page_id", "url", "block_no",
        _strip(F.regexp_extract(F.col("block"), PART_SPAN, 1)).alias("part_number"),
        _strip(F.regexp_extract(F.col("block"), DESC_SPAN, 1)).alias("description"),
    ).filter((F.col("part_number") != "") & (F.col("description") != ""))
    return parsed.select("page_id", *parse_catalog_url(F.col("url")), "url", "part_number", "description",
                         "block_no").select("page_id", "make", "year", "model", "engine", "engine_id", "category",
                                            "subcategory", "subcategory_id", "url", "part_number", "description")


def clean_items(items: DataFrame) -> DataFrame:
    """The eight stored columns; part number and description trimmed; incomplete items dropped."""
    trimmed = items.select(*[
        _strip(F.col(c)).alias(c) if c in ("part_number", "description") else F.col(c) for c in ITEM_COLUMNS
    ])
    return trimmed.filter(F.col("part_number").isNotNull() & (F.col("part_number") != "") &
                          F.col("description").isNotNull() & (F.col("description") != ""))


def catalog_fitment_coverage(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """Per dealer: stocked parts, those present in the crawled catalogue, and the share."""
    catalog_numbers = items.select(F.lower(_strip(F.col("part_number"))).alias("part_number")).filter(
        F.col("part_number").isNotNull()).distinct().withColumn("_in_catalog", F.lit(1))
    joined = cleaned.select("dealer_id", "part_number").join(catalog_numbers, ["part_number"], "left")
    agg = joined.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("stocked_parts"),
        F.count("_in_catalog").alias("parts_in_catalog"),
    )
    return agg.withColumn("coverage_pct", F.col("parts_in_catalog") / F.col("stocked_parts") * 100.0)

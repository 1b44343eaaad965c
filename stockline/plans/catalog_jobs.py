"""Catalogue jobs (bulk upload, fitment sheets, crawl output, repair orders).

Each takes (spark, tables_dir) and returns a DataFrame.  Jobs that publish
tables write them under a fresh folder in the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators import catalog, crawl, fitment, repair_orders, vehicles
from stockline.plans.inventory_jobs import inventory_run
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table


def _bulk(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    parts = catalog.bulk_parts(read_table(spark, tables_dir, "bulk_upload"))
    return parts, catalog.bulk_fits(parts)


def bulk_upload_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts, makes, models and years with three bridges; returns the distinct fit rows."""
    folder = new_workspace(spark, "bulk-star")
    parts = materialize(catalog.bulk_parts(read_table(spark, tables_dir, "bulk_upload")), f"{folder}/parts")
    fits = materialize(catalog.bulk_fits(parts), f"{folder}/fits")
    for dim in ("make", "model", "year"):
        values = fits.filter(F.col("dimension") == dim).select(F.col("value").alias(dim)).distinct()
        materialize(values.withColumn(f"{dim}_id", F.xxhash64(F.col(dim))), f"{folder}/{dim}s")
        bridge = fits.filter(F.col("dimension") == dim).select(
            "part_number", F.xxhash64(F.col("value")).alias(f"{dim}_id"))
        materialize(bridge, f"{folder}/part_{dim}s")
    return fits


def part_fitment_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.fitment_lists(parts, fits)


def model_fit_price_cut(spark: SparkSession, tables_dir: str, model: str = "Kestrel") -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.model_fit_price_cut(parts, fits, model=model)


def two_make_clearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.two_make_clearance(parts, fits)


def top_expensive_per_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.top_expensive_per_make(parts, fits)


def exact_three_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.exact_three_models(parts, fits)


def every_year_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.every_year_markdown(parts, fits)


def category_mean_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, _ = _bulk(spark, tables_dir)
    return catalog.category_mean_outliers(parts)


def domestic_foreign_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.domestic_foreign_fit(parts, fits)


def prime_price_sensor_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, _ = _bulk(spark, tables_dir)
    return catalog.prime_price_sensor_parts(parts)


def full_coverage_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.full_coverage_popularity(parts, fits)


def top_model_parts_per_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.top_model_parts_per_make(parts, fits)


def multi_fit_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.multi_fit_price_gap(parts, fits)


def bulk_upload_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue parts with a negative price or negative months without sale."""
    parts, _ = _bulk(spark, tables_dir)
    return catalog.integrity_issues(parts)


def markdown_bold_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    upload = read_table(spark, tables_dir, "bulk_upload")
    return upload.select("row_id", catalog.strip_markdown_bold(F.col("description")).alias("description"))


def parameterised_part_search(spark: SparkSession, tables_dir: str, search_text: str = "-",
                              fit_year: int | None = 2020) -> DataFrame:
    parts, fits = _bulk(spark, tables_dir)
    return catalog.search_parts(parts, fits, search_text, fit_year)


# ---- fitment sheets ------------------------------------------------------------

def fitment_sheet_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fitment rows; the part, photo, model, year and bridge tables are written alongside."""
    folder = new_workspace(spark, "fitment-star")
    rows = materialize(fitment.fitment_rows(read_table(spark, tables_dir, "fitment_sheet")), f"{folder}/rows")
    for name, df in fitment.fitment_star(rows).items():
        materialize(df, f"{folder}/{name}")
    return rows


def vehicle_fitment_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts and vehicles known from supplier sheets or the crawled catalogue; the merged table is written."""
    rows = fitment.fitment_rows(read_table(spark, tables_dir, "fitment_sheet"))
    items = crawl.clean_items(read_table(spark, tables_dir, "catalog_items"))
    return materialize(vehicles.merge_fitment(rows, items), new_workspace(spark, "vehicle-fitment"))


def stock_listing_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dealer's cleaned inventory as a catalogue upload sheet."""
    return vehicles.listing_sheet(inventory_run(spark, tables_dir).cleaned, vehicle_fitment_merge(spark, tables_dir))


# ---- crawl output --------------------------------------------------------------

def catalog_url_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.url_lineage(read_table(spark, tables_dir, "catalog_items"))


def catalog_link_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.navigation_links(read_table(spark, tables_dir, "catalog_pages"))


def catalog_listing_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.page_listings(read_table(spark, tables_dir, "catalog_pages"))


def catalog_fitment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = inventory_run(spark, tables_dir).cleaned
    return crawl.catalog_fitment_coverage(cleaned, read_table(spark, tables_dir, "catalog_items"))


# ---- repair orders -------------------------------------------------------------

def repair_order_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_orders.parse_repair_orders(read_table(spark, tables_dir, "repair_orders"))


def repair_order_sourcing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = repair_orders.parse_repair_orders(read_table(spark, tables_dir, "repair_orders"))
    return repair_orders.sourcing_gaps(parsed, inventory_run(spark, tables_dir).cleaned)


def repair_order_sourcing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every part on every repair order, a dealer that can supply it."""
    return repair_orders.sourcing_plan(read_table(spark, tables_dir, "repair_orders"), inventory_run(spark, tables_dir).cleaned)

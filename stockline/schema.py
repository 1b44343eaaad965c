"""Explicit schemas and month-column helpers shared by every job.

Nothing in the library infers a schema or reads the wall clock: every job takes
an ``as_of`` date, and the active monthly series is derived from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Three-letter month keys used in the wide extract column names, January first.
MONTH_KEYS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# English month names, January first (abbreviations are their first three letters).
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

LAST_YEAR_COLS = [f"sales_last_{m}" for m in MONTH_KEYS]
THIS_YEAR_COLS = [f"sales_{m}" for m in MONTH_KEYS]
SALES_COLS = LAST_YEAR_COLS + THIS_YEAR_COLS

DEFAULT_AS_OF = dt.date(2026, 8, 31)


def active_cols(as_of: dt.date) -> list[str]:
    """The active series: 12 months of last year, then this year's months 1..M."""
    return LAST_YEAR_COLS + THIS_YEAR_COLS[: as_of.month]


def ytd_cols(as_of: dt.date) -> list[str]:
    return THIS_YEAR_COLS[: as_of.month]


def previous_month_col(as_of: dt.date) -> str:
    """Column of the month before ``as_of`` (December of last year in January)."""
    if as_of.month == 1:
        return LAST_YEAR_COLS[11]
    return THIS_YEAR_COLS[as_of.month - 2]


def _int_fields(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.IntegerType()) for n in names]


STOCK_EXTRACT = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("dealer_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("part_number", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.StringType()),
        T.StructField("margin", T.StringType()),
        T.StructField("months_no_sale", T.IntegerType()),
        T.StructField("quantity_ordered_ytd", T.IntegerType()),
        T.StructField("special_orders_ytd", T.IntegerType()),
    ]
    + _int_fields(SALES_COLS)
)

DEALERS = T.StructType(
    [
        T.StructField("dealer_id", T.LongType()),
        T.StructField("dealer_code", T.StringType()),
        T.StructField("dealer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("salt", T.StringType()),
        T.StructField("onboarded_at", T.TimestampNTZType()),
    ]
)

FITMENT_SHEET = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("part_number", T.StringType()),
        T.StructField("fitment", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("additional_notes", T.StringType()),
        T.StructField("photos", T.StringType()),
        T.StructField("msrp_price", T.FloatType()),
        T.StructField("quantity", T.ByteType()),
    ]
)

BULK_UPLOAD = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("part_number", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("additional_details", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("year", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("months_no_sale", T.IntegerType()),
        T.StructField("cost_per_unit", T.DoubleType()),
    ]
)

CATALOG_ITEMS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
        T.StructField("make", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("engine", T.StringType()),
        T.StructField("engine_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("subcategory_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("part_number", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

CATALOG_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

REPAIR_ORDERS = T.StructType(
    [
        T.StructField("ro_id", T.LongType()),
        T.StructField("dealer_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

COPILOT_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("question", T.StringType()),
        T.StructField("response", T.StringType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "stock_extract": STOCK_EXTRACT,
    "dealers": DEALERS,
    "fitment_sheet": FITMENT_SHEET,
    "bulk_upload": BULK_UPLOAD,
    "catalog_items": CATALOG_ITEMS,
    "catalog_pages": CATALOG_PAGES,
    "repair_orders": REPAIR_ORDERS,
    "copilot_log": COPILOT_LOG,
    "embeddings": EMBEDDINGS,
}

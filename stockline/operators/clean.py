"""Cleaning of typed extract lines into one row per dealer part.

The only shuffle is the duplicate merge, an aggregation on (dealer_id,
part key) with map-side partial aggregation, so a part or dealer repeated
millions of times is combined before it crosses the network.
"First line" values use ``min_by(..., line_no)``, which is deterministic
(unlike ``first``) and also aggregates partially.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.functions.series import clip_negative, months_without_sale, null_safe_sum
from stockline.functions.text import squeeze_ws
from stockline.operators.ingest import LETTER_RUN, PART_NUMBER_FORMAT
from stockline.schema import DEFAULT_AS_OF, SALES_COLS, active_cols

SUMMED = ["quantity", "quantity_ordered_ytd", "special_orders_ytd"] + SALES_COLS
FIRST_LINE = ["description", "supplier_name", "price", "margin", "months_no_sale"]

CLEAN_COLUMNS = (
    ["dealer_id", "part_number", "first_line_no", "description", "supplier_name", "quantity",
     "negative_on_hand", "price", "margin", "months_no_sale", "quantity_ordered_ytd", "special_orders_ytd"]
    + SALES_COLS
)


def valid_part_lines(lines: DataFrame) -> DataFrame:
    """Lines whose raw part number is a 3-15 character code without a run of three letters."""
    pn = F.col("part_number")
    return lines.filter(pn.rlike(PART_NUMBER_FORMAT) & ~pn.rlike(LETTER_RUN))


def merge_parts(lines: DataFrame, key) -> DataFrame:
    """Merge lines sharing (dealer_id, key): sums (null as 0) and first-line values."""
    first = F.min_by(F.struct(*[F.col(c) for c in FIRST_LINE]), F.col("line_no"))
    return lines.groupBy(F.col("dealer_id"), key.alias("part_key")).agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("line_count"),
        first.alias("_first"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMED],
    )


def clean_extract(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned inventory: one row per (dealer_id, part_number).

    Order: valid part numbers -> merge case-duplicates (sums, first line's
    text, price, margin and reported months) -> price > 0 -> normalise text
    -> clip returns -> months without sale on the merged row -> split
    negative stock into negative_on_hand -> drop inactive parts.
    """
    merged = merge_parts(valid_part_lines(lines), F.lower(F.col("part_number")))
    merged = merged.filter(F.col("_first.price") > 0)
    clipped = {c: clip_negative(F.col(c)) for c in SALES_COLS}
    shaped = merged.select(
        "dealer_id",
        squeeze_ws(F.col("part_key")).alias("part_number"),
        "first_line_no",
        squeeze_ws(F.lower(F.col("_first.description"))).alias("description"),
        squeeze_ws(F.lower(F.col("_first.supplier_name"))).alias("supplier_name"),
        "quantity",
        F.col("_first.price").alias("price"),
        F.col("_first.margin").alias("margin"),
        F.col("_first.months_no_sale").alias("reported_months"),
        "quantity_ordered_ytd",
        "special_orders_ytd",
        *[clipped[c].cast("bigint").alias(c) for c in SALES_COLS],
    )
    q = F.col("quantity")
    out = shaped.select(
        "dealer_id", "part_number", "first_line_no", "description", "supplier_name",
        F.greatest(q, F.lit(0)).cast("bigint").alias("quantity"),
        F.greatest(-q, F.lit(0)).cast("bigint").alias("negative_on_hand"),
        "price", "margin",
        months_without_sale([F.col(c) for c in active_cols(as_of)], [F.col(c) for c in SALES_COLS],
                            F.col("reported_months")).alias("months_no_sale"),
        "quantity_ordered_ytd", "special_orders_ytd", *SALES_COLS,
    )
    activity = null_safe_sum([F.col(c) for c in ["quantity", "negative_on_hand"] + SALES_COLS])
    return out.filter(activity != 0).select(*CLEAN_COLUMNS)


def duplicate_part_report(lines: DataFrame) -> DataFrame:
    """Repeated part lines per dealer: count, first line, summed stock and sales, first price.

    The part key ignores case and every white-space character, so ``ab-1``,
    `` AB-1`` and ``a b-1`` are one part.
    """
    key = F.regexp_replace(F.lower(F.col("part_number")), r"(?U)\s+", "")
    keyed = lines.withColumn("_key", key).filter(F.col("_key") != "")
    first_price = F.min_by(F.col("price"), F.col("line_no"))
    sales_total = null_safe_sum([F.col(c) for c in SALES_COLS])
    return (
        keyed.groupBy("dealer_id", F.col("_key").alias("part_key"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce(F.sum(sales_total), F.lit(0)).cast("bigint").alias("sales_total"),
            first_price.alias("price"),
        )
        .filter(F.col("line_count") > 1)
    )

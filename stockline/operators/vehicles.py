"""Which vehicles a part fits, from supplier sheets and the crawled catalogue together, and listings built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.functions.text import squeeze_ws
from stockline.operators.fitment import VARIOUS
from stockline.operators.metrics import unit_cost_and_margin
from stockline.operators.reports import part_display_name

VEHICLE = ["part_number", "make", "model", "year"]


def _plain(text: Column) -> Column:
    return squeeze_ws(F.lower(text))


def _plain_model(model: Column, make: Column) -> Column:
    """Model without hyphens and without the make's name in front."""
    model, make = (_plain(F.replace(c, F.lit("-"), F.lit(""))) for c in (model, make))
    return F.when(model.startswith(F.concat(make, F.lit(" "))), F.substr(model, F.length(make) + 2)).otherwise(model)


def merge_fitment(sheet_rows: DataFrame, items: DataFrame) -> DataFrame:
    """One row per part and vehicle that either source names, and which of them do.

    Spellings that differ in case, spaces or hyphens of the model fall together.
    Rows that name no single vehicle are left out.
    """
    sides = [rows.select(_plain(F.col("part_number")).alias("part_number"), _plain(F.col("make")).alias("make"),
                         _plain_model(F.col("model"), F.col("make")).alias("model"), F.col("year").try_cast("int").alias("year"),
                         F.lit(of_sheet).alias("in_sheet"), F.lit(not of_sheet).alias("in_catalog"))
             for rows, of_sheet in ((sheet_rows, True), (items, False))]
    named = (F.col("part_number") != "") & (F.col("make") != "") & ~F.col("model").isin("", VARIOUS.lower()) & F.col("year").isNotNull()
    return sides[0].union(sides[1]).where(named).groupBy(*VEHICLE).agg(
        F.bool_or("in_sheet").alias("in_sheet"), F.bool_or("in_catalog").alias("in_catalog"))


def listing_sheet(cleaned: DataFrame, fitment: DataFrame) -> DataFrame:
    """A catalogue upload sheet: every cleaned part once, with lists of the makes, models and years it fits."""
    fits = fitment.groupBy("part_number").agg(*[
        F.array_join(F.sort_array(F.collect_set(c)).cast("array<string>"), ", ").alias(c) for c in ("make", "model", "year")])
    names = part_display_name(unit_cost_and_margin(cleaned), keep=["description", "supplier_name", "quantity", "price", "months_no_sale", "cost_per_unit"])
    category = F.coalesce("supplier_name", F.lit("Unknown"))
    return names.join(fits, "part_number", "left").select(
        "dealer_id", F.col("display_name").alias("name"), category.alias("category"), "part_number", "description",
        F.lit("").alias("additional_details"), "quantity", "price", F.coalesce("year", F.lit("")).alias("year"),
        F.coalesce("make", category).alias("make"), F.coalesce("model", F.lit("")).alias("model"), "months_no_sale", "cost_per_unit")

"""Ingest of dealer stock extracts: banner removal, money parsing, validation.

The extract is read with the explicit schema of ``stockline.schema``; every
operator here is a narrow projection or filter (no shuffle) except the
column profile, which is a single aggregation pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.functions.series import months_without_sale
from stockline.functions.text import parse_money
from stockline.schema import DEFAULT_AS_OF, SALES_COLS, STOCK_EXTRACT, active_cols

# A report banner line: "Parts Inventory: <digits> records", any case, padded.
BANNER_PATTERN = r"(?iU)^\s*parts inventory:\s*[0-9]+\s+records\s*\z"

# A valid dealer part code: 3-15 characters, ASCII letters, digits or hyphen.
PART_NUMBER_FORMAT = r"^[A-Za-z0-9-]{3,15}\z"
# Codes with a run of three letters are catalogue words, not part numbers.
LETTER_RUN = r"[A-Za-z]{3}"

TYPED_COLUMNS = [f.name for f in STOCK_EXTRACT.fields] + ["money_ok"]


def is_banner(part_number):
    return part_number.rlike(BANNER_PATTERN)


def ingest_lines(raw: DataFrame) -> DataFrame:
    """Typed extract lines: banners and null part numbers dropped, money parsed.

    ``money_ok`` is false when price or margin held non-null text that did not
    parse.  All other columns are kept exactly as delivered.
    """
    pn = F.col("part_number")
    kept = raw.filter(pn.isNotNull() & ~is_banner(pn))
    price = parse_money(F.col("price"))
    margin = parse_money(F.col("margin"))
    bad = (F.col("price").isNotNull() & price.isNull()) | (F.col("margin").isNotNull() & margin.isNull())
    return kept.select(
        *[
            price.alias("price") if c == "price" else margin.alias("margin") if c == "margin" else F.col(c)
            for c in (f.name for f in STOCK_EXTRACT.fields)
        ],
        (~bad).alias("money_ok"),
    )


def money_quarantine(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("money_ok"))


def part_number_reject_reason(pn):
    """Why a raw part number is rejected: missing, format or letters (null when valid)."""
    return (
        F.when(pn.isNull() | (pn == ""), F.lit("missing"))
        .when(~pn.rlike(PART_NUMBER_FORMAT), F.lit("format"))
        .when(pn.rlike(LETTER_RUN), F.lit("letters"))
    )


def validate_part_numbers(lines: DataFrame) -> DataFrame:
    """One row per typed line with its part number and the rejection reason."""
    return lines.select("line_no", "part_number", part_number_reject_reason(F.col("part_number")).alias("reject_reason"))


def line_months_without_sale(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Months without a sale for every extract line, reconciled with the reported value."""
    return lines.select(
        "line_no",
        months_without_sale(
            [F.col(c) for c in active_cols(as_of)], [F.col(c) for c in SALES_COLS], F.col("months_no_sale")
        ).alias("months_no_sale"),
    )


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def null_count_profile(lines: DataFrame) -> DataFrame:
    """Rows, nulls and non-positive values of every column, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = []
    for f in lines.schema.fields:
        aggs.append(F.sum(F.col(f.name).isNull().cast("long")).alias(f"n__{f.name}"))
        if isinstance(f.dataType, _NUMERIC):
            numeric.append(f.name)
            aggs.append(F.sum((F.col(f.name) <= 0).cast("long")).alias(f"z__{f.name}"))
    wide = lines.agg(*aggs)
    rows = []
    for f in lines.schema.fields:
        nonpos = F.coalesce(F.col(f"z__{f.name}"), F.lit(0)) if f.name in numeric else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").cast("long").alias("row_count"),
                F.coalesce(F.col(f"n__{f.name}"), F.lit(0)).cast("long").alias("null_count"),
                nonpos.cast("long").alias("nonpositive_count"),
            )
        )
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return long.withColumn(
        "nonpositive_pct",
        F.when(F.col("nonpositive_count").isNotNull(),
               F.try_divide(F.col("nonpositive_count").cast("double") * 100.0, F.col("row_count").cast("double"))),
    )

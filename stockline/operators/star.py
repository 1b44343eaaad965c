"""Star tables of the scored inventory and their declared-constraint checks.

Spark does not enforce keys, so publishing runs the key and reference checks
itself and refuses to finish when a key repeats or a reference dangles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.operators.planning import STATUSES
from stockline.operators.reports import wide_to_long_sales
from stockline.schema import DEFAULT_AS_OF
from stockline.sources.tables import materialize

KEY = ["dealer_id", "part_number"]

STAR_COLUMNS = {
    "parts": ["description", "supplier_name", "price", "cost_per_unit"],
    "inventory": ["quantity", "reorder_point", "safety_stock", "negative_on_hand", "part_status"],
    "part_metrics": ["roi", "demand", "obsolescence_risk", "days_of_inventory_outstanding", "sell_through_rate",
                     "order_to_sales_ratio", "seasonality_strength", "consistency", "anomaly_score",
                     "recurrence_score"],
    "temporal_metrics": ["months_no_sale", "sales_volatility", "sales_trend", "recent_sales_trend",
                         "twelve_m_days_supply", "three_m_days_supply", "one_m_days_supply", "three_m_turnover",
                         "turnover"],
    "supplier_orders": ["quantity_ordered_ytd", "special_orders_ytd"],
}
STAR_TABLES = list(STAR_COLUMNS) + ["sales", "update_times"]

# Declared text lengths of the published tables.
TEXT_LIMITS = {"part_number": 15, "description": 255, "supplier_name": 50, "month": 3}


def build_star(scored: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The seven star tables as DataFrames (not yet written)."""
    tables = {name: scored.select(*KEY, *cols) for name, cols in STAR_COLUMNS.items()}
    long = wide_to_long_sales(scored, as_of)
    tables["sales"] = long.select(*KEY, "quantity_sold", "year", "month")
    spark = scored.sparkSession
    tables["update_times"] = spark.createDataFrame(
        [(name, dt.datetime.combine(as_of, dt.time())) for name in STAR_TABLES],
        "table_name string, updated_at timestamp_ntz")
    return tables


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows sharing a key beyond the first (one aggregation)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))


def dangling_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the per-part tables whose (dealer_id, part_number) has no parts row.

    The keys of all referencing tables are stacked and counted, so each part is one row
    of the anti join however many months and tables refer to it.
    """
    parts_keys = tables["parts"].select(*KEY).distinct()
    refs = None
    for name in ["inventory", "part_metrics", "temporal_metrics", "supplier_orders", "sales"]:
        keys = tables[name].select(*KEY)
        refs = keys if refs is None else refs.unionByName(keys)
    counts = refs.groupBy(*KEY).agg(F.count("*").alias("n")).join(parts_keys, KEY, "left_anti")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def _count_rows(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("violations"))


def _any(conds):
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else (out | c)
    return out


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Ten declared-constraint checks over the star tables, with violating row counts."""
    inv, pm, tm = tables["inventory"], tables["part_metrics"], tables["temporal_metrics"]
    so, sales, parts = tables["supplier_orders"], tables["sales"], tables["parts"]
    non_neg = [
        _count_rows(inv, _any([F.col(c) < 0 for c in ["quantity", "safety_stock", "reorder_point"]])),
        _count_rows(tm, _any([F.col(c) < 0 for c in ["months_no_sale", "twelve_m_days_supply",
                                                     "three_m_days_supply", "one_m_days_supply"]])),
        _count_rows(so, _any([F.col(c) < 0 for c in ["quantity_ordered_ytd", "special_orders_ytd"]])),
        _count_rows(sales, F.col("quantity_sold") < 0),
    ]
    non_negative = non_neg[0]
    for part in non_neg[1:]:
        non_negative = non_negative.unionByName(part)
    non_negative = non_negative.agg(F.sum("violations").cast("bigint").alias("violations"))
    text = [
        _count_rows(parts, _any([F.length(F.col(c)) > TEXT_LIMITS[c]
                                 for c in ["part_number", "description", "supplier_name"]])),
        _count_rows(sales, F.length(F.col("month")) > TEXT_LIMITS["month"]),
    ]
    text_length = text[0].unionByName(text[1]).agg(F.sum("violations").cast("bigint").alias("violations"))
    checks = [
        ("parts_key", key_violations(parts, KEY)),
        ("sales_key", key_violations(sales, KEY + ["year", "month"])),
        ("foreign_key", dangling_rows(tables)),
        ("price_positive", _count_rows(parts, F.col("price") <= 0)),
        ("non_negative", non_negative),
        ("risk_range", _count_rows(pm, (F.col("obsolescence_risk") < 0) | (F.col("obsolescence_risk") > 1))),
        ("sell_through_non_negative", _count_rows(pm, F.col("sell_through_rate") < 0)),
        ("year_range", _count_rows(sales, (F.col("year") < 2000) | (F.col("year") > 2100))),
        ("status_domain", _count_rows(inv, ~F.col("part_status").isin(*STATUSES))),
        ("text_length", text_length),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def publish_star(scored: DataFrame, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Write the seven tables under ``folder`` and return them as written.

    Raises ``ValueError`` when a key repeats or a foreign key dangles.
    """
    written = {name: materialize(df, f"{folder}/{name}") for name, df in build_star(scored, as_of).items()}
    checks = {r["check_name"]: r["violations"] for r in quality_report(written).filter(
        F.col("check_name").isin("parts_key", "sales_key", "foreign_key")).collect()}
    bad = {k: v for k, v in checks.items() if v}
    if bad:
        raise ValueError(f"star tables rejected: {bad}")
    return written


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in STAR_TABLES:
        row = tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


# Fields that consumers of the published tables rely on.
REQUIRED_FIELDS = {
    "parts": ["part_number", "description", "supplier_name", "price", "cost_per_unit"],
    "inventory": ["part_number", "quantity", "reorder_point", "safety_stock", "negative_on_hand", "part_status"],
    "part_metrics": ["part_number", "roi", "demand", "obsolescence_risk", "days_of_inventory_outstanding",
                     "sell_through_rate", "order_to_sales_ratio"],
    "temporal_metrics": ["part_number", "months_no_sale", "sales_volatility", "sales_trend", "recent_sales_trend",
                         "twelve_m_days_supply", "three_m_days_supply", "one_m_days_supply", "three_m_turnover", "turnover"],
    "sales": ["part_number", "month", "year", "quantity_sold"],
}


def published_field_check(tables: dict[str, DataFrame]) -> DataFrame:
    """For each required field: whether its table has it, and in how many rows it is null."""
    checks = []
    for name, fields in REQUIRED_FIELDS.items():
        table = tables[name]
        counts = table.agg(*[(F.count_if(F.col(f).isNull()) if f in table.columns else F.lit(None).cast("bigint")).alias(f)
                             for f in fields])
        checks.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f).alias("field_name"), F.lit(f in table.columns).alias("present"),
                     F.col(f).alias("missing_values")) for f in fields]))))
    result = checks[0]
    for check in checks[1:]:
        result = result.union(check)
    return result

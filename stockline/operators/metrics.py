"""Inventory and financial metrics per cleaned part.

Everything except the store-wide previous-month sales is a row expression over
the cleaned row.  The store figure is one aggregation per dealer attached by a
size-checked broadcast join, never an unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.functions.joins import attach_small
from stockline.functions.series import (
    coefficient_of_variation,
    matrix_profile_scores,
    ols_slope,
    recent_slope,
)
from stockline.schema import DEFAULT_AS_OF, LAST_YEAR_COLS, SALES_COLS, active_cols, previous_month_col, ytd_cols


def _sum(cols):
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def unit_cost_and_margin(df: DataFrame) -> DataFrame:
    """cost_per_unit = price - margin, stock cost and margin percentage, each to 2 decimals."""
    cost = F.round(F.col("price") - F.col("margin"), 2)
    return df.withColumns({"cost_per_unit": cost}).withColumns(
        {
            "total_cost": F.round(F.col("cost_per_unit") * F.col("quantity"), 2),
            "margin_percentage": F.round(
                F.try_divide(F.col("price") - F.col("cost_per_unit"), F.col("price")) * 100.0, 2
            ),
        }
    )


def ytd_financials(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Year-to-date revenue, cost of goods sold, gross profit and ROI (needs cost_per_unit)."""
    units = _sum([F.col(c) for c in ytd_cols(as_of)])
    out = df.withColumns(
        {
            "sales_revenue": F.round(units * F.col("price"), 2),
            "cogs": F.round(units * F.col("cost_per_unit"), 2),
        }
    ).withColumn("gross_profit", F.round(F.col("sales_revenue") - F.col("cogs"), 2))
    cogs = F.col("cogs")
    roi = (
        F.when(cogs.isNull(), F.lit(None).cast("double"))
        .when(cogs > 0, F.round(F.col("gross_profit") / cogs * 100.0, 2))
        .otherwise(F.lit(0.0))
    )
    return out.withColumn("roi", roi)


def rolling_sales(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales over the last 3 and last 12 active months (in-row, no window shuffle)."""
    series = active_cols(as_of)
    return df.withColumns(
        {
            "rolling_3m_sales": _sum([F.coalesce(F.col(c), F.lit(0)) for c in series[-3:]]).cast("bigint"),
            "rolling_12m_sales": _sum([F.coalesce(F.col(c), F.lit(0)) for c in series[-12:]]).cast("bigint"),
        }
    )


def store_previous_month_sales(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per dealer: units sold by all its parts in the month before ``as_of``."""
    col = previous_month_col(as_of)
    return df.groupBy("dealer_id").agg(
        F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("store_prev_month_sales")
    )


def _days(quantity, rate_total, days: float):
    divisor = rate_total / F.lit(days)
    return F.when(rate_total.isNull() | (rate_total == 0), F.lit(0)).otherwise(
        F.coalesce((quantity / divisor).cast("bigint"), F.lit(0))
    ).cast("bigint")


def days_of_supply(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days of supply at the 12-month, 3-month and store-wide last-month sales rates.

    Needs rolling_3m_sales and rolling_12m_sales; adds store_prev_month_sales.
    """
    with_store = attach_small(df, store_previous_month_sales(df, as_of), ["dealer_id"])
    q = F.col("quantity")
    return with_store.withColumns(
        {
            "twelve_m_days_supply": _days(q, F.col("rolling_12m_sales"), 365.0),
            "three_m_days_supply": _days(q, F.col("rolling_3m_sales"), 90.0),
            "one_m_days_supply": _days(q, F.col("store_prev_month_sales"), 30.0),
        }
    )


def inventory_turnover(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Annual and 3-month turnover, starting inventory value and sell-through rate.

    Needs cogs and the rolling sums.
    """
    m = float(as_of.month)
    q = F.col("quantity")
    price = F.col("price")
    cogs = F.col("cogs")
    orders = F.coalesce(F.col("quantity_ordered_ytd"), F.lit(0)) + F.coalesce(F.col("special_orders_ytd"), F.lit(0))

    def start_value(rolling, months: float):
        forecast = (orders * F.lit(months) / F.lit(m)).cast("bigint")
        units = F.when(forecast > 0, F.greatest(q + rolling - forecast, F.lit(0))).otherwise(q + rolling)
        return units * price

    def turnover(start):
        avg = (start + q) / 2.0
        return F.when(cogs.isNotNull() & (avg > 0), cogs / avg).otherwise(F.lit(0.0))

    out = df.withColumns(
        {
            "starting_inventory": start_value(F.col("rolling_12m_sales"), 12.0),
            "_start_3m": start_value(F.col("rolling_3m_sales"), 3.0),
        }
    )
    start = F.col("starting_inventory")
    return out.withColumns(
        {
            "turnover": turnover(start),
            "three_m_turnover": turnover(F.col("_start_3m")),
            "sell_through_rate": F.when(
                start > 0, F.round(F.col("rolling_12m_sales") * price / start * 100.0, 2)
            ).otherwise(F.lit(0.0)),
        }
    ).drop("_start_3m")


def inventory_days_and_order_ratio(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days of inventory outstanding and annualised orders over 12-month sales (needs turnover)."""
    m = float(as_of.month)
    t = F.col("turnover")
    r12 = F.col("rolling_12m_sales")
    return df.withColumns(
        {
            "days_of_inventory_outstanding": F.when(t > 0, (F.lit(365.0) / t).cast("bigint"))
            .otherwise(F.col("months_no_sale") * 30)
            .cast("bigint"),
            "order_to_sales_ratio": F.when(
                r12 > 0, (F.col("quantity_ordered_ytd") / F.lit(m) * 12.0) / r12
            ).otherwise(F.lit(0.0)),
        }
    )


def trend_and_volatility(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """OLS slope, coefficient of variation and last-three-month slope of the active series."""
    ys = [F.col(c) for c in active_cols(as_of)]
    return df.withColumns(
        {
            "sales_trend": ols_slope(ys),
            "sales_volatility": coefficient_of_variation(ys),
            "recent_sales_trend": recent_slope(ys),
        }
    )


def last_year_volatility(df: DataFrame) -> DataFrame:
    return df.select("dealer_id", "part_number",
                     coefficient_of_variation([F.col(c) for c in LAST_YEAR_COLS]).alias("last_year_volatility"))


def seasonality(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Matrix-profile seasonality scores of the active series (window 12)."""
    return matrix_profile_scores(df, active_cols(as_of), SALES_COLS)


FEATURE_COLUMNS = [
    "cost_per_unit", "total_cost", "margin_percentage", "sales_revenue", "cogs", "gross_profit", "roi",
    "rolling_3m_sales", "rolling_12m_sales", "twelve_m_days_supply", "three_m_days_supply",
    "one_m_days_supply", "turnover", "three_m_turnover", "sell_through_rate",
    "days_of_inventory_outstanding", "order_to_sales_ratio", "sales_trend", "sales_volatility",
    "recent_sales_trend", "seasonality_strength", "consistency", "anomaly_score", "recurrence_score",
]


def feature_table(cleaned: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The full per-part feature row: cleaned columns followed by every metric."""
    base = list(cleaned.columns)
    out = (
        cleaned.transform(unit_cost_and_margin)
        .transform(lambda d: ytd_financials(d, as_of))
        .transform(lambda d: rolling_sales(d, as_of))
        .transform(lambda d: days_of_supply(d, as_of))
        .transform(lambda d: inventory_turnover(d, as_of))
        .transform(lambda d: inventory_days_and_order_ratio(d, as_of))
        .transform(lambda d: trend_and_volatility(d, as_of))
        .transform(lambda d: seasonality(d, as_of))
    )
    return out.select(*base, *FEATURE_COLUMNS)


__all__ = [
    "unit_cost_and_margin", "ytd_financials", "rolling_sales", "store_previous_month_sales", "days_of_supply",
    "inventory_turnover", "inventory_days_and_order_ratio", "trend_and_volatility", "last_year_volatility",
    "seasonality", "feature_table", "FEATURE_COLUMNS", "SALES_COLS",
]

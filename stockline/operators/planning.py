"""Stock status, safety stock and reorder point."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.functions.joins import attach_small

# z-value of a 75 % service level (standard normal quantile at 0.75).
SERVICE_LEVEL_Z = 0.6744897501960817
# Lead times in days: average (max 90 + min 10) / 2 = 50, and the 80-day spread.
AVERAGE_LEAD_DAYS = 50.0
LEAD_SPREAD_DAYS = 80.0

STATUSES = ["essential", "active", "idle", "obsolete"]


def is_obsolete(months: Column) -> Column:
    """Status rule for obsolete (more than 12 months unsold), as a filter that reaches the Parquet scan."""
    return months > 12


def is_not_obsolete(months: Column) -> Column:
    return months.isNull() | (months <= 12)


def is_active(months: Column) -> Column:
    """Status rule for active (4 to 6 months unsold); independent of demand."""
    return (months >= 4) & (months <= 6)


def part_status(months: Column, demand: Column, demand_threshold: float = 0.75) -> Column:
    """essential (<= 3 months unsold and demand >= threshold), active (4-6),
    obsolete (> 12), otherwise idle.  Exactly one status per row."""
    return (
        F.when((months <= 3) & (demand >= demand_threshold), F.lit("essential"))
        .when((months >= 4) & (months <= 6), F.lit("active"))
        .when(months > 12, F.lit("obsolete"))
        .otherwise(F.lit("idle"))
    )


def with_part_status(df: DataFrame, demand_threshold: float = 0.75) -> DataFrame:
    return df.withColumn("part_status", part_status(F.col("months_no_sale"), F.col("demand"), demand_threshold))


def reorder_plan(df: DataFrame) -> DataFrame:
    """Safety stock and reorder point from 12-month sales, demand and the dealer's demand spread.

    sigma is the sample standard deviation of daily demand over the dealer's
    parts: one aggregation per dealer, attached by a size-checked join.
    """
    daily = F.col("rolling_12m_sales") / 365.0 * F.col("demand")
    with_daily = df.withColumn("_daily", daily)
    spread = with_daily.groupBy("dealer_id").agg(F.stddev_samp("_daily").alias("_sigma"))
    joined = attach_small(with_daily, spread, ["dealer_id"])
    months = F.col("months_no_sale")
    sigma = F.col("_sigma")
    raw_safety = (
        F.lit(SERVICE_LEVEL_Z)
        * (sigma / 365.0 * math.sqrt(AVERAGE_LEAD_DAYS) + F.col("_daily") * LEAD_SPREAD_DAYS / math.sqrt(12.0))
    ).cast("bigint")
    safety = F.when(months >= 7, F.lit(0)).when(sigma.isNull(), F.lit(None)).otherwise(raw_safety).cast("bigint")
    out = joined.withColumn("safety_stock", safety)
    reorder = (
        F.when(months >= 12, F.lit(0))
        .when(F.col("safety_stock").isNull(), F.lit(None))
        .otherwise((F.col("_daily") * AVERAGE_LEAD_DAYS + F.col("safety_stock")).cast("bigint"))
        .cast("bigint")
    )
    return out.withColumn("reorder_point", reorder).drop("_daily", "_sigma")


def score_parts(features: DataFrame, demand_model, risk_model) -> DataFrame:
    """Feature rows with demand, risk, status and reorder plan, by models trained before."""
    from stockline.operators.scoring import with_demand, with_risk

    return reorder_plan(with_part_status(with_risk(with_demand(features, demand_model), risk_model)))

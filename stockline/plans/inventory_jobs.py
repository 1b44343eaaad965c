"""Inventory jobs: each takes (spark, tables_dir) and returns a DataFrame.

All jobs of one session and tables folder share one ``InventoryRun``, so the
cleaned, feature, model and scored stages are built once and reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators import ingest as ingest_ops
from stockline.operators import metrics, reports, snapshots, star
from stockline.operators.clean import clean_extract, duplicate_part_report
from stockline.operators.price_position import price_position
from stockline.operators.scoring import demand_scores
from stockline.plans.inventory import InventoryRun, shared_run
from stockline.session import new_workspace
from stockline.sources.tables import materialize

KEY = ["dealer_id", "part_number"]


def inventory_run(spark: SparkSession, tables_dir: str) -> InventoryRun:
    return shared_run(spark, tables_dir, lambda: new_workspace(spark, "inventory"))


# ---- ingest and cleaning -------------------------------------------------------

def ingest_stock_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed extract lines without banners; unparsable money quarantined."""
    return inventory_run(spark, tables_dir).typed_lines


def clean_stock_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per dealer part."""
    return inventory_run(spark, tables_dir).cleaned


def part_number_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line with the reason its part number is rejected (null when valid)."""
    return inventory_run(spark, tables_dir).part_number_checks


def months_without_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return ingest_ops.line_months_without_sale(run.typed_lines, run.as_of)


def merge_duplicate_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_part_report(inventory_run(spark, tables_dir).typed_lines)


def null_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_ops.null_count_profile(inventory_run(spark, tables_dir).typed_lines)


# ---- per-part measures ---------------------------------------------------------

def part_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_run(spark, tables_dir).features


def _features_select(spark, tables_dir, cols):
    return inventory_run(spark, tables_dir).features.select(*KEY, *cols)


def unit_cost_and_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_select(spark, tables_dir, ["cost_per_unit", "total_cost", "margin_percentage"])


def ytd_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_select(spark, tables_dir, ["sales_revenue", "cogs", "gross_profit", "roi"])


def rolling_sales_per_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_select(spark, tables_dir, ["rolling_3m_sales", "rolling_12m_sales"])


def days_of_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    base = metrics.rolling_sales(run.cleaned, run.as_of)
    out = metrics.days_of_supply(base, run.as_of)
    return out.select(*KEY, "store_prev_month_sales", "twelve_m_days_supply", "three_m_days_supply",
                      "one_m_days_supply")


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    base = run.cleaned.transform(metrics.unit_cost_and_margin).transform(
        lambda d: metrics.ytd_financials(d, run.as_of)).transform(lambda d: metrics.rolling_sales(d, run.as_of))
    out = metrics.inventory_turnover(base, run.as_of)
    return out.select(*KEY, "starting_inventory", "turnover", "three_m_turnover", "sell_through_rate")


def inventory_days_and_order_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_select(spark, tables_dir, ["days_of_inventory_outstanding", "order_to_sales_ratio"])


def sales_trend_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_select(spark, tables_dir, ["sales_trend", "sales_volatility", "recent_sales_trend"])


def seasonality_matrix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_select(spark, tables_dir,
                            ["seasonality_strength", "consistency", "anomaly_score", "recurrence_score"])


def last_year_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.last_year_volatility(inventory_run(spark, tables_dir).cleaned)


def wide_to_long_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.wide_to_long_sales(run.cleaned, run.as_of)


def seasonal_deviation_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.seasonal_deviation_score(run.cleaned, run.as_of)


def store_sales_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.store_sales_moving_average(run.cleaned, run.as_of)


def last_sold_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.last_sold_dates(run.cleaned, run.as_of)


def brand_folding(spark: SparkSession, tables_dir: str, brand_keys: list[str] | None = None) -> DataFrame:
    return reports.brand_folding(inventory_run(spark, tables_dir).cleaned, brand_keys)


def part_display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.part_display_name(inventory_run(spark, tables_dir).cleaned)


def price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_quantiles_by_category(inventory_run(spark, tables_dir).cleaned)


def dealer_price_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dealer's median and 75th-percentile price per part category beside those of all dealers."""
    return price_position(inventory_run(spark, tables_dir).cleaned, new_workspace(spark, "price-summaries"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.class_balance(inventory_run(spark, tables_dir).cleaned)


def part_lookup_by_number(spark: SparkSession, tables_dir: str, requested: list[str] | None = None) -> DataFrame:
    """First cleaned match per requested part number.

    Without an explicit list, every cleaned part number is requested once in
    upper case with padding, which exercises the case/space rules on the
    whole table.
    """
    run = inventory_run(spark, tables_dir)
    if requested is not None:
        requests = spark.createDataFrame([(r,) for r in requested], "requested string")
    else:
        requests = run.cleaned.select(F.concat(F.lit(" "), F.upper("part_number"), F.lit(" ")).alias("requested"))
    return reports.part_lookup(run.cleaned, requests)


# ---- scores and planning -------------------------------------------------------

def demand_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_run(spark, tables_dir).demand


def demand_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each dealer's demand scores moved during the last month, by today's model on both dates."""
    run = inventory_run(spark, tables_dir)
    month_ago = run.as_of.replace(day=1) - dt.timedelta(days=1)
    lines = snapshots.lines_as_seen(run.typed_lines, month_ago, run.as_of)
    folder = new_workspace(spark, "month-ago")
    cleaned = materialize(clean_extract(lines, month_ago), f"{folder}/cleaned")
    features = materialize(metrics.feature_table(cleaned, month_ago), f"{folder}/features")
    return snapshots.demand_drift(demand_scores(features, run.demand_model), run.demand)


def part_status_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_run(spark, tables_dir).scored.select(*KEY, "months_no_sale", "demand", "part_status")


def reorder_planning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_run(spark, tables_dir).scored.select(
        *KEY, "months_no_sale", "rolling_12m_sales", "demand", "safety_stock", "reorder_point")


def obsolescence_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_run(spark, tables_dir).risk


def demand_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_histogram(inventory_run(spark, tables_dir).demand)


def publish_inventory_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return star.table_counts(run.star)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return star.quality_report(run.star)


# ---- supplier and privacy reports ----------------------------------------------

def supplier_parts_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.supplier_parts_summary(inventory_run(spark, tables_dir).scored)


def supplier_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.supplier_monthly_sales(run.cleaned, run.as_of)


def pseudonymise_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymised inventory; the reversible mapping is written beside the run's stages."""
    run = inventory_run(spark, tables_dir)
    rows, mapping = reports.pseudonymise(run.cleaned, run.table("dealers"))
    from stockline.sources.tables import materialize

    materialize(mapping, run.path("pseudonym_mapping"))
    return rows


# ---- inventory questions -------------------------------------------------------

def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.performance_summary(run.with_status(), run.as_of)


def top_obsolete_cost_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_obsolete_cost_brands(inventory_run(spark, tables_dir).with_status())


def top_profit_brands_fewest_obsolete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_profit_brands_fewest_obsolete(inventory_run(spark, tables_dir).with_status())


def supplier_roi_without_obsolete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.supplier_roi_without_obsolete(inventory_run(spark, tables_dir).with_status())


def likely_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.likely_stockouts(run.features, run.as_of)


def at_risk_not_obsolete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.at_risk_not_obsolete(inventory_run(spark, tables_dir).scored)


def brand_most_active_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_most_active_parts(inventory_run(spark, tables_dir).with_status())


def supplier_order_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.supplier_order_ranking(inventory_run(spark, tables_dir).cleaned)


def negative_roi_high_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.negative_roi_high_sellers(run.features, run.as_of)


def obsolete_expensive_stock(spark: SparkSession, tables_dir: str, min_price: float = 100.0) -> DataFrame:
    return reports.obsolete_expensive_stock(inventory_run(spark, tables_dir).with_status(), min_price)


def essential_parts_safety_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.essential_parts_safety_stock(inventory_run(spark, tables_dir).scored)


def average_monthly_gross_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return reports.average_monthly_gross_profit(run.features, run.as_of)


def unsold_six_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unsold_six_months(inventory_run(spark, tables_dir).features)


def recent_trend_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_trend_extremes(inventory_run(spark, tables_dir).features)


def reorder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts to reorder now: stock on hand at or below the reorder point."""
    return reports.reorder_alerts(inventory_run(spark, tables_dir).scored)


def reorder_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer, what restocking all reorder alerts costs and what share of that money obsolete stock ties up."""
    return reports.reorder_budget(inventory_run(spark, tables_dir).scored)


def dealer_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each dealer's stock splits over essential, active, idle and obsolete parts."""
    return reports.dealer_status_mix(inventory_run(spark, tables_dir).scored)


def supplier_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, the share of parts due for reorder that this year's orders cover."""
    return reports.supplier_fill_rate(inventory_run(spark, tables_dir).scored)


def surplus_part_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Obsolete stock that other dealers could use."""
    return reports.surplus_part_transfers(inventory_run(spark, tables_dir).features)


def published_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required fields of the published tables and their empty values."""
    return star.published_field_check(inventory_run(spark, tables_dir).star)

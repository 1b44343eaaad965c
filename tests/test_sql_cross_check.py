"""Inventory jobs against independent SQL statements of the same rules, run on DuckDB."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from stockline.plans import assistant_jobs, catalog_jobs
from stockline.plans import assistant_sql as asql
from stockline.plans import catalog_sql as csql
from stockline.plans import inventory_jobs as jobs
from stockline.plans import inventory_sql as sql

CASES = {
    "ingest_stock_extract": sql.TYPED_LINES_SQL,
    "clean_stock_extract": sql.CLEANED_SQL,
    "months_without_sale": sql.MONTHS_WITHOUT_SALE_SQL,
    "part_number_validation": sql.PART_NUMBER_VALIDATION_SQL,
    "merge_duplicate_parts": sql.MERGE_DUPLICATE_PARTS_SQL,
    "unit_cost_and_margin": sql.UNIT_COST_AND_MARGIN_SQL,
    "ytd_financials": sql.YTD_FINANCIALS_SQL,
    "rolling_sales_per_part": sql.ROLLING_SALES_PER_PART_SQL,
    "days_of_supply": sql.DAYS_OF_SUPPLY_SQL,
    "inventory_turnover": sql.INVENTORY_TURNOVER_SQL,
    "sales_trend_volatility": sql.SALES_TREND_VOLATILITY_SQL,
    "last_year_volatility": sql.LAST_YEAR_VOLATILITY_SQL,
    "wide_to_long_sales": sql.WIDE_TO_LONG_SALES_SQL,
    "store_sales_moving_average": sql.STORE_SALES_MOVING_AVERAGE_SQL,
    "top_obsolete_cost_brands": sql.TOP_OBSOLETE_COST_BRANDS_SQL,
    "supplier_order_ranking": sql.SUPPLIER_ORDER_RANKING_SQL,
    "unsold_six_months": sql.UNSOLD_SIX_MONTHS_SQL,
    "obsolete_expensive_stock": sql.OBSOLETE_EXPENSIVE_STOCK_SQL,
    "class_balance": sql.CLASS_BALANCE_SQL,
    "brand_folding": sql.BRAND_FOLDING_SQL,
    "part_display_name": sql.PART_DISPLAY_NAME_SQL,
    "last_sold_dates": sql.LAST_SOLD_DATES_SQL,
    "supplier_monthly_sales": sql.SUPPLIER_MONTHLY_SALES_SQL,
    "seasonal_deviation_score": sql.SEASONAL_DEVIATION_SCORE_SQL,
    "inventory_days_and_order_ratio": sql.INVENTORY_DAYS_AND_ORDER_RATIO_SQL,
    "performance_summary": sql.PERFORMANCE_SUMMARY_SQL,
    "average_monthly_gross_profit": sql.AVERAGE_MONTHLY_GROSS_PROFIT_SQL,
    "likely_stockouts": sql.LIKELY_STOCKOUTS_SQL,
    "negative_roi_high_sellers": sql.NEGATIVE_ROI_HIGH_SELLERS_SQL,
    "recent_trend_extremes": sql.RECENT_TREND_EXTREMES_SQL,
    "supplier_roi_without_obsolete": sql.SUPPLIER_ROI_WITHOUT_OBSOLETE_SQL,
    "brand_most_active_parts": sql.BRAND_MOST_ACTIVE_PARTS_SQL,
    "top_profit_brands_fewest_obsolete": sql.TOP_PROFIT_BRANDS_FEWEST_OBSOLETE_SQL,
    "catalog_fitment_coverage": sql.CATALOG_FITMENT_COVERAGE_SQL,
    "pseudonymise_inventory": sql.PSEUDONYMISE_INVENTORY_SQL,
    "null_count_profile": sql.NULL_COUNT_PROFILE_SQL,
    "repair_order_sourcing_gaps": sql.REPAIR_ORDER_SOURCING_GAPS_SQL,
    "part_lookup_by_number": sql.PART_LOOKUP_BY_NUMBER_SQL,
}


CATALOG_CASES = {
    "bulk_upload_star": csql.BULK_UPLOAD_STAR_SQL,
    "part_fitment_lists": csql.PART_FITMENT_LISTS_SQL,
    "model_fit_price_cut": csql.MODEL_FIT_PRICE_CUT_SQL,
    "two_make_clearance": csql.TWO_MAKE_CLEARANCE_SQL,
    "exact_three_models": csql.EXACT_THREE_MODELS_SQL,
    "every_year_markdown": csql.EVERY_YEAR_MARKDOWN_SQL,
    "full_coverage_popularity": csql.FULL_COVERAGE_POPULARITY_SQL,
    "category_mean_outliers": csql.CATEGORY_MEAN_OUTLIERS_SQL,
    "domestic_foreign_fit": csql.DOMESTIC_FOREIGN_FIT_SQL,
    "prime_price_sensor_parts": csql.PRIME_PRICE_SENSOR_PARTS_SQL,
    "multi_fit_price_gap": csql.MULTI_FIT_PRICE_GAP_SQL,
    "top_expensive_per_make": csql.TOP_EXPENSIVE_PER_MAKE_SQL,
    "top_model_parts_per_make": csql.TOP_MODEL_PARTS_PER_MAKE_SQL,
    "markdown_bold_strip": csql.MARKDOWN_BOLD_STRIP_SQL,
    "catalog_url_parse": csql.CATALOG_URL_PARSE_SQL,
    "catalog_link_extraction": csql.CATALOG_LINK_EXTRACTION_SQL,
    "catalog_listing_extraction": csql.CATALOG_LISTING_EXTRACTION_SQL,
    "fitment_sheet_star": csql.FITMENT_SHEET_STAR_SQL,
}


def _duck(folder):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].dt.date
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or v is pd.NaT else str(v))
    return out


def _same(expected: pd.DataFrame, got: pd.DataFrame):
    expected, got = _plain(expected), _plain(got)
    cols = list(got.columns)
    assert list(expected.columns) == cols
    assert len(expected) == len(got)
    key = [c for c in cols if got[c].dtype == object or pd.api.types.is_integer_dtype(got[c])] or cols
    e = expected.fillna({c: "" for c in cols if expected[c].dtype == object}).sort_values(key).reset_index(drop=True)
    g = got.fillna({c: "" for c in cols if got[c].dtype == object}).sort_values(key).reset_index(drop=True)
    for c in cols:
        a, b = e[c], g[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=1e-9, atol=0.0100001, equal_nan=True)
        else:
            ok = a.astype(str).values == b.astype(str).values
        assert ok.all(), (c, a[~ok].head().tolist(), b[~ok].head().tolist())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    expected = _duck(tables).execute(CASES[name]).df()
    job = getattr(jobs, name, None) or getattr(catalog_jobs, name)
    got = job(spark, tables).toPandas()
    _same(expected, got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CATALOG_CASES))
def test_catalog_job_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    expected = _duck(tables).execute(CATALOG_CASES[name]).df()
    got = getattr(catalog_jobs, name)(spark, tables).toPandas()
    _same(expected, got)


ASSISTANT_CASES = {
    "question_text_normalisation": asql.QUESTION_TEXT_NORMALISATION_SQL,
    "copilot_sql_extraction": asql.COPILOT_SQL_EXTRACTION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ASSISTANT_CASES))
def test_assistant_job_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    expected = _duck(tables).execute(ASSISTANT_CASES[name]).df()
    got = getattr(assistant_jobs, name)(spark, tables).toPandas()
    _same(expected, got)

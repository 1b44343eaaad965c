"""Reports over the cleaned, feature and scored inventory tables.

Time-series reshaping is done from the in-row monthly columns: per-part
measures stay row expressions, and per-dealer or per-supplier monthly totals
are aggregated first (map-side combine) and only then unpivoted, so no window
ever spans more than a handful of pre-aggregated rows.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockline.functions.joins import attach_small
from stockline.functions.ranking import top_k
from stockline.functions.text import salted_sha256, squeeze_ws, strip_ws, uuid5_dns
from stockline.operators.planning import is_active, is_not_obsolete, is_obsolete
from stockline.schema import (
    DEFAULT_AS_OF,
    LAST_YEAR_COLS,
    MONTH_NAMES,
    SALES_COLS,
    THIS_YEAR_COLS,
    active_cols,
    ytd_cols,
)

KEY = ["dealer_id", "part_number"]


def month_calendar(as_of: dt.date = DEFAULT_AS_OF, active_only: bool = True) -> list[tuple[str, int, int, dt.date]]:
    """(column, year, month number, month end) for the active months (or all 24)."""
    out = []
    cols = active_cols(as_of) if active_only else SALES_COLS
    for c in cols:
        year = as_of.year - 1 if c in LAST_YEAR_COLS else as_of.year
        month = (LAST_YEAR_COLS.index(c) if c in LAST_YEAR_COLS else THIS_YEAR_COLS.index(c)) + 1
        end = dt.date(year, month, calendar.monthrange(year, month)[1])
        out.append((c, year, month, end))
    return out


def wide_to_long_sales(cleaned: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per part and active month with month-end date and `Jan`-style name."""
    rows = F.array(*[
        F.struct(
            F.col(c).cast("bigint").alias("quantity_sold"),
            F.lit(year).alias("year"),
            F.lit(month).alias("month_number"),
            F.lit(end).alias("date"),
            F.lit(MONTH_NAMES[month - 1][:3]).alias("month"),
        )
        for c, year, month, end in month_calendar(as_of)
    ])
    return cleaned.select(*KEY, F.inline(rows))


def seasonal_deviation_score(cleaned: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean over the active months of (y - trailing 12-month mean) x (sin + cos)(2 pi m / 12).

    The trailing mean of month t covers t and up to 11 earlier months of the
    same part; computed in-row, so parts never mix and nothing is shuffled.
    """
    cal = month_calendar(as_of)
    ys = [F.col(c).cast("double") for c, *_ in cal]
    terms = []
    for t, (_, _, month, _) in enumerate(cal):
        window = ys[max(0, t - 11): t + 1]
        mean = window[0]
        for y in window[1:]:
            mean = mean + y
        mean = mean / float(len(window))
        weight = math.sin(2 * math.pi * month / 12) + math.cos(2 * math.pi * month / 12)
        terms.append((ys[t] - mean) * F.lit(weight))
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return cleaned.select(*KEY, (total / float(len(terms))).alias("seasonal_score"))


def store_sales_moving_average(cleaned: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per dealer and active month: units sold and their six-month moving average."""
    cal = month_calendar(as_of)
    totals = cleaned.groupBy("dealer_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c, *_ in cal]
    )
    long = totals.select("dealer_id", F.inline(F.array(*[
        F.struct(F.lit(year).alias("year"), F.lit(month).alias("month_number"), F.col(c).alias("total_sold"))
        for c, year, month, _ in cal
    ])))
    w = Window.partitionBy("dealer_id").orderBy("year", "month_number").rowsBetween(-5, 0)
    return long.withColumn("moving_avg_6m", F.avg("total_sold").over(w))


def last_sold_dates(cleaned: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month end of the first sale in the interleaved scan (Jan this year, Jan last year,
    Feb this year, ...) and month end of the latest month with a sale up to ``as_of``."""
    full = {c: end for c, _, _, end in month_calendar(as_of, active_only=False)}
    scan = [c for pair in zip(THIS_YEAR_COLS, LAST_YEAR_COLS) for c in pair]
    scan_date = F.coalesce(*[F.when(F.col(c) > 0, F.lit(full[c])) for c in scan])
    recent_first = list(reversed(active_cols(as_of)))
    latest = F.coalesce(*[F.when(F.col(c) > 0, F.lit(full[c])) for c in recent_first])
    return cleaned.select(*KEY, scan_date.alias("last_sold_date"), latest.alias("latest_sale_date"))


def brand_folding(cleaned: DataFrame, brand_keys: list[str] | None = None) -> DataFrame:
    """Fold supplier names containing a brand key (first key in list order wins)."""
    keys = brand_keys or ["bmw"]
    name = F.col("supplier_name")
    lowered = F.lower(name)
    brand = None
    for key in keys:
        cond = lowered.contains(key.lower())
        brand = F.when(cond, F.lit(key)) if brand is None else brand.when(cond, F.lit(key))
    return cleaned.select(*KEY, "supplier_name", brand.otherwise(name).alias("brand"))


def part_display_name(cleaned: DataFrame, words: int = 5, keep: Sequence[str] = ()) -> DataFrame:
    """First five words of the description, then `` - `` and the part number; columns in `keep` stay."""
    text = F.coalesce(squeeze_ws(F.col("description")), F.lit("No description"))
    head = F.array_join(F.slice(F.split(text, " "), 1, words), " ")
    return cleaned.select(*KEY, F.concat(head, F.lit(" - "), F.col("part_number")).alias("display_name"), *keep)


def first_word(c: Column) -> Column:
    """First white-space separated word; null for null or blank text."""
    word = F.split(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")), " ").getItem(0)
    return F.when(word != "", word)


def price_quantiles_by_category(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per description category: exact part count, approximate median and 75th-percentile price."""
    cat = cleaned.withColumn("category", first_word(F.col("description"))).filter(F.col("category").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.75], accuracy)
    return cat.groupBy("category").agg(F.count(F.lit(1)).alias("part_count"), q.alias("_q")).select(
        "category", "part_count", F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p75_price"))


def class_balance(cleaned: DataFrame) -> DataFrame:
    """Label balance (months_no_sale >= 6) among parts sold within the last year."""
    rows = cleaned.filter(F.col("months_no_sale") < 12).withColumn(
        "label", (F.col("months_no_sale") >= 6).cast("int"))
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("part_count"))
    return counts.withColumn("share", F.col("part_count") / F.sum("part_count").over(Window.partitionBy()))


def supplier_parts_summary(scored: DataFrame) -> DataFrame:
    """Per dealer and supplier: stock and money totals and average part metrics."""
    rows = scored.filter(F.col("supplier_name").isNotNull())
    sums = ["quantity", "negative_on_hand", "total_cost", "sales_revenue", "cogs", "gross_profit"]
    means = ["margin_percentage", "turnover", "twelve_m_days_supply", "months_no_sale", "obsolescence_risk", "demand"]
    out = rows.groupBy("dealer_id", "supplier_name").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.avg(c).alias(c) for c in means])
    return out.select("dealer_id", uuid5_dns(F.col("supplier_name")).alias("supplier_id"), "supplier_name",
                      F.col("quantity").cast("bigint"), F.col("negative_on_hand").cast("bigint"),
                      *sums[2:], *means)


def supplier_monthly_sales(cleaned: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Units sold per dealer, supplier and calendar month over last year and this year."""
    cal = month_calendar(as_of, active_only=False)
    totals = cleaned.filter(F.col("supplier_name").isNotNull()).groupBy("dealer_id", "supplier_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c, *_ in cal])
    long = totals.select("dealer_id", "supplier_name", F.inline(F.array(*[
        F.struct(F.lit(year).alias("year"), F.lit(month).alias("month_number"),
                 F.lit(MONTH_NAMES[month - 1].lower()).alias("month"), F.col(c).alias("quantity_sold"))
        for c, year, month, _ in cal
    ])))
    return long.select("dealer_id", uuid5_dns(F.col("supplier_name")).alias("supplier_id"), "supplier_name",
                       "year", "month_number", "month", "quantity_sold").orderBy(
        "month_number", "year", "supplier_name", "dealer_id")


def pseudonymise(cleaned: DataFrame, dealers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salted per-dealer SHA-256 of dealer code, part number and supplier, plus the mapping.

    Returns (pseudonymised rows, mapping of (dealer_id, hash) -> original value).
    """
    salts = dealers.select("dealer_id", "dealer_code", "salt")
    joined = attach_small(cleaned, salts, ["dealer_id"])
    salt = F.col("salt")
    hashed = joined.select(
        "dealer_id",
        salted_sha256(salt, F.col("dealer_code")).alias("dealer_hash"),
        salted_sha256(salt, F.col("part_number")).alias("part_hash"),
        salted_sha256(salt, F.col("supplier_name")).alias("supplier_hash"),
        "quantity", "price", "months_no_sale",
        "dealer_code", "part_number", "supplier_name",
    )
    mapping = hashed.select("dealer_id", F.inline(F.array(
        F.struct(F.col("dealer_hash").alias("hash"), F.col("dealer_code").alias("value")),
        F.struct(F.col("part_hash").alias("hash"), F.col("part_number").alias("value")),
        F.struct(F.col("supplier_hash").alias("hash"), F.col("supplier_name").alias("value")),
    ))).filter(F.col("hash").isNotNull()).distinct()
    rows = hashed.select("dealer_id", "dealer_hash", "part_hash", "supplier_hash", "quantity", "price",
                         "months_no_sale")
    return rows, mapping


def reveal(pseudonymised: DataFrame, mapping: DataFrame, hash_col: str) -> DataFrame:
    """Reverse a hash column through the mapping (join on dealer_id and hash)."""
    m = mapping.withColumnRenamed("hash", hash_col).withColumnRenamed("value", f"{hash_col}_value")
    return pseudonymised.join(m, ["dealer_id", hash_col], "left")


# ---- inventory questions ---------------------------------------------------------

def performance_summary(features: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per dealer: revenue, gross profit, margin, turnover, obsolete share and cost, monthly profit."""
    obsolete = F.col("part_status") == "obsolete"
    agg = features.groupBy("dealer_id").agg(
        F.sum("sales_revenue").alias("sales_revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.avg("turnover").alias("avg_turnover"),
        F.count(F.lit(1)).alias("_parts"),
        F.sum(obsolete.cast("long")).alias("_obsolete"),
        F.coalesce(F.sum(F.when(obsolete, F.col("total_cost"))), F.lit(0.0)).alias("obsolete_cost"),
        F.sum("total_cost").alias("_total_cost"),
    )
    return agg.select(
        "dealer_id", "sales_revenue", "gross_profit",
        F.when(F.col("sales_revenue") != 0, F.col("gross_profit") / F.col("sales_revenue") * 100.0).alias("margin_pct"),
        "avg_turnover",
        (F.col("_obsolete") / F.col("_parts") * 100.0).alias("pct_obsolete"),
        "obsolete_cost",
        F.when(F.col("_total_cost") != 0, F.col("obsolete_cost") / F.col("_total_cost") * 100.0).alias(
            "obsolete_cost_share"),
        (F.col("gross_profit") / float(as_of.month)).alias("monthly_gross_profit"),
    )


def top_obsolete_cost_brands(features: DataFrame, k: int = 5) -> DataFrame:
    rows = features.filter(is_obsolete(F.col("months_no_sale")) & F.col("supplier_name").isNotNull())
    agg = rows.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("obsolete_parts"), F.sum("total_cost").alias("obsolete_cost"))
    ranked = top_k(agg, k, [F.col("obsolete_cost").desc_nulls_last(), F.col("supplier_name").asc()])
    return ranked.select("rank", "supplier_name", "obsolete_parts", "obsolete_cost")


def top_profit_brands_fewest_obsolete(features: DataFrame, k: int = 5) -> DataFrame:
    rows = features.filter(F.col("supplier_name").isNotNull())
    agg = rows.groupBy("supplier_name").agg(
        F.sum("gross_profit").alias("gross_profit"),
        F.sum((F.col("part_status") == "obsolete").cast("long")).alias("obsolete_parts"))
    ranked = top_k(agg, k, [F.col("gross_profit").desc_nulls_last(), F.col("supplier_name").asc()])
    fewest = F.row_number().over(Window.orderBy(F.col("obsolete_parts").asc(), F.col("rank").asc())) == 1
    return ranked.select("rank", "supplier_name", "gross_profit", "obsolete_parts",
                         fewest.alias("fewest_obsolete")).orderBy("rank")


def supplier_roi_without_obsolete(features: DataFrame) -> DataFrame:
    rows = features.filter(is_not_obsolete(F.col("months_no_sale")) & F.col("supplier_name").isNotNull())
    return rows.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("part_count"), F.avg("roi").alias("mean_roi")
    ).orderBy(F.col("mean_roi").desc_nulls_last(), "supplier_name")


def likely_stockouts(features: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Parts whose stock will not cover the trend forecast for the rest of the year."""
    cols = active_cols(as_of)
    n = len(cols)
    mean = F.col(cols[0]).cast("double")
    for c in cols[1:]:
        mean = mean + F.col(c)
    mean = mean / float(n)
    x_mean = (n - 1) / 2.0
    forecast = None
    for k in range(1, 12 - as_of.month + 1):
        month = F.greatest(F.lit(0.0), mean + F.col("sales_trend") * (n - 1 + k - x_mean))
        forecast = month if forecast is None else forecast + month
    forecast = forecast if forecast is not None else F.lit(0.0)
    rows = features.select(*KEY, "quantity", forecast.alias("forecast_rest_of_year"))
    return rows.filter(F.col("quantity") < F.col("forecast_rest_of_year")).withColumn(
        "shortfall", F.col("forecast_rest_of_year") - F.col("quantity"))


def at_risk_not_obsolete(scored: DataFrame, k: int = 20) -> DataFrame:
    rows = scored.filter(F.col("part_status") != "obsolete")
    ranked = top_k(rows, k, [F.col("obsolescence_risk").desc_nulls_last(), F.col("dealer_id").asc(),
                             F.col("part_number").asc()])
    return ranked.select("rank", *KEY, "part_status", "obsolescence_risk")


def brand_most_active_parts(features: DataFrame) -> DataFrame:
    rows = features.filter(is_active(F.col("months_no_sale")) & F.col("supplier_name").isNotNull())
    agg = rows.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("active_parts"))
    return agg.orderBy(F.col("active_parts").desc(), F.col("supplier_name").asc()).limit(1)


def supplier_order_ranking(cleaned: DataFrame) -> DataFrame:
    agg = cleaned.filter(F.col("supplier_name").isNotNull()).groupBy("supplier_name").agg(
        F.coalesce(F.sum("quantity_ordered_ytd"), F.lit(0)).cast("bigint").alias("ordered_ytd"),
        F.coalesce(F.sum("special_orders_ytd"), F.lit(0)).cast("bigint").alias("special_orders_ytd"))
    # One row per supplier: the rank window runs over the supplier aggregate only.
    return agg.withColumn("special_rank", F.rank().over(Window.orderBy(F.col("special_orders_ytd").desc())).cast("int"))


def negative_roi_high_sellers(features: DataFrame, as_of: dt.date = DEFAULT_AS_OF, min_units: int = 10) -> DataFrame:
    units = F.col(ytd_cols(as_of)[0])
    for c in ytd_cols(as_of)[1:]:
        units = units + F.col(c)
    rows = features.select(*KEY, units.cast("bigint").alias("units_ytd"), "roi", "gross_profit")
    return rows.filter((F.col("roi") < 0) & (F.col("units_ytd") > min_units))


def obsolete_expensive_stock(features: DataFrame, min_price: float = 100.0) -> DataFrame:
    rows = features.filter(is_obsolete(F.col("months_no_sale")) & (F.col("price") > min_price))
    return rows.select(*KEY, "supplier_name", "quantity", "price", "total_cost")


def essential_parts_safety_stock(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("part_status") == "essential").select(
        *KEY, "quantity", "safety_stock", "reorder_point")


def average_monthly_gross_profit(features: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per dealer: mean over this year's months to date of sum(sales x (price - unit cost))."""
    rows = features.filter(F.col("cost_per_unit").isNotNull())
    unit_profit = F.col("price") - F.col("cost_per_unit")
    months = ytd_cols(as_of)
    per_month = rows.groupBy("dealer_id").agg(
        *[F.sum(F.col(c) * unit_profit).alias(c) for c in months])
    total = F.coalesce(F.col(months[0]), F.lit(0.0))
    for c in months[1:]:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    all_dealers = features.select("dealer_id").distinct()
    out = all_dealers.join(per_month, ["dealer_id"], "left")
    return out.select("dealer_id", (total / float(len(months))).alias("avg_monthly_gross_profit"))


def unsold_six_months(features: DataFrame, months: int = 6) -> DataFrame:
    return features.filter(F.col("months_no_sale") >= months).select(
        *KEY, "months_no_sale", "quantity", "total_cost")


def recent_trend_extremes(features: DataFrame, k: int = 5) -> DataFrame:
    t = F.col("recent_sales_trend")
    up = top_k(features.filter(t > 0), k, [t.desc(), F.col("dealer_id").asc(), F.col("part_number").asc()])
    down = top_k(features.filter(t < 0), k, [t.asc(), F.col("dealer_id").asc(), F.col("part_number").asc()])
    cols = ["rank", *KEY, "recent_sales_trend"]
    return up.select(F.lit("up").alias("direction"), *cols).unionByName(
        down.select(F.lit("down").alias("direction"), *cols))


def demand_histogram(demand: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of positive demand; empty bins appear with count 0."""
    pos = demand.filter(F.col("demand") > 0)
    bounds = pos.agg(F.min("demand").alias("lo"), F.max("demand").alias("hi")).first()
    spark = demand.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("part_count"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("demand") - lo) / width).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = pos.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("part_count"))
    return all_bins.join(F.broadcast(counts), ["bin"], "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
        (F.lit(lo) + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("part_count"), F.lit(0)).cast("bigint").alias("part_count"),
    ).orderBy("bin")


def part_lookup(cleaned: DataFrame, requests: DataFrame) -> DataFrame:
    """First match (lowest dealer_id) per distinct ``requested`` text, null columns when none.

    Case and white space around a request don't matter.
    """
    keyed = requests.select("requested").distinct().withColumn("_key", F.lower(strip_ws(F.col("requested"))))
    best = cleaned.groupBy(F.col("part_number").alias("_key")).agg(
        F.min_by(F.struct("dealer_id", "part_number", "description", "quantity", "price"), "dealer_id").alias("m"))
    return keyed.join(best, ["_key"], "left").select(
        "requested", "m.dealer_id", "m.part_number", "m.description", "m.quantity", "m.price")


def reorder_alerts(scored: DataFrame) -> DataFrame:
    """Parts whose stock on hand is at or below a positive reorder point, with the shortfall."""
    rows = scored.filter((F.col("reorder_point") > 0) & (F.col("quantity") <= F.col("reorder_point")))
    return rows.select(*KEY, "supplier_name", "part_status", "quantity", "safety_stock", "reorder_point",
                       (F.col("reorder_point") - F.col("quantity")).alias("shortfall"))


def reorder_budget(scored: DataFrame) -> DataFrame:
    """Per dealer: the cost of filling every reorder alert up to its reorder point, beside the money in obsolete stock."""
    alert = (F.col("reorder_point") > 0) & (F.col("quantity") <= F.col("reorder_point"))
    cost = F.when(alert, (F.col("reorder_point") - F.col("quantity")) * F.col("cost_per_unit"))
    totals = scored.groupBy("dealer_id").agg(
        F.count_if(alert).alias("alert_parts"), F.coalesce(F.sum(cost), F.lit(0.0)).alias("restock_cost"),
        F.coalesce(F.sum(F.when(F.col("months_no_sale") > 12, F.col("total_cost"))), F.lit(0.0)).alias("obsolete_cost"))
    return totals.withColumn("obsolete_share", F.when(F.col("restock_cost") > 0, F.col("obsolete_cost") / F.col("restock_cost")))


def dealer_status_mix(scored: DataFrame) -> DataFrame:
    """Per dealer and stock status: parts, units on hand and stock value at cost."""
    return scored.groupBy("dealer_id", "part_status").agg(
        F.count(F.lit(1)).alias("part_count"),
        F.sum("quantity").cast("bigint").alias("units_on_hand"),
        F.sum("total_cost").alias("stock_value"),
    )


def supplier_fill_rate(scored: DataFrame) -> DataFrame:
    """Per supplier: parts, parts due for reorder, and how many of those this year's orders cover."""
    point, held = F.col("reorder_point"), F.col("quantity")
    alert = F.coalesce((point > 0) & (held <= point), F.lit(False))
    covered = alert & F.coalesce((F.col("quantity_ordered_ytd") > 0) & (held + F.col("quantity_ordered_ytd") >= point), F.lit(False))
    return scored.filter(F.col("supplier_name").isNotNull()).groupBy("supplier_name").agg(
        F.count("*").alias("parts"), F.count_if(alert).alias("alert_parts"), F.count_if(covered).alias("covered_parts"),
    ).withColumn("fill_rate", F.try_divide("covered_parts", "alert_parts"))


def surplus_part_transfers(features: DataFrame) -> DataFrame:
    """Obsolete stock of one dealer that another dealer still sells and holds too little of."""
    wanted = F.col("rolling_12m_sales") - F.col("quantity")
    givers = features.filter(is_obsolete(F.col("months_no_sale")) & (F.col("quantity") > 0)).select(
        "part_number", F.col("dealer_id").alias("from_dealer_id"), F.col("quantity").alias("surplus"), "cost_per_unit")
    takers = features.filter(wanted > 0).select("part_number", F.col("dealer_id").alias("to_dealer_id"), wanted.alias("wanted"))
    pairs = givers.join(takers, "part_number").filter("from_dealer_id <> to_dealer_id")
    units = F.least("surplus", "wanted").cast("bigint")
    return pairs.select("part_number", "from_dealer_id", "to_dealer_id", units.alias("units"),
                        (units * F.col("cost_per_unit")).alias("freed_cost"))

"""SQL statements of what the inventory jobs compute, written independently of the
Spark code, for cross-checking the jobs on another SQL engine (DuckDB dialect).

Each statement reads the input tables under their own names (``stock_extract``).
"""

from __future__ import annotations

from stockline.schema import LAST_YEAR_COLS, SALES_COLS, THIS_YEAR_COLS

# Any Unicode white-space character, in the regular-expression dialect of the SQL engine.
_WS = r"[\s\x0B\x85\p{Z}]"

_ACTIVE = LAST_YEAR_COLS + THIS_YEAR_COLS[:8]


def _money(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    text = f"regexp_replace({stripped}, '^([^,]*),([^,]*),?', '\\1\\2')"
    return f"(CASE WHEN regexp_matches({text}, '^-?[0-9]+(\\.[0-9]+)?$') THEN CAST({text} AS DOUBLE) END)"


def _squeeze(c: str) -> str:
    return f"trim(regexp_replace({c}, '{_WS}+', ' ', 'g'))"


def _plus(cols: list[str]) -> str:
    return " + ".join(cols)


_SALES_LIST = ", ".join(SALES_COLS)

TYPED_LINES_SQL = f"""
SELECT line_no, dealer_id, file_name, loaded_at, part_number, description, supplier_name, quantity,
       {_money('price')} AS price, {_money('margin')} AS margin,
       months_no_sale, quantity_ordered_ytd, special_orders_ytd, {_SALES_LIST},
       NOT ((price IS NOT NULL AND {_money('price')} IS NULL)
            OR (margin IS NOT NULL AND {_money('margin')} IS NULL)) AS money_ok
FROM stock_extract
WHERE part_number IS NOT NULL
  AND NOT regexp_matches(part_number, '(?i)^{_WS}*parts inventory:{_WS}*[0-9]+{_WS}+records{_WS}*$')
"""


def _months_expr(prefix: str = "", reported: str = "months_no_sale") -> str:
    flags = ", ".join(
        f"coalesce((CASE WHEN {prefix}{c} < 0 THEN 0 ELSE {prefix}{c} END) = 0, false)" for c in reversed(_ACTIVE))
    positive = _plus([f"(CASE WHEN {prefix}{c} > 0 THEN {prefix}{c} ELSE 0 END)" for c in SALES_COLS])
    computed = f"coalesce(list_position([{flags}], false) - 1, 20)"
    return (f"CAST(CASE WHEN {reported} > 20 THEN {reported} WHEN ({positive}) = 0 THEN 20 "
            f"ELSE {computed} END AS BIGINT)")


MONTHS_WITHOUT_SALE_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL})
SELECT line_no, {_months_expr()} AS months_no_sale FROM typed
"""

PART_NUMBER_VALIDATION_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL})
SELECT line_no, part_number,
       CASE WHEN part_number IS NULL OR part_number = '' THEN 'missing'
            WHEN NOT regexp_matches(part_number, '^[A-Za-z0-9-]{{3,15}}$') THEN 'format'
            WHEN regexp_matches(part_number, '[A-Za-z]{{3}}') THEN 'letters' END AS reject_reason
FROM typed
"""

MERGE_DUPLICATE_PARTS_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL}),
keyed AS (SELECT *, regexp_replace(lower(part_number), '{_WS}+', '', 'g') AS part_key FROM typed),
firsts AS (SELECT dealer_id, part_key, price FROM keyed
           QUALIFY row_number() OVER (PARTITION BY dealer_id, part_key ORDER BY line_no) = 1)
SELECT k.dealer_id, k.part_key, count(*) AS line_count, min(line_no) AS first_line_no,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum({_plus([f'coalesce({c}, 0)' for c in SALES_COLS])}), 0) AS BIGINT) AS sales_total,
       any_value(f.price) AS price
FROM keyed k JOIN firsts f USING (dealer_id, part_key)
WHERE k.part_key <> ''
GROUP BY k.dealer_id, k.part_key
HAVING count(*) > 1
"""

_SUM_COLS = ["quantity", "quantity_ordered_ytd", "special_orders_ytd"] + SALES_COLS

CLEANED_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL}),
valid AS (SELECT * FROM typed
          WHERE regexp_matches(part_number, '^[A-Za-z0-9-]{{3,15}}$')
            AND NOT regexp_matches(part_number, '[A-Za-z]{{3}}')),
firsts AS (SELECT dealer_id, lower(part_number) AS pk, description, supplier_name, price, margin,
                  months_no_sale AS reported
           FROM valid QUALIFY row_number() OVER (PARTITION BY dealer_id, lower(part_number) ORDER BY line_no) = 1),
sums AS (SELECT dealer_id, lower(part_number) AS pk, min(line_no) AS first_line_no,
                {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in _SUM_COLS)}
         FROM valid GROUP BY 1, 2),
merged AS (SELECT s.*, f.description, f.supplier_name, f.price, f.margin, f.reported
           FROM sums s JOIN firsts f USING (dealer_id, pk) WHERE f.price > 0),
clipped AS (SELECT dealer_id, pk, first_line_no, description, supplier_name, quantity, price, margin, reported,
                   quantity_ordered_ytd, special_orders_ytd,
                   {", ".join(f"CASE WHEN {c} < 0 THEN 0 ELSE {c} END AS {c}" for c in SALES_COLS)}
            FROM merged),
shaped AS (SELECT dealer_id, {_squeeze('pk')} AS part_number, first_line_no,
                  {_squeeze('lower(description)')} AS description,
                  {_squeeze('lower(supplier_name)')} AS supplier_name,
                  CAST(greatest(quantity, 0) AS BIGINT) AS quantity,
                  CAST(greatest(-quantity, 0) AS BIGINT) AS negative_on_hand,
                  price, margin, {_months_expr(reported='reported')} AS months_no_sale,
                  quantity_ordered_ytd, special_orders_ytd, {_SALES_LIST}
           FROM clipped)
SELECT * FROM shaped
WHERE NOT (quantity = 0 AND negative_on_hand = 0 AND {" AND ".join(f"{c} = 0" for c in SALES_COLS)})
"""

_YTD = THIS_YEAR_COLS[:8]

FEATURE_BASE_SQL = f"""
WITH c AS ({CLEANED_SQL}),
k AS (SELECT *, round(price - margin, 2) AS cost_per_unit,
             CAST({_plus(_ACTIVE[-3:])} AS BIGINT) AS rolling_3m_sales,
             CAST({_plus(_ACTIVE[-12:])} AS BIGINT) AS rolling_12m_sales,
             ({_plus(_YTD)}) AS units_ytd,
             sum(sales_jul) OVER (PARTITION BY dealer_id) AS store_prev_month_sales
      FROM c),
f AS (SELECT *, round(cost_per_unit * quantity, 2) AS total_cost,
             round((price - cost_per_unit) / price * 100, 2) AS margin_percentage,
             round(units_ytd * price, 2) AS sales_revenue, round(units_ytd * cost_per_unit, 2) AS cogs
      FROM k),
g AS (SELECT *, round(sales_revenue - cogs, 2) AS gross_profit FROM f)
SELECT *, CASE WHEN cogs IS NULL THEN NULL WHEN cogs > 0 THEN round(gross_profit / cogs * 100, 2) ELSE 0 END AS roi,
       (months_no_sale > 12) AS is_obsolete
FROM g
"""

UNIT_COST_AND_MARGIN_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT dealer_id, part_number, cost_per_unit, total_cost, margin_percentage FROM f
"""

YTD_FINANCIALS_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT dealer_id, part_number, sales_revenue, cogs, gross_profit, roi FROM f
"""

ROLLING_SALES_PER_PART_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT dealer_id, part_number, rolling_3m_sales, rolling_12m_sales FROM f
"""


def _days(total: str, days: int) -> str:
    return (f"CAST(CASE WHEN {total} IS NULL OR {total} = 0 THEN 0 "
            f"ELSE trunc(quantity / ({total} / {days}.0)) END AS BIGINT)")


DAYS_OF_SUPPLY_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT dealer_id, part_number, CAST(store_prev_month_sales AS BIGINT) AS store_prev_month_sales,
       {_days('rolling_12m_sales', 365)} AS twelve_m_days_supply,
       {_days('rolling_3m_sales', 90)} AS three_m_days_supply,
       {_days('store_prev_month_sales', 30)} AS one_m_days_supply
FROM f
"""


def _start(rolling: str, months: int) -> str:
    orders = "(quantity_ordered_ytd + special_orders_ytd)"
    fy = f"trunc({orders} * {months} / 8.0)"
    return (f"(CASE WHEN {fy} > 0 THEN greatest(quantity + {rolling} - {fy}, 0) "
            f"ELSE quantity + {rolling} END) * price")


INVENTORY_TURNOVER_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL}),
s AS (SELECT *, {_start('rolling_12m_sales', 12)} AS starting_inventory,
             {_start('rolling_3m_sales', 3)} AS start_3m FROM f)
SELECT dealer_id, part_number, starting_inventory,
       CASE WHEN cogs IS NOT NULL AND (starting_inventory + quantity) / 2 > 0
            THEN cogs / ((starting_inventory + quantity) / 2) ELSE 0 END AS turnover,
       CASE WHEN cogs IS NOT NULL AND (start_3m + quantity) / 2 > 0
            THEN cogs / ((start_3m + quantity) / 2) ELSE 0 END AS three_m_turnover,
       CASE WHEN starting_inventory > 0 THEN round(rolling_12m_sales * price / starting_inventory * 100, 2)
            ELSE 0 END AS sell_through_rate
FROM s
"""

_X = [i - 9.5 for i in range(20)]

SALES_TREND_VOLATILITY_SQL = f"""
WITH c AS ({CLEANED_SQL}),
m AS (SELECT *, ({_plus(_ACTIVE)}) / 20.0 AS mean_y FROM c)
SELECT dealer_id, part_number,
       ({" + ".join(f"({x}) * {col}" for x, col in zip(_X, _ACTIVE))}) / 665.0 AS sales_trend,
       CASE WHEN mean_y = 0 THEN 0
            ELSE sqrt(({" + ".join(f"({col} - mean_y) * ({col} - mean_y)" for col in _ACTIVE)}) / 19.0) / mean_y
       END AS sales_volatility,
       ({_ACTIVE[-1]} - {_ACTIVE[-3]}) / 2.0 AS recent_sales_trend
FROM m
"""

LAST_YEAR_VOLATILITY_SQL = f"""
WITH c AS ({CLEANED_SQL}),
m AS (SELECT *, ({_plus(LAST_YEAR_COLS)}) / 12.0 AS mean_y FROM c)
SELECT dealer_id, part_number,
       CASE WHEN mean_y = 0 THEN 0
            ELSE sqrt(({" + ".join(f"({col} - mean_y) * ({col} - mean_y)" for col in LAST_YEAR_COLS)}) / 11.0)
                 / mean_y END AS last_year_volatility
FROM m
"""

_MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

WIDE_TO_LONG_SALES_SQL = f"""
WITH c AS ({CLEANED_SQL})
{" UNION ALL ".join(
    f"SELECT dealer_id, part_number, CAST({col} AS BIGINT) AS quantity_sold, {2025 if col in LAST_YEAR_COLS else 2026} AS year, "
    f"{(LAST_YEAR_COLS + THIS_YEAR_COLS).index(col) % 12 + 1} AS month_number, "
    f"last_day(make_date({2025 if col in LAST_YEAR_COLS else 2026}, {(LAST_YEAR_COLS + THIS_YEAR_COLS).index(col) % 12 + 1}, 1)) AS date, "
    f"'{_MONTH_ABBR[(LAST_YEAR_COLS + THIS_YEAR_COLS).index(col) % 12]}' AS month FROM c"
    for col in _ACTIVE)}
"""

STORE_SALES_MOVING_AVERAGE_SQL = f"""
WITH l AS ({WIDE_TO_LONG_SALES_SQL}),
t AS (SELECT dealer_id, year, month_number, CAST(sum(quantity_sold) AS BIGINT) AS total_sold FROM l GROUP BY 1, 2, 3)
SELECT dealer_id, year, month_number, total_sold,
       avg(total_sold) OVER (PARTITION BY dealer_id ORDER BY year, month_number
                             ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg_6m
FROM t
"""

TOP_OBSOLETE_COST_BRANDS_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL}),
a AS (SELECT supplier_name, count(*) AS obsolete_parts, sum(total_cost) AS obsolete_cost
      FROM f WHERE is_obsolete AND supplier_name IS NOT NULL GROUP BY supplier_name)
SELECT CAST(row_number() OVER (ORDER BY obsolete_cost DESC NULLS LAST, supplier_name) AS INTEGER) AS rank,
       supplier_name, obsolete_parts, obsolete_cost
FROM a ORDER BY obsolete_cost DESC NULLS LAST, supplier_name LIMIT 5
"""

SUPPLIER_ORDER_RANKING_SQL = f"""
WITH c AS ({CLEANED_SQL}),
a AS (SELECT supplier_name, CAST(sum(quantity_ordered_ytd) AS BIGINT) AS ordered_ytd,
             CAST(sum(special_orders_ytd) AS BIGINT) AS special_orders_ytd
      FROM c WHERE supplier_name IS NOT NULL GROUP BY supplier_name)
SELECT supplier_name, ordered_ytd, special_orders_ytd,
       CAST(rank() OVER (ORDER BY special_orders_ytd DESC) AS INTEGER) AS special_rank
FROM a
"""

UNSOLD_SIX_MONTHS_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT dealer_id, part_number, months_no_sale, quantity, total_cost FROM f WHERE months_no_sale >= 6
"""

OBSOLETE_EXPENSIVE_STOCK_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT dealer_id, part_number, supplier_name, quantity, price, total_cost
FROM f WHERE is_obsolete AND price > 100
"""

CLASS_BALANCE_SQL = f"""
WITH c AS ({CLEANED_SQL}),
l AS (SELECT CAST(months_no_sale >= 6 AS INTEGER) AS label FROM c WHERE months_no_sale < 12)
SELECT label, count(*) AS part_count, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY label
"""

BRAND_FOLDING_SQL = f"""
WITH c AS ({CLEANED_SQL})
SELECT dealer_id, part_number, supplier_name,
       CASE WHEN contains(lower(supplier_name), 'bmw') THEN 'bmw' ELSE supplier_name END AS brand
FROM c
"""

PART_DISPLAY_NAME_SQL = f"""
WITH c AS ({CLEANED_SQL}),
d AS (SELECT dealer_id, part_number,
             coalesce(description, 'No description') AS t FROM c)
SELECT dealer_id, part_number,
       array_to_string(list_slice(string_split(t, ' '), 1, 5), ' ') || ' - ' || part_number AS display_name
FROM d
"""


_ALL_MONTH_END = {c: (2025 if c in LAST_YEAR_COLS else 2026, (LAST_YEAR_COLS + THIS_YEAR_COLS).index(c) % 12 + 1)
                  for c in SALES_COLS}


def _month_end(c: str) -> str:
    y, m = _ALL_MONTH_END[c]
    return f"last_day(make_date({y}, {m}, 1))"


_SCAN = [c for pair in zip(THIS_YEAR_COLS, LAST_YEAR_COLS) for c in pair]

LAST_SOLD_DATES_SQL = f"""
WITH c AS ({CLEANED_SQL})
SELECT dealer_id, part_number,
       coalesce({", ".join(f"CASE WHEN {col} > 0 THEN {_month_end(col)} END" for col in _SCAN)}) AS last_sold_date,
       coalesce({", ".join(f"CASE WHEN {col} > 0 THEN {_month_end(col)} END" for col in reversed(_ACTIVE))})
           AS latest_sale_date
FROM c
"""

_MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
                "november", "december"]

def _uuid5(name: str) -> str:
    """Name-based UUID version 5 in the DNS namespace (SHA-1 of namespace bytes and name)."""
    h = f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode({name}))"
    variant = f"lower(printf('%x', (('0x' || substr({h}, 17, 1))::INTEGER & 3) | 8))"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
            f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12)")


SUPPLIER_MONTHLY_SALES_SQL = f"""
WITH c AS ({CLEANED_SQL}),
l AS ({" UNION ALL ".join(
    f"SELECT dealer_id, supplier_name, {_ALL_MONTH_END[col][0]} AS year, {_ALL_MONTH_END[col][1]} AS month_number, "
    f"'{_MONTH_NAMES[_ALL_MONTH_END[col][1] - 1]}' AS month, {col} AS q FROM c WHERE supplier_name IS NOT NULL"
    for col in SALES_COLS)})
SELECT dealer_id, {_uuid5('supplier_name')} AS supplier_id, supplier_name, year, month_number, month,
       CAST(sum(q) AS BIGINT) AS quantity_sold
FROM l GROUP BY dealer_id, supplier_name, year, month_number, month
"""

SEASONAL_DEVIATION_SCORE_SQL = f"""
WITH c AS ({CLEANED_SQL})
SELECT dealer_id, part_number, ({" + ".join(
    "(({y}) - ({m})) * ({w})".format(
        y=col,
        m="(" + " + ".join(_ACTIVE[max(0, t - 11): t + 1]) + f") / {len(_ACTIVE[max(0, t - 11): t + 1])}.0",
        w=f"sin(2 * pi() * {_ALL_MONTH_END[col][1]} / 12) + cos(2 * pi() * {_ALL_MONTH_END[col][1]} / 12)")
    for t, col in enumerate(_ACTIVE))}) / 20.0 AS seasonal_score
FROM c
"""

INVENTORY_DAYS_AND_ORDER_RATIO_SQL = f"""
WITH t AS ({INVENTORY_TURNOVER_SQL}),
f AS ({FEATURE_BASE_SQL})
SELECT f.dealer_id, f.part_number,
       CAST(CASE WHEN t.turnover > 0 THEN trunc(365 / t.turnover) ELSE f.months_no_sale * 30 END AS BIGINT)
           AS days_of_inventory_outstanding,
       CASE WHEN f.rolling_12m_sales > 0 THEN (f.quantity_ordered_ytd / 8.0 * 12) / f.rolling_12m_sales ELSE 0 END
           AS order_to_sales_ratio
FROM f JOIN t USING (dealer_id, part_number)
"""

PERFORMANCE_SUMMARY_SQL = f"""
WITH t AS ({INVENTORY_TURNOVER_SQL}),
f AS ({FEATURE_BASE_SQL}),
j AS (SELECT f.*, t.turnover FROM f JOIN t USING (dealer_id, part_number)),
a AS (SELECT dealer_id, sum(sales_revenue) AS sales_revenue, sum(gross_profit) AS gross_profit,
             avg(turnover) AS avg_turnover, count(*) AS n, sum(CASE WHEN is_obsolete THEN 1 ELSE 0 END) AS n_obs,
             coalesce(sum(CASE WHEN is_obsolete THEN total_cost END), 0) AS obsolete_cost,
             sum(total_cost) AS total_cost
      FROM j GROUP BY dealer_id)
SELECT dealer_id, sales_revenue, gross_profit,
       CASE WHEN sales_revenue <> 0 THEN gross_profit / sales_revenue * 100 END AS margin_pct,
       avg_turnover, n_obs / n * 100 AS pct_obsolete, obsolete_cost,
       CASE WHEN total_cost <> 0 THEN obsolete_cost / total_cost * 100 END AS obsolete_cost_share,
       gross_profit / 8 AS monthly_gross_profit
FROM a
"""

AVERAGE_MONTHLY_GROSS_PROFIT_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL}),
d AS (SELECT DISTINCT dealer_id FROM f),
m AS (SELECT dealer_id, {", ".join(f"sum({c} * (price - cost_per_unit)) AS {c}" for c in _YTD)}
      FROM f WHERE cost_per_unit IS NOT NULL GROUP BY dealer_id)
SELECT d.dealer_id, ({" + ".join(f"coalesce(m.{c}, 0)" for c in _YTD)}) / 8.0 AS avg_monthly_gross_profit
FROM d LEFT JOIN m USING (dealer_id)
"""

_MEAN20 = f"(({_plus(_ACTIVE)}) / 20.0)"
_SLOPE = f"(({' + '.join(f'({x}) * {col}' for x, col in zip(_X, _ACTIVE))}) / 665.0)"

LIKELY_STOCKOUTS_SQL = f"""
WITH c AS ({CLEANED_SQL}),
r AS (SELECT dealer_id, part_number, quantity,
             {" + ".join(f"greatest(0, {_MEAN20} + {_SLOPE} * ({19 + k} - 9.5))" for k in range(1, 5))}
                 AS forecast_rest_of_year
      FROM c)
SELECT dealer_id, part_number, quantity, forecast_rest_of_year, forecast_rest_of_year - quantity AS shortfall
FROM r WHERE quantity < forecast_rest_of_year
"""

NEGATIVE_ROI_HIGH_SELLERS_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT dealer_id, part_number, CAST(units_ytd AS BIGINT) AS units_ytd, roi, gross_profit
FROM f WHERE roi < 0 AND units_ytd > 10
"""

RECENT_TREND_EXTREMES_SQL = f"""
WITH c AS ({CLEANED_SQL}),
t AS (SELECT dealer_id, part_number, ({_ACTIVE[-1]} - {_ACTIVE[-3]}) / 2.0 AS recent_sales_trend FROM c),
up AS (SELECT 'up' AS direction,
              CAST(row_number() OVER (ORDER BY recent_sales_trend DESC, dealer_id, part_number) AS INTEGER) AS rank,
              dealer_id, part_number, recent_sales_trend FROM t WHERE recent_sales_trend > 0),
dn AS (SELECT 'down' AS direction,
              CAST(row_number() OVER (ORDER BY recent_sales_trend ASC, dealer_id, part_number) AS INTEGER) AS rank,
              dealer_id, part_number, recent_sales_trend FROM t WHERE recent_sales_trend < 0)
SELECT * FROM up WHERE rank <= 5 UNION ALL SELECT * FROM dn WHERE rank <= 5
"""

SUPPLIER_ROI_WITHOUT_OBSOLETE_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT supplier_name, count(*) AS part_count, avg(roi) AS mean_roi
FROM f WHERE NOT is_obsolete AND supplier_name IS NOT NULL GROUP BY supplier_name
"""

BRAND_MOST_ACTIVE_PARTS_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL})
SELECT supplier_name, count(*) AS active_parts FROM f
WHERE months_no_sale BETWEEN 4 AND 6 AND supplier_name IS NOT NULL
GROUP BY supplier_name ORDER BY active_parts DESC, supplier_name LIMIT 1
"""

TOP_PROFIT_BRANDS_FEWEST_OBSOLETE_SQL = f"""
WITH f AS ({FEATURE_BASE_SQL}),
a AS (SELECT supplier_name, sum(gross_profit) AS gross_profit,
             CAST(sum(CASE WHEN is_obsolete THEN 1 ELSE 0 END) AS BIGINT) AS obsolete_parts
      FROM f WHERE supplier_name IS NOT NULL GROUP BY supplier_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY gross_profit DESC NULLS LAST, supplier_name) AS INTEGER) AS rank, *
      FROM a QUALIFY rank <= 5)
SELECT rank, supplier_name, gross_profit, obsolete_parts,
       row_number() OVER (ORDER BY obsolete_parts, rank) = 1 AS fewest_obsolete
FROM r
"""

CATALOG_FITMENT_COVERAGE_SQL = f"""
WITH c AS ({CLEANED_SQL}),
k AS (SELECT DISTINCT lower(trim(part_number)) AS part_number FROM catalog_items WHERE part_number IS NOT NULL)
SELECT dealer_id, count(*) AS stocked_parts, count(k.part_number) AS parts_in_catalog,
       count(k.part_number) / count(*) * 100 AS coverage_pct
FROM c LEFT JOIN k USING (part_number) GROUP BY dealer_id
"""

PSEUDONYMISE_INVENTORY_SQL = f"""
WITH c AS ({CLEANED_SQL})
SELECT c.dealer_id, sha256(d.salt || d.dealer_code) AS dealer_hash, sha256(d.salt || c.part_number) AS part_hash,
       CASE WHEN c.supplier_name IS NOT NULL THEN sha256(d.salt || c.supplier_name) END AS supplier_hash,
       c.quantity, c.price, c.months_no_sale
FROM c JOIN dealers d USING (dealer_id)
"""


_TYPED_NUMERIC = ["line_no", "dealer_id", "quantity", "price", "margin", "months_no_sale", "quantity_ordered_ytd",
                  "special_orders_ytd"] + SALES_COLS
_TYPED_ORDER = ["line_no", "dealer_id", "file_name", "loaded_at", "part_number", "description", "supplier_name",
                "quantity", "price", "margin", "months_no_sale", "quantity_ordered_ytd", "special_orders_ytd"] + \
    SALES_COLS + ["money_ok"]

NULL_COUNT_PROFILE_SQL = f"""
WITH t AS ({TYPED_LINES_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    + (f"CAST(count(CASE WHEN {c} <= 0 THEN 1 END) AS BIGINT) AS nonpositive_count, "
       f"count(CASE WHEN {c} <= 0 THEN 1 END) / count(*) * 100 AS nonpositive_pct FROM t"
       if c in _TYPED_NUMERIC else
       "CAST(NULL AS BIGINT) AS nonpositive_count, CAST(NULL AS DOUBLE) AS nonpositive_pct FROM t")
    for c in _TYPED_ORDER)}
"""


REPAIR_ORDER_SOURCING_GAPS_SQL = f"""
WITH c AS ({CLEANED_SQL}),
lines AS (SELECT ro_id, dealer_id,
                 unnest(list_zip(regexp_extract_all(text, '(?s)(\\w+)\\s+(\\d+\\.\\d+)(.*?)(?:\\$\\d+\\.\\d+|\\n)', 1),
                                 regexp_extract_all(text, '(?s)(\\w+)\\s+(\\d+\\.\\d+)(.*?)(?:\\$\\d+\\.\\d+|\\n)', 3)))
                     AS z
          FROM repair_orders),
kept AS (SELECT ro_id, dealer_id, replace(lower(z[1]), '-', '') AS part_code FROM lines
         WHERE NOT regexp_full_match(z[1], '[A-Za-z]+')
           AND regexp_replace(z[2], '^\\s+|\\s+$', '', 'g') <> ''),
use AS (SELECT dealer_id, part_code, count(DISTINCT ro_id) AS ro_count FROM kept GROUP BY 1, 2),
stock AS (SELECT dealer_id, replace(part_number, '-', '') AS part_code, sum(quantity) AS on_hand FROM c GROUP BY 1, 2)
SELECT u.dealer_id, u.part_code, u.ro_count, CAST(coalesce(s.on_hand, 0) AS BIGINT) AS on_hand
FROM use u LEFT JOIN stock s USING (dealer_id, part_code)
"""


PART_LOOKUP_BY_NUMBER_SQL = f"""
WITH c AS ({CLEANED_SQL}),
r AS (SELECT DISTINCT ' ' || upper(part_number) || ' ' AS requested FROM c),
m AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY part_number ORDER BY dealer_id) = 1)
SELECT r.requested, m.dealer_id, m.part_number, m.description, m.quantity, m.price
FROM r LEFT JOIN m ON m.part_number = lower(trim(r.requested))
"""

"""SQL statements of what the catalogue jobs compute (DuckDB dialect), written
independently of the Spark code, for cross-checking the jobs on another engine.
"""

from __future__ import annotations

BULK_BASE_SQL = r"""
WITH p AS (SELECT * FROM bulk_upload WHERE part_number IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY part_number ORDER BY row_id) = 1),
mk AS (SELECT DISTINCT part_number, 'make' AS dimension, trim(v) AS value
       FROM p, unnest(string_split(make, ',')) AS t(v) WHERE trim(v) <> ''),
md AS (SELECT DISTINCT part_number, 'model' AS dimension, trim(v) AS value
       FROM p, unnest(string_split(model, ',')) AS t(v) WHERE trim(v) <> ''),
tok AS (SELECT part_number, t AS tok
        FROM p, unnest(string_split(regexp_replace(year, '\s', '', 'g'), ',')) AS u(t) WHERE year IS NOT NULL),
yr AS (SELECT DISTINCT part_number, 'year' AS dimension, CAST(y AS VARCHAR) AS value
       FROM tok, unnest(CASE WHEN regexp_matches(tok, '^[0-9]+-[0-9]+$')
                             THEN generate_series(CAST(split_part(tok, '-', 1) AS BIGINT),
                                                  CAST(split_part(tok, '-', 2) AS BIGINT))
                             WHEN regexp_matches(tok, '^[0-9]+$') THEN [CAST(tok AS BIGINT)]
                             ELSE [] END) AS w(y)),
fits AS (SELECT * FROM mk UNION ALL SELECT * FROM md UNION ALL SELECT * FROM yr)
"""

BULK_UPLOAD_STAR_SQL = BULK_BASE_SQL + "SELECT part_number, dimension, value FROM fits"

_LISTS = """
lists AS (SELECT p.part_number,
                 (SELECT string_agg(value, ', ' ORDER BY value) FROM (SELECT DISTINCT value FROM fits f
                   WHERE f.part_number = p.part_number AND dimension = 'make')) AS makes,
                 (SELECT string_agg(value, ', ' ORDER BY value) FROM (SELECT DISTINCT value FROM fits f
                   WHERE f.part_number = p.part_number AND dimension = 'model')) AS models,
                 (SELECT string_agg(value, ', ' ORDER BY CAST(value AS INTEGER)) FROM (SELECT DISTINCT value FROM fits f
                   WHERE f.part_number = p.part_number AND dimension = 'year')) AS years
          FROM p)
"""

PART_FITMENT_LISTS_SQL = BULK_BASE_SQL + "," + _LISTS + "SELECT part_number, makes, models, years FROM lists"

MODEL_FIT_PRICE_CUT_SQL = BULK_BASE_SQL + "," + _LISTS + """
SELECT p.part_number, p.price, p.months_no_sale, round(p.price * 0.9, 2) AS new_price, l.makes, l.models, l.years
FROM p JOIN lists l USING (part_number)
WHERE EXISTS (SELECT 1 FROM fits f WHERE f.part_number = p.part_number AND dimension = 'model' AND value = 'Kestrel')
  AND p.price > 100 AND p.months_no_sale >= 6
"""

TWO_MAKE_CLEARANCE_SQL = BULK_BASE_SQL + """
SELECT part_number, price, months_no_sale, round(price * 0.85, 2) AS new_price, true AS clearance
FROM p
WHERE EXISTS (SELECT 1 FROM fits f WHERE f.part_number = p.part_number AND dimension = 'make' AND value = 'Arvane')
  AND EXISTS (SELECT 1 FROM fits f WHERE f.part_number = p.part_number AND dimension = 'make' AND value = 'Belcor')
  AND EXISTS (SELECT 1 FROM fits f WHERE f.part_number = p.part_number AND dimension = 'year'
              AND CAST(value AS INTEGER) BETWEEN 2018 AND 2023)
  AND price BETWEEN 200 AND 1000 AND months_no_sale >= 6
"""

_COUNTS = """
counts AS (SELECT part_number,
                  count(DISTINCT CASE WHEN dimension = 'make' THEN value END) AS make_count,
                  count(DISTINCT CASE WHEN dimension = 'model' THEN value END) AS model_count
           FROM fits GROUP BY part_number)
"""

EXACT_THREE_MODELS_SQL = BULK_BASE_SQL + "," + _COUNTS + """
SELECT p.part_number, p.price, p.months_no_sale, CAST(c.model_count AS INTEGER) AS model_count,
       round(p.price * (1 + 0.05 * c.model_count), 2) AS new_price
FROM p JOIN counts c USING (part_number)
WHERE c.model_count = 3 AND p.price < 75 AND p.months_no_sale > 18
"""


def _covering(first: int, last: int) -> str:
    return f"""
cover AS (SELECT part_number FROM fits WHERE dimension = 'year' AND CAST(value AS INTEGER) BETWEEN {first} AND {last}
          GROUP BY part_number HAVING count(DISTINCT value) = {last - first + 1})
"""


EVERY_YEAR_MARKDOWN_SQL = BULK_BASE_SQL + "," + _covering(2010, 2024) + """
SELECT part_number, price, months_no_sale,
       CAST(least(2 * greatest(coalesce(months_no_sale, 0), 0), 25) AS DOUBLE) AS markdown_pct,
       round(price * (1 - least(2 * greatest(coalesce(months_no_sale, 0), 0), 25) / 100.0), 2) AS new_price
FROM p WHERE part_number IN (SELECT part_number FROM cover) AND price > 500
"""

FULL_COVERAGE_POPULARITY_SQL = BULK_BASE_SQL + "," + _covering(2000, 2024) + "," + _COUNTS + """
SELECT p.part_number, p.price, CAST(coalesce(c.model_count, 0) AS INTEGER) AS model_count, p.months_no_sale,
       coalesce(c.model_count, 0) / nullif(1 + p.months_no_sale, 0) AS popularity
FROM p LEFT JOIN counts c USING (part_number)
WHERE p.part_number IN (SELECT part_number FROM cover) AND p.price > 150
"""

CATEGORY_MEAN_OUTLIERS_SQL = BULK_BASE_SQL + r""",
c AS (SELECT * EXCLUDE (category), split_part(trim(regexp_replace(description, '\s+', ' ', 'g')), ' ', 1) AS category FROM p),
m AS (SELECT category, avg(price) AS category_mean,
             CAST(round(avg(CAST(price AS DECIMAL(18, 2))), 2) AS DOUBLE) AS mean_cents
      FROM c WHERE category <> '' GROUP BY category)
SELECT part_number, category, price, category_mean, mean_cents AS new_price
FROM c JOIN m USING (category)
WHERE price >= 1.5 * category_mean AND months_no_sale >= 12
"""

DOMESTIC_FOREIGN_FIT_SQL = BULK_BASE_SQL + """,
med AS (SELECT category, median(price) AS category_median FROM p GROUP BY category),
dom AS (SELECT part_number FROM fits WHERE dimension = 'make'
        GROUP BY part_number
        HAVING bool_or(value IN ('Arvane', 'Belcor', 'Dunmore', 'Fenwick', 'Halden'))
           AND bool_or(value NOT IN ('Arvane', 'Belcor', 'Dunmore', 'Fenwick', 'Halden')))
SELECT p.part_number, p.category, p.price, m.category_median, p.months_no_sale,
       CASE WHEN p.months_no_sale >= 9 THEN round(p.price * 0.8, 2) ELSE p.price END AS new_price
FROM p JOIN med m USING (category)
WHERE p.part_number IN (SELECT part_number FROM dom) AND p.price > m.category_median
"""

PRIME_PRICE_SENSOR_PARTS_SQL = BULK_BASE_SQL + """
SELECT part_number, price, round(price * 1.075, 2) AS new_price
FROM p
WHERE regexp_matches(part_number, '[A-Za-z]') AND regexp_matches(part_number, '[0-9]')
  AND contains(lower(description), 'sensor')
  AND price = floor(price) AND price >= 2
  AND NOT EXISTS (SELECT 1 FROM range(2, CAST(floor(sqrt(price)) AS BIGINT) + 1) AS r(d)
                  WHERE CAST(price AS BIGINT) % d = 0)
"""

MULTI_FIT_PRICE_GAP_SQL = BULK_BASE_SQL + "," + _COUNTS + """,
pc AS (SELECT p.part_number, p.price, CAST(coalesce(c.make_count * c.model_count, 0) AS INTEGER) AS pair_count
       FROM p LEFT JOIN counts c USING (part_number)),
s AS (SELECT avg(price) AS m FROM pc WHERE pair_count = 1)
SELECT part_number, pair_count, price, s.m AS single_fit_mean_price, price - s.m AS price_gap
FROM pc, s WHERE pair_count > 5
"""

TOP_EXPENSIVE_PER_MAKE_SQL = BULK_BASE_SQL + """,
recent AS (SELECT DISTINCT part_number FROM fits WHERE dimension = 'year' AND CAST(value AS INTEGER) BETWEEN 2019 AND 2026),
mp AS (SELECT f.value AS make, p.part_number, p.price FROM fits f JOIN p USING (part_number)
       WHERE f.dimension = 'make' AND p.price IS NOT NULL AND p.part_number IN (SELECT part_number FROM recent)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY make ORDER BY price DESC, part_number) AS INTEGER) AS rank FROM mp)
SELECT make, rank, part_number, price, avg(price) OVER (PARTITION BY make) AS make_avg_price FROM r WHERE rank <= 5
"""

TOP_MODEL_PARTS_PER_MAKE_SQL = BULK_BASE_SQL + """,
pairs AS (SELECT a.part_number, a.value AS make, b.value AS model FROM fits a JOIN fits b USING (part_number)
          WHERE a.dimension = 'make' AND b.dimension = 'model'),
best AS (SELECT make, model FROM (SELECT make, model, count(*) AS n FROM pairs GROUP BY make, model)
         QUALIFY row_number() OVER (PARTITION BY make ORDER BY n DESC, model) = 1),
members AS (SELECT pr.make, pr.model, pr.part_number, p.price FROM pairs pr JOIN best USING (make, model)
            JOIN p USING (part_number)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY make ORDER BY price DESC NULLS LAST, part_number) AS INTEGER) AS rank
      FROM members)
SELECT make, model, rank, part_number, price FROM r WHERE rank <= 10
"""

MARKDOWN_BOLD_STRIP_SQL = r"""
SELECT row_id, regexp_replace(description, '\*\*([^*\n]+)\*\*', '\1', 'g') AS description FROM bulk_upload
"""

CATALOG_URL_PARSE_SQL = r"""
WITH u AS (SELECT DISTINCT url FROM catalog_items WHERE url IS NOT NULL),
s AS (SELECT url, string_split(regexp_extract(url, '^[a-z]+://[^/]*/en/catalog/([^?#]*)', 1), ',') AS p FROM u)
SELECT url,
       replace(p[1], '+', ' ') AS make, TRY_CAST(p[2] AS INTEGER) AS year, replace(p[3], '+', ' ') AS model,
       replace(p[4], '+', ' ') AS engine, TRY_CAST(p[5] AS BIGINT) AS engine_id, replace(p[6], '+', ' ') AS category,
       replace(p[7], '+', ' ') AS subcategory, TRY_CAST(p[8] AS BIGINT) AS subcategory_id
FROM s
"""

CATALOG_LINK_EXTRACTION_SQL = r"""
WITH ok AS (SELECT page_id, regexp_extract(url, '^[a-zA-Z]+://[^/]*(/[^?#]*)', 1) AS self_path, html
            FROM catalog_pages WHERE http_status = 200),
l AS (SELECT DISTINCT page_id, self_path,
             unnest(regexp_extract_all(html, '<a\s[^>]*?href\s*=\s*["''](/en/catalog/[^"'']*)["'']', 1)) AS href
      FROM ok)
SELECT page_id, href, CAST(len(string_split(substr(href, 13), ',')) AS INTEGER) AS level
FROM l WHERE href <> coalesce(self_path, '')
"""

CATALOG_LISTING_EXTRACTION_SQL = r"""
WITH ok AS (SELECT page_id, url, regexp_extract(url, '^[a-zA-Z]+://[^/]*(/[^?#]*)', 1) AS path, html
            FROM catalog_pages WHERE http_status = 200),
deep AS (SELECT *, string_split(substr(path, 13), ',') AS p FROM ok
         WHERE starts_with(path, '/en/catalog/') AND len(string_split(substr(path, 13), ',')) = 8),
b AS (SELECT page_id, url, p,
             unnest(regexp_extract_all(html, '(?s)<tbody class="listing-inner">(.*?)</tbody>', 1)) AS block
      FROM deep),
v AS (SELECT page_id, url, p,
             regexp_replace(regexp_extract(block, '(?s)<span class="pn-cell">(.*?)</span>', 1), '^\s+|\s+$', '', 'g')
                 AS part_number,
             regexp_replace(regexp_extract(block, '(?s)<span class="desc-cell">(.*?)</span>', 1), '^\s+|\s+$', '',
                            'g') AS description
      FROM b)
SELECT page_id, replace(p[1], '+', ' ') AS make, TRY_CAST(p[2] AS INTEGER) AS year, replace(p[3], '+', ' ') AS model,
       replace(p[4], '+', ' ') AS engine, TRY_CAST(p[5] AS BIGINT) AS engine_id, replace(p[6], '+', ' ') AS category,
       replace(p[7], '+', ' ') AS subcategory, TRY_CAST(p[8] AS BIGINT) AS subcategory_id, url, part_number,
       description
FROM v WHERE part_number <> '' AND description <> ''
"""

FITMENT_SHEET_STAR_SQL = r"""
WITH s AS (SELECT * FROM fitment_sheet WHERE part_number IS NOT NULL AND part_number <> '' AND part_number <> 'Unknown'),
ln AS (SELECT row_id, unnest(CASE WHEN fitment IS NOT NULL AND brand IS NOT NULL
                                  THEN string_split(fitment, chr(10)) ELSE [] END) AS line, brand
       FROM s),
parsed AS (SELECT row_id, line,
                  regexp_replace(regexp_replace(line, '\b(20\d{2}(?:-20\d{2})?)\b', '', 'g'), '^\s+|\s+$', '', 'g') AS nl,
                  brand FROM ln),
models AS (SELECT row_id,
                  regexp_replace(replace(CASE WHEN contains(lower(nl), lower(brand))
                                              THEN regexp_replace(replace(nl, brand, ''), '^\s+|\s+$', '', 'g')
                                              ELSE nl END, '-', ''), '^\s+|\s+$', '', 'g') AS model
           FROM parsed),
ym AS (SELECT row_id, unnest(regexp_extract_all(line, '\b(20\d{2}(?:-20\d{2})?)\b', 1)) AS tok FROM ln),
yrs AS (SELECT row_id, CASE WHEN contains(tok, '-') THEN CAST(y AS VARCHAR) ELSE tok END AS year
        FROM ym, unnest(CASE WHEN contains(tok, '-')
                             THEN generate_series(CAST(split_part(tok, '-', 1) AS BIGINT),
                                                  CAST(split_part(tok, '-', 2) AS BIGINT))
                             ELSE [0] END) AS g(y)),
has_years AS (SELECT DISTINCT row_id FROM ym),
has_models AS (SELECT DISTINCT row_id FROM models WHERE model <> ''),
m_all AS (SELECT row_id, model FROM models WHERE model <> ''
          UNION ALL SELECT row_id, 'Various' FROM s WHERE row_id NOT IN (SELECT row_id FROM has_models)),
y_all AS (SELECT row_id, year FROM yrs
          UNION ALL SELECT row_id, 'Various' FROM s WHERE row_id NOT IN (SELECT row_id FROM has_years)),
title AS (SELECT row_id, model,
                 array_to_string(list_transform(regexp_extract_all(model, '([A-Za-z]+|[^A-Za-z]+)', 1),
                     lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS model_t
          FROM m_all)
SELECT DISTINCT s.part_number,
       upper(substr(s.name, 1, 1)) || lower(substr(s.name, 2)) AS name,
       CASE WHEN s.brand IS NOT NULL THEN array_to_string(list_transform(
           regexp_extract_all(s.brand, '([A-Za-z]+|[^A-Za-z]+)', 1),
           lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') END AS brand,
       s.msrp_price AS price, s.quantity, s.brand AS make, t.model_t AS model, y.year,
       regexp_replace(concat_ws(' ', coalesce(s.notes, s.name), s.name, s.additional_notes), '^\s+|\s+$', '', 'g')
           AS description,
       s.photos
FROM s JOIN title t USING (row_id) JOIN y_all y USING (row_id)
"""

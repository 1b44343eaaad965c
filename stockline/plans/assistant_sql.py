"""SQL statements of what the assistant text jobs compute (DuckDB dialect), written
independently of the Spark code, for cross-checking the jobs on another engine.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

QUESTION_TEXT_NORMALISATION_SQL = r"""
WITH a AS (SELECT log_id, regexp_replace(regexp_replace(question, '^\s+|\s+$', '', 'g'), '(?i)^sql\s*', '') AS q
           FROM copilot_log),
b AS (SELECT log_id,
             array_to_string(list_transform(regexp_extract_all(q, '([0-9]+%|[0-9]+|[^0-9]+)', 1),
                 lambda t: CASE WHEN regexp_full_match(t, '[0-9]+%')
                           THEN CAST(CAST(replace(t, '%', '') AS DOUBLE) / 100 AS VARCHAR) ELSE t END), '') AS q
      FROM a),
c AS (SELECT log_id, regexp_replace(regexp_replace(q, '[\n\r\t]', ' ', 'g'), '\s+', ' ', 'g') AS q FROM b),
d AS (SELECT log_id, regexp_replace(regexp_replace(q, '[^\w\s%.,()+\-/*=<>''`]', '', 'g'), '^\s+|\s+$', '', 'g') AS q
      FROM c)
SELECT log_id,
       regexp_replace(q, '(?i)\b(SELECT|DROP|INSERT|DELETE|UPDATE|CREATE|ALTER|EXEC|UNION|DECLARE)\b', '', 'g')
           AS question_clean
FROM d
"""

COPILOT_SQL_EXTRACTION_SQL = r"""
WITH c AS (SELECT log_id, response,
                  CASE WHEN contains(response, 'SQLQuery:')
                       THEN regexp_extract(response, '(?s)SQLQuery:(.*?)(?:SQLResult:|\z)', 1)
                       WHEN contains(response, '```')
                       THEN regexp_extract(response, '(?s)```[ \t]*(?:sql\b)?(.*?)(?:```|\z)', 1)
                       ELSE response END AS cand
           FROM copilot_log),
s AS (SELECT log_id, cand,
             regexp_replace(regexp_extract(cand, '(?is)\b(select\b[^;]*)', 1), '^\s+|\s+$', '', 'g') AS first
      FROM c)
SELECT log_id,
       CASE WHEN first <> '' THEN first END AS sql_text,
       CAST(coalesce(len(list_filter(string_split(cand, ';'),
                                     lambda p: regexp_matches(regexp_replace(p, '^\s+|\s+$', '', 'g'), '(?i)^select\b'))),
                     0) AS INTEGER) AS statement_count
FROM s
"""

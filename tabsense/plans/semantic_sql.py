"""Reference SQL (DuckDB) for the pattern detectors, manifests and word-list cleaning."""

from __future__ import annotations

from .sql_parts import LAKE_CTES


def _shares_sql(test: str) -> str:
    return f"""WITH RECURSIVE {LAKE_CTES},
p AS (SELECT dataset, column_name, count(*) AS d, count_if({test}) AS m
      FROM vc WHERE value IS NOT NULL GROUP BY dataset, column_name)
SELECT c.dataset, c.column_name, CAST(coalesce(p.d, 0) AS BIGINT) AS "distinct",
       CAST(coalesce(p.m, 0) AS BIGINT) AS matched,
       CASE WHEN coalesce(p.d, 0) > 0 THEN p.m / p.d END AS share,
       coalesce(p.m / p.d >= 0.8, false) AS labelled
FROM lake_columns c LEFT JOIN p ON c.dataset = p.dataset AND c.column_name = p.column_name"""


def _degrees_sql(part: int, limit: int) -> str:
    number = f"split_part(translate(value, '() -', ''), ',', {part})"
    return (f"regexp_full_match({number}, '[0-9]{{1,{len(str(limit - 1))}}}([.][0-9]+)?') AND (try_cast({number} AS DOUBLE) = {limit} "
            f"OR (try_cast({number} AS DOUBLE) < {limit} AND contains({number}, '.')))")


DETECT_PHONE_COLUMNS_SQL = _shares_sql(
    r"regexp_full_match(value, '([+][0-9]{1,2}\s)?([0-9]{3}|[(][0-9]{3}[)])[-. ]?[0-9]{3}[-. ]?[0-9]{4}')")
DETECT_ZIPCODE_COLUMNS_SQL = _shares_sql("regexp_full_match(value, '[0-9]{5}')")
DETECT_WEBSITE_COLUMNS_SQL = _shares_sql(
    r"regexp_full_match(value, '(https?://)?([a-z0-9]+[-.])*[a-z0-9]+[.][a-z]{2,5}(:[0-9]{1,5})?(/.*)?', 's')")
DETECT_LAT_LON_COLUMNS_SQL = _shares_sql(
    f"regexp_full_match(value, '[(]?-?[0-9.]+, ?-?[0-9.]+[)]?') AND {_degrees_sql(1, 90)} AND {_degrees_sql(2, 180)}")

_WS = "[ \\t\\n\\r\\v\\f ]"

LEXICON_CLEAN_SQL = f"""
SELECT DISTINCT lexicon, t AS term FROM (
  SELECT lexicon, regexp_replace(regexp_replace(term, '^﻿', ''), '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM lexicon_terms) WHERE t IS NOT NULL AND t <> ''"""

MANIFEST_ENTRIES_SQL = f"""
SELECT DISTINCT e.manifest, e.file_name, e.file_name IN (SELECT file_name FROM lake_lines) AS "exists"
FROM (SELECT manifest, regexp_replace(unnest(string_split(line, ',')), '^{_WS}+|{_WS}+$', '', 'g') AS file_name
      FROM manifest_lines WHERE kind = 'dataset') e
WHERE e.file_name <> ''"""

"""Reference SQL (DuckDB) stating what the lake profiling queries return."""

from __future__ import annotations

from .sql_parts import LAKE_CTES, parse_datetime


def _with(body: str) -> str:
    return f"WITH RECURSIVE {LAKE_CTES}\n{body}"


SANITIZE_HEADERS_SQL = _with("""
SELECT h.file_name, CAST(p AS INTEGER) AS position, h.raw_names[p] AS raw_name, h.column_names[p] AS column_name
FROM headers h, unnest(range(1, len(h.raw_names) + 1)) AS t(p)""")

LAKE_CELLS_SQL = _with("SELECT dataset, file_name, line_no, position, column_name, value FROM cells")

VALUE_COUNTS_SQL = _with("SELECT dataset, column_name, value, n FROM vc")

COLUMN_COMPLETENESS_SQL = _with(
    "SELECT dataset, column_name, non_empty AS number_non_empty_cells, empty AS number_empty_cells FROM counts")

COLUMN_CARDINALITY_SQL = _with('SELECT dataset, column_name, "distinct" AS number_distinct_values FROM counts')

KEY_CANDIDATES_SQL = _with(
    'SELECT dataset, column_name, non_empty, "distinct", abs(non_empty - "distinct") < 10 AS is_candidate FROM counts')

VALUE_TYPES_SQL = _with("SELECT dataset, column_name, value, type FROM types")

NUMERIC_STATS_SQL = _with("""
SELECT dataset, column_name, CAST(count(*) AS BIGINT) AS count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean, coalesce(stddev_samp(x), 0) AS stddev
FROM (SELECT dataset, column_name, CAST(value AS DOUBLE) AS x FROM types WHERE type = 'INTEGER/REAL')
GROUP BY dataset, column_name""")

DATETIME_STATS_SQL = _with(f"""
SELECT dataset, column_name, CAST(count(*) AS BIGINT) AS count,
       strftime(min(ts), '%Y/%m/%d %H:%M:%S') AS min_value, strftime(max(ts), '%Y/%m/%d %H:%M:%S') AS max_value
FROM (SELECT dataset, column_name, {parse_datetime('value')} AS ts FROM types WHERE type = 'DATE/TIME')
GROUP BY dataset, column_name""")

TEXT_STATS_SQL = _with("""
SELECT dataset, column_name, CAST(count(*) AS BIGINT) AS count, avg(length(value)) AS average_length
FROM types WHERE type = 'TEXT' GROUP BY dataset, column_name""")

FREQUENT_VALUES_SQL = _with("""
SELECT dataset, column_name, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank
  FROM vc) WHERE rank <= 5""")

TEXT_LENGTH_EXTREMES_SQL = _with("""
SELECT dataset, column_name, kind, CAST(rank AS INTEGER) AS rank, value, CAST(len AS INTEGER) AS length FROM (
  SELECT dataset, column_name, 'shortest' AS kind, value, length(value) AS len,
         row_number() OVER (PARTITION BY dataset, column_name ORDER BY length(value) ASC, value ASC) AS rank
  FROM types WHERE type = 'TEXT'
  UNION ALL
  SELECT dataset, column_name, 'longest', value, length(value),
         row_number() OVER (PARTITION BY dataset, column_name ORDER BY length(value) DESC, value ASC)
  FROM types WHERE type = 'TEXT') WHERE rank <= 5""")

TYPE_CENSUS_SQL = _with("""
SELECT h.dataset,
       CAST(count(DISTINCT CASE WHEN t.type = 'INTEGER/REAL' THEN t.column_name END) AS BIGINT) AS integer_real,
       CAST(count(DISTINCT CASE WHEN t.type = 'DATE/TIME' THEN t.column_name END) AS BIGINT) AS date,
       CAST(count(DISTINCT CASE WHEN t.type = 'TEXT' THEN t.column_name END) AS BIGINT) AS text
FROM headers h LEFT JOIN types t ON h.dataset = t.dataset GROUP BY h.dataset""")

_BAD = """
bad AS (
  SELECT s.file_name, s.line_no, CAST(len(s.fields) AS INTEGER) AS n_fields,
         CAST(coalesce(len(h.raw_names), 0) AS INTEGER) AS n_header_fields,
         CASE WHEN h.file_name IS NULL THEN 'no_header' WHEN len(s.fields) = 0 THEN 'empty'
              WHEN len(s.fields) < len(h.raw_names) THEN 'short' WHEN len(s.fields) > len(h.raw_names) THEN 'long' END
           AS problem, s.line
  FROM split s LEFT JOIN headers h ON s.file_name = h.file_name WHERE s.line_no >= 1)"""

LAKE_BAD_LINES_SQL = f"WITH RECURSIVE {LAKE_CTES}, {_BAD}\nSELECT * FROM bad WHERE problem IS NOT NULL"

_INVENTORY = _BAD + """,
inv AS (
  SELECT f.file_name, CAST(coalesce(len(h.raw_names), 0) AS INTEGER) AS n_columns,
         CAST((SELECT count(*) FROM split s WHERE s.file_name = f.file_name AND s.line_no >= 1 AND len(s.fields) > 0) AS BIGINT)
           AS n_data_lines,
         CAST((SELECT count(*) FROM bad b WHERE b.file_name = f.file_name AND b.problem IS NOT NULL) AS BIGINT) AS n_bad_lines,
         (SELECT bool_or(ends_with(l.line, chr(13))) FROM lake_lines l WHERE l.file_name = f.file_name) AS has_crlf
  FROM (SELECT DISTINCT file_name FROM lake_lines) f LEFT JOIN headers h ON f.file_name = h.file_name)"""

LAKE_FILE_INVENTORY_SQL = f"""WITH RECURSIVE {LAKE_CTES}, {_INVENTORY}
SELECT file_name, n_columns, n_data_lines, n_bad_lines, CAST(n_data_lines * n_columns AS BIGINT) AS n_cells,
       n_data_lines = 0 AS header_only, has_crlf FROM inv"""

DATASET_CELL_GATE_SQL = f"""WITH RECURSIVE {LAKE_CTES}, {_INVENTORY}
SELECT file_name, CAST(n_data_lines * n_columns AS BIGINT) AS n_cells,
       CASE WHEN n_data_lines * n_columns <= 10000000 THEN 'ok' ELSE 'skipped' END AS status,
       CASE WHEN n_data_lines * n_columns > 10000000 THEN 'more than 10000000 cells' END AS reason FROM inv"""

COLUMN_DISTINCT_GATE_SQL = _with("""
SELECT dataset, column_name, "distinct" AS n_distinct,
       CASE WHEN "distinct" <= 100000 THEN 'ok' ELSE 'skipped' END AS status FROM counts""")

LAKE_MISSING_RATES_SQL = _with("""
SELECT c.dataset, c.column_name,
       CAST(coalesce(sum(CASE WHEN v.value IS NULL OR v.value IN ('NA', 'N/A', 'Unspecified', '0 Unspecified')
                              THEN v.n ELSE 0 END), 0) AS BIGINT) AS n_missing,
       CAST(coalesce(sum(v.n), 0) AS BIGINT) AS n_cells,
       CASE WHEN coalesce(sum(v.n), 0) > 0 THEN 100.0 * coalesce(sum(CASE WHEN v.value IS NULL OR v.value IN
            ('NA', 'N/A', 'Unspecified', '0 Unspecified') THEN v.n ELSE 0 END), 0) / sum(v.n) END AS pct_missing,
       coalesce(100.0 * sum(CASE WHEN v.value IS NULL OR v.value IN ('NA', 'N/A', 'Unspecified', '0 Unspecified')
            THEN v.n ELSE 0 END) / sum(v.n) > 60, false) AS sparse
FROM lake_columns c LEFT JOIN vc v ON c.dataset = v.dataset AND c.column_name = v.column_name
GROUP BY c.dataset, c.column_name""")

COLUMN_DEPENDENCIES_SQL = _with("""
, together AS (SELECT a.file_name, a.position AS x, b.position AS y, a.value AS v, b.value AS w, count(*) AS n
           FROM cells a JOIN cells b ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.position <> b.position
           WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL),
best AS (SELECT file_name, x, y, v, max(n) AS most, sum(n) AS n FROM together GROUP BY ALL),
kept AS (SELECT file_name, x, y, CAST(sum(n) AS BIGINT) AS n_lines, CAST(count(*) AS BIGINT) AS n_values, CAST(sum(most) AS BIGINT) AS n_kept
         FROM best GROUP BY ALL)
SELECT a.file_name, a.column_name AS determinant, b.column_name AS dependent, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_values, 0) AS n_values, coalesce(n_kept, 0) AS n_kept, n_kept / n_lines AS strength, coalesce(n_kept = n_lines, false) AS holds
FROM lake_columns a JOIN lake_columns b ON a.file_name = b.file_name AND a.position <> b.position
LEFT JOIN kept k ON k.file_name = a.file_name AND k.x = a.position AND k.y = b.position""")

"""Shared pieces of the DuckDB reference SQL that states what the queries return.

These are plain SQL texts over tables registered under their own names; the
test suite runs them in DuckDB and compares with the Spark results.
"""

from __future__ import annotations

NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MDY_12H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])$"
MDY_24H = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
MON_D_Y = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
ISO_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _g(v: str, pat: str, i: int) -> str:
    return f"CAST(NULLIF(regexp_extract({v}, '{pat}', {i}), '') AS INTEGER)"


def _ts(y: str, m: str, d: str, hh: str = "0", mi: str = "0", ss: str = "0") -> str:
    return (f"(CASE WHEN ({hh}) < 24 AND ({mi}) < 60 AND ({ss}) < 60 THEN "
            f"try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {m}, {d}, {hh}, {mi}, {ss}) AS TIMESTAMP) END)")


def ts12(v: str) -> str:
    p = MDY_12H
    h = _g(v, p, 4)
    hour = (f"(CASE WHEN {h} BETWEEN 1 AND 12 THEN {h} % 12 + "
            f"(CASE WHEN upper(regexp_extract({v}, '{p}', 7)) = 'PM' THEN 12 ELSE 0 END) END)")
    return _ts(_g(v, p, 3), _g(v, p, 1), _g(v, p, 2), hour, _g(v, p, 5), _g(v, p, 6))


def parse_twelve_hour(v: str) -> str:
    return f"(CASE WHEN regexp_matches({v}, '{MDY_12H}') THEN {ts12(v)} END)"


def parse_datetime(v: str) -> str:
    pos = f"instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(regexp_extract({v}, '{MON_D_Y}', 1)))"
    month = f"(CASE WHEN {pos} % 3 = 1 THEN ({pos} + 2) // 3 END)"
    return (
        f"(CASE WHEN regexp_matches({v}, '{MDY_12H}') THEN {ts12(v)} "
        f"WHEN regexp_matches({v}, '{MDY_24H}') THEN "
        f"{_ts(_g(v, MDY_24H, 3), _g(v, MDY_24H, 1), _g(v, MDY_24H, 2), _g(v, MDY_24H, 4), _g(v, MDY_24H, 5), _g(v, MDY_24H, 6))} "
        f"WHEN regexp_matches({v}, '{MDY}') THEN {_ts(_g(v, MDY, 3), _g(v, MDY, 1), _g(v, MDY, 2))} "
        f"WHEN regexp_matches({v}, '{YMD_SLASH}') THEN {_ts(_g(v, YMD_SLASH, 1), _g(v, YMD_SLASH, 2), _g(v, YMD_SLASH, 3))} "
        f"WHEN regexp_matches({v}, '{MON_D_Y}') THEN {_ts(_g(v, MON_D_Y, 3), month, _g(v, MON_D_Y, 2))} "
        f"WHEN regexp_matches({v}, '{ISO_DATE}') THEN {_ts(_g(v, ISO_DATE, 1), _g(v, ISO_DATE, 2), _g(v, ISO_DATE, 3))} "
        f"WHEN regexp_matches({v}, '{ISO_TS}') THEN "
        f"{_ts(_g(v, ISO_TS, 1), _g(v, ISO_TS, 2), _g(v, ISO_TS, 3), _g(v, ISO_TS, 4), _g(v, ISO_TS, 5), _g(v, ISO_TS, 6))} END)"
    )


def value_type(v: str) -> str:
    return (f"(CASE WHEN regexp_matches({v}, '{NUMBER_RE}') THEN 'INTEGER/REAL' "
            f"WHEN {parse_datetime(v)} IS NOT NULL THEN 'DATE/TIME' ELSE 'TEXT' END)")


_SYMBOLS = [("#", "num"), ("%", "percent"), ("@", "at"), ("&", "and"), ("$", "dollar"),
            ("+", "plus"), ("=", "equal"), ("^", "6"), ("!", "ex")]


def _sanitize(x: str) -> str:
    out = x
    for sym, word in _SYMBOLS:
        out = f"replace({out}, '{sym}', '{word}')"
    return f"regexp_replace({out}, '[^A-Za-z0-9]', '_', 'g')"


# The lake parsed into CTEs: split (lines with fields), headers (cleaned
# unique names per file), lake_columns, cells and vc (value counts).
LAKE_CTES = f"""
ll AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM lake_lines),
split AS (SELECT file_name, line_no, line,
                 CASE WHEN text = '' THEN []::VARCHAR[] ELSE string_split(text, chr(9)) END AS fields FROM ll),
hdr AS (SELECT file_name, fields AS raw_names, list_transform(fields, lambda x: {_sanitize('x')}) AS names
        FROM split WHERE line_no = 0),
dedup(file_name, i, acc) AS (
  SELECT file_name, 0, []::VARCHAR[] FROM hdr
  UNION ALL
  SELECT d.file_name, d.i + 1, list_append(d.acc,
    CASE WHEN NOT list_contains(list_transform(d.acc, lambda a: lower(a)), lower(h.names[d.i + 1]))
         THEN h.names[d.i + 1]
         ELSE h.names[d.i + 1] || '_' || CAST(list_filter(range(2, len(d.acc) + 3),
              lambda k: NOT list_contains(list_transform(d.acc, lambda a: lower(a)),
                                          lower(h.names[d.i + 1] || '_' || CAST(k AS VARCHAR))))[1] AS VARCHAR) END)
  FROM dedup d JOIN hdr h ON d.file_name = h.file_name WHERE d.i < len(h.names)),
headers AS (SELECT h.file_name, translate(split_part(h.file_name, '.', 1), '-', '_') AS dataset,
                   h.raw_names, d.acc AS column_names
            FROM hdr h JOIN dedup d ON d.file_name = h.file_name AND d.i = len(h.names)),
lake_columns AS (SELECT dataset, file_name, CAST(p AS INTEGER) AS position, column_names[p] AS column_name
                 FROM headers, unnest(range(1, len(column_names) + 1)) AS t(p)),
cells AS (SELECT h.dataset, s.file_name, s.line_no, CAST(p AS INTEGER) AS position,
                 h.column_names[p] AS column_name, NULLIF(s.fields[p], '') AS value
          FROM split s JOIN headers h ON s.file_name = h.file_name, unnest(range(1, len(h.column_names) + 1)) AS t(p)
          WHERE s.line_no >= 1 AND len(s.fields) > 0),
vc AS (SELECT dataset, column_name, value, CAST(count(*) AS BIGINT) AS n FROM cells GROUP BY dataset, column_name, value),
counts AS (SELECT c.dataset, c.column_name,
                  CAST(coalesce(sum(CASE WHEN v.value IS NOT NULL THEN v.n END), 0) AS BIGINT) AS non_empty,
                  CAST(coalesce(sum(CASE WHEN v.value IS NULL AND v.n IS NOT NULL THEN v.n END), 0) AS BIGINT) AS empty,
                  CAST(count(v.n) AS BIGINT) AS "distinct"
           FROM lake_columns c LEFT JOIN vc v ON c.dataset = v.dataset AND c.column_name = v.column_name
           GROUP BY c.dataset, c.column_name),
types AS (SELECT dataset, column_name, value, {value_type('value')} AS type FROM vc WHERE value IS NOT NULL)
"""

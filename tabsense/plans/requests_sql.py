"""Reference SQL (DuckDB) stating what the service-request queries return."""

from __future__ import annotations

from .sql_parts import parse_twelve_hour

REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "descriptor",
    "location_type", "incident_zip", "incident_address", "street_name", "city", "landmark", "facility_type",
    "status", "due_date", "resolution_description", "resolution_action_updated_date", "community_board",
    "borough", "park_facility_name", "latitude", "longitude", "location",
]

_MISSING = "('', 'NA', 'N/A', 'Unspecified', '0 Unspecified')"


def _canonical(x: str) -> str:
    out = x
    for word in ["Street", "Highway", "Noise", "Taxi", "Water", "Ferry"]:
        out = f"regexp_replace({out}, '{word}(?s:.*)', '{word} Complaint')"
    return out


_ZIP5 = "(CASE WHEN regexp_matches(incident_zip, '^[0-9]{5}') THEN CAST(substr(incident_zip, 1, 5) AS INTEGER) END)"
_ZIP_BOROUGH = (f"(CASE WHEN {_ZIP5} BETWEEN 10451 AND 10475 THEN 'BRONX' "
                f"WHEN {_ZIP5} BETWEEN 11201 AND 11239 THEN 'BROOKLYN' "
                f"WHEN {_ZIP5} BETWEEN 10001 AND 10280 THEN 'MANHATTAN' "
                f"WHEN {_ZIP5} BETWEEN 10301 AND 10314 THEN 'STATEN ISLAND' "
                f"WHEN {_ZIP5} BETWEEN 11354 AND 11697 THEN 'QUEENS' END)")

CLEAN_CTE = f"""clean AS (
  SELECT unique_key, {parse_twelve_hour('created_date')} AS created_date, {parse_twelve_hour('closed_date')} AS closed_date,
         {_canonical('complaint_type')} AS complaint_type, coalesce(borough, {_ZIP_BOROUGH}) AS borough, status
  FROM service_requests)"""

_DAYS = """days AS (
  SELECT unique_key, borough, CAST(year(created_date) AS INTEGER) AS year,
         CAST(date_diff('day', CAST(created_date AS DATE), CAST(closed_date AS DATE)) AS INTEGER) AS days
  FROM clean WHERE created_date IS NOT NULL AND closed_date IS NOT NULL)"""

_FIVE = "('BRONX', 'BROOKLYN', 'MANHATTAN', 'STATEN ISLAND', 'QUEENS')"

REQUEST_MISSING_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if(CAST({c} AS VARCHAR) IS NULL OR CAST({c} AS VARCHAR) IN {_MISSING}) AS BIGINT) "
    f"AS n_missing, CAST(count(*) AS BIGINT) AS n_rows, 100.0 * count_if(CAST({c} AS VARCHAR) IS NULL OR "
    f"CAST({c} AS VARCHAR) IN {_MISSING}) / count(*) AS pct_missing FROM service_requests"
    for c in REQUEST_COLUMNS)

REQUEST_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, pct_missing, CASE WHEN pct_missing > 60 THEN 'sparse' ELSE 'named' END AS reason
FROM ({REQUEST_MISSING_RATES_SQL}) WHERE pct_missing > 60 OR column_name = 'park_facility_name'"""

REQUEST_TIMESTAMPS_SQL = f"""
SELECT unique_key, {parse_twelve_hour('created_date')} AS created_at, {parse_twelve_hour('closed_date')} AS closed_at,
       {parse_twelve_hour('resolution_action_updated_date')} AS updated_at FROM service_requests"""

COMPLAINT_TYPE_CANONICAL_SQL = f"""
SELECT complaint_type, {_canonical('complaint_type')} AS canonical, CAST(count(*) AS BIGINT) AS n_rows
FROM service_requests GROUP BY complaint_type"""

BOROUGH_IMPUTATION_SQL = f"""
SELECT unique_key, borough AS borough_raw, incident_zip, coalesce(borough, {_ZIP_BOROUGH}) AS borough,
       borough IS NULL AND {_ZIP_BOROUGH} IS NOT NULL AS imputed FROM service_requests"""

FILTER_REQUESTS_SQL = f"""WITH {CLEAN_CTE}
SELECT unique_key, borough, created_date, complaint_type, status FROM clean
WHERE borough = 'BROOKLYN' AND year(created_date) = 2010 AND status <> 'Closed'"""

REQUEST_RESOLUTION_DAYS_SQL = f"WITH {CLEAN_CTE}, {_DAYS}\nSELECT * FROM days WHERE days >= 0"

VOLUME_BY_AREA_YEAR_SQL = f"""WITH {CLEAN_CTE}
SELECT borough, CAST(year(created_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_requests
FROM clean WHERE borough IN {_FIVE} GROUP BY ALL ORDER BY year DESC NULLS LAST, n_requests DESC, borough"""

VOLUME_BY_YEAR_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(year(created_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_requests
FROM clean GROUP BY ALL ORDER BY year DESC NULLS LAST"""

AVG_RESOLUTION_BY_AREA_YEAR_SQL = f"""WITH {CLEAN_CTE}, {_DAYS}
SELECT borough, year, avg(days) AS avg_days, CAST(count(*) AS BIGINT) AS n_closed
FROM days WHERE days >= 0 AND borough IN {_FIVE} GROUP BY borough, year"""

AVG_RESOLUTION_BY_AREA_SQL = f"""WITH {CLEAN_CTE}, {_DAYS}
SELECT borough, avg(days) AS avg_days, CAST(count(*) AS BIGINT) AS n_closed,
       CAST(count_if(days < 0) AS BIGINT) AS n_negative
FROM days WHERE borough IN {_FIVE} GROUP BY borough"""

STATUS_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT status, CAST(count(status) AS BIGINT) AS n FROM clean GROUP BY status"""

OPEN_STATUS_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT status, CAST(count(*) AS BIGINT) AS n FROM clean WHERE status IS NOT NULL AND status <> 'Closed'
GROUP BY status ORDER BY n DESC, status"""

TOP_COMPLAINTS_BY_AREA_SQL = f"""WITH {CLEAN_CTE}
SELECT borough, CAST(rank AS INTEGER) AS rank, complaint_type, n FROM (
  SELECT borough, complaint_type, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, complaint_type ASC NULLS LAST) AS rank
  FROM clean WHERE borough IN {_FIVE} GROUP BY borough, complaint_type) WHERE rank <= 3"""

TOP_COMPLAINT_BY_AREA_YEAR_SQL = f"""WITH {CLEAN_CTE}
SELECT borough, year, complaint_type, n FROM (
  SELECT borough, CAST(year(created_date) AS INTEGER) AS year, complaint_type, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY borough, year(created_date)
                            ORDER BY count(*) DESC, complaint_type ASC NULLS LAST) AS rank
  FROM clean WHERE borough IN {_FIVE} GROUP BY borough, year(created_date), complaint_type)
WHERE rank = 1 ORDER BY borough, year DESC NULLS LAST"""

TOP_COMPLAINTS_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank, complaint_type, n
FROM (SELECT complaint_type, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY complaint_type)
ORDER BY n DESC, complaint_type ASC NULLS LAST LIMIT 10"""

REQUESTS_PER_CAPITA_SQL = f"""WITH {CLEAN_CTE},
pop(borough, population) AS (VALUES ('QUEENS', 2278906), ('BRONX', 1432132), ('BROOKLYN', 2582830),
                                    ('MANHATTAN', 1628701), ('STATEN ISLAND', 476179))
SELECT p.borough, CAST(p.population AS BIGINT) AS population, CAST(count(c.unique_key) AS BIGINT) AS n_requests,
       count(c.unique_key) / p.population AS per_person
FROM pop p LEFT JOIN clean c ON c.borough = p.borough AND year(c.created_date) = 2010
GROUP BY p.borough, p.population"""

RESOLUTION_DAYS_PERCENTILES_SQL = f"""WITH {CLEAN_CTE}, {_DAYS},
r AS (SELECT borough, days, cume_dist() OVER (PARTITION BY borough ORDER BY days) AS cd,
             count(*) OVER (PARTITION BY borough) AS n
      FROM days WHERE days >= 0 AND borough IN {_FIVE})
SELECT borough, CAST(max(n) AS BIGINT) AS n, CAST(min(CASE WHEN cd >= 0.5 THEN days END) AS INTEGER) AS p50_days,
       CAST(min(CASE WHEN cd >= 0.9 THEN days END) AS INTEGER) AS p90_days
FROM r GROUP BY borough"""

_ALL = ", ".join(REQUEST_COLUMNS)

REQUEST_DUPLICATES_AUDIT_SQL = f"""
SELECT unique_key, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows,
       count(*) = 1 AS exact_repeat
FROM (SELECT {_ALL}, count(*) AS c FROM service_requests GROUP BY ALL)
GROUP BY unique_key HAVING sum(c) >= 2"""

"""Service-request queries against their DuckDB reference SQL, on the plain and the odd tables."""

import pytest

from tabsense.plans import requests, requests_sql
from tests.helpers import assert_same, data_dir, run_sql

CASES = [
    ("request_missing_rates", requests_sql.REQUEST_MISSING_RATES_SQL),
    ("request_sparse_columns", requests_sql.REQUEST_SPARSE_COLUMNS_SQL),
    ("request_timestamps", requests_sql.REQUEST_TIMESTAMPS_SQL),
    ("complaint_type_canonical", requests_sql.COMPLAINT_TYPE_CANONICAL_SQL),
    ("borough_imputation", requests_sql.BOROUGH_IMPUTATION_SQL),
    ("filter_requests", requests_sql.FILTER_REQUESTS_SQL),
    ("request_resolution_days", requests_sql.REQUEST_RESOLUTION_DAYS_SQL),
    ("volume_by_area_year", requests_sql.VOLUME_BY_AREA_YEAR_SQL),
    ("volume_by_year", requests_sql.VOLUME_BY_YEAR_SQL),
    ("avg_resolution_by_area_year", requests_sql.AVG_RESOLUTION_BY_AREA_YEAR_SQL),
    ("avg_resolution_by_area", requests_sql.AVG_RESOLUTION_BY_AREA_SQL),
    ("status_counts", requests_sql.STATUS_COUNTS_SQL),
    ("open_status_counts", requests_sql.OPEN_STATUS_COUNTS_SQL),
    ("top_complaints_by_area", requests_sql.TOP_COMPLAINTS_BY_AREA_SQL),
    ("top_complaint_by_area_year", requests_sql.TOP_COMPLAINT_BY_AREA_YEAR_SQL),
    ("top_complaints", requests_sql.TOP_COMPLAINTS_SQL),
    ("requests_per_capita", requests_sql.REQUESTS_PER_CAPITA_SQL),
    ("resolution_days_percentiles", requests_sql.RESOLUTION_DAYS_PERCENTILES_SQL),
    ("request_duplicates_audit", requests_sql.REQUEST_DUPLICATES_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_request_query_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    assert_same(getattr(requests, name)(spark, path), run_sql(path, sql))

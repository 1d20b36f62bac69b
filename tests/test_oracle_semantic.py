"""Pattern detectors, manifests and word-list cleaning against their DuckDB reference SQL."""

import pytest

from tabsense.plans import inputs, semantic, semantic_sql
from tests.helpers import assert_same, data_dir, run_sql

CASES = [
    (semantic.detect_phone_columns, semantic_sql.DETECT_PHONE_COLUMNS_SQL),
    (semantic.detect_zipcode_columns, semantic_sql.DETECT_ZIPCODE_COLUMNS_SQL),
    (semantic.detect_website_columns, semantic_sql.DETECT_WEBSITE_COLUMNS_SQL),
    (semantic.detect_lat_lon_columns, semantic_sql.DETECT_LAT_LON_COLUMNS_SQL),
    (inputs.lexicon_clean, semantic_sql.LEXICON_CLEAN_SQL),
    (inputs.manifest_entries, semantic_sql.MANIFEST_ENTRIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    path = data_dir(folder)
    assert_same(fn(spark, path), run_sql(path, sql))

"""Lake profiling queries against their DuckDB reference SQL, on the plain and the odd tables."""

import pytest

from tabsense.operators.dependencies import column_dependencies
from tabsense.plans import lake, lake_sql
from tests.helpers import assert_same, data_dir, run_sql

CASES = [
    ("sanitize_headers", lake_sql.SANITIZE_HEADERS_SQL),
    ("lake_cells", lake_sql.LAKE_CELLS_SQL),
    ("value_counts", lake_sql.VALUE_COUNTS_SQL),
    ("column_completeness", lake_sql.COLUMN_COMPLETENESS_SQL),
    ("column_cardinality", lake_sql.COLUMN_CARDINALITY_SQL),
    ("key_candidates", lake_sql.KEY_CANDIDATES_SQL),
    ("value_types", lake_sql.VALUE_TYPES_SQL),
    ("numeric_stats", lake_sql.NUMERIC_STATS_SQL),
    ("datetime_stats", lake_sql.DATETIME_STATS_SQL),
    ("text_stats", lake_sql.TEXT_STATS_SQL),
    ("frequent_values", lake_sql.FREQUENT_VALUES_SQL),
    ("text_length_extremes", lake_sql.TEXT_LENGTH_EXTREMES_SQL),
    ("type_census", lake_sql.TYPE_CENSUS_SQL),
    ("lake_bad_lines", lake_sql.LAKE_BAD_LINES_SQL),
    ("lake_file_inventory", lake_sql.LAKE_FILE_INVENTORY_SQL),
    ("dataset_cell_gate", lake_sql.DATASET_CELL_GATE_SQL),
    ("column_distinct_gate", lake_sql.COLUMN_DISTINCT_GATE_SQL),
    ("lake_missing_rates", lake_sql.LAKE_MISSING_RATES_SQL),
    ("column_dependencies", lake_sql.COLUMN_DEPENDENCIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_lake_query_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    assert_same(getattr(lake, name)(spark, path), run_sql(path, sql))


def test_dependencies_in_a_wide_file(spark):
    # A made-up file with hundreds of columns: the second half repeats the first.
    width = 150
    lines = ["\t".join(f"c{n}" for n in range(2 * width))]
    lines += ["\t".join(f"{n * line % 7}" for n in [*range(width)] * 2) for line in range(12)]
    df = spark.createDataFrame([("wide.tsv.gz", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    found = {(r["determinant"], r["dependent"]): r for r in column_dependencies(df).collect()}
    assert len(found) == 2 * width * (2 * width - 1)
    assert all(found[f"c{n}", f"c{n + width}"]["holds"] for n in range(width))
    assert found["c7", "c1"][3:] == (12, 1, 2, 2 / 12, False)

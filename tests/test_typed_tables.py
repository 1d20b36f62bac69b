"""Lake files as typed tables; the lines are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabsense.plans import inputs, lake
from tabsense.sources import typed
from tests.helpers import data_dir, norm_rows

LINES = {
    "aaaa-0001.tsv.gz": ["Id #\tamount\twhen\tnote\tflag\tid #", "7\t1.50\t01/02/2020\tNone\tTRUE\t99999999999", "007\t1.5\t2020-01-02\t\tfalse\t-1",
                         "", "+7\t-0\tJan 2, 2020\tNone", "8\t0\t\tx\ttrue\t5\textra"],
    "aaaa-0002.tsv.gz": ["only header\tb"],
    "aaaa-0003.tsv.gz": ["Col\r", "a\r", "a\r", " a\r"],
}


@pytest.fixture
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(name, n, line) for name, lines in LINES.items() for n, line in enumerate(lines)] + [("no-header.tsv.gz", 3, "a\tb")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(2).write.parquet(f"{path}/lake_lines.parquet")
    return path


def test_spellings_of_numbers_and_times(spark, folder):
    target = f"{folder}/out"
    got = {(r["file_name"][:9], r["column_name"]): tuple(r)[2:] for r in inputs.load_typed_tables(spark, folder, target).collect()}
    assert got == {
        ("aaaa-0001", "Id_num"): (1, "int", 4, 4, 2), ("aaaa-0001", "amount"): (2, "double", 4, 4, 2),
        ("aaaa-0001", "when"): (3, "timestamp", 4, 3, 1), ("aaaa-0001", "note"): (4, "string", 4, 3, 2),
        ("aaaa-0001", "flag"): (5, "boolean", 4, 3, 2), ("aaaa-0001", "id_num_2"): (6, "bigint", 4, 3, 3),
        ("aaaa-0002", "only_header"): (1, "string", 0, 0, 0), ("aaaa-0002", "b"): (2, "string", 0, 0, 0),
        ("aaaa-0003", "Col"): (1, "string", 3, 3, 2)}
    table = spark.read.parquet(typed.table_folder(target, "aaaa-0001.tsv.gz"))
    assert [t for _, t in table.dtypes] == ["int", "double", "timestamp_ntz", "string", "boolean", "bigint"]
    assert {r["when"] for r in table.collect()} == {dt.datetime(2020, 1, 2), None}


def test_a_file_that_fails_is_recorded(spark, folder):
    target = f"{folder}/out"
    os.makedirs(typed.table_folder(target, "aaaa-0001.tsv.gz"))  # its table can't be written, as something is there
    names = {r["file_name"] for r in inputs.load_typed_tables(spark, folder, target).collect()}
    assert names == {"aaaa-0002.tsv.gz", "aaaa-0003.tsv.gz"}
    failure = spark.read.parquet(f"{target}/failures").collect()
    assert [f["file_name"] for f in failure] == ["aaaa-0001.tsv.gz"] and "exists" in failure[0]["reason"].lower()


def _lake(spark, n_files):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(f"file-{n}.tsv.gz", i, line) for n in range(n_files) for i, line in enumerate([f"a{n}\tb", *(f"{i}\tx" for i in range(40))])]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.parquet(f"{path}/lake_lines.parquet")
    return path


def test_many_tables_need_no_more_jobs(spark):
    jobs = []
    for n_files in (2, 22):
        folder = _lake(spark, n_files)
        spark.sparkContext.setJobGroup(folder, "typed tables")
        assert inputs.load_typed_tables(spark, folder).count() == 2 * n_files
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder)))
    assert 0 < jobs[0] and jobs[1] < jobs[0] + 10


def test_a_large_table_is_written_in_parts(spark):
    folder = _lake(spark, 2)
    typed.write_typed_tables(lake.lines(spark, folder), lake.lake_inferred_schema(spark, folder), f"{folder}/out", part_bytes=30)
    table = typed.table_folder(f"{folder}/out", "file-1.tsv.gz")
    assert len(os.listdir(table)) > 3 and sorted(r["a1"] for r in spark.read.parquet(table).collect()) == list(range(40))
    found = spark.read.parquet(f"{folder}/out/statistics").where("file_name = 'file-1.tsv.gz'").collect()
    assert {(r["position"], r["n_rows"], r["n_filled"], r["n_distinct"]) for r in found} == {(1, 40, 40, 40), (2, 40, 40, 1)}


def test_no_value_turns_null(spark):
    folder = data_dir("odd")
    found = inputs.load_typed_tables(spark, folder)
    files = lake.sanitize_headers(spark, folder).select("file_name", "column_name", "position")
    assert norm_rows(found.select("file_name", "column_name", "position").collect()) == norm_rows(files.collect())
    dataset = F.translate(F.substring_index("file_name", ".", 1), "-", "_")
    filled = found.select(dataset.alias("dataset"), "column_name", "n_filled")
    want = lake.column_completeness(spark, folder).select("dataset", "column_name", "number_non_empty_cells")
    assert norm_rows(filled.collect()) == norm_rows(want.collect())

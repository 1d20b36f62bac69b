"""Value counts that are taken back as files are exported again, against those of the latest exports in one table."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tabsense.operators.profile import value_counts
from tabsense.plans.refresh import latest_exports
from tabsense.sources.lake import lake_cells
from tabsense.sources.tables import read_table
from tabsense.streaming import jobs
from tests.helpers import data_dir, norm_rows

SCHEMA = {"lake_lines": "file_name string, line_no long, line string", "lake_reexports": "file_name string, export_no long, line_no long, line string"}


def all_exports(spark, folder):
    first = read_table(spark, folder, "lake_lines").withColumn("export_no", F.lit(0).cast("long"))
    return first.unionByName(read_table(spark, folder, "lake_reexports"))


def deliver(spark, rows, folder, name, parts, rng):
    """Write ``rows`` in any order as so many files of the folder that a stream reads."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    rows = rng.sample(rows, len(rows))
    for n in range(parts):
        frame = spark.createDataFrame(rows[n::parts], SCHEMA[name]).toPandas()
        frame.to_parquet(f"{folder}/{name}.parquet/{rng.randrange(10 ** 9)}.parquet", index=False)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_split_with_restarts(spark, seed):
    # Made-up exports: a moved header, a shorter export, one of only a header, one of only an empty line, copies of lines.
    lines = [("a", 0, "x\ty"), ("a", 1, "1\t2"), ("a", 2, "1"), ("b", 0, "p"), ("b", 1, "7"), ("c", 0, "q"), ("c", 1, "8"), ("d", 0, "r"), ("d", 1, "9"),
             ("e", 0, "s"), *[("e", n, f"{n % 3}") for n in range(1, 200)]]
    exports = [("a", 1, 0, "x\tz"), ("a", 1, 1, "5\t6"), ("a", 1, 1, "5\t6"), ("a", 2, 1, "3\t\t4"), ("a", 2, 0, "y\tx"), ("b", 1, 0, "p"), ("c", 3, 1, ""),
               ("c", 2, 1, "0"), ("e", 1, 0, "t"), *[("e", 1, n, "k") for n in range(1, 90)]]
    rng = random.Random(seed)
    folder, whole = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name, rows in (("lake_lines", lines), ("lake_reexports", exports)):
        spark.createDataFrame(rows, SCHEMA[name]).write.parquet(f"{whole}/{name}.parquet")
        deliver(spark, rows[:len(rows) // 2], folder, name, 2, rng)
    jobs.streaming_reexported_value_counts(spark, folder, run_id=f"exports-{seed}", max_files=1).count()
    for name, rows in (("lake_lines", lines), ("lake_reexports", exports)):
        deliver(spark, rows[len(rows) // 2:], folder, name, 3, rng)
    got = jobs.streaming_reexported_value_counts(spark, folder, run_id=f"exports-{seed}", max_files=1)
    want = value_counts(lake_cells(latest_exports(all_exports(spark, whole)).drop("export_no")))
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_whole_lake(spark):
    folder = data_dir("odd")
    want = value_counts(lake_cells(latest_exports(all_exports(spark, folder)).drop("export_no")))
    assert norm_rows(jobs.streaming_reexported_value_counts(spark, folder).collect()) == norm_rows(want.collect())

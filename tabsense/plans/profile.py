"""The profile report of every dataset, and the resumable lake profiling job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.joins import join_dimension
from ..operators import approx as apx
from ..operators import profile as prof
from ..operators import sampling as smp
from ..operators.report import profile_reports, typed_value_counts
from ..session import new_run_dir, stored, stored_path
from ..sources import lake
from ..sources.manifests import dataset_manifest_entries
from ..sources.sinks import write_json_lines
from ..sources.tables import read_table
from .isolation import run_isolated
from .lake import lines


def reports(lake_lines: DataFrame) -> DataFrame:
    """Reports of all files in ``lake_lines``, whose data lines are parsed once."""
    typed = stored(typed_value_counts(prof.value_counts(lake.lake_cells(lake_lines))), "typed-value-counts")
    return profile_reports(typed, lake.lake_columns(lake_lines))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """The nested profile report of each dataset of the lake (one row per dataset)."""
    return reports(lines(spark, folder))


RUN_LOG_SCHEMA = "file_name string, status string, reason string, finished_at timestamp_ntz"
INVENTORY_SCHEMA = "file_name string, n_columns int, n_data_lines long"
PART_LINES = 50_000_000


def _latest_status(runs: DataFrame) -> DataFrame:
    w = Window.partitionBy("file_name").orderBy(F.col("finished_at").desc(), F.col("status").asc())
    return (runs.select("file_name", "status", "finished_at").distinct()
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("file_name", F.col("status").alias("last_status")))


def profile_lake(spark: SparkSession, folder: str, out_dir: str | None = None,
                 max_cells: int | None = None, part_lines: int = PART_LINES) -> DataFrame:
    """Profile every file listed in the dataset manifests; a stopped run goes on where it was.

    Earlier run records (the ``profile_runs`` table and those of a run into the
    same ``out_dir``) decide what to skip: a file whose latest record is ok is
    done. The lines of the other listed files are read once and dealt out to parts of
    about ``part_lines`` lines. Part by part, reports are written as JSON Lines
    below ``reports``, by run and dataset, and a run record is appended for every
    file, so a later run repeats one part at most. A file that makes its part fail is
    found, recorded with its reason at once and left out. Files with more than ``max_cells``
    cells are skipped, if that is set.
    """
    root = out_dir or new_run_dir(spark, "profile_lake")
    written = f"{root}/reports/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}"
    ll = lines(spark, folder)
    for name, schema in (("runs", RUN_LOG_SCHEMA), ("inventory", INVENTORY_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/{name}")
    history = (read_table(spark, folder, "profile_runs").select("file_name", "status", "reason", "finished_at")
               .unionByName(spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{root}/runs")))
    sizes = ll.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    listed = dataset_manifest_entries(read_table(spark, folder, "manifest_lines"), sizes).select("file_name").distinct()
    status = F.when(F.col("last_status") == "ok", "done_before").when(F.col("n_lines").isNull(), "missing").otherwise("ok")
    decided = stored(listed.join(_latest_status(history), "file_name", "left").join(sizes, "file_name", "left")
                     .select("file_name", status.alias("status"), "n_lines"), "profile-plan")

    def write_records(attempted: DataFrame) -> None:
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (attempted.select("file_name", "status", F.col("reason").cast("string"), F.lit(finished).cast("timestamp_ntz").alias("finished_at"))
         .write.mode("append").parquet(f"{root}/runs"))

    write_records(decided.where("status = 'missing'").withColumn("reason", F.lit("file not in lake")))
    todo = decided.where("status = 'ok'")
    count = -(-(todo.agg(F.sum("n_lines")).first()[0] or 0) // part_lines)
    todo = todo.select("file_name", F.pmod(F.xxhash64("file_name"), F.lit(max(count, 1))).cast("int").alias("part"))
    dealt = stored_path(spark, "listed-lines")
    (join_dimension(ll, todo, ["file_name"], spread=["line_no"]).hint("rebalance", "part")  # a huge part is written by several tasks
     .write.partitionBy("part").parquet(dealt))

    def lines_of(files: DataFrame) -> DataFrame:
        own = spark.read.schema(ll.schema).parquet(f"{dealt}/part={files.first()['part']}")
        return join_dimension(own, files.select("file_name"), ["file_name"], "left_semi", spread=["line_no"])

    def reports_of(files: DataFrame) -> DataFrame:
        return reports(lines_of(files)).withColumn("dataset", F.col("dataset_name"))

    def profile_part(files: DataFrame) -> None:
        too_large = F.lit(False) if max_cells is None else F.col("n_cells") > max_cells
        found = stored(lake.file_inventory(lines_of(files)).withColumn("status", F.when(too_large, "skipped").otherwise("ok")), "part-inventory")
        fit = files.join(found.where("status = 'ok'").select("file_name"), "file_name", "left_semi").select("file_name", "part")
        if not fit.isEmpty():
            write_json_lines(reports_of(fit), written, partition_by=["dataset"], mode="append")
        found.select("file_name", "n_columns", "n_data_lines").write.mode("append").parquet(f"{root}/inventory")
        write_records(found.withColumn("reason", F.when(F.col("status") == "skipped", f"more than {max_cells} cells")))

    def try_reports(files: DataFrame) -> None:
        reports_of(files).write.format("noop").mode("overwrite").save()

    run_isolated(todo, profile_part, try_reports, lambda found: write_records(found.withColumn("status", F.lit("failed"))),
                 parts=[todo.where(F.col("part") == n) for n in range(count)])
    known = spark.read.schema(INVENTORY_SCHEMA).parquet(f"{root}/inventory").dropDuplicates(["file_name"])
    # Counts of files that were done before this folder was begun, and of those that failed.
    others = decided.where("status <> 'missing'").join(known, "file_name", "left_anti").select("file_name")
    counts = stored(known.unionByName(lake.file_inventory(join_dimension(ll, others, ["file_name"], "left_semi", spread=["line_no"]))
                                      .select(*known.columns)), "file-counts")
    last = _latest_status(spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{root}/runs"))
    now = F.when(F.col("status") == "ok", F.coalesce("last_status", "status")).otherwise(F.col("status"))
    return (decided.join(counts, "file_name", "left").join(last, "file_name", "left")
            .select("file_name", lake.dataset_name(F.col("file_name")).alias("dataset"), now.alias("status"), "n_columns", "n_data_lines"))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    ll = lines(spark, folder)
    return apx.approx_cardinality(lake.lake_cells(ll), lake.lake_columns(ll))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    return apx.approx_frequent_values(lake.lake_cells(lines(spark, folder)))


def sample_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return smp.sample_distinct_values(prof.value_counts(lake.lake_cells(lines(spark, folder))))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return smp.sample_rows(lake.lake_cells(lines(spark, folder)))

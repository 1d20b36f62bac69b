"""Keeping the lake up to date with files that are exported again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.joins import join_dimension
from ..session import new_run_dir, stored
from ..sources import lake
from ..sources.sinks import write_json_lines
from ..sources.snapshots import bucket_of, newest_commit, read_snapshot, replace_buckets
from ..sources.storage import new_attempt
from ..sources.tables import read_table
from .lake import lines
from .profile import reports

LINES = "file_name string, line_no long, line string"
BUCKETS = 64


def latest_exports(exports: DataFrame) -> DataFrame:
    """The lines of each file's export with the greatest ``export_no``, each line number once."""
    newest = exports.groupBy("file_name").agg(F.max("export_no").alias("export_no"))
    return join_dimension(exports, newest, ["file_name", "export_no"], spread=["line_no"]).dropDuplicates(["file_name", "line_no"])


def header_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per file of ``after``: its columns that are new, those of ``before`` that are gone, and the data lines of both."""
    def summary(rows: DataFrame, when: str) -> DataFrame:
        counts = rows.groupBy("file_name").agg(F.count_if(F.col("line_no") >= 1).alias(f"n_lines_{when}"))
        return counts.join(lake.lake_headers(rows).select("file_name", F.col("column_names").alias(when)), "file_name", "left")

    of_changed = join_dimension(before, after.select("file_name").distinct(), ["file_name"], "left_semi", spread=["line_no"])
    none = F.array().cast("array<string>")
    old, new = (F.coalesce(c, none) for c in ("before", "after"))
    return (summary(after, "after").join(summary(of_changed, "before"), "file_name", "left")
            .select("file_name", F.array_except(new, old).alias("added_columns"), F.array_except(old, new).alias("removed_columns"),
                    F.coalesce("n_lines_before", F.lit(0)).cast("bigint").alias("n_lines_before"), F.col("n_lines_after").cast("bigint")))


def read_refreshed_lake(spark: SparkSession, target: str) -> DataFrame:
    """The lake lines as of the last finished refresh into ``target``."""
    return read_snapshot(spark, target, LINES)


def read_refreshed_reports(spark: SparkSession, target: str) -> DataFrame:
    """The profile reports of the files that the last finished refresh replaced."""
    return spark.read.json(f"{target}/{newest_commit(spark, target)['notes']['reports']}")


def refresh_lake(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the lines of files that ``lake_reexports`` has again by those of their latest export, and profile these files.

    The lake below ``target`` starts out as ``lake_lines``. Only the buckets of changed
    files are written again. New lines and reports count from one commit on; a
    run that stops earlier changes nothing, and one that is repeated gives the same lake.
    Returns a row per replaced file: its latest export, how its header changed, and its data lines before and after.
    """
    target = target or new_run_dir(spark, "refreshed_lake")
    original = lines(spark, folder)
    latest = stored(latest_exports(read_table(spark, folder, "lake_reexports")), "latest-exports")
    files = stored(latest.select("file_name", "export_no").distinct(), "replaced-files")
    new_lines = latest.select("file_name", "line_no", "line")

    before = newest_commit(spark, target)
    buckets = before.get("buckets", BUCKETS)
    if before:
        changed = [r[0] for r in files.select(bucket_of(F.col("file_name"), buckets)).distinct().collect()]
        current = read_snapshot(spark, target, LINES, changed)
    else:
        changed, current = list(range(buckets)), original
    kept = join_dimension(current, files.select("file_name"), ["file_name"], "left_anti", spread=["line_no"])
    written = new_attempt("reports")
    write_json_lines(reports(new_lines).withColumn("dataset", F.col("dataset_name")), f"{target}/{written}", partition_by=["dataset"])
    replace_buckets(kept.unionByName(new_lines), target, "file_name", changed, buckets, {"reports": written})
    return files.join(header_changes(original, new_lines), "file_name").select(
        "file_name", "export_no", "added_columns", "removed_columns", "n_lines_before", "n_lines_after")

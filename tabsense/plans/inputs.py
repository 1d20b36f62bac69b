"""Jobs over the lake's side tables: manifests, word lists and stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.joins import join_dimension
from ..functions.phonetic import phonetic_key
from ..session import new_run_dir, stored, stored_path, table_path
from ..sources import lake, manifests, reports
from ..sources.files import SCHEMA, list_lake_files, read_lake_files
from ..sources.lexicons import clean_lexicons
from ..sources.sinks import read_csv, write_csv, write_json_lines
from ..sources.tables import read_table
from ..sources.typed import STATISTICS, write_typed_tables
from .isolation import run_isolated
from .lake import lake_inferred_schema, lines


def ingest_lake_files(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load a folder of ``.tsv.gz`` files into a ``lake_lines`` table, the input of all lake jobs.

    Writes ``lake_lines.parquet`` and, with one row per file that can't be read,
    ``unreadable_files.parquet`` into the folder ``target``; returns the lines.
    """
    target = target or new_run_dir(spark, "lake")
    files = stored(list_lake_files(spark, source), "published-files")
    count, read = files.count(), stored_path(spark, "lake-files")
    spark.createDataFrame([], SCHEMA).write.parquet(read)

    def lines_of(part: DataFrame) -> DataFrame:
        names = [r["encoded_name"] for r in part.select("encoded_name").collect()]
        return read_lake_files(spark, source, encoded_names=names if len(names) < count else None)

    failed = run_isolated(files, lambda part: lines_of(part).write.mode("append").parquet(read),
                          lambda part: lines_of(part).write.format("noop").mode("overwrite").save()).select("file_name", "reason")
    found = spark.read.schema(SCHEMA).parquet(read)
    found.where("reason IS NOT NULL").select("file_name", "reason").unionByName(failed).write.parquet(table_path(target, "unreadable_files"))
    unreadable = read_table(spark, target, "unreadable_files").select("file_name")
    whole = join_dimension(found.where("reason IS NULL").drop("reason"), unreadable, ["file_name"], "left_anti", spread=["line_no"])
    whole.write.parquet(table_path(target, "lake_lines"))
    return read_table(spark, target, "lake_lines")


def load_typed_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every lake file as a Parquet table of its own, with clean column names and the inferred column types.

    Below ``target``, ``tables`` has a folder per file (``sources.typed.table_folder``) and
    ``failures`` lists files that could not be written. Returns a row per column of
    each table as it reads back: its rows, non-NULL cells and distinct values.
    """
    target = target or new_run_dir(spark, "typed_tables")
    schema = stored(lake_inferred_schema(spark, folder), "lake-schema")
    write_typed_tables(lines(spark, folder), schema, target)
    failed = spark.read.parquet(f"{target}/failures").select("file_name")
    found = spark.read.schema(STATISTICS).parquet(f"{target}/statistics")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_filled", "n_distinct")]
    return (schema.join(failed, "file_name", "left_anti").join(found, ["file_name", "position"], "left")
            .select("file_name", "column_name", "position", F.col("inferred_type").alias("type"), *counts))


def manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    return manifests.dataset_manifest_entries(read_table(spark, folder, "manifest_lines"), lines(spark, folder))


def column_manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    return manifests.column_manifest_entries(read_table(spark, folder, "manifest_lines"),
                                             lake.sanitize_headers(lines(spark, folder)))


def lexicon_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lexicons(read_table(spark, folder, "lexicon_terms"))


def lexicon_phonetic_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every word-list term with its phonetic key."""
    return lexicon_clean(spark, folder).withColumn("phonetic_key", phonetic_key(F.col("term")))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def profile_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_report_rows(_reports(spark, folder))


def semantic_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.semantic_report_rows(_reports(spark, folder))


def lake_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise stored profile reports and write the summary as CSV with a header."""
    summary = reports.lake_type_summary(_reports(spark, folder))
    out = new_run_dir(spark, "lake_type_summary")
    write_csv(summary, out)
    return read_csv(spark, out, summary.schema)


def merge_profile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate stored profile reports and write the catalogue as one folder of JSON Lines."""
    merged = reports.merge_profile_reports(_reports(spark, folder))
    out = new_run_dir(spark, "merged_profile_reports")
    write_json_lines(merged, out)
    return spark.read.schema(merged.schema).json(out)

"""Manifests: one line of comma-separated entries naming lake files or (file, column) pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import strip_ws

# ID.COLUMN.tsv.gz: the text before the first dot, then the column name up to the final .tsv.gz.
COLUMN_ENTRY = r"^([^.]*)\.(.+)\.tsv\.gz\z"


def column_entry(file_name: str, column_name: str) -> Column:
    """The entry that names a column of a file."""
    return F.concat(F.substring_index(file_name, ".", 1), F.lit("."), F.col(column_name), F.lit(".tsv.gz"))


def column_entry_parts(entry: str) -> tuple[Column, Column]:
    """File name and column name of an entry."""
    return F.concat(F.regexp_extract(entry, COLUMN_ENTRY, 1), F.lit(".tsv.gz")), F.regexp_extract(entry, COLUMN_ENTRY, 2)


def _entries(manifests: DataFrame, kind: str, cleanup=None) -> DataFrame:
    line = F.col("line") if cleanup is None else cleanup(F.col("line"))
    return (manifests.where(F.col("kind") == kind)
            .select("manifest", F.explode(F.split(line, ",", -1)).alias("entry"))
            .select("manifest", strip_ws(F.col("entry")).alias("entry"))
            .where(F.col("entry") != ""))


def dataset_manifest_entries(manifests: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Distinct (manifest, file_name) of dataset manifests, flagged when the file is in the lake."""
    entries = _entries(manifests, "dataset").select("manifest", F.col("entry").alias("file_name")).distinct()
    present = lake_files.select("file_name").distinct().withColumn("_present", F.lit(True))
    return entries.join(present, "file_name", "left").select(
        "manifest", "file_name", F.coalesce("_present", F.lit(False)).alias("exists"))


def column_manifest_entries(manifests: DataFrame, lake_columns: DataFrame) -> DataFrame:
    """Distinct (manifest, file_name, column_name) of column manifests, quotes and brackets ignored.

    ``exists`` is true when the file's cleaned header names hold the column exactly.
    """
    entries = _entries(manifests, "column", lambda c: F.regexp_replace(c, r"['\[\]]", ""))
    file, column = column_entry_parts("entry")
    parsed = (entries.where(F.col("entry").rlike(COLUMN_ENTRY))
              .select("manifest", file.alias("file_name"), column.alias("column_name")).distinct())
    present = lake_columns.select("file_name", "column_name").distinct().withColumn("_present", F.lit(True))
    return parsed.join(present, ["file_name", "column_name"], "left").select(
        "manifest", "file_name", "column_name", F.coalesce("_present", F.lit(False)).alias("exists"))

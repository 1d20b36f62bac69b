"""Streaming versions of lake and request results.

Sources are folders of Parquet files read with ``readStream``; each query
is run with an available-now trigger and keeps its state in a checkpoint, so
running it again with the same ``run_id`` continues where it stopped.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..functions.joins import join_dimension
from ..functions.missing import is_missing
from ..functions.valuetypes import parse_twelve_hour
from ..operators.versions import KEY, version_order
from ..session import table_path
from ..sources import lake
from ..sources.storage import is_file, path_exists
from .changelog import read_latest, read_sums, run_sums_to_end, run_to_end, stream_dir


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``: ``<table>.parquet``, a file or a folder, or the folder ``<table>``."""
    source = table_path(folder, table)
    if not path_exists(spark, source):
        source = os.path.join(folder, table)
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, source):  # streams read folders
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(folder)
    return reader.parquet(source)


# ---- lake value counts ---------------------------------------------------

_LAKE_KEY = ["file_name", "kind", "position", "value"]


def _line_parts(lines: DataFrame, key: list[str]) -> DataFrame:
    """What can be counted without the header: cells by (position, value), lines by width, and the header line itself."""
    fields = lake.split_fields(F.col("line"))
    header = F.array(F.struct(F.lit("header").alias("kind"), F.lit(0).alias("position"),
                              lake.strip_cr(F.col("line")).alias("value")))
    cells = F.transform(fields, lambda v, i: F.struct(F.lit("cell").alias("kind"), (i + 1).alias("position"),
                                                      F.nullif(v, F.lit("")).alias("value")))
    width = F.array(F.struct(F.lit("width").alias("kind"), F.size(fields).alias("position"),
                             F.lit(None).cast("string").alias("value")))
    rows = F.when(F.col("line_no") == 0, header).when(F.size(fields) > 0, F.concat(cells, width))
    return lines.select(*key, F.inline(rows))


def lake_count_updates(lines: DataFrame) -> DataFrame:
    """Running counts by file. A data line may arrive before its header."""
    return _line_parts(lines, ["file_name"]).groupBy(*_LAKE_KEY).agg(F.count("*").alias("n"))


def lake_counts_result(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """value_counts from the running counts: headers name the positions, short lines add NULLs."""
    headers = lake.lake_headers(counts.where(F.col("kind") == "header").select(
        "file_name", F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line")))
    names = headers.select("file_name", "dataset", F.posexplode("column_names").alias("p0", "column_name")) \
        .select("file_name", "dataset", (F.col("p0") + 1).alias("position"), "column_name")
    cells = counts.where(F.col("kind") == "cell").select("file_name", "position", "value", "n")
    widths = counts.where(F.col("kind") == "width").select("file_name", F.col("position").alias("w"), "n")
    absent = (names.join(widths, "file_name").where(F.col("w") < F.col("position"))
              .groupBy("file_name", "position").agg(F.sum("n").alias("n"))
              .select("file_name", "position", F.lit(None).cast("string").alias("value"), "n"))
    return (join_dimension(cells.unionByName(absent), names, ["file_name", "position"], spread=["value"])
            .groupBy("dataset", "column_name", "value").agg(F.sum("n").cast("bigint").alias("n")))


def streaming_lake_value_counts(spark: SparkSession, folder: str, run_id: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    root = stream_dir(spark, "lake_value_counts", run_id)
    updates = lake_count_updates(read_stream(spark, folder, "lake_lines", max_files))
    run_to_end(updates, root)
    counts = read_latest(spark, root, _LAKE_KEY, copy.deepcopy(updates.schema))
    return lake_counts_result(spark, counts)


# ---- value counts of files that are exported again ---------------------------

_LINE_SCHEMA = "file_name string, export_no long, line_no long, line string"
_LINE_PARTS = 32  # that the state of a file is divided into


def newest_lines(lines: DataFrame) -> DataFrame:
    """Each line of a stream of exports once, and none that is older than what its part of the file has seen.

    State for each part of a file: its newest export, and a bit for each line of
    that one. What a replaced export left there is dropped as the next one arrives.
    """
    def run(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        export, bits = state.get if state.exists else (-1, b"")
        seen = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        for frame in frames:
            newest = int(frame["export_no"].max())
            if newest > export:
                export, seen = newest, np.zeros(0, bool)
            frame = frame[frame["export_no"] == export].drop_duplicates("line_no")
            place = frame["line_no"].to_numpy() // _LINE_PARTS
            if len(place) and place.max() >= len(seen):
                seen = np.append(seen, np.zeros(max(int(place.max()) + 1 - len(seen), len(seen)), bool))
            frame = frame[~seen[place]]
            seen[place] = True
            yield frame[["file_name", "export_no", "line_no", "line"]]
        state.update((export, np.packbits(seen).tobytes()))

    return (lines.withColumn("part", F.pmod("line_no", F.lit(_LINE_PARTS))).groupBy("file_name", "part")
            .applyInPandasWithState(run, _LINE_SCHEMA, "export_no long, seen binary", "append", "NoTimeout"))


def export_counts(lines: DataFrame) -> DataFrame:
    """Counts of one batch by file and export; every export has a row, also one without cells."""
    key = ["file_name", "export_no"]
    there = lines.select(*key).distinct().select(*key, F.lit("export").alias("kind"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("value"))
    return _line_parts(lines, key).unionByName(there).groupBy("export_no", *_LAKE_KEY).agg(F.count("*").alias("n"))


def of_newest_exports(counts: DataFrame) -> DataFrame:
    """The counts that stand: those of each file's newest export."""
    newest = counts.groupBy("file_name").agg(F.max("export_no").alias("export_no"))
    return join_dimension(counts, newest, ["file_name", "export_no"], spread=["position", "value"])


def streaming_reexported_value_counts(spark: SparkSession, folder: str, run_id: str | None = None,
                                      max_files: int | None = None) -> DataFrame:
    """Value counts of the lake while its files (``lake_lines``) are exported again (``lake_reexports``), in any order.

    A newer export takes back all that its file counted for before.
    """
    root = stream_dir(spark, "reexported_value_counts", run_id)
    columns = ["file_name", "export_no", "line_no", "line"]
    first = read_stream(spark, folder, "lake_lines", max_files).withColumn("export_no", F.lit(0).cast("long"))
    lines = first.select(*columns).unionByName(read_stream(spark, folder, "lake_reexports", max_files).select(*columns))
    run_sums_to_end(newest_lines(lines), root, export_counts)
    schema = "export_no long, file_name string, kind string, position int, value string, n long"
    return lake_counts_result(spark, read_sums(spark, root, schema, "n", of_newest_exports))


# ---- request versions ----------------------------------------------------

def latest_version_updates(requests: DataFrame, shown: list[str] | None = None) -> DataFrame:
    """Running latest version per request key, with the columns ``shown`` or all (state: one struct per key)."""
    return requests.groupBy(KEY).agg(F.max(version_order(requests, shown)).alias("v"))


def _latest(spark: SparkSession, folder: str, name: str, shown: list[str] | None, run_id: str | None, max_files: int | None) -> DataFrame:
    root, earlier = stream_dir(spark, f"{name}_narrow", run_id), stream_dir(spark, name, run_id)
    if path_exists(spark, earlier):  # a run that began with all columns in its state goes on with them
        root, shown = earlier, None
    updates = latest_version_updates(read_stream(spark, folder, "service_requests", max_files), shown)
    run_to_end(updates, root)
    return read_latest(spark, root, [KEY], copy.deepcopy(updates.schema))


def streaming_request_volume(spark: SparkSession, folder: str, run_id: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Requests per (borough, year opened), each key counted once in the group of its latest version."""
    latest = _latest(spark, folder, "request_volume", ["borough", "created_date"], run_id, max_files)
    return (latest.select(F.col("v.borough").alias("borough"),
                          F.year(parse_twelve_hour(F.col("v.created_date"))).alias("year"))
            .groupBy("borough", "year").agg(F.count("*").alias("n_requests")))


def streaming_current_status(spark: SparkSession, folder: str, run_id: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Requests per (borough, current status) over the latest version of each key."""
    latest = _latest(spark, folder, "current_status", ["borough", "status"], run_id, max_files)
    return (latest.select(F.col("v.borough").alias("borough"), F.col("v.status").alias("status"))
            .groupBy("borough", "status").agg(F.count("*").alias("n")))


# ---- missing rates -------------------------------------------------------

def missing_rate_updates(requests: DataFrame) -> DataFrame:
    """One running row: total rows and missing cells per column."""
    return requests.agg(F.count("*").alias("n_rows"), *[
        F.count_if(is_missing(F.col(c).cast("string"))).alias(c) for c in requests.columns])


def streaming_missing_rates(spark: SparkSession, folder: str, run_id: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    root = stream_dir(spark, "missing_rates", run_id)
    source = read_stream(spark, folder, "service_requests", max_files)
    updates = missing_rate_updates(source)
    run_to_end(updates, root)
    schema: StructType = copy.deepcopy(updates.schema)
    latest = read_latest(spark, root, [], schema)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in source.columns])
    return latest.select(F.inline(pairs), "n_rows").select(
        "column_name", F.col("n_missing").cast("bigint"), F.col("n_rows").cast("bigint"),
        F.try_divide(F.col("n_missing") * 100.0, F.col("n_rows")).alias("pct_missing"))

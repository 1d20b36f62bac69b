"""The lake: raw lines of many delimited files, each with its own header.

``lake_lines`` holds one row per physical line: ``file_name``, ``line_no``
(0 is the header) and ``line``. Everything here is expressed on that table, so
all files are parsed by one distributed plan instead of a loop over files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.joins import join_dimension
from ..functions.names import clean_header_names

FIELD_SEPARATOR = "\t"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Fields of a line after removing one trailing CR; an empty line has none."""
    text = strip_cr(line)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, FIELD_SEPARATOR, -1))


def dataset_name(file_name: Column) -> Column:
    """A file's dataset name: the file name up to its first dot, ``-`` turned into ``_``."""
    return F.translate(F.substring_index(file_name, ".", 1), "-", "_")


def lake_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header line: raw and cleaned column names."""
    return (lines.where(F.col("line_no") == 0)
            .select("file_name", split_fields(F.col("line")).alias("raw_names"))
            .select("file_name", dataset_name(F.col("file_name")).alias("dataset"), "raw_names",
                    clean_header_names(F.col("raw_names")).alias("column_names")))


def sanitize_headers(lines: DataFrame) -> DataFrame:
    """One row per header field: its position, raw name and cleaned unique name."""
    field = F.transform(
        F.col("raw_names"),
        lambda raw, i: F.struct((i + 1).cast("int").alias("position"), raw.alias("raw_name"),
                                F.get(F.col("column_names"), i).alias("column_name")))
    return lake_headers(lines).select("file_name", F.inline(field))


def lake_columns(lines: DataFrame) -> DataFrame:
    """Every lake column: (dataset, file_name, position, column_name), header-only files included."""
    return lake_headers(lines).select(
        "dataset", "file_name",
        F.posexplode("column_names").alias("pos0", "column_name"),
    ).select("dataset", "file_name", (F.col("pos0") + 1).cast("int").alias("position"), "column_name")


def lake_datasets(lines: DataFrame) -> DataFrame:
    """One row per lake file that has a header line."""
    return lake_headers(lines).select("dataset", "file_name")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no 1 and up) with their fields and field count (0 when empty)."""
    return (lines.where(F.col("line_no") >= 1)
            .select("file_name", "line_no", "line", split_fields(F.col("line")).alias("fields"))
            .withColumn("n_fields", F.size("fields")))


def lake_cells(lines: DataFrame, **how) -> DataFrame:
    """One row per (data line, header position): the long table of cells.

    A field that is empty or absent is NULL; fields beyond the header are
    ignored; empty lines give nothing. The header table (one row per file) is
    joined by ``join_dimension``, which takes ``how``: broadcast while it is
    measured small, salted otherwise so one huge file does not land in one task.
    """
    data = data_lines(lines).where(F.col("n_fields") > 0).select("file_name", "line_no", "fields")
    headers = lake_headers(lines).select("file_name", "dataset", "column_names")
    joined = join_dimension(data, headers, ["file_name"], spread=["file_name", "line_no"], **how)
    cell = F.transform(
        F.col("column_names"),
        lambda name, i: F.struct(
            (i + 1).cast("int").alias("position"),
            name.alias("column_name"),
            F.nullif(F.get(F.col("fields"), i), F.lit("")).alias("value")))
    return joined.select("dataset", "file_name", "line_no", F.inline(cell)).select(
        "dataset", "file_name", "line_no", "position", "column_name", "value")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header (or that have no header).

    ``problem`` is empty, short, long or no_header; the line is returned as stored.
    """
    header_counts = lake_headers(lines).select("file_name", F.size("raw_names").alias("n_header_fields"))
    data = data_lines(lines).select("file_name", "line_no", "line", "n_fields")
    joined = join_dimension(data, header_counts, ["file_name"], how="left", spread=["file_name", "line_no"])
    problem = (F.when(F.col("n_header_fields").isNull(), F.lit("no_header"))
               .when(F.col("n_fields") == 0, F.lit("empty"))
               .when(F.col("n_fields") < F.col("n_header_fields"), F.lit("short"))
               .when(F.col("n_fields") > F.col("n_header_fields"), F.lit("long")))
    return joined.select(
        "file_name", "line_no", F.col("n_fields").cast("int"),
        F.coalesce(F.col("n_header_fields"), F.lit(0)).cast("int").alias("n_header_fields"),
        problem.alias("problem"), "line",
    ).where(F.col("problem").isNotNull())


def file_inventory(lines: DataFrame) -> DataFrame:
    """One size and health record per file name in the lake.

    One scan: lines are first counted per (file, header or not, field count),
    a histogram with a handful of rows per file, and everything else is read
    off that histogram.
    """
    hist = (lines.select("file_name", (F.col("line_no") == 0).alias("is_header"),
                         F.size(split_fields(F.col("line"))).alias("n_fields"),
                         F.col("line").endswith(F.lit("\r")).alias("crlf"))
            .groupBy("file_name", "is_header", "n_fields")
            .agg(F.count("*").alias("n"), F.bool_or("crlf").alias("crlf")))
    per_file = hist.groupBy("file_name").agg(
        F.max(F.when(F.col("is_header"), F.col("n_fields"))).alias("n_header_fields"),
        F.sum(F.when(~F.col("is_header") & (F.col("n_fields") > 0), F.col("n"))).alias("n_data_lines"),
        F.sum(F.when(~F.col("is_header"), F.col("n"))).alias("n_lines"),
        F.collect_list(F.when(~F.col("is_header"), F.struct("n_fields", "n"))).alias("data_hist"),
        F.bool_or("crlf").alias("has_crlf"),
    )
    header = F.col("n_header_fields")
    n_bad = F.when(header.isNull(), F.col("n_lines")).otherwise(F.aggregate(
        F.filter(F.col("data_hist"), lambda h: h["n_fields"] != header),
        F.lit(0).cast("bigint"), lambda acc, h: acc + h["n"]))
    n_columns = F.coalesce(header, F.lit(0)).cast("int")
    n_data = F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("bigint")
    return per_file.select(
        "file_name",
        n_columns.alias("n_columns"),
        n_data.alias("n_data_lines"),
        F.coalesce(n_bad, F.lit(0)).cast("bigint").alias("n_bad_lines"),
        (n_data * n_columns).cast("bigint").alias("n_cells"),
        (n_data == 0).alias("header_only"),
        F.col("has_crlf"),
    )

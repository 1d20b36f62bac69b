"""Lake files as tables of their own, with clean column names and real column types."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, functions as F

from ..functions.joins import join_dimension
from ..functions.valuetypes import typed_value
from ..session import stored
from .lake import data_lines
from .storage import full_path, list_subdirs

STATISTICS = "file_name string, position int, n_rows long, n_filled long, n_distinct long"
FAILURES = "file_name string, reason string"
PART_BYTES = 32 << 20  # text of a file's lines that goes into one Parquet file

ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "timestamp": pa.timestamp("us"), "string": pa.string()}


def table_folder(root: str, file_name: str) -> str:
    """Where the table of a lake file lies below ``root``."""
    return f"{root}/tables/{quote(file_name, safe='')}"


def _typed_text(value: Column, kind: Column) -> Column:
    """A text as the plain spelling of its typed value."""
    return F.coalesce(*[F.when(kind == name, typed_value(value, name).cast("string")) for name in ARROW_TYPES])


def _write_part(root: str, file_name: str, part: int, columns: list[dict], cells: pa.ChunkedArray) -> str:
    """Write some lines of a lake file, each a list of as many cells as there are columns, and return where they are."""
    flat = pa.concat_arrays([pa.array([], pa.string()), *[c.flatten() for c in cells.chunks if len(c)]])
    names = [c["column_name"] for c in columns]
    table = pa.Table.from_arrays([flat.take(pa.array(np.arange(i, len(flat), len(columns)))).cast(ARROW_TYPES[c["inferred_type"]])
                                  for i, c in enumerate(columns)], names)
    files, base = fs.FileSystem.from_uri(root)
    folder = table_folder(base, file_name)
    files.create_dir(folder)
    unfinished, path = f"{folder}/.{part}-{uuid4().hex}", f"{folder}/part-{part:05d}.parquet"
    parquet.write_table(table, unfinished, filesystem=files)
    files.move(unfinished, path)  # a task that runs twice leaves one file
    return path


def _value_counts(written: DataFrame, root: str) -> DataFrame:
    """The values in each written Parquet file, read back, and their number; typed values are equal if their texts are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(root)
        for row in (row for batch in batches for row in batch.to_pylist()):
            for position, column in enumerate(parquet.read_table(row["path"], filesystem=files, partitioning=None).columns, 1):
                column = pc.add(column, 0.0) if pa.types.is_floating(column.type) else column  # -0.0 + 0.0 is 0.0
                values, n = pc.value_counts(column.cast(pa.string())).flatten()
                yield pa.record_batch({"file_name": pa.array([row["file_name"]] * len(n), pa.string()),
                                       "position": pa.array([position] * len(n), pa.int32()), "value": values, "n": n})

    tasks = int(written.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written.repartition(tasks, "path").mapInArrow(count, "file_name string, position int, value string, n long")


def write_typed_tables(lines: DataFrame, schema: DataFrame, root: str, part_bytes: int = PART_BYTES) -> None:
    """Write one Parquet table per file with a header, below ``root``, and how it reads back.

    ``schema`` has a row per column (``file_name``, ``position``, ``column_name``,
    ``inferred_type``). Tables differ in their columns, so the tasks of one Spark job write them
    all, each in parts of about ``part_bytes`` of text. ``root`` must be open to
    every executor, by a path or a URI that Arrow knows (such as hdfs or s3).
    ``statistics`` gets a row per column of each table, ``failures`` one per file that
    could not be written, with its reason. If every file fails, the cause lies elsewhere, and an error is raised.
    """
    spark = lines.sparkSession
    shared = full_path(spark, root)
    there = spark.createDataFrame([(unquote(name), "its table exists already") for name in list_subdirs(spark, f"{root}/tables")], FAILURES)
    parts = F.greatest(F.ceil(F.sum(F.octet_length("line")) / part_bytes), F.lit(1)).cast("int").alias("parts")
    tables = (schema.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "inferred_type"))).alias("columns"))
              .join(lines.groupBy("file_name").agg(parts), "file_name").join(there, "file_name", "left_anti"))
    tables = stored(tables, "tables-to-write")
    cells = F.transform("columns", lambda c: _typed_text(F.nullif(F.get("fields", c["position"] - 1), F.lit("")), c["inferred_type"]))
    rows = join_dimension(data_lines(lines).where(F.col("n_fields") > 0), tables, ["file_name"], spread=["line_no"]).select(
        "file_name", F.pmod(F.xxhash64("line_no"), "parts").cast("int").alias("part"), cells.alias("cells"))
    every = tables.select("file_name", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "columns")

    def write(key: tuple, table: pa.Table, own: pa.Table) -> pa.Table:
        file_name, part = (k.as_py() for k in key)
        path = reason = None
        try:
            path = _write_part(shared, file_name, part, table["columns"][0].as_py(), own["cells"])
        except Exception as error:
            reason = f"{type(error).__name__}: {str(error)[:200]}"
        return pa.table({"file_name": pa.array([file_name], pa.string()), "path": pa.array([path], pa.string()), "reason": pa.array([reason], pa.string())})

    by = ["file_name", "part"]
    written = stored(every.groupBy(*by).cogroup(rows.groupBy(*by)).applyInArrow(write, "file_name string, path string, reason string"), "written-parts")
    failed = there.unionByName(written.groupBy("file_name").agg(F.min("reason").alias("reason")).where("reason IS NOT NULL"))
    failed.write.parquet(f"{root}/failures")
    failed = spark.read.schema(FAILURES).parquet(f"{root}/failures")
    whole = written.join(failed, "file_name", "left_anti")
    if whole.isEmpty() and (first := failed.first()):
        raise RuntimeError(f"No table could be written. {first['file_name']}: {first['reason']}")
    counts = _value_counts(whole, shared).groupBy("file_name", "position", "value").agg(F.sum("n").alias("n"))
    (counts.groupBy("file_name", "position").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_filled"),
                                                 F.count("value").alias("n_distinct")).write.parquet(f"{root}/statistics"))

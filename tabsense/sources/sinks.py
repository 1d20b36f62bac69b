"""Writers for job outputs. Every writer targets a folder given by the caller and replaces nothing there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# NULL has a mark of its own, an empty text is written as "", and blanks stay.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "error", **options) -> None:
    """Parquet; with ``partition_by`` one sub-folder per key, each written by few tasks."""
    if partition_by:
        df.repartition(*partition_by).write.mode(mode).options(**options).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).options(**options).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "error", **options) -> None:
    """CSV with a header row that ``read_csv`` reads back as it was; only a text ``\\N`` becomes NULL."""
    df.write.mode(mode).options(**CSV_OPTIONS, **options).csv(path)


def read_csv(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    """What ``write_csv`` wrote, with its schema instead of a guess; values may hold line breaks."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, **options).csv(path)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     mode: str = "error") -> None:
    """JSON Lines; with ``partition_by`` one sub-folder per key."""
    rows = df.repartition(*partition_by) if partition_by else df
    writer = rows.write.mode(mode).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)

"""Jobs over the service-request log ``service_requests`` in a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import analytics as an
from ..operators import requests as rq
from ..operators import versions as ver
from ..session import new_run_dir, output_root, table_path
from ..sources.sinks import write_csv, write_parquet
from ..sources.storage import committed, fingerprint, list_subdirs
from ..sources.tables import read_table


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_requests")


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def cleaned_folder(spark: SparkSession, folder: str) -> str:
    """Where the cleaned log is: ``csv`` (gzip) and, for queries, ``parquet``. The cleaning job runs if the log has changed since.

    Each run writes a folder of its own and counts once its last file is
    written, so runs at the same time don't disturb each other.
    """
    root = f"{output_root(spark)}/cleaned_requests/{fingerprint(spark, table_path(folder, 'service_requests'))}"
    for run in list_subdirs(spark, root):
        if committed(spark, f"{root}/{run}/csv"):
            return f"{root}/{run}"
    target = f"{root}/{uuid.uuid4().hex}"
    df = rq.clean_service_requests(raw(spark, folder))
    write_parquet(df, f"{target}/parquet", compression="zstd")
    write_csv(spark.read.parquet(f"{target}/parquet"), f"{target}/csv", timestampNTZFormat=CSV_TIMESTAMP_FORMAT,
              compression="gzip")
    return target


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned log as the cleaning job wrote it."""
    return spark.read.parquet(f"{cleaned_folder(spark, folder)}/parquet")


def clean_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job: measure missing rates in one pass, clean, write CSV and Parquet, return what was written."""
    return cleaned(spark, folder)


def request_missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rq.missing_rates(raw(spark, folder))


def request_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return rq.sparse_columns(rq.missing_rates(raw(spark, folder)))


def request_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return rq.parse_request_timestamps(raw(spark, folder))


def complaint_type_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return rq.complaint_type_canonical(raw(spark, folder))


def borough_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return rq.borough_imputation(raw(spark, folder))


def zip_from_address_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP codes for the requests without one, looked up in a table of house-number ranges that is written first."""
    target = new_run_dir(spark, "address_ranges")
    write_parquet(rq.address_ranges(raw(spark, folder)), target)
    return rq.zip_from_ranges(raw(spark, folder), spark.read.parquet(target))


def filter_requests(spark: SparkSession, folder: str) -> DataFrame:
    return an.filter_requests(cleaned(spark, folder))


def request_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    return an.resolution_days(cleaned(spark, folder))


def volume_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    return an.volume_by_area_year(cleaned(spark, folder))


def volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return an.volume_by_year(cleaned(spark, folder))


def avg_resolution_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    return an.avg_resolution_by_area_year(cleaned(spark, folder))


def avg_resolution_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return an.avg_resolution_by_area(cleaned(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.status_counts(cleaned(spark, folder))


def open_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.open_status_counts(cleaned(spark, folder))


def top_complaints_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_complaints_by_area(cleaned(spark, folder))


def top_complaint_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_complaint_by_area_year(cleaned(spark, folder))


def top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_complaints(cleaned(spark, folder))


def requests_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    return an.requests_per_capita(spark, cleaned(spark, folder))


def resolution_days_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.resolution_days_percentiles(cleaned(spark, folder))


def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_resolution_percentiles(cleaned(spark, folder))


def request_duplicates_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ver.duplicates_audit(raw(spark, folder))


def request_latest_version(spark: SparkSession, folder: str, table: str | None = None, delivery: str | None = None) -> DataFrame:
    """Add the log in ``folder`` to a current-requests table and return that table: each request's latest version.

    ``delivery`` names the batch; by default the log's files do. A batch that the
    table has is not added again. Each folder has a table of its own unless
    ``table`` is given.
    """
    path = table_path(folder, "service_requests")
    target = table or f"{output_root(spark)}/current_requests/{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    ver.add_delivery(spark, target, delivery or fingerprint(spark, path), raw(spark, folder))
    return ver.current_versions(spark, target)


def request_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Requests opened, closed and left open per borough and month."""
    return an.backlog_by_month(raw(spark, folder))


def request_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis entry point: answer every question from the cleaned log.

    Each answer is written to its own folder of the run; the returned table
    stacks all answers as (question, borough, year, label, value) rows.
    """
    run = new_run_dir(spark, "request_analysis")
    table = cleaned(spark, folder)
    answers = {
        "volume_by_area_year": an.volume_by_area_year(table).select(
            "borough", "year", F.lit(None).cast("string").alias("label"), F.col("n_requests").cast("double").alias("value")),
        "volume_by_year": an.volume_by_year(table).select(
            F.lit(None).cast("string").alias("borough"), "year", F.lit(None).cast("string").alias("label"),
            F.col("n_requests").cast("double").alias("value")),
        "avg_resolution_by_area_year": an.avg_resolution_by_area_year(table).select(
            "borough", "year", F.lit(None).cast("string").alias("label"), F.col("avg_days").alias("value")),
        "top_complaints_by_area": an.top_complaints_by_area(table).select(
            "borough", F.lit(None).cast("int").alias("year"), "complaint_type", F.col("n").cast("double")),
        "top_complaint_by_area_year": an.top_complaint_by_area_year(table).select(
            "borough", "year", "complaint_type", F.col("n").cast("double")),
        "top_complaints": an.top_complaints(table).select(
            F.lit(None).cast("string"), F.lit(None).cast("int"), "complaint_type", F.col("n").cast("double")),
        "status_counts": an.status_counts(table).select(
            F.lit(None).cast("string"), F.lit(None).cast("int"), "status", F.col("n").cast("double")),
        "open_status_counts": an.open_status_counts(table).select(
            F.lit(None).cast("string"), F.lit(None).cast("int"), "status", F.col("n").cast("double")),
        "requests_per_capita": an.requests_per_capita(spark, table).select(
            "borough", F.lit(None).cast("int"), F.lit(None).cast("string"), "per_person"),
    }
    out = None
    for name, ans in answers.items():
        ans = ans.toDF("borough", "year", "label", "value")
        ans.write.parquet(f"{run}/answers/{name}")
        part = spark.read.parquet(f"{run}/answers/{name}").select(F.lit(name).alias("question"), "*")
        out = part if out is None else out.unionByName(part)
    return out

"""Request versions: exact repeats, changed versions and the latest state of each request."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.valuetypes import parse_twelve_hour
from ..sources.storage import finished_attempt, list_subdirs, new_attempt

KEY = "unique_key"
UPDATED = "resolution_action_updated_date"


def version_order(df: DataFrame, shown: list[str] | None = None) -> Column:
    """Sort key of a version: later update time wins; NULL or unparseable counts as earliest.

    The remaining columns break ties, so the choice never depends on row order.
    If only the columns ``shown`` are wanted of the winner, those after the last of them
    are left out: versions that are equal up to there show the same.
    """
    ts = parse_twelve_hour(F.col(UPDATED))
    columns = df.columns[:max(map(df.columns.index, shown)) + 1] if shown else df.columns
    rest = [F.col(c) for c in columns if c != KEY]
    return F.struct(ts.isNotNull().alias("_has_ts"), ts.alias("_ts"), *rest)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows (NULLs equal) with their multiplicity; exact repeats collapse before any key shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))


def latest_versions(rows: DataFrame) -> DataFrame:
    """From ``distinct_rows``, one row per key: its latest version as stored, with its row and version counts."""
    cols = [c for c in rows.columns if c != "_rows"]
    per_key = rows.groupBy(KEY).agg(
        F.sum("_rows").alias("n_rows"), F.count("*").alias("n_versions"),
        F.max(version_order(rows.drop("_rows"))).alias("_latest"))
    return per_key.select(KEY, *[F.col("_latest")[c].alias(c) for c in cols if c != KEY],
                          F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"))


def duplicates_audit(df: DataFrame) -> DataFrame:
    """Keys on two or more rows, with whether all of those rows are identical."""
    per_key = distinct_rows(df).groupBy(KEY).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"), F.count("*").cast("bigint").alias("n_distinct_rows"))
    return (per_key.where(F.col("n_rows") >= 2)
            .withColumn("exact_repeat", F.col("n_distinct_rows") == 1))


def add_delivery(spark: SparkSession, table: str, delivery: str, df: DataFrame) -> None:
    """Add a batch of rows to the current-state table at ``table``, unless it has that ``delivery``.

    Each delivery is a folder of its distinct rows. So deliveries may come in
    any order and at the same time, and one that was cut short is written anew
    beside what it left.
    """
    path = f"{table}/deliveries/{delivery}"
    if not finished_attempt(spark, path):
        distinct_rows(df).write.parquet(new_attempt(path))


def current_versions(spark: SparkSession, table: str) -> DataFrame:
    """One row per key over all deliveries: its latest version, with row and version counts.

    The table is worked out once per set of deliveries and kept.
    """
    attempts = [finished_attempt(spark, f"{table}/deliveries/{d}") for d in list_subdirs(spark, f"{table}/deliveries")]
    done = [a for a in attempts if a]
    path = f"{table}/current/{hashlib.sha256(' '.join(done).encode()).hexdigest()[:24]}"
    if not finished_attempt(spark, path):
        rows = spark.read.parquet(*done)
        if len(done) > 1:
            rows = rows.groupBy(*[c for c in rows.columns if c != "_rows"]).agg(F.sum("_rows").alias("_rows"))
        latest_versions(rows).write.parquet(new_attempt(path))
    return spark.read.parquet(finished_attempt(spark, path))

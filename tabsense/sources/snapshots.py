"""Tables whose parts are replaced all at once.

A table is a folder. Its rows lie in parts, one for each bucket of keys, and never
change once written. A commit is one small file that names the part which
counts for each bucket. Readers follow the newest whole commit, so they see all
of a change or nothing, and a run that stops before its commit leaves only
parts that no one reads.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .storage import list_files, list_subdirs, write_new_file


def newest_commit(spark: SparkSession, root: str) -> dict:
    """``version``, ``buckets``, ``parts`` (folder by bucket) and ``notes`` of the newest whole commit; {} if there is none."""
    for name in sorted(list_files(spark, f"{root}/commits"), reverse=True):
        try:
            return json.loads(spark.read.text(f"{root}/commits/{name}", wholetext=True).first()[0])
        except (TypeError, ValueError):  # its writer stopped halfway
            continue
    return {}


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_snapshot(spark: SparkSession, root: str, schema, buckets: list[int] | None = None) -> DataFrame:
    """The rows that count now, of all buckets or some."""
    parts = newest_commit(spark, root).get("parts", {})
    paths = [f"{root}/{path}" for bucket, path in parts.items() if buckets is None or int(bucket) in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_buckets(rows: DataFrame, root: str, key: str, changed: list[int], buckets: int, notes: dict | None = None) -> None:
    """Make ``rows`` all that the buckets in ``changed`` hold, in one commit; other buckets stay as they are.

    If another writer commits first, this is an error and changes nothing.
    """
    spark = rows.sparkSession
    before = newest_commit(spark, root)
    written = f"parts/{uuid.uuid4().hex}"
    # A large key is written by several tasks.
    (rows.withColumn("bucket", bucket_of(F.col(key), buckets)).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(f"{root}/{written}"))
    names = list_subdirs(spark, f"{root}/{written}")
    parts = {bucket: path for bucket, path in before.get("parts", {}).items() if int(bucket) not in changed}
    parts |= {name.removeprefix("bucket="): f"{written}/{name}" for name in names if name.startswith("bucket=")}
    taken = [int(name.removesuffix(".json")) for name in list_files(spark, f"{root}/commits")]
    version = max(taken, default=-1) + 1
    commit = {"version": version, "buckets": buckets, "parts": parts, "notes": notes or {}}
    write_new_file(spark, f"{root}/commits/{version:012d}.json", json.dumps(commit))

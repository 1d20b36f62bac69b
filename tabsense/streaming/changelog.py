"""Exactly-once materialisation of a streaming aggregate.

The aggregate runs in update mode with its state in the query's checkpoint.
Each micro-batch writes the rows it changed below ``<n>`` of a changelog
folder. A batch that is replayed after a failure is written beside the first
attempt, and one finished attempt counts, so replays never duplicate rows.
Readers take, per key, the row of the newest batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..session import checkpoint_root, stored
from ..sources.storage import finished_attempt, list_subdirs, new_attempt

COMPACT_AFTER = 10
# Keeps the state of a stream on disk, so it may outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """Checkpoint and changelog root of one stream; a fixed ``run_id`` resumes an earlier run."""
    return f"{checkpoint_root(spark)}/streams/{name}/{run_id or uuid.uuid4().hex[:12]}"


def start_changelog(updates: DataFrame, root: str, trigger_once: bool = True) -> StreamingQuery:
    """Run ``updates`` (an update-mode aggregate) into ``root/changelog``; state lives in ``root/checkpoint``."""
    target = f"{root}/changelog"
    updates.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(new_attempt(f"{target}/{batch_id}"))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _finished(spark: SparkSession, path: str, after: int = -1) -> dict[int, str]:
    """The attempt that counts for each batch later than ``after``."""
    found = {n: finished_attempt(spark, f"{path}/{n}") for n in sorted(map(int, list_subdirs(spark, path))) if n > after}
    return {n: attempt for n, attempt in found.items() if attempt}


def read_latest(spark: SparkSession, root: str, key: list[str], schema: StructType) -> DataFrame:
    """Per key, the row written by the newest batch; no rows before the first batch.

    After every ``COMPACT_AFTER`` batches the latest rows are written as one
    table, and later reads start from there.
    """
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    compacted = _finished(spark, f"{root}/compacted")
    upto = max(compacted, default=-1)
    later = _finished(spark, f"{root}/changelog", after=upto)
    log = spark.createDataFrame([], with_batch)
    if compacted:
        log = spark.read.schema(with_batch).parquet(compacted[upto])
    if later:
        log = log.unionByName(spark.read.schema(with_batch).parquet(*later.values()))
    latest = log
    if len(later) + bool(compacted) > 1:  # a single table has each key once
        newest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
        latest = log.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")
    if len(later) >= COMPACT_AFTER:
        path = new_attempt(f"{root}/compacted/{max(later)}")
        latest.write.parquet(path)
        latest = spark.read.schema(with_batch).parquet(path)
    return latest.drop("batch_id")


def run_to_end(updates: DataFrame, root: str) -> None:
    """Process everything available now, then stop."""
    query = start_changelog(updates, root, trigger_once=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_sums_to_end(rows: DataFrame, root: str, summed: Callable[[DataFrame], DataFrame]) -> None:
    """Process everything available now; each batch writes ``summed`` of its rows, which ``read_sums`` adds up."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summed(stored(batch, "stream-batch")).write.parquet(new_attempt(f"{root}/changelog/{batch_id}"))

    query = (rows.writeStream.outputMode("append").foreachBatch(write_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_sums(spark: SparkSession, root: str, schema: str, total: str, standing: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of all batches with column ``total`` added up by the other columns, as far as they are ``standing``.

    After every ``COMPACT_AFTER`` batches the standing sums are written as one
    table, and later reads start from there.
    """
    compacted = _finished(spark, f"{root}/compacted")
    upto = max(compacted, default=-1)
    later = _finished(spark, f"{root}/changelog", after=upto)
    paths = [*([compacted[upto]] if compacted else []), *later.values()]
    log = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    sums = standing(log.groupBy(*[c for c in log.columns if c != total]).agg(F.sum(total).alias(total))).select(*log.columns)
    if len(later) >= COMPACT_AFTER:
        path = new_attempt(f"{root}/compacted/{max(later)}")
        sums.write.parquet(path)
        sums = spark.read.schema(schema).parquet(path)
    return sums

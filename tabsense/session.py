"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing small
# partitions, splitting skewed join partitions), UTC as session zone, and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "tabsense.output.dir"


def build_session(master: str | None = None, app_name: str = "tabsense",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs live below it. The
    setting must come from the cluster (or the caller); it is never invented
    here, because a machine-local folder does not survive a lost executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) gets a scratch folder of its own.
        value = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``tabsense.output.dir``, else below the checkpoint folder."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    return value.rstrip("/") if value else checkpoint_root(spark) + "/tabsense-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used output folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table that only the running job reads."""
    return f"{checkpoint_root(spark)}/tabsense-stored/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once below the checkpoint folder and read back from there.

    For tables that a job reads several times: it computes them once, later
    reads fetch only the columns they need, and lost executors cost no recomputing.
    """
    path = stored_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")

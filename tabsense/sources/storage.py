"""Folder listing on the cluster's file system (HDFS, object stores or local), through Hadoop."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as every process finds it: a plain path for local files, else a URI."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().removeprefix("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when a file is added to, removed from or rewritten in the table at ``path``."""
    fs, p = _fs(spark, path)
    files, seen = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:24]


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def new_attempt(path: str) -> str:
    """A folder of its own for one attempt to write the table at ``path``; nothing is ever replaced."""
    return f"{path}/{uuid.uuid4().hex}"


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The attempt that counts as the table at ``path``: of those that finished, the first by name."""
    return next((f"{path}/{d}" for d in list_subdirs(spark, path) if committed(spark, f"{path}/{d}")), None)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; an error if there is one of that name already."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()

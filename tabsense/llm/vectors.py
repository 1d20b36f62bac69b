"""Vectors in blocks: many rows as one matrix, so that tasks multiply matrices instead of looping over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_SCHEMA = "block long, ids binary, vectors binary, width int"


def usable(vector: Column) -> Column:
    """Neither null nor empty, and without null or non-finite components."""
    def bad(x: Column) -> Column:
        x = x.cast("double")
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of a list column in double precision; shorter ones are continued with zeros."""
    rows = [np.asarray(v.values, np.float64) for v in vectors]
    width = width or max(map(len, rows))
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def blocks(numbered: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """One row per value of column ``block``, with its ids (ascending) and vectors (in double precision)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            vectors = matrix(table.column("vector").combine_chunks())
            return pa.record_batch({
                "block": table.column("block")[:1].combine_chunks(), "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
                "vectors": pa.array([vectors.tobytes()], pa.binary()), "width": pa.array([vectors.shape[1]], pa.int32())})

        for batch in batches:
            numbers = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(cuts, cuts[1:]):
                if held and b > a and held[0].column("block")[0].as_py() != numbers[a]:
                    yield packed()
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield packed()

    rows = numbered.select(F.col("block").cast("long"), F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return rows.repartition("block").sortWithinPartitions("block", "id").mapInArrow(run, BLOCK_SCHEMA)


def unpack(ids: pa.Scalar, vectors: pa.Scalar, width: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids.as_py(), np.int64), np.frombuffer(vectors.as_py(), np.float64).reshape(-1, width.as_py())


def block_count(rows: DataFrame, size: int) -> int:
    """So many blocks hold about ``size`` rows each."""
    return max(1, -(-rows.count() // size))


def by_hash(rows: DataFrame, id_column: str, count: int) -> DataFrame:
    """Add ``block``, one of ``count`` numbers from 0, by a hash of the id."""
    return rows.withColumn("block", F.pmod(F.xxhash64(id_column), F.lit(count)))


def fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors cut or continued with zeros to ``width``, which leaves inner products with vectors of that width as they are."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each query with the highest ``score``, ties to smaller ids, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def beside(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Each block of queries (columns named ``q_...``) with each of the ``count`` blocks of candidates.

    Blocks are few and hold thousands of rows each. The blocks of queries are
    copied once per number of a block of candidates and joined on it.
    """
    left = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    return left.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))).join(candidates, "block")

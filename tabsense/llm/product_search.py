"""Exact search for the largest inner products, by length buckets.

Candidates are grouped by length. A score that a query is sure to reach, divided
by its length and a bucket's largest, is the least cosine that a vector of the
bucket needs: its local threshold. Above 1 the bucket is skipped. A low one is
left to the lengths: vectors that are too short go. A high one confines each
coordinate of a candidate's direction, and those outside go. What is left is
multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import saved
from .vectors import BLOCK_SCHEMA, beside, best, block_count, blocks, by_hash, fit, unpack, usable

FOUND_SCHEMA = "query_id long, vec_id long, score long"
BY_COORDINATES = 0.5  # local thresholds from here on prune by coordinates
FOCUS = 4  # coordinates looked at, the query's largest
BUCKET = 1024  # vectors that share a local threshold
SAFE = 1e-9  # rounding errors never prune a result


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit 64 bits."""
    if len(rows) and np.abs(rows).max() * np.abs(query).sum() >= 2 ** 53:
        return rows.astype(np.int64) @ query.astype(np.int64)
    return (rows @ query).astype(np.int64)


def survivors(query: np.ndarray, length: float, bound: float, lengths: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Vectors of a bucket (longest first) that may reach ``bound``."""
    if bound <= 0:
        return np.arange(len(lengths))
    local = bound / (length * max(lengths[0], SAFE)) - SAFE
    if local > 1:
        return np.arange(0)
    if local < BY_COORDINATES:
        return np.arange(np.searchsorted(-lengths, -(bound / length) * (1 - SAFE), side="right"))
    kept = np.arange(len(lengths))
    spread = np.arccos(min(local, 1.0))
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        angle = np.arccos(np.clip(query[f] / length, -1, 1))
        low, high = np.cos(min(np.pi, angle + spread)) - SAFE, np.cos(max(0.0, angle - spread)) + SAFE
        at = directions[kept, f]
        kept = kept[(at >= low) & (at <= high)]
    return kept


def search(queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, ids, scores) of the best ``k`` for each query, as far as they may reach its bound."""
    lengths = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    directions = vectors / np.maximum(lengths, SAFE)[:, None]
    for query, own, bound in zip(queries, query_ids, bounds):
        length, found_ids, found = float(np.sqrt((query ** 2).sum())), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(vectors), BUCKET):
            part = slice(at, at + BUCKET)
            rows = at + survivors(query, length, bound, lengths[part], directions[part])
            rows = rows[ids[rows] != own]
            found_ids, found = np.concatenate([found_ids, ids[rows]]), np.concatenate([found, products(vectors[rows], query)])
            order = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[order], found[order]
            if len(found) == k:
                bound = max(bound, float(found[-1]))
        yield np.full(len(found), own), found_ids, found


def largest_products(queries: DataFrame, rows: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector",
                     bucket_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """For each query the ``k`` rows with the largest inner product of whole-number vectors, exactly.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to smaller ids, and a row is no result of a query with its own id.
    Vectors that are null, empty or hold null or non-finite components take no part;
    shorter vectors count as continued with zeros; repeated rows are one row. Other columns are
    ignored; without queries or rows there are no results.

    Queries first meet the longest vectors, which gives each a score to beat, and
    then the other buckets. Both come in blocks, so each task holds one of either.
    """
    def prepared(table: DataFrame) -> DataFrame:
        return table.where(usable(F.col(vector_column))).select(id_column, vector_column).dropDuplicates([id_column])

    queries, rows = prepared(queries), prepared(rows)
    length = F.aggregate(vector_column, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ranged = rows.withColumn("_length", length).repartitionByRange(block_count(rows, bucket_rows), F.desc("_length"), id_column)
    buckets = saved(blocks(saved(ranged.withColumn("block", F.spark_partition_id())), id_column, vector_column))
    count = (buckets.agg(F.max("block")).first()[0] or 0) + 1
    query_blocks = blocks(by_hash(queries, id_column, block_count(queries, query_rows)), id_column, vector_column)

    def matched(batch: pa.RecordBatch, i: int, bounds: np.ndarray | None):
        query_ids, asked = unpack(*(batch.column(c)[i] for c in ("q_ids", "q_vectors", "q_width")))
        ids, vectors = unpack(*(batch.column(c)[i] for c in ("ids", "vectors", "width")))
        return search(fit(asked, vectors.shape[1]), query_ids, np.zeros(len(query_ids)) if bounds is None else bounds, vectors, ids, k)

    def set_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [np.array([float(s[-1]) if len(s) == k else 0.0 for _, _, s in matched(batch, i, None)]).tobytes()
                      for i in range(batch.num_rows)]
            yield pa.record_batch({"block": batch.column("q_block"), **{c: batch.column(f"q_{c}") for c in ("ids", "vectors", "width")},
                                   "bounds": pa.array(bounds, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(matched(batch, i, np.frombuffer(batch.column("q_bounds")[i].as_py())))
                yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    longest = buckets.where(F.col("block") == buckets.agg(F.min("block")).first()[0])
    bounded = beside(query_blocks, longest, count).mapInArrow(set_bounds, BLOCK_SCHEMA + ", bounds binary")
    return best(beside(bounded, buckets, count).mapInArrow(run, FOUND_SCHEMA), k)

"""Joining a large table to a keyed dimension of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MAX_BROADCAST_BYTES = 64 << 20
SALT_BUCKETS = 32


def measured_bytes(df: DataFrame) -> int:
    """The size of all rows of ``df`` as text."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0


def join_dimension(big: DataFrame, dim: DataFrame, on: list[str], how: str = "inner", spread: list[str] | None = None,
                   max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` to ``dim`` (at most one ``dim`` row per key; ``how``: inner, left, left_semi or left_anti).

    ``dim`` should be cheap to compute, since it is measured first: up to
    ``max_broadcast_bytes`` it is sent to every executor. Beyond that the join
    shuffles, with every dimension row copied to each salt and each ``big`` row
    sent to one salt chosen by hashing its ``spread`` columns, so a key that
    holds a large share of ``big`` is spread over many tasks instead of one.
    """
    if measured_bytes(dim) <= max_broadcast_bytes:
        return big.join(F.broadcast(dim), on, how)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*(spread or big.columns)), F.lit(SALT_BUCKETS)))
    return salted_big.join(salted_dim, on + ["_salt"], how).drop("_salt")

"""Repeatable samples: distinct values per column, and Poisson row sampling with replacement."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from .profile import COLUMN_KEY


def sample_distinct_values(vc: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Up to ``n`` distinct non-NULL values per column, every value equally likely.

    Values are ranked by a seeded hash of (column, value), so the choice is
    repeatable, independent of partitioning, frequency, length and order; the
    rank filter lets Spark keep only ``n`` rows per column in each task before
    the shuffle.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in COLUMN_KEY], F.col("value"))
    w = Window.partitionBy(*COLUMN_KEY).orderBy(h, F.col("value"))
    return (vc.where(F.col("value").isNotNull()).select(*COLUMN_KEY, "value")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r"))


def _uniform(seed: int, cols: list[Column]) -> Column:
    """A repeatable uniform number in [0, 1) from a hash of ``cols``."""
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def poisson_draw(u: Column, mean: float) -> Column:
    """Inverse-CDF Poisson draw for a uniform ``u`` (one flat CASE over the cumulative probabilities).

    The table stops where the remaining tail is below 1e-15, far under the
    resolution of the 53-bit uniform.
    """
    cdf, k, p = [], 0, math.exp(-mean)
    total = p
    while 1.0 - total > 1e-15 and k < 1000:
        cdf.append(total)
        k += 1
        p *= mean / k
        total += p
    expr = F.when(u < cdf[0], F.lit(0)) if cdf else None
    for i in range(1, len(cdf)):
        expr = expr.when(u < cdf[i], F.lit(i))
    return F.lit(len(cdf)) if expr is None else expr.otherwise(F.lit(len(cdf)))


def sample_rows(cells: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Each non-NULL cell repeated k times, k drawn from Poisson(``fraction``) by a seeded hash of the cell."""
    u = _uniform(seed, [F.col("file_name"), F.col("line_no"), F.col("position")])
    drawn = cells.where(F.col("value").isNotNull()).withColumn("_k", poisson_draw(u, fraction))
    return (drawn.where(F.col("_k") > 0)
            .select(*COLUMN_KEY, "line_no", "value", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i"))
            .drop("_i"))

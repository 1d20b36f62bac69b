"""Looking numbers up in a table of ranges, which may overlap.

A range is the union of a few blocks whose lengths are powers of two, and a number
lies in one block of each length. So the lookup is a join on equal blocks. Of all
ranges that share a block only the first in order can apply within it, so each
block keeps one, however many ranges overlap. There may be as many blocks and
numbers as rows, and they take far more memory than their files, so no join
sends either to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import stored


def _shifted(value: Column, level: Column) -> Column:
    return F.call_function("shiftright", value, level)


def _blocks(low: Column, high: Column) -> Column:
    """The blocks (``level``, ``block``) that make up the range from ``low`` to ``high``, ends included."""
    def of_level(level: Column) -> Column:
        first, end = -_shifted(-low, level), _shifted(high + 1, level)  # whole blocks of this level: from first up to end
        there = first < end
        return F.array_compact(F.array(F.when(there & (first % 2 != 0), F.struct(level.alias("level"), first.alias("block"))),
                                       F.when(there & (end % 2 != 0), F.struct(level.alias("level"), (end - 1).alias("block")))))

    return F.when(low <= high, F.flatten(F.transform(F.sequence(F.lit(0), F.lit(62)), of_level)))


def find_range(rows: DataFrame, ranges: DataFrame, number: str, keys: list[str], order: list[str], low: str = "low", high: str = "high") -> DataFrame:
    """``rows`` with the columns of the first range, by ``order``, that has the same ``keys`` and contains ``number``; NULLs where none does.

    Both ends of a range belong to it. Numbers are whole and below 2 ** 62 in size. Rows with a
    NULL key or number find nothing; repeated rows stay; ranges that are equal in ``order`` should be equal.
    """
    given = [c for c in ranges.columns if c not in keys]
    best = F.struct(*order, *[c for c in given if c not in order])
    blocks = (ranges.withColumns({low: F.col(low).cast("long"), high: F.col(high).cast("long")})
              .select(*keys, best.alias("range"), F.inline(_blocks(F.col(low).cast("long"), F.col(high).cast("long"))))
              .groupBy(*keys, "level", "block").agg(F.min("range").alias("range")))
    blocks = stored(blocks, "range-blocks")
    levels = [r["level"] for r in blocks.select("level").distinct().collect()]  # 63 at most
    key = [*keys, number]
    numbers = rows.select(*key).dropna().distinct()
    value = F.col(number).cast("long")
    candidates = numbers.select(*key, F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>")).alias("level")) \
        .withColumn("block", _shifted(value, F.col("level")))
    found = (candidates.join(blocks.hint("merge"), [*keys, "level", "block"])
             .groupBy(*key).agg(F.min("range").alias("range")))
    return (rows.join(found.hint("merge"), key, "left")
            .select(*rows.columns, *[F.col(f"range.{c}").alias(c) for c in given]))

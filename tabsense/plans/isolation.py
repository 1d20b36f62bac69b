"""Running a job over many items so that an item that makes it fail is found and left out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

TRIAL_AFTER = 100


def run_isolated(items: DataFrame, work: Callable[[DataFrame], None], trial: Callable[[DataFrame], None] | None = None,
                 record: Callable[[DataFrame], None] | None = None, parts: list[DataFrame] | None = None) -> DataFrame:
    """Call ``work`` with all ``items``, or one after the other with the ``parts`` they are given in.

    If that fails, it is called with either half, and so on down to single items.

    Returns the failed items with a ``reason``; ``record`` gets each as soon as
    it is found. One bad item among a million costs some twenty smaller runs, not
    a million. ``work`` must leave nothing behind when it fails. Any number of items
    may fail. But after every ``TRIAL_AFTER`` failures without a success between them,
    an item that worked before is tried again, by ``trial`` (or ``work``), which
    should keep no results. If that fails too, or nothing has worked yet, the
    cause lies outside the items, and the error is raised.
    """
    spark = items.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema) + ", reason string"
    failed: list[tuple] = []
    waiting = [(part, 0) for part in reversed(parts or [items])]
    good, in_a_row = None, 0
    while waiting:
        part, depth = waiting.pop()
        some = part.limit(2).collect()
        if not some:
            continue
        try:
            work(part)
            good, in_a_row = some[0], 0
        except Exception as error:
            if len(some) > 1:
                side = F.shiftrightunsigned(F.xxhash64(*part.columns), depth).bitwiseAND(F.lit(1))
                waiting += [(part.where(side == n), depth + 1) for n in (0, 1)]
                continue
            failed.append((*some[0], f"{type(error).__name__}: {str(error)[:200]}"))
            if record:
                record(spark.createDataFrame(failed[-1:], schema))
            in_a_row += 1
            if in_a_row >= TRIAL_AFTER and waiting:
                if good is None:
                    raise
                (trial or work)(spark.createDataFrame([good], items.schema))
                in_a_row = 0
    return spark.createDataFrame(failed, schema)

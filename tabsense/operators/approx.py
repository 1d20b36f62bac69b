"""One-pass, bounded-memory estimates over the lake's cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .profile import COLUMN_KEY

DEFAULT_COUNTERS = 2000


def approx_cardinality(cells: DataFrame, columns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL values per column from HyperLogLog++ sketches merged across tasks."""
    est = cells.groupBy(*COLUMN_KEY).agg(F.approx_count_distinct("value", rsd).alias("est"))
    return columns.select(*COLUMN_KEY).join(est, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.coalesce(F.col("est"), F.lit(0)).cast("double").alias("est_distinct"))


_NULL = "\x00<null>"
SUMMARY_SCHEMA = "dataset string, column_name string, value string, c long, m long"


def _misra_gries(k: int):
    """Per task: a Misra-Gries summary of at most ``k`` counters per column, fed batch by batch."""
    def run(batches):
        summaries: dict[tuple, dict] = {}
        totals: dict[tuple, int] = {}
        for pdf in batches:
            pdf = pdf.assign(value=pdf["value"].fillna(_NULL))
            grouped = pdf.groupby(["dataset", "column_name", "value"], sort=False).size()
            for (ds, col, val), cnt in grouped.items():
                key = (ds, col)
                counters = summaries.setdefault(key, {})
                counters[val] = counters.get(val, 0) + int(cnt)
                totals[key] = totals.get(key, 0) + int(cnt)
            for key, counters in summaries.items():
                if len(counters) > k:
                    counts = np.fromiter(counters.values(), dtype=np.int64)
                    cut = np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1]
                    summaries[key] = {v: c - cut for v, c in counters.items() if c > cut}
        rows = [(ds, col, None if v == _NULL else v, c, totals[(ds, col)] if i == 0 else 0)
                for (ds, col), counters in summaries.items()
                for i, (v, c) in enumerate(counters.items())]
        for (ds, col), total in totals.items():
            if not summaries.get((ds, col)):
                rows.append((ds, col, _NULL, 0, total))
        yield pd.DataFrame(rows, columns=["dataset", "column_name", "value", "c", "m"])
    return run


def approx_frequent_values(cells: DataFrame, counters: int = DEFAULT_COUNTERS,
                           report_share: float = 0.0075) -> DataFrame:
    """Heavy hitters per column with estimated counts, in one pass with ``counters`` per column per task.

    Each task keeps a Misra-Gries summary (Misra and Gries, 1982); summaries are
    merged by adding counters, which keeps every count an underestimate by at
    most m / (counters + 1) for a column of m cells (Agarwal et al., 2012).
    Values whose estimate reaches ``report_share`` of m are returned: with
    2000 counters that keeps every value of share 1% and none below 0.5%.
    """
    summaries = cells.select(*COLUMN_KEY, "value").mapInPandas(_misra_gries(counters), SUMMARY_SCHEMA)
    merged = summaries.groupBy(*COLUMN_KEY, "value").agg(F.sum("c").alias("est_n"), F.sum("m").alias("m_part"))
    m = merged.groupBy(*COLUMN_KEY).agg(F.sum("m_part").alias("m"))
    return (merged.join(m, COLUMN_KEY)
            .where((F.col("est_n") > 0) & (F.col("est_n") >= F.col("m") * report_share))
            .select(*COLUMN_KEY, F.when(F.col("value") != _NULL, F.col("value")).alias("value"),
                    F.col("est_n").cast("double").alias("est_n")))

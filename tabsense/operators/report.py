"""The nested profile report: one row per dataset, columns in table order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.valuetypes import DATE_TIME, INTEGER_REAL, TEXT, format_datetime, parse_datetime, value_type
from . import profile as prof
from .profile import COLUMN_KEY


def typed_value_counts(vc: DataFrame) -> DataFrame:
    """``value_counts`` with the class of each value (NULL for NULL), the input of ``profile_reports``."""
    return vc.withColumn("type", F.when(F.col("value").isNotNull(), value_type(F.col("value"))))


def _in_order(values: str) -> Column:
    """The values of a list of (rank, value), by rank."""
    return F.transform(F.array_sort(values), lambda x: x["value"])


def _statistics(typed: DataFrame) -> DataFrame:
    """Per column its counts and, for each class that occurs, a ``data_types`` entry; one aggregate."""
    number, time, text = (F.coalesce(F.col("type") == t, F.lit(False)) for t in (INTEGER_REAL, DATE_TIME, TEXT))
    x = F.when(number, F.col("value").try_cast("double"))
    at = F.when(time, parse_datetime(F.col("value")))
    filled = F.col("value").isNotNull()
    return typed.groupBy(*COLUMN_KEY).agg(
        F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("number_non_empty_cells"),
        F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("number_empty_cells"),
        F.count("*").alias("number_distinct_values"),
        F.count_if(number).alias("numbers"), F.min(x).alias("least"), F.max(x).alias("most"), F.avg(x).alias("mean"),
        F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("stddev"),
        F.count_if(time).alias("times"), F.min(at).alias("earliest"), F.max(at).alias("latest"),
        F.count_if(text).alias("texts"), F.avg(F.when(text, F.length("value"))).cast("double").alias("average_length"))


def _entry(kind: str, count: str, low: Column | None = None, high: Column | None = None, **more: Column) -> Column:
    """One ``data_types`` entry, or NULL if the column has no such value."""
    none, no_values = F.lit(None).cast("double"), F.array().cast("array<string>")
    fields = {"type": F.lit(kind), "count": F.col(count)}
    fields |= {name: F.lit(None).cast("string") if c is None else c for name, c in (("min_value", low), ("max_value", high))}
    fields |= {name: more.get(name, none) for name in ("mean", "stddev")}
    fields |= {name: F.coalesce(more.get(name, no_values), no_values) for name in ("shortest_values", "longest_values")}
    fields["average_length"] = more.get("average_length", none)
    return F.when(F.col(count) > 0, F.struct(*[c.alias(name) for name, c in fields.items()]))


def profile_reports(typed: DataFrame, columns: DataFrame) -> DataFrame:
    """Per dataset: columns (counts, frequent values, per-type statistics), key candidates and type census.

    ``typed`` (see ``typed_value_counts``) is read three times, so it should be a
    stored table. ``columns`` lists all columns, header-only ones too. Nested
    lists hold one small entry per column.
    """
    frequent = (prof.frequent_values(typed).groupBy(*COLUMN_KEY)
                .agg(F.collect_list(F.struct("rank", "value")).alias("frequent")))
    extremes = prof.text_length_extremes(typed).groupBy(*COLUMN_KEY).agg(
        *[F.collect_list(F.when(F.col("kind") == kind, F.struct("rank", "value"))).alias(kind) for kind in ("shortest", "longest")])
    per_column = (columns.join(_statistics(typed), COLUMN_KEY, "left").join(frequent, COLUMN_KEY, "left")
                  .join(extremes, COLUMN_KEY, "left"))
    types = F.array_compact(F.array(
        _entry(DATE_TIME, "times", format_datetime(F.col("earliest")), format_datetime(F.col("latest"))),
        _entry(INTEGER_REAL, "numbers", F.col("least").cast("string"), F.col("most").cast("string"),
               mean=F.col("mean"), stddev=F.col("stddev")),
        _entry(TEXT, "texts", shortest_values=_in_order("shortest"), longest_values=_in_order("longest"),
               average_length=F.col("average_length"))))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in
              ("number_non_empty_cells", "number_empty_cells", "number_distinct_values")}
    column = F.struct("position", "column_name", *[c.alias(name) for name, c in counts.items()],
                      F.coalesce(_in_order("frequent"), F.array().cast("array<string>")).alias("frequent_values"), types.alias("data_types"))
    key = F.abs(counts["number_non_empty_cells"] - counts["number_distinct_values"]) < prof.KEY_TOLERANCE
    return per_column.groupBy("dataset", "file_name").agg(
        F.array_sort(F.collect_list(column)).alias("columns"),
        F.array_sort(F.collect_list(F.when(key, F.struct("position", F.col("column_name").alias("value"))))).alias("keys"),
        F.struct(*[F.count_if(F.col(c) > 0).alias(name) for c, name in (("numbers", "integer/real"), ("times", "date"), ("texts", "text"))]
                 ).alias("data_type_count"),
    ).select(F.col("dataset").alias("dataset_name"), "file_name", "columns",
             F.transform("keys", lambda k: k["value"]).alias("key_column_candidates"), "data_type_count")

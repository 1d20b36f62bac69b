"""Column profiling over the long table of cells.

``value_counts`` (dataset, column_name, value, n) is computed once with a
partial/final hash aggregate, which collapses a hot value inside each map task
before the shuffle. Every statistic below reads it, so repeats cost nothing
beyond their count and a column's distinct values are typed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.valuetypes import (DATE_TIME, INTEGER_REAL, TEXT, format_datetime,
                                    parse_datetime, value_type)

COLUMN_KEY = ["dataset", "column_name"]
KEY_TOLERANCE = 10  # a key may have fewer repeats than this


def value_counts(cells: DataFrame) -> DataFrame:
    """Distinct values of every column with their frequency; NULL is a value."""
    return cells.groupBy("dataset", "column_name", "value").agg(F.count("*").alias("n"))


def column_counts(vc: DataFrame, columns: DataFrame) -> DataFrame:
    """Per column (header-only ones included): non-empty, empty and distinct counts."""
    stats = vc.groupBy(*COLUMN_KEY).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_empty"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("empty"),
        F.count("*").alias("distinct"),
    )
    zero = F.lit(0).cast("bigint")
    return columns.join(stats, COLUMN_KEY, "left").select(
        *columns.columns,
        F.coalesce("non_empty", zero).alias("non_empty"),
        F.coalesce("empty", zero).alias("empty"),
        F.coalesce("distinct", zero).alias("distinct"),
    )


def column_completeness(counts: DataFrame) -> DataFrame:
    return counts.select(*COLUMN_KEY, F.col("non_empty").alias("number_non_empty_cells"),
                         F.col("empty").alias("number_empty_cells"))


def column_cardinality(counts: DataFrame) -> DataFrame:
    return counts.select(*COLUMN_KEY, F.col("distinct").alias("number_distinct_values"))


def key_candidates(counts: DataFrame, tolerance: int = KEY_TOLERANCE) -> DataFrame:
    """Columns whose non-empty count and distinct count (NULL counted) differ by less than ``tolerance``."""
    return counts.select(*COLUMN_KEY, "non_empty", "distinct",
                         (F.abs(F.col("non_empty") - F.col("distinct")) < tolerance).alias("is_candidate"))


def value_types(vc: DataFrame) -> DataFrame:
    """Each distinct non-NULL value with its class: INTEGER/REAL, DATE/TIME or TEXT."""
    return vc.where(F.col("value").isNotNull()).select(
        *COLUMN_KEY, "value", value_type(F.col("value")).alias("type"))


def numeric_stats(types: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample deviation (0 for one value) of the distinct numeric texts."""
    x = F.col("value").try_cast("double")
    return (types.where(F.col("type") == INTEGER_REAL).groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("count"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        F.avg(x).alias("mean"), F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("stddev")))


def datetime_stats(types: DataFrame) -> DataFrame:
    """Count and the earliest and latest time of the distinct date/time texts."""
    ts = parse_datetime(F.col("value"))
    return (types.where(F.col("type") == DATE_TIME).groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("count"), F.min(ts).alias("lo"), F.max(ts).alias("hi"))
        .select(*COLUMN_KEY, "count", format_datetime(F.col("lo")).alias("min_value"),
                format_datetime(F.col("hi")).alias("max_value")))


def value_variants(vc: DataFrame) -> DataFrame:
    """Text values of a column that differ only in case, punctuation and spacing, with the commonest as ``suggested``.

    A group's choice is an aggregate, so a group may have any number of spellings.
    """
    plain = F.trim(F.regexp_replace(F.lower("value"), r"[^\p{L}\p{N}\p{M}]+", " "))
    texts = (vc.where(F.col("value").isNotNull()).where(value_type(F.col("value")) == TEXT)
             .select(*COLUMN_KEY, "value", "n", plain.alias("plain")).where("plain <> ''"))
    most = texts.groupBy(*COLUMN_KEY, "plain").agg(F.max("n").alias("n"), F.sum("n").alias("group_n"), F.count("*").alias("spellings"))
    most = most.where("spellings > 1").drop("spellings")
    suggested = (texts.join(most, [*COLUMN_KEY, "plain", "n"]).groupBy(*COLUMN_KEY, "plain")
                 .agg(F.min("value").alias("suggested"), F.first("group_n").alias("group_n")))
    return texts.join(suggested, [*COLUMN_KEY, "plain"]).select(*COLUMN_KEY, "value", "n", "suggested", "group_n")


def text_stats(types: DataFrame) -> DataFrame:
    """Count and mean length (code points) of the distinct text values."""
    return (types.where(F.col("type") == TEXT).groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("count"), F.avg(F.length("value")).cast("double").alias("average_length")))


def frequent_values(vc: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column; ties by value ascending, NULL last.

    Filtering on ``row_number`` lets Spark insert a partial per-group limit
    before the shuffle, so a column with millions of distinct values sends at
    most ``k`` rows per map task.
    """
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return (vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*COLUMN_KEY, F.col("rank").cast("int"), "value", "n"))


def text_length_extremes(types: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` shortest and ``k`` longest distinct text values per column."""
    texts = types.where(F.col("type") == TEXT).select(*COLUMN_KEY, "value",
                                                       F.length("value").alias("length"))
    out = []
    for kind, order in (("shortest", F.col("length").asc()), ("longest", F.col("length").desc())):
        w = Window.partitionBy(*COLUMN_KEY).orderBy(order, F.col("value").asc())
        out.append(texts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                   .select(*COLUMN_KEY, F.lit(kind).alias("kind"), F.col("rank").cast("int"),
                           "value", F.col("length").cast("int")))
    return out[0].unionByName(out[1])


def column_type_mix(types: DataFrame) -> DataFrame:
    """Per column, how many distinct non-NULL values fall in each class."""
    return types.groupBy(*COLUMN_KEY).agg(
        F.count_if(F.col("type") == INTEGER_REAL).alias("n_numeric"),
        F.count_if(F.col("type") == DATE_TIME).alias("n_date"),
        F.count_if(F.col("type") == TEXT).alias("n_text"),
    )


def type_census(types: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset, how many columns hold at least one number, date and text value."""
    mix = column_type_mix(types)
    per_dataset = mix.groupBy("dataset").agg(
        F.count_if(F.col("n_numeric") > 0).alias("integer_real"),
        F.count_if(F.col("n_date") > 0).alias("date"),
        F.count_if(F.col("n_text") > 0).alias("text"),
    )
    zero = F.lit(0).cast("bigint")
    return datasets.select("dataset").distinct().join(per_dataset, "dataset", "left").select(
        "dataset", *[F.coalesce(c, zero).alias(c) for c in ("integer_real", "date", "text")])

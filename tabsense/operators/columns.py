"""Column-level decisions over the lake: gates, missing rates and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.missing import is_missing
from ..functions.valuetypes import (DATE_TIME, INTEGER_PATTERN, INTEGER_REAL, format_datetime,
                                    parse_datetime)
from .profile import COLUMN_KEY

DEFAULT_MAX_CELLS = 10_000_000
DEFAULT_MAX_DISTINCT = 100_000


def dataset_cell_gate(inventory: DataFrame, max_cells: int = DEFAULT_MAX_CELLS) -> DataFrame:
    """ok or skipped per file under a rows-times-columns budget; skips carry a reason."""
    ok = F.col("n_cells") <= max_cells
    return inventory.select(
        "file_name", "n_cells",
        F.when(ok, F.lit("ok")).otherwise(F.lit("skipped")).alias("status"),
        F.when(~ok, F.lit(f"more than {max_cells} cells")).alias("reason"))


def column_distinct_gate(counts: DataFrame, max_distinct: int = DEFAULT_MAX_DISTINCT) -> DataFrame:
    """ok or skipped per column under a distinct-value budget (NULL counted as a value)."""
    return counts.select(
        *COLUMN_KEY, F.col("distinct").alias("n_distinct"),
        F.when(F.col("distinct") <= max_distinct, F.lit("ok")).otherwise(F.lit("skipped")).alias("status"))


LAKE_MISSING_TOKENS = ["NA", "N/A", "Unspecified", "0 Unspecified"]


def lake_missing_rates(vc: DataFrame, columns: DataFrame, max_pct: float = 60.0) -> DataFrame:
    """Missing cells per column by the cleaning rule, and whether the column is sparse."""
    per_col = vc.groupBy(*COLUMN_KEY).agg(
        F.sum(F.when(is_missing(F.col("value"), LAKE_MISSING_TOKENS), F.col("n")).otherwise(0)).alias("n_missing"),
        F.sum("n").alias("n_cells"))
    zero = F.lit(0).cast("bigint")
    out = columns.select(*COLUMN_KEY).join(per_col, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.coalesce("n_missing", zero).alias("n_missing"), F.coalesce("n_cells", zero).alias("n_cells"))
    pct = F.try_divide(F.col("n_missing") * 100.0, F.col("n_cells"))
    return out.withColumn("pct_missing", pct).withColumn(
        "sparse", F.coalesce(F.col("pct_missing") > max_pct, F.lit(False)))


def _inference_flags(types: DataFrame) -> list:
    v = F.col("value")
    is_int = v.rlike(INTEGER_PATTERN)
    return [
        F.bool_and(is_int & v.try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(is_int & v.try_cast("bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(F.col("type") == INTEGER_REAL).alias("all_number"),
        F.bool_and(F.lower(v).isin("true", "false")).alias("all_boolean"),
        F.bool_and(F.col("type") == DATE_TIME).alias("all_datetime"),
    ]


def _inferred_type() -> F.Column:
    return (F.when(F.col("all_int"), "int").when(F.col("all_bigint"), "bigint")
            .when(F.col("all_number"), "double").when(F.col("all_boolean"), "boolean")
            .when(F.col("all_datetime"), "timestamp").otherwise("string"))


def inferred_schema(types: DataFrame, columns: DataFrame) -> DataFrame:
    """One column type per lake column, as a typed reader would infer it from the values."""
    flags = types.groupBy(*COLUMN_KEY).agg(*_inference_flags(types))
    return columns.join(flags, COLUMN_KEY, "left").select(
        "dataset", "file_name", "column_name", "position",
        F.coalesce(_inferred_type(), F.lit("string")).alias("inferred_type"))


def typed_column_stats(types: DataFrame) -> DataFrame:
    """Statistics chosen by the inferred column type, in one aggregation per column.

    Numeric columns (int, bigint, double) give one INTEGER/REAL row over all
    their distinct values. Other columns give a DATE/TIME row over their date
    values and a TEXT row over everything else, numbers included.
    """
    x = F.col("value").try_cast("double")
    is_dt = F.col("type") == DATE_TIME
    ts = F.when(is_dt, parse_datetime(F.col("value")))
    agg = types.groupBy(*COLUMN_KEY).agg(
        *_inference_flags(types),
        F.count("*").alias("n_all"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        F.avg(x).alias("mean"), F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("stddev"),
        F.count_if(is_dt).alias("n_dt"), F.min(ts).alias("lo"), F.max(ts).alias("hi"),
        F.count_if(~is_dt).alias("n_rest"), F.avg(F.when(~is_dt, F.length("value"))).alias("avg_len"),
    ).withColumn("inferred_type", _inferred_type())
    numeric = F.col("inferred_type").isin("int", "bigint", "double")
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = F.array(
        F.struct(F.lit(INTEGER_REAL).alias("type"), F.when(numeric, F.col("n_all")).alias("count"),
                 F.col("min_value"), F.col("max_value"), F.col("mean"), F.col("stddev"),
                 null_s.alias("min_text"), null_s.alias("max_text"), null_d.alias("average_length")),
        F.struct(F.lit(DATE_TIME).alias("type"), F.when(~numeric, F.col("n_dt")).alias("count"),
                 null_d.alias("min_value"), null_d.alias("max_value"), null_d.alias("mean"), null_d.alias("stddev"),
                 format_datetime(F.col("lo")).alias("min_text"), format_datetime(F.col("hi")).alias("max_text"),
                 null_d.alias("average_length")),
        F.struct(F.lit("TEXT").alias("type"), F.when(~numeric, F.col("n_rest")).alias("count"),
                 null_d.alias("min_value"), null_d.alias("max_value"), null_d.alias("mean"), null_d.alias("stddev"),
                 null_s.alias("min_text"), null_s.alias("max_text"), F.col("avg_len").cast("double").alias("average_length")),
    )
    return (agg.select(*COLUMN_KEY, F.inline(rows)).where(F.col("count") > 0)
            .select(*COLUMN_KEY, "type", F.col("count").cast("bigint"), "min_value", "max_value", "mean",
                    "stddev", "min_text", "max_text", "average_length"))

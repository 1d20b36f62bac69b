"""Profiling jobs over the lake table ``lake_lines`` in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import columns as colops
from ..operators import profile as prof
from ..operators.dependencies import column_dependencies as dependencies
from ..session import new_run_dir, stored
from ..sources import lake
from ..sources.sinks import write_parquet
from ..sources.tables import read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_lines").select("file_name", "line_no", "line")


def _vc(spark: SparkSession, folder: str) -> DataFrame:
    return prof.value_counts(lake.lake_cells(lines(spark, folder)))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    ll = lines(spark, folder)
    return prof.column_counts(prof.value_counts(lake.lake_cells(ll)), lake.lake_columns(ll))


def _types(spark: SparkSession, folder: str) -> DataFrame:
    return prof.value_types(_vc(spark, folder))


def lake_cells(spark: SparkSession, folder: str) -> DataFrame:
    return lake.lake_cells(lines(spark, folder))


def sanitize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return lake.sanitize_headers(lines(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _vc(spark, folder)


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return prof.column_completeness(_counts(spark, folder))


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return prof.column_cardinality(_counts(spark, folder))


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return prof.key_candidates(_counts(spark, folder))


def value_types(spark: SparkSession, folder: str) -> DataFrame:
    return _types(spark, folder)


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.numeric_stats(_types(spark, folder))


def datetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.datetime_stats(_types(spark, folder))


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.text_stats(_types(spark, folder))


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    return prof.frequent_values(_vc(spark, folder))


def text_length_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return prof.text_length_extremes(_types(spark, folder))


def type_census(spark: SparkSession, folder: str) -> DataFrame:
    ll = lines(spark, folder)
    return prof.type_census(prof.value_types(prof.value_counts(lake.lake_cells(ll))), lake.lake_datasets(ll))


def lake_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return lake.file_inventory(lines(spark, folder))


def lake_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines that do not fit their header: written to a run folder, then read back."""
    out = new_run_dir(spark, "quarantine")
    write_parquet(lake.bad_lines(lines(spark, folder)), out)
    return spark.read.parquet(out)


def dataset_cell_gate(spark: SparkSession, folder: str) -> DataFrame:
    return colops.dataset_cell_gate(lake.file_inventory(lines(spark, folder)))


def column_distinct_gate(spark: SparkSession, folder: str) -> DataFrame:
    return colops.column_distinct_gate(_counts(spark, folder))


def lake_missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    ll = lines(spark, folder)
    return colops.lake_missing_rates(prof.value_counts(lake.lake_cells(ll)), lake.lake_columns(ll))


def lake_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    ll = lines(spark, folder)
    return colops.inferred_schema(prof.value_types(prof.value_counts(lake.lake_cells(ll))), lake.lake_columns(ll))


def typed_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    return colops.typed_column_stats(_types(spark, folder))


def value_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of the same value within a column."""
    return prof.value_variants(stored(_vc(spark, folder), "value-counts"))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of a lake file determines each other one."""
    return dependencies(lines(spark, folder))

"""Reading stored JSON reports back as tables.

Stored files hold one JSON document each. They are parsed with
``try_parse_json`` into Spark's variant type, so a broken file reads as NULL
instead of failing the job, and the layouts seen in stored reports (a column
object, or a one-element list holding one; NULL placeholders) are told apart
per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def parsed_reports(files: DataFrame, kind: str) -> DataFrame:
    """Files of one kind whose content is valid JSON, with the parsed document."""
    return (files.where(F.col("kind") == kind)
            .select("file_name", F.try_parse_json("content").alias("doc"))
            .where(F.col("doc").isNotNull()))


def profile_report_objects(files: DataFrame) -> DataFrame:
    """One row per report object of every valid profile file (empty arrays give nothing)."""
    return parsed_reports(files, "profile").select(
        "file_name", F.posexplode(_as_array(F.col("doc"))).alias("report_pos", "report"))


def profile_report_rows(files: DataFrame) -> DataFrame:
    """Per-column counts of every stored profile report, in report order."""
    reps = profile_report_objects(files).select(
        "file_name", _get(F.col("report"), "$.dataset_name", "string").alias("dataset_name"),
        F.posexplode(_as_array(_get(F.col("report"), "$.columns", "variant"))).alias("pos", "col"))

    def field(name: str, type_: str) -> Column:
        return F.coalesce(_get(F.col("col"), f"$.{name}", type_), _get(F.col("col"), f"$[0].{name}", type_))

    return reps.select(
        "file_name", "dataset_name", (F.col("pos") + 1).cast("int").alias("column_index"),
        field("column_name", "string").alias("column_name"),
        field("number_non_empty_cells", "bigint").alias("number_non_empty_cells"),
        field("number_empty_cells", "bigint").alias("number_empty_cells"),
        field("number_distinct_values", "bigint").alias("number_distinct_values"))


def _type_counts(rep: Column) -> list[Column]:
    return [_get(rep, "$.data_type_count['integer/real']", "bigint"),
            _get(rep, "$.data_type_count.date", "bigint"),
            _get(rep, "$.data_type_count.text", "bigint")]


def lake_type_summary(files: DataFrame) -> DataFrame:
    """One row per stored dataset report with its numeric, date and text column counts."""
    rep = F.col("report")
    ints, dates, texts = _type_counts(rep)
    return profile_report_objects(files).select(
        "file_name", _get(rep, "$.dataset_name", "string").alias("dataset_name"),
        ints.alias("integerCount"), dates.alias("dateCount"), texts.alias("textCount"))


def merge_profile_reports(files: DataFrame) -> DataFrame:
    """All stored report objects as one catalogue, repeats across files kept."""
    rep = F.col("report")
    ints, dates, texts = _type_counts(rep)
    return profile_report_objects(files).select(
        F.col("file_name").alias("source_file"),
        _get(rep, "$.dataset_name", "string").alias("dataset_name"),
        F.size(_as_array(_get(rep, "$.columns", "variant"))).cast("int").alias("n_columns"),
        F.coalesce(_get(rep, "$.key_column_candidates", "array<string>"),
                   F.array().cast("array<string>")).alias("key_column_candidates"),
        ints.alias("integer_count"), dates.alias("date_count"), texts.alias("text_count"))


def semantic_report_rows(files: DataFrame) -> DataFrame:
    """One row per (report file, column object, label) of stored semantic reports."""
    elements = parsed_reports(files, "semantic").select(
        F.col("file_name").alias("report_file"),
        F.posexplode(_as_array(F.col("doc"))).alias("epos", "el"))
    el = F.col("el")
    objects = F.when(_as_array(el).isNotNull(), _as_array(el)).when(
        F.schema_of_variant(el).startswith("OBJECT"), F.array(el))
    objs = elements.select("report_file", (F.col("epos") + 1).cast("int").alias("element_index"),
                           F.posexplode(objects).alias("opos", "obj"))
    obj = F.col("obj")
    return objs.select(
        "report_file", "element_index", (F.col("opos") + 1).cast("int").alias("object_index"),
        _get(obj, "$.file_name", "string").alias("column_file"),
        _get(obj, "$.column_name", "string").alias("column_name"),
        F.posexplode(_as_array(_get(obj, "$.semantic_types", "variant"))).alias("tpos", "t"),
    ).select(
        "report_file", "element_index", "object_index", (F.col("tpos") + 1).cast("int").alias("type_index"),
        "column_file", "column_name",
        _get(F.col("t"), "$.semantic_type", "string").alias("semantic_type"),
        _get(F.col("t"), "$.count", "bigint").alias("count"))

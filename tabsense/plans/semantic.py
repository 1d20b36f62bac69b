"""Semantic typing jobs over the lake and its word lists."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.joins import join_dimension
from ..operators import evaluation as ev
from ..operators import matching as mt
from ..operators import profile as prof
from ..operators import semantic as sem
from ..session import new_run_dir, stored
from ..sources import lake
from ..sources.lexicons import clean_lexicons
from ..sources.manifests import COLUMN_ENTRY, column_entry, column_entry_parts, column_manifest_entries
from ..sources.reports import semantic_report_rows
from ..sources.sinks import write_json_lines, write_parquet
from ..sources.storage import path_exists
from ..sources.tables import read_table
from .isolation import run_isolated
from .lake import lines

COLUMN_KEY = prof.COLUMN_KEY


class _Lake:
    """The lake's value counts, columns and word lists for one job, each read when first needed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.lines = lines(spark, folder)
        self.columns = lake.lake_columns(self.lines)

    @cached_property
    def vc(self) -> DataFrame:
        return prof.value_counts(lake.lake_cells(self.lines))

    @cached_property
    def stored_vc(self) -> DataFrame:
        """Value counts for jobs that read them more than once."""
        return stored(self.vc, "value-counts")

    @cached_property
    def lexicons(self) -> DataFrame:
        return clean_lexicons(read_table(self.spark, self.folder, "lexicon_terms"))

    def pattern_shares(self, labels: list[str] | None = None) -> DataFrame:
        return sem.pattern_shares(self.vc, self.columns, labels)

    def lexicon_shares(self, detectors) -> DataFrame:
        shares = sem.lexicon_shares(self.spark, self.stored_vc, self.columns, self.lexicons, detectors)
        return shares.select(*COLUMN_KEY, "label", *sem.SHARE_COLUMNS)

    def all_shares(self) -> DataFrame:
        return sem.all_shares(self.spark, self.stored_vc, self.columns, self.lexicons)

    def scores(self, detectors) -> DataFrame:
        return mt.score_values(self.spark, mt.lake_distinct_values(self.vc), self.lexicons, detectors)

    def labelled(self) -> DataFrame:
        return ev.hand_labelled(read_table(self.spark, self.folder, "column_labels"), self.columns)


def _pattern(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return _Lake(spark, folder).pattern_shares([label]).select(*COLUMN_KEY, *sem.SHARE_COLUMNS)


def detect_phone_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _pattern(spark, folder, "Phone Number")


def detect_zipcode_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _pattern(spark, folder, "Zipcode")


def detect_website_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _pattern(spark, folder, "Websites")


def detect_lat_lon_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _pattern(spark, folder, "Latitude/Longitude")


def detect_substring_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _Lake(spark, folder).lexicon_shares(mt.SUBSTRING_DETECTORS)


def detect_similarity_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _Lake(spark, folder).lexicon_shares(mt.SIMILARITY_DETECTORS)


def detect_phonetic_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _Lake(spark, folder).lexicon_shares(mt.PHONETIC_DETECTORS)


def detect_person_names(spark: SparkSession, folder: str) -> DataFrame:
    shares = _Lake(spark, folder).lexicon_shares(mt.NAME_DETECTORS)
    return shares.select(*COLUMN_KEY, *sem.SHARE_COLUMNS)


def fuzzy_best_match(spark: SparkSession, folder: str) -> DataFrame:
    return mt.best_matches(_Lake(spark, folder).scores(mt.SIMILARITY_DETECTORS), "similarity")


def partial_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    return mt.best_matches(_Lake(spark, folder).scores(mt.SUBSTRING_DETECTORS), "substring")


def phonetic_match(spark: SparkSession, folder: str) -> DataFrame:
    return mt.phonetic_matches(_Lake(spark, folder).scores(mt.PHONETIC_DETECTORS))


def name_lexicon_match(spark: SparkSession, folder: str) -> DataFrame:
    lk = _Lake(spark, folder)
    return mt.name_lexicon_match(lk.vc, lk.lexicons)


def label_columns(spark: SparkSession, folder: str) -> DataFrame:
    return sem.vote_labels(_Lake(spark, folder).all_shares())


def label_columns_by_rows(spark: SparkSession, folder: str, **least) -> DataFrame:
    """Column labels by the share of matching cells; ``least`` sets the least shares."""
    return sem.vote_by_cells(_Lake(spark, folder).all_shares(), **least)


def semantic_label_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """How voted labels agree with hand labels."""
    lk = _Lake(spark, folder)
    return ev.label_confusion(sem.vote_labels(lk.all_shares()), lk.labelled())


def semantic_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """The semantic report of each dataset: per column, every detector's share and the voted labels."""
    lk = _Lake(spark, folder)
    return lk.columns.join(sem.vote(lk.all_shares()), COLUMN_KEY).select(
        "dataset", "file_name", "position", "column_name", _counted_types(), "detectors")


def _counted_types() -> Column:
    return F.transform("semantic_types", lambda t: F.struct(t["semantic_type"].alias("semantic_type"), t["count"].alias("count"))
                       ).alias("semantic_types")


TYPED_SCHEMA = "file_name string, column_name string, semantic_types array<struct<semantic_type: string, count: bigint>>"


PART_COLUMNS = 20_000


def _type_listed(spark: SparkSession, folder: str, earlier: DataFrame, root: str, part_columns: int = PART_COLUMNS) -> DataFrame:
    """Type the columns that column manifests list, but for those in ``earlier`` (like ``TYPED_SCHEMA``) or typed by a run into ``root``.

    About ``part_columns`` columns are typed at a time, and count from then on, so a stopped run loses one part at most.

    Below ``root``: ``typed``, the labels of each column; ``runs``, a record of
    every column attempted; ``reports``, JSON Lines by run and dataset, of which
    the newest run's hold earlier results too. Returns (file_name, column_name, status, semantic_types).
    """
    lk = _Lake(spark, folder)
    key = ["file_name", "column_name"]
    entries = column_manifest_entries(read_table(spark, folder, "manifest_lines"), lake.sanitize_headers(lk.lines))
    if path_exists(spark, f"{root}/typed"):
        earlier = earlier.unionByName(spark.read.schema(TYPED_SCHEMA).parquet(f"{root}/typed"))
    earlier = stored(earlier.dropDuplicates(key), "typed-columns")
    status = F.when(F.col("before"), "done_before").when(~F.col("exists"), "missing").otherwise("ok")
    plan = stored(entries.groupBy(*key).agg(F.bool_or("exists").alias("exists"))
                  .join(earlier.select(*key, F.lit(True).alias("before")), key, "left")
                  .select(*key, status.alias("status")), "column-plan")
    listed = lk.columns.join(plan.where("status = 'ok'"), key).select(*COLUMN_KEY, "file_name").distinct()

    def types_of(part: DataFrame) -> DataFrame:
        vc = join_dimension(lk.stored_vc, part.select(*COLUMN_KEY), COLUMN_KEY, "left_semi")
        votes = sem.vote(sem.all_shares(spark, vc, part, lk.lexicons))
        return votes.join(part, COLUMN_KEY).select(*key, _counted_types())

    def type_columns(part: DataFrame) -> None:
        types_of(part).write.mode("append").parquet(f"{root}/typed")

    def try_columns(part: DataFrame) -> None:
        types_of(part).write.format("noop").mode("overwrite").save()

    def write_records(attempted: DataFrame) -> None:
        (attempted.select(*key, "status", "reason", F.current_timestamp().alias("finished_at"))
         .write.mode("append").parquet(f"{root}/runs"))

    listed = stored(listed, "columns-to-type")
    parts = -(-listed.count() // part_columns)
    part = F.pmod(F.xxhash64("file_name", "column_name"), F.lit(max(parts, 1)))
    failed = run_isolated(listed, type_columns, try_columns, lambda found: write_records(found.withColumn("status", F.lit("failed"))),
                          parts=[listed.where(part == n) for n in range(parts)]).select(*key, "reason")
    result = plan.join(failed, key, "left").withColumn(
        "status", F.when(F.col("reason").isNotNull(), "failed").otherwise(F.col("status")))
    write_records(result.where("status NOT IN ('done_before', 'failed')")
                  .withColumn("reason", F.when(F.col("status") == "missing", "not in the lake")))
    typed = spark.createDataFrame([], TYPED_SCHEMA)
    if path_exists(spark, f"{root}/typed"):
        typed = spark.read.schema(TYPED_SCHEMA).parquet(f"{root}/typed")
    every = typed.unionByName(earlier.join(typed, key, "left_anti"))
    write_json_lines(every.select(lake.dataset_name(F.col("file_name")).alias("dataset"), column_entry("file_name", "column_name").alias("file_name"),
                                  "column_name", "semantic_types"), f"{root}/reports/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}", partition_by=["dataset"])
    now = result.where("status = 'ok'").select(*key).join(typed, key)
    return result.select(*key, "status").join(now, key, "left")


def semantic_type_lake(spark: SparkSession, folder: str, out_dir: str | None = None, part_columns: int = PART_COLUMNS) -> DataFrame:
    """Type every (file, column) listed in the column manifests and write one report per dataset.

    Entries naming a missing file or column, and columns that fail, are
    recorded instead of failing the run. With the ``out_dir`` of an earlier run,
    that run is continued.
    """
    none = spark.createDataFrame([], TYPED_SCHEMA)
    return _type_listed(spark, folder, none, out_dir or new_run_dir(spark, "semantic_reports"), part_columns)


def semantic_type_resume(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Like ``semantic_type_lake``, but columns that the table ``report_files`` covers keep their stored labels."""
    rows = semantic_report_rows(read_table(spark, folder, "report_files"))
    file, column = column_entry_parts("column_file")
    covered = (rows.where(F.col("column_file").rlike(COLUMN_ENTRY)).groupBy(file.alias("file_name"), column.alias("column_name"))
               .agg(F.array_sort(F.collect_set(F.struct("semantic_type", "count"))).alias("semantic_types")))
    return _type_listed(spark, folder, covered, out_dir or new_run_dir(spark, "semantic_reports"))


def pattern_detector_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    lk = _Lake(spark, folder)
    return ev.detector_accuracy(lk.pattern_shares(), lk.labelled())


def pattern_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    lk = _Lake(spark, folder)
    return ev.threshold_tuning(lk.pattern_shares(), lk.labelled())


def lake_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue row per lake column, written as a table partitioned by dataset."""
    lk = _Lake(spark, folder)
    lk.vc = lk.stored_vc
    counts = prof.column_counts(lk.vc, lk.columns)
    keys = prof.key_candidates(counts).select(*COLUMN_KEY, "is_candidate")
    mix = prof.column_type_mix(prof.value_types(lk.vc))
    pats = (lk.pattern_shares().groupBy(*COLUMN_KEY)
            .agg(F.array_sort(F.collect_list(F.when(F.col("labelled"), F.col("label")))).alias("pattern_labels")))
    hand = read_table(spark, folder, "column_labels").select(
        "file_name", "column_name", F.col("semantic_type").alias("hand_label")).distinct()
    zero = F.lit(0).cast("bigint")
    catalog = (counts.join(keys, COLUMN_KEY).join(mix, COLUMN_KEY, "left").join(pats, COLUMN_KEY, "left")
               .join(hand, ["file_name", "column_name"], "left")
               .select("dataset", "file_name", "column_name", "position", "non_empty", "empty", "distinct",
                       "is_candidate", F.coalesce("n_numeric", zero).alias("n_numeric"),
                       F.coalesce("n_date", zero).alias("n_date"), F.coalesce("n_text", zero).alias("n_text"),
                       F.coalesce("pattern_labels", F.array().cast("array<string>")).alias("pattern_labels"),
                       "hand_label"))
    out = new_run_dir(spark, "column_catalog")
    write_parquet(catalog, out, partition_by=["dataset"])
    return spark.read.parquet(out).select(*catalog.columns)


def _features(lk: _Lake) -> tuple[DataFrame, list[str]]:
    shares = lk.all_shares()
    labels = sorted(set(sem.PATTERN_DETECTORS) | {d.label for d in mt.ALL_LEXICON_DETECTORS})
    counts = prof.column_counts(lk.stored_vc, lk.columns)
    mix = prof.column_type_mix(prof.value_types(lk.stored_vc))
    return ev.column_features(shares, counts, mix, labels), labels


def semantic_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn semantic types from hand-labelled columns and predict one for every unlabelled column."""
    lk = _Lake(spark, folder)
    features, _ = _features(lk)
    features = stored(features, "column-features")
    labelled = stored(lk.labelled(), "hand-labels")  # training reads them many times
    model, _ = ev.train_classifier(features, labelled)
    unlabelled = features.join(labelled.select(*COLUMN_KEY), COLUMN_KEY, "left_anti")
    return ev.predict_types(model, unlabelled)

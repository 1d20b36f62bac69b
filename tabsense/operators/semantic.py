"""Semantic labels per lake column: detector shares and the vote over them.

A detector's share for a column is the fraction of the column's distinct
non-NULL values it matches; a label is earned at a share of at least 0.8. The
vote can also weigh each value by its cells, with a least share per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.patterns import PATTERN_DETECTORS
from . import matching
from .profile import COLUMN_KEY

MIN_SHARE = 0.8
# Least shares of cells where they differ from MIN_SHARE: labels that match by part or by sound.
MIN_CELL_SHARES = {d.label: 0.5 for d in matching.SUBSTRING_DETECTORS + matching.PHONETIC_DETECTORS}
OTHER = "Other"
SHARE_COLUMNS = ["distinct", "matched", "share", "labelled"]


def column_values(vc: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each column and their number of cells."""
    return vc.where(F.col("value").isNotNull()).select(*COLUMN_KEY, "value", "n")


def _shares(grid: DataFrame) -> DataFrame:
    """Add ``share`` and ``labelled``; a column without values has counts of 0 and no share."""
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("distinct", "matched", "cells", "matched_cells")]
    share = F.try_divide(F.col("matched").cast("double"), F.col("distinct"))
    return (grid.select(*COLUMN_KEY, "label", *counts).withColumn("share", share)
            .withColumn("labelled", F.coalesce(F.col("share") >= MIN_SHARE, F.lit(False))))


def pattern_shares(vc: DataFrame, columns: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Shares of the pattern detectors named in ``labels`` (default: all) for every column."""
    labels = list(PATTERN_DETECTORS) if labels is None else labels
    values = column_values(vc).select(*COLUMN_KEY, "n", *[PATTERN_DETECTORS[label](F.col("value")).alias(f"is_{i}")
                                                          for i, label in enumerate(labels)])
    counted = values.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("distinct"), F.sum("n").alias("cells"),
        F.array(*[F.struct(F.lit(label).alias("label"), F.count_if(f"is_{i}").alias("matched"),
                           F.sum(F.when(F.col(f"is_{i}"), F.col("n"))).alias("matched_cells"))
                  for i, label in enumerate(labels)]).alias("found"))
    none = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(0).cast("bigint").alias("matched"),
                              F.lit(0).cast("bigint").alias("matched_cells")) for label in labels])
    return _shares(columns.select(*COLUMN_KEY).join(counted, COLUMN_KEY, "left")
                   .select(*COLUMN_KEY, "distinct", "cells", F.inline(F.coalesce("found", none))))


def lexicon_shares(spark: SparkSession, vc: DataFrame, columns: DataFrame, lexicons: DataFrame,
                   detectors: list[matching.Detector]) -> DataFrame:
    """Shares of word-list detectors for every column and label (header-only columns included).

    Values are scored once for the whole lake, then matches are joined back to
    the columns that hold them.
    """
    values = column_values(vc)
    scores = matching.score_values(spark, matching.lake_distinct_values(vc), lexicons, detectors)
    labels = scores.groupBy("value").agg(F.collect_set("label").alias("labels"))
    matched = (values.join(labels, "value").select(*COLUMN_KEY, "n", F.explode("labels").alias("label"))
               .groupBy(*COLUMN_KEY, "label").agg(F.count("*").alias("matched"), F.sum("n").alias("matched_cells")))
    totals = values.groupBy(*COLUMN_KEY).agg(F.count("*").alias("distinct"), F.sum("n").alias("cells"))
    every = F.explode(F.array(*[F.lit(x) for x in sorted({d.label for d in detectors})]))
    return _shares(columns.select(*COLUMN_KEY).withColumn("label", every)
                   .join(totals, COLUMN_KEY, "left").join(matched, [*COLUMN_KEY, "label"], "left"))


def all_shares(spark: SparkSession, vc: DataFrame, columns: DataFrame, lexicons: DataFrame) -> DataFrame:
    return pattern_shares(vc, columns).unionByName(
        lexicon_shares(spark, vc, columns, lexicons, matching.ALL_LEXICON_DETECTORS))


def vote(shares: DataFrame) -> DataFrame:
    """One row per column: ``detectors`` (label, matched, share) and ``semantic_types`` (semantic_type, count, share).

    A column has every label that it earned, with the number of matched values;
    else Other, with all of its distinct values and no share.
    """
    per_column = shares.groupBy(*COLUMN_KEY).agg(
        F.max("distinct").alias("distinct"),
        F.array_sort(F.collect_list(F.struct("label", "matched", "share", "labelled"))).alias("all"))

    def earned(d: Column) -> Column:
        return F.struct(d["label"].alias("semantic_type"), d["matched"].alias("count"), d["share"].alias("share"))

    other = F.array(F.struct(F.lit(OTHER).alias("semantic_type"), F.col("distinct").alias("count"),
                             F.lit(None).cast("double").alias("share")))
    won = F.transform(F.filter("all", lambda d: d["labelled"]), earned)
    return per_column.select(
        *COLUMN_KEY, F.transform("all", lambda d: F.struct(*[d[c].alias(c) for c in ("label", "matched", "share")])).alias("detectors"),
        F.when(F.size(won) > 0, won).otherwise(other).alias("semantic_types"))


def vote_labels(shares: DataFrame) -> DataFrame:
    """The vote with one row per column and label."""
    return vote(shares).select(*COLUMN_KEY, F.inline("semantic_types"))


def vote_by_cells(shares: DataFrame, min_share: float = MIN_SHARE, min_shares: dict[str, float] | None = None) -> DataFrame:
    """(dataset, column_name, label, count, share): labels earned by the share of cells whose value matches.

    ``min_shares`` (default: ``MIN_CELL_SHARES``) sets least shares of single
    labels, ``min_share`` that of the others. A column that earns none has label
    Other with all of its cells.
    """
    single = MIN_CELL_SHARES if min_shares is None else min_shares
    least = F.coalesce(*[F.when(F.col("label") == label, F.lit(s)) for label, s in single.items()], F.lit(min_share))
    share = F.try_divide(F.col("matched_cells").cast("double"), F.col("cells"))
    won = F.when(share >= least, F.struct("label", F.col("matched_cells").alias("count"), share.alias("share")))
    other = F.array(F.struct(F.lit(OTHER).alias("label"), F.col("cells").alias("count"),
                             F.when(F.col("cells") > 0, 1.0).alias("share")))
    return (shares.groupBy(*COLUMN_KEY).agg(F.max("cells").alias("cells"), F.collect_list(won).alias("won"))
            .select(*COLUMN_KEY, F.inline(F.when(F.size("won") > 0, F.col("won")).otherwise(other))))

"""Matching lake values against word lists.

Each distinct value of the whole lake is scored once against every word list (a
value shared by many columns is not scored again). A task compares some thousand
values with a term at once. Up to ``TERMS_PER_BLOCK`` terms go to every task with
its code. More of them travel in blocks, which are joined with blocks of values like
any table, so a word list may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.joins import join_dimension
from ..functions.phonetic import phonetic_key
from ..functions.similarity import Texts
from ..functions.text import strip_ws

VALUES_PER_BLOCK = 10_000
TERMS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Detector:
    label: str
    lexicon: str
    method: str       # similarity | substring | phonetic | first_name | last_name
    threshold: int    # a value matches when its best score is above this


# Word-list detectors: label, word list, how values are compared, score to beat.
SUBSTRING_DETECTORS = [
    Detector("Street Name", "street_words", "substring", 70),
    Detector("Park/Playground", "park_words", "substring", 70),
    Detector("Car Make", "car_makes", "substring", 70),
    Detector("Type of location", "location_types", "substring", 70),
    Detector("Subjects in school", "school_subjects", "substring", 70),
    Detector("School Name", "school_words", "substring", 70),
]
SIMILARITY_DETECTORS = [
    Detector("College", "colleges", "similarity", 50),
    Detector("Study", "fields_of_study", "similarity", 50),
    Detector("Vehicle Type", "vehicle_codes", "similarity", 50),
    Detector("color", "color_names", "similarity", 50),
]
PHONETIC_DETECTORS = [
    Detector("Business Name", "business_names", "phonetic", 50),
    Detector("School Levels", "school_levels", "phonetic", 50),
    Detector("City agency", "city_agencies", "phonetic", 50),
    Detector("Building Classification", "building_classes", "phonetic", 50),
    Detector("Neighborhood", "neighborhoods", "phonetic", 50),
    Detector("Borough", "boroughs", "phonetic", 50),
    Detector("Areas of study", "areas_of_study", "phonetic", 50),
    Detector("Color", "colors", "phonetic", 50),
]
# A person name: the phonetic key equals a first name's key (score above 99)
# or scores above 90 against a last name's key.
NAME_DETECTORS = [
    Detector("Name", "first_names", "first_name", 99),
    Detector("Name", "last_names", "last_name", 90),
]
ALL_LEXICON_DETECTORS = SUBSTRING_DETECTORS + SIMILARITY_DETECTORS + PHONETIC_DETECTORS + NAME_DETECTORS

SCORE_SCHEMA = "value string, label string, lexicon string, method string, best_score int"

# The form of values and terms that each method compares.
FORMS = {
    "similarity": lambda text: text,
    "substring": F.lower,
    "phonetic": phonetic_key,
    "first_name": phonetic_key,
    "last_name": phonetic_key,
}


def _term_blocks(lexicons: DataFrame, detectors: list[Detector]) -> tuple[DataFrame, int]:
    """Rows of up to about ``TERMS_PER_BLOCK`` terms, in the form their detector compares, and the number of rows."""
    form = F.coalesce(*[F.when(F.col("lexicon").isin([d.lexicon for d in detectors if FORMS[d.method] is own]), own(F.col("term")))
                        for own in {FORMS[d.method]: None for d in detectors}])
    terms = lexicons.where(F.col("lexicon").isin([d.lexicon for d in detectors])).select("lexicon", form.alias("term"))
    count = max(1, -(-terms.count() // TERMS_PER_BLOCK))
    block = F.pmod(F.xxhash64("lexicon", "term"), F.lit(count)).cast("int")
    return terms.groupBy(block.alias("block")).agg(F.collect_set(F.struct("lexicon", "term")).alias("terms")), count


def _value_blocks(values: DataFrame, forms: dict[str, Column]) -> DataFrame:
    """Rows of up to ``VALUES_PER_BLOCK`` values, with a list for each of their forms."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VALUES_PER_BLOCK):
                part = batch.slice(at, VALUES_PER_BLOCK)
                ends = pa.array([0, part.num_rows], pa.int32())
                yield pa.record_batch([pa.ListArray.from_arrays(ends, pa.concat_arrays([c])) for c in part.columns], names=part.schema.names)

    rows = values.select("value", *[form.alias(name) for name, form in forms.items()])
    return rows.mapInArrow(pack, ", ".join(f"`{c}` array<string>" for c in rows.columns))


def score_values(spark: SparkSession, values: DataFrame, lexicons: DataFrame,
                 detectors: list[Detector]) -> DataFrame:
    """(value, label, lexicon, method, best_score) for every value scoring above a detector's threshold.

    ``values`` holds one column ``value`` of distinct non-NULL texts.
    """
    methods = sorted({d.method for d in detectors})
    forms = {m: FORMS[m](F.col("value")) for m in methods if not m.endswith("_name")}
    if len(forms) < len(methods):
        forms["phonetic"] = FORMS["phonetic"](F.col("value"))
    names = list(forms)

    def compare(own: dict[str, list[str]], terms: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        listed: dict[str, list[str]] = {}
        for lexicon, term in terms:
            listed.setdefault(lexicon, []).append(term)
        compared = {}
        for name in names:
            distinct = {text: i for i, text in enumerate(dict.fromkeys(own[name]))}
            compared[name] = Texts(list(distinct)), np.array([distinct[text] for text in own[name]], np.int64)
        for d in detectors:
            texts, place = compared[d.method if d.method in names else "phonetic"]
            score = texts.best_partial_scores if d.method == "substring" else texts.best_scores
            best = score(listed.get(d.lexicon, []), d.threshold)[place]
            found = np.flatnonzero(best)
            yield pa.record_batch({
                "value": pa.array([own["value"][i] for i in found], pa.string()),
                **{c: pa.array([getattr(d, c)] * len(found), pa.string()) for c in ("label", "lexicon", "method")},
                "best_score": pa.array(best[found], pa.int32())})

    terms, count = _term_blocks(lexicons, detectors)
    if count == 1:
        few = [tuple(term) for row in terms.collect() for term in row["terms"]]

        def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, VALUES_PER_BLOCK):
                    yield from compare(batch.slice(at, VALUES_PER_BLOCK).to_pydict(), few)

        return values.select("value", *[form.alias(name) for name, form in forms.items()]).mapInArrow(score_rows, SCORE_SCHEMA)

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                terms = [(term["lexicon"], term["term"]) for term in batch.column("terms")[row].as_py()]
                yield from compare({name: batch.column(name)[row].as_py() for name in ("value", *names)}, terms)

    blocks = _value_blocks(values, forms).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    found = blocks.join(terms, "block").mapInArrow(score_blocks, SCORE_SCHEMA)
    return found.groupBy("value", "label", "lexicon", "method").agg(F.max("best_score").alias("best_score"))


def lake_distinct_values(vc: DataFrame) -> DataFrame:
    """Distinct non-NULL cell texts over the whole lake.

    Dealt to as many tasks as the session has shuffle partitions: few bytes of
    text mean much work when they are scored, which adaptive execution can't know.
    """
    tasks = int(vc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return vc.where(F.col("value").isNotNull()).select("value").repartition(tasks, "value").distinct()


def best_matches(scores: DataFrame, method: str) -> DataFrame:
    """(lexicon, value, best_score) of one comparison method."""
    return scores.where(F.col("method") == method).select("lexicon", "value", "best_score")


def phonetic_matches(scores: DataFrame) -> DataFrame:
    return (scores.where(F.col("method") == "phonetic")
            .select("lexicon", "value", phonetic_key(F.col("value")).alias("phonetic_key"), "best_score"))


def name_lexicon_match(vc: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Column values that are, trimmed and lower-cased, a listed first or last name."""
    names = (lexicons.where(F.col("lexicon").isin("first_names", "last_names"))
             .select(F.lower(strip_ws(F.col("term"))).alias("k"), "lexicon").distinct()
             .groupBy("k").agg(F.bool_or(F.col("lexicon") == "first_names").alias("in_first_names"),
                               F.bool_or(F.col("lexicon") == "last_names").alias("in_last_names")))
    vals = vc.where(F.col("value").isNotNull()).select(
        "dataset", "column_name", "value", F.lower(strip_ws(F.col("value"))).alias("k"))
    return join_dimension(vals, names, ["k"], spread=["dataset", "column_name", "value"]).select(
        "dataset", "column_name", "value", "in_first_names", "in_last_names")

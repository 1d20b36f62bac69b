"""Preparing a corpus for training: from raw documents to packed token sequences.

Each stage takes all documents that the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabsense.llm.language import UNDETERMINED, identify_language, learn_profiles
from tabsense.llm.mixing import mix
from tabsense.llm.simhash import near_copies
from tabsense.llm.slack_packing import pack_documents
from tabsense.llm.spans import remove_repeats
from tabsense.session import checkpoint_root, stored


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter.

    Texts with a letter stay, also where no language could be learned.
    """
    found = identify_language(docs, learn_profiles(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, null ids last.

    Rows are numbered, so that rows with equal ids, or none, are told apart.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    copies = near_copies(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.isnull("doc_id").alias("without"), "doc_id", "text_hash", "_row")
    first = (rows.select("_row", "doc_id", F.xxhash64("text").alias("text_hash")).join(copies, "_row")
             .groupBy("component_id").agg(F.min(order)["_row"].alias("_row")))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    left = remove_repeats(docs)
    whole = F.size("removed") == 0
    some = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"]) < F.col("n_words")
    return (left.where(whole | some).withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")))
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that each source comes to its target share."""
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near copies", keep_one_copy),
    ("repeated passages", drop_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs

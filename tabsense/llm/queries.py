"""Jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .chat import canonical_turns, format_conversations, read_back, unescape
from .collocations import top_collocations
from .graph_search import nearest
from .language import held_out, identify_language, learn_profiles
from .mixing import plan_mix
from .periodic_runs import periodic_runs
from .product_search import largest_products
from .repeated_bytes import remove_repeated_bytes
from .simhash import near_copies
from .slack_packing import pack_documents
from .spans import remove_repeats
from .token_matrix import token_matrix
from .vectors import usable
from .warc import derivatives


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and summarize what their texts read back as.

    Per conversation: turns, their SHA-256, the characters under the loss mask
    and their SHA-256, and the length of the formatted text.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    turns = turns.select("conv_id", "turn", F.inline("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict | None = None

        def row(kind: pa.DataType) -> pa.RecordBatch:
            return pa.record_batch([pa.array([now["id"]], kind), pa.array([now["turns"]], pa.int64()), pa.array([now["all"].hexdigest()]),
                                    pa.array([now["loss"]], pa.int64()), pa.array([now["learned"].hexdigest()]), pa.array([now["chars"]], pa.int64())],
                                   names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if part["part"] == 0:
                    if now:
                        done.append(row(pa.int64()))
                    now = {"id": part["conv_id"], "turns": 0, "all": hashlib.sha256(), "loss": 0, "learned": hashlib.sha256(), "chars": 0}
                text = part["formatted"]
                for role, said in read_back(text):
                    now["turns"] += 1
                    now["all"].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in part["loss_spans"]:
                    learned = unescape(text[span["start"]:span["start"] + span["length"]])
                    now["loss"] += len(learned)
                    now["learned"].update(learned.encode("utf-8", "surrogatepass"))
                now["chars"] += len(text)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if now:
            yield row(pa.int64())

    formatted = format_conversations(turns.withColumn("conv_id", F.col("conv_id").cast("long")), "conv_id", "turn")
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, found by graph search."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows.where("vec_id % 20 = 0"), rows, k=20)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = near_copies(read_table(spark, folder, "documents"), shingle=3, most_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding with the others, in whole 256ths, exactly."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.when(usable(F.col("embedding")), whole).alias("vector"))
    return largest_products(rows.where("vec_id % 50 = 0"), rows, k=5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), capacity=4096, end_id=2)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def page_derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and plain-text records of WARC responses."""
    return derivatives(responses)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    planned = plan_mix(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that an earlier one has."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
                       F.sha2(words, 256).alias("kept_sha256"))


def document_token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 4096 token ids."""
    return token_matrix(read_table(spark, folder, "documents"), capacity=4096)


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Of each document: its number of periodic runs, the longest one, and digests of all runs and of the text without their repeats."""
    found = periodic_runs(docs.select("doc_id", "text"))
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(listed, 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
                    F.expr("1000 * top.length div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return top_collocations(read_table(spark, folder, "documents"), most=2000)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the stretches of 400 bytes or more that occur anywhere else."""
    left = remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"), window=400)
    return left.select("doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Loading published files, gzip-compressed and tab-separated, as raw lake lines."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

SCHEMA = "file_name string, line_no long, line string, reason string"
CHUNK = 1 << 20
ROWS = 10_000
PATTERN = "*.tsv.gz"

# Spark's text reader gives the compressed bytes as they are, in parts that end at byte 10, so no file is held whole.
# Its own unpacking would drop a byte-order mark and fail at padding. Builds of Hadoop differ in the name of the last setting.
AS_STORED = {
    "lineSep": "\n",
    "mapreduce.input.linerecordreader.line.maxlength": str(1 << 28),
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}


def unpack(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The text of a gzip file of one or more members, in pieces; an error if it is damaged or cut short.

    Zeros and line feeds after a member are padding.
    """
    member = zlib.decompressobj(wbits=31)
    for piece in pieces:
        while piece:
            if member.eof:
                piece = piece.lstrip(b"\0\n")
                if not piece:
                    break
                member = zlib.decompressobj(wbits=31)
            yield member.decompress(piece, CHUNK)
            piece = member.unused_data if member.eof else member.unconsumed_tail
    if not member.eof:
        raise EOFError("the file ends before its compressed text does")


def split_lines(pieces: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lists of whole lines. Only a line feed ends a line, and the last one needs none."""
    rest: list[bytes] = []
    for piece in pieces:
        *whole, last = piece.split(b"\n")
        if whole:
            yield [b"".join([*rest, whole[0]]), *whole[1:]]
            rest = []
        rest.append(last)
    if any(rest):
        yield [b"".join(rest)]


def list_lake_files(spark: SparkSession, folder: str, pattern: str = PATTERN) -> DataFrame:
    """(file_name, encoded_name) of all files in ``folder`` that fit ``pattern``, without reading them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("_metadata.file_name").alias("encoded_name"))


def read_lake_files(spark: SparkSession, folder: str, pattern: str = PATTERN, encoded_names: list[str] | None = None) -> DataFrame:
    """(file_name, line_no, line, reason) of all files in ``folder`` that fit ``pattern``, or of those in ``encoded_names``.

    Lines keep all but their line feed and count from 0. A damaged file gives,
    after the lines before the damage, a row with the ``reason`` and no line.
    Each file is read by one task, as a stream.
    """
    files = spark.read.options(**AS_STORED).option("pathGlobFilter", pattern).text(folder)
    if encoded_names is not None:
        files = files.where(F.col("_metadata.file_name").isin(encoded_names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for encoded, own in groupby(parts, itemgetter(0)):
            name, number = unquote(encoded), 0
            # The reader doesn't tell whether the last part ended with a line feed; one too many is padding.
            pieces = iter(lambda: b"".join(part + b"\n" for _, part in islice(own, ROWS)), b"")
            try:
                for lines in split_lines(unpack(pieces)):
                    for at in range(0, len(lines), ROWS):
                        part = lines[at:at + ROWS]
                        yield rows(name, range(number, number + len(part)), [line.decode("utf-8", "replace") for line in part], None)
                        number += len(part)
            except (zlib.error, EOFError) as error:
                yield rows(name, [None], [None], f"{type(error).__name__}: {error}")

    def rows(name: str, numbers, lines, reason: str | None) -> pa.RecordBatch:
        return pa.record_batch({"file_name": pa.array([name] * len(lines), pa.string()), "line_no": pa.array(numbers, pa.int64()),
                                "line": pa.array(lines, pa.string()), "reason": pa.array([reason] * len(lines), pa.string())})

    return files.select("_metadata.file_name", F.col("value").cast("binary")).mapInArrow(run, SCHEMA)

"""Removing every stretch of bytes that occurs anywhere else in the corpus, with suffix arrays.

Each window of ``window`` bytes has an anchor: its 64 bytes with the smallest
fingerprint. Equal windows have equal anchors, so windows meet by anchor, and only
where an anchor occurs twice. Neighbouring windows with one anchor travel as one
passage, and of equal passages a single one does. The passages that meet are cut at
places that depend only on the bytes around them, and a suffix array over these
pieces tells which windows have the same pieces. The bytes at a window's ends, where pieces
are cut off, are compared by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ..session import stored
from .suffix_sorting import common_prefixes, suffix_array
from .words import fingerprints, mixed, sliding_least, utf8

LEAST_WINDOW = 320
CHUNK = 1 << 20  # window starts looked at together
ANCHOR = 64
GRAM, REACH = 16, 64  # pieces are cut at the smallest of REACH neighbouring fingerprints of GRAM bytes


def _least_places(prints: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbours is, the first one if there are several."""
    low = np.uint64((1 << len(prints).bit_length()) - 1)
    return (sliding_least(prints & ~low | np.arange(len(prints), dtype=np.uint64), width) & low).astype(np.int64)


def _changes(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])


def passages(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, start, end) of all stretches of windows that share an anchor."""
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - window + 1, CHUNK):
        prints = fingerprints(data[begin:begin + CHUNK + window - 1].astype(np.uint64), ANCHOR)[-1]
        place = _least_places(prints, window - ANCHOR + 1)
        starts = _changes(place)
        ends = np.append(starts[1:], len(place)) - 1 + window
        yield from zip(prints[place[starts]].view(np.int64).tolist(), (starts + begin).tolist(), (ends + begin).tolist())


def repeated_windows(texts: list[bytes], copies: list[int], window: int) -> list[np.ndarray]:
    """For each text, where windows start that occur twice in ``texts``, each of which counts as so many ``copies``."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    data = np.zeros(ends[-1], np.uint64)
    for text, end in zip(texts, ends.tolist()):
        data[end - 1 - len(text):end - 1] = np.frombuffer(text, np.uint8)
    data[ends - 1] = 256 + np.arange(len(texts))  # between texts, so that nothing equal spans two
    prints = fingerprints(data, ANCHOR)
    cuts = _least_places(prints[GRAM.bit_length() - 1], REACH)
    cuts = cuts[_changes(cuts)]
    cuts = cuts[cuts < len(prints[-1])]
    pieces = mixed(prints[-1][cuts] ^ np.diff(cuts, append=0).astype(np.uint64))
    pieces = np.unique(pieces, return_inverse=True)[1].tolist()
    suffixes = suffix_array(pieces)
    rank = np.zeros(len(pieces), np.int64)
    rank[suffixes] = np.arange(len(pieces))
    shared = np.array(common_prefixes(pieces, suffixes))

    counts = np.maximum(sizes - window + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.concatenate([[0], counts.cumsum()])
    at = np.arange(first[-1]) - first[owner] + (ends - 1 - sizes)[owner]
    # Whether these places are cut depends on bytes of the window alone.
    begin = np.searchsorted(cuts, at + REACH)
    whole = np.searchsorted(cuts, at + window - REACH - GRAM, "right") - 1 - begin
    alike = np.zeros(len(at), np.int64)  # the first suffix that starts with the same whole pieces
    several = np.zeros(len(at), bool)
    order = np.argsort(whole, kind="stable")
    for own in np.split(order, _changes(whole[order])[1:]):
        if len(own):
            starts = np.flatnonzero(shared < whole[own[0]]) if whole[own[0]] else np.zeros(1, np.int64)
            group = np.searchsorted(starts, rank[begin[own]], "right") - 1
            alike[own] = starts[group]
            several[own] = np.diff(starts, append=len(shared))[group] > 1
    weight = np.minimum(np.array(copies), 2)[owner]
    some = np.flatnonzero(several | (weight > 1))
    at, weight = at[some], weight[some]
    key = mixed((alike[some] << 32 | whole[some] << 10 | cuts[begin[some]] - at).astype(np.uint64))
    for part, offset in ((ANCHOR, 0), (ANCHOR, ANCHOR), (ANCHOR, window - 2 * ANCHOR - GRAM), (ANCHOR, window - 2 * ANCHOR), (ANCHOR, window - ANCHOR)):
        key = mixed(key ^ prints[part.bit_length() - 1][at + offset])
    order = np.argsort(key)
    starts = _changes(key[order])
    twice = np.repeat(np.add.reduceat(weight[order], starts) > 1, np.diff(starts, append=len(order))) if len(order) else np.zeros(0, bool)
    found = np.sort(some[order[twice]])
    return [found[a:b] - start for a, b, start in zip(np.searchsorted(found, first[:-1]), np.searchsorted(found, first[1:]), first)]


def _places(docs: DataFrame, window: int) -> DataFrame:
    """Where each text has its passages, with the anchor and a fingerprint of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, key, text in zip(batch.column("_id").to_pylist(), batch.column("_text").to_pylist(), utf8(batch, "text")):
                rows += [(anchor, xxhash.xxh3_64_intdigest(text[start:end]) - (1 << 63), doc_id, key, start, end)
                         for anchor, start, end in passages(text, window)]
                if len(rows) > 50_000:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["anchor", "print", "_id", "_text", "start", "end"])

    return docs.mapInArrow(run, "anchor long, print long, _id long, _text long, start long, end long")


def _texts(docs: DataFrame) -> DataFrame:
    """The text of each passage that is listed under ``wanted``. Takes all columns, so that Spark deals the texts out only once for this and the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            text, wanted = utf8(row, "text")[0], row.column("wanted").flatten()
            start, end = (wanted.field(c).to_pylist() for c in ("start", "end"))
            yield pa.record_batch([*(wanted.field(c) for c in ("anchor", "print", "copies")),
                                   pa.array([text[a:b] for a, b in zip(start, end)], pa.binary())], names=["anchor", "print", "copies", "passage"])

    return docs.mapInArrow(run, "anchor long, print long, copies long, passage binary")


def _covered(found: DataFrame, window: int) -> DataFrame:
    """The spans of each passage that are covered by windows which occur twice."""
    def spans(waiting: list[tuple]) -> Iterator[tuple]:
        anchors, prints, copies, texts = zip(*waiting)
        for anchor, key, starts in zip(anchors, prints, repeated_windows(list(texts), list(copies), window)):
            if len(starts):
                cut = np.flatnonzero(np.diff(starts) > window) + 1
                firsts, lasts = starts[np.append(0, cut)], starts[np.append(cut, len(starts)) - 1]
                yield anchor, key, [{"start": a, "end": b + window} for a, b in zip(firsts.tolist(), lasts.tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, own in groupby(rows, itemgetter(0)):
            for _, same in groupby(own, itemgetter(1)):  # rows that are equal in id and text sent it twice
                waiting.append(next(same))
                size += len(waiting[-1][3])
            if size >= CHUNK:
                yield table(waiting)
                waiting, size = [], 0
        if waiting:
            yield table(waiting)

    def table(waiting: list[tuple]) -> pa.RecordBatch:
        anchors, prints, found = zip(*rows) if (rows := list(spans(waiting))) else ((), (), ())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch([pa.array(anchors, pa.int64()), pa.array(prints, pa.int64()), pa.array(found, kind)], names=["anchor", "print", "spans"])

    return (found.repartition("anchor").sortWithinPartitions("anchor", "print")
            .mapInArrow(run, "anchor long, print long, spans array<struct<start: long, end: long>>"))


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """``docs`` with what is left of each ``text`` without the bytes covered by ``window`` bytes that also start anywhere else.

    Needs ``doc_id`` and ``text``. The other place may be in the same text or in any
    other row; matches don't cross texts and are judged on all texts as they came in.
    New columns, which replace any of the same name: ``n_bytes``, the length in UTF-8;
    ``removed``, the longest spans taken out (``start``, ``length``); and ``kept``, the remaining
    bytes, which may start or end within a character. Null and empty texts have no bytes.
    Repeated rows are copies of each other, so they lose all that is long enough. A null ``doc_id`` is as good as any.
    """
    if window < LEAST_WINDOW:
        raise ValueError(f"window must be at least {LEAST_WINDOW}")
    docs = docs.drop("n_bytes", "removed", "kept", "spans", "wanted", "_id", "_text")
    fields = docs.columns
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "_text": F.xxhash64("text")})
    found = stored(_places(keyed.where(F.octet_length("text") >= window).select("_id", "_text", "text"), window), "passages")
    distinct = found.groupBy("anchor", "print").agg(F.count("*").alias("copies"), F.min(F.struct("_id", "_text", "start", "end")).alias("one"))
    shared = found.groupBy("anchor").agg(F.count("*").alias("having")).where("having > 1").select("anchor")
    wanted = (distinct.join(shared, "anchor").groupBy(F.col("one._id").alias("_id"), F.col("one._text").alias("_text"))
              .agg(F.collect_list(F.struct("anchor", "print", "copies", "one.start", "one.end")).alias("wanted")))
    by_id = keyed.repartition("_id", "_text")
    covered = _covered(_texts(by_id.join(wanted, ["_id", "_text"])), window)
    spans = (found.join(covered, ["anchor", "print"]).select("_id", "_text", F.col("start").alias("from"), F.inline("spans"))
             .groupBy("_id", "_text").agg(F.collect_list(F.struct((F.col("from") + F.col("start")).alias("start"), (F.col("from") + F.col("end")).alias("end")))
                                          .alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, spans in zip(utf8(batch, "text"), batch.column("spans").to_pylist()):
                text = text or b""
                merged: list[dict] = []
                left, last = [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if not merged or start > last:
                        left.append(text[last:start])
                        merged.append({"start": start, "length": 0})
                    last = max(last, end)
                    merged[-1]["length"] = last - merged[-1]["start"]
                removed.append(merged)
                kept.append(b"".join([*left, text[last:]]))
                sizes.append(len(text))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.record_batch({**{name: batch.column(name) for name in fields}, "n_bytes": pa.array(sizes, pa.int64()),
                                   "removed": pa.array(removed, kind), "kept": pa.array(kept, pa.binary())})

    schema = docs.withColumns({"n_bytes": F.lit(0).cast("long"), "removed": F.expr("cast(null as array<struct<start: long, length: long>>)"),
                               "kept": F.lit(b"")}).schema
    return by_id.join(spans, ["_id", "_text"], "left").drop("_id", "_text").mapInArrow(run, schema)

"""Removing passages that an earlier document already has, with suffix automata of reference shards.

Passages meet in shards by content. In every run of ``window`` words, the
4-word phrase with the smallest hash is the anchor. Equal runs have equal
anchors, so only runs whose anchor several documents share are looked at, and
those with one anchor go to one shard. There, documents are taken by id: each
one's passages are streamed through a suffix automaton of the earlier ones, whose
matching statistics give the longest match that ends at each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window, functions as F

from .words import slices, utf8

PHRASE = 4
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
PART = 1000  # documents that one part of a shared anchor's shard stands for
SHARD_STATES = 100_000  # size after which a task starts a new automaton for the next shards


class SuffixAutomaton:
    """All runs of words in a set of passages."""

    def __init__(self):
        self.after: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.after.append(after)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the runs of ``target`` that are as short as ``state`` and ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.after[target]))
        self.link[target] = copy
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            state = last
            if word in self.after[state]:
                last = self._split(state, word, self.after[state][word])
                continue
            last = self._state(self.length[state] + 1, 0, {})
            while state >= 0 and word not in self.after[state]:
                self.after[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word, self.after[state][word])

    def matching_statistics(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that a passage has."""
        state = length = 0
        for word in words:
            while state and word not in self.after[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.after[state]:
                state, length = self.after[state][word], length + 1
            yield length


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``window`` words, the place of its anchor; for each place, the phrase's hash."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), "<u8")
    places = len(words) - PHRASE + 1
    phrases = sum(hashes[i:i + places] * MIX[i] for i in range(PHRASE))
    phrases = (phrases ^ phrases >> np.uint64(32)) * MIX[0]
    runs = sliding_window_view(phrases, window - PHRASE + 1)
    return runs.argmin(1) + np.arange(len(runs)), phrases.view(np.int64)


def text_key(text: bytes) -> int:
    """Tells apart the texts of rows that share a ``doc_id``."""
    return xxhash.xxh32_intdigest(text) >> 1


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """For each document (``_id``) its anchors that others have too, and into how many parts their shards are divided.

    Anchors go over the network once per batch of documents, with a list of those that have it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                words = (text or b"").split()
                if doc_id is not None and len(words) >= window:
                    place, phrases = anchors(words, window)
                    found.append(np.unique(phrases[place]))
                    ids.append(np.full(len(found[-1]), doc_id, np.int64))
            if ids:
                found, ids = np.concatenate(found), np.concatenate(ids)
                order = np.argsort(found, kind="stable")
                found, ids = found[order], ids[order]
                starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
                ends = pa.array(np.append(starts, len(found)).astype(np.int32))
                yield pa.record_batch({"anchor": found[starts], "documents": pa.ListArray.from_arrays(ends, pa.array(ids))})

    having = F.sum(F.size("documents")).over(Window.partitionBy("anchor"))
    return (docs.select("doc_id", "text").mapInArrow(run, "anchor long, documents array<long>")
            .withColumn("having", having).where("having > 1")
            .select("anchor", F.ceil(F.col("having") / PART).cast("int").alias("parts"), F.explode("documents").alias("_id"))
            .groupBy("_id").agg(F.collect_list(F.struct("anchor", "parts")).alias("shared")))


def _passages(docs: DataFrame, window: int) -> DataFrame:
    """The passages of each document whose anchor is shared, with the shard that decides on them.

    Of equal passages in one batch, all but those of the first document are
    decided at once: they are covered, and go on without their text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            found: dict[tuple[int, bytes], list[tuple[int, int, int, int]]] = {}
            for doc_id, text, shared in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text"), batch.column("shared")):
                words = (text or b"").split() if shared.is_valid else ()
                if len(words) < window:
                    continue
                key = text_key(text)
                place, phrases = anchors(words, window)
                known, parts = (shared.values.field(i).to_numpy() for i in range(2))
                order = np.argsort(known)
                at = order[np.minimum(np.searchsorted(known, phrases[place], sorter=order), len(known) - 1)]
                parts = np.where(known[at] == phrases[place], parts[at], 0)
                shard = phrases[place]
                for i in np.flatnonzero(parts > 1).tolist():  # runs of a very common phrase are dealt out by their words
                    part = xxhash.xxh64_intdigest(b" ".join(words[i:i + window])) % int(parts[i])
                    shard[i] ^= part * 0x9E3779B1
                ends = np.flatnonzero(np.concatenate([(place[1:] != place[:-1]) | (shard[1:] != shard[:-1]), [True]])) + 1
                starts = np.concatenate([[0], ends[:-1]])
                wanted = parts[starts] > 0
                starts, ends = starts[wanted], ends[wanted] - 1 + window
                for number, start, end in zip(shard[starts].tolist(), starts.tolist(), ends.tolist()):
                    found.setdefault((number, b" ".join(words[start:end])), []).append((doc_id, key, start, end - start))
            rows = []
            for (number, passage), places in found.items():
                first = min(places)[0]
                rows += [(number, passage, *p) if p[0] == first else (p[0], None, *p) for p in places]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)

    return docs.mapInArrow(run, "shard long, passage binary, doc_id long, text_key int, start int, length int")


NAMES = ["shard", "passage", "doc_id", "text_key", "start", "length"]
TYPES = [pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]


def _covered(passages: DataFrame, window: int) -> DataFrame:
    """The spans of passages that earlier documents cover.

    Each shard's passages come in the order of their documents. One that an
    earlier document has as a whole is covered. Any other is streamed through
    the automaton of the earlier ones before it joins them.
    """
    def spans(rows: Iterator[tuple], automaton: SuffixAutomaton) -> Iterator[tuple[int, int, int, int]]:
        first: dict[bytes, int] = {}
        earlier: list[list[bytes]] = []  # not yet in the automaton
        current: list[list[bytes]] = []  # of the document at hand
        last = None
        for _, passage, doc_id, key, start, length in rows:
            if doc_id != last:
                earlier, current, last = earlier + current, [], doc_id
            if passage is None or first.get(passage, doc_id) < doc_id:
                yield doc_id, key, start, length
                continue
            words = passage.split()
            if len(first) > len(current):
                for other in earlier:
                    automaton.add(other)
                earlier = []
                begin = end = 0
                for at, matched in enumerate(automaton.matching_statistics(words), 1):
                    if matched >= window:
                        if at - window > end:
                            if end:
                                yield doc_id, key, start + begin, end - begin
                            begin = at - window
                        elif not end:
                            begin = at - window
                        end = at
                if end:
                    yield doc_id, key, start + begin, end - begin
            if passage not in first:
                first[passage] = doc_id
                current.append(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, found = SuffixAutomaton(), []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, own in groupby(rows, itemgetter(0)):
            for span in spans(own, automaton):
                found.append(span)
                if len(found) >= 20_000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), TYPES[2:])], names=NAMES[2:])
                    found = []
            if len(automaton.length) > SHARD_STATES:
                automaton = SuffixAutomaton()
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), TYPES[2:])], names=NAMES[2:])

    return (passages.repartition("shard").sortWithinPartitions("shard", "doc_id")
            .mapInArrow(run, "doc_id long, text_key int, start int, length int"))


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each text the words covered by a run of ``window`` words that also starts in a document with a smaller id.

    Needs ``doc_id`` and ``text``. Returns every row with all its columns, the
    remaining text (cut from the original, white space included; unchanged
    where nothing is removed), ``n_words`` before the removal and ``removed``, the
    spans taken out, in words. Columns named like the new ones are replaced. All
    texts are judged as they came in, not by what is left of others. A null text
    stays null and has no words; rows with a null ``doc_id`` stay as they are, and
    rows that share a ``doc_id`` are not earlier than each other. An empty table
    gives no rows.
    """
    docs = docs.drop("n_words", "removed", "shared", "found", "_id")
    fields = docs.schema.fields
    by_id = docs.repartition("doc_id")
    with_anchors = by_id.join(_shared_anchors(docs, window), F.col("doc_id") == F.col("_id"), "left").drop("_id")
    found = (_covered(_passages(with_anchors, window), window).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_list(F.struct("text_key", "start", "length")).alias("found")))
    joined = by_id.join(found, F.col("doc_id") == F.col("_id"), "left").drop("_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts, removed = [], [], []
            for text, spans in zip(utf8(batch, "text"), batch.column("found")):
                words = (text or b"").split()
                edges = []
                if spans.is_valid:
                    key, starts, lengths = (spans.values.field(i).to_numpy() for i in range(3))
                    own = key == text_key(text or b"")
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, starts[own], 1)
                    np.add.at(gone, starts[own] + lengths[own], -1)
                    edges = np.flatnonzero(np.diff(gone.cumsum() > 0, prepend=False)).reshape(-1, 2).tolist()
                texts.append(without(text, words, edges) if edges else text)
                counts.append(len(words))
                removed.append([{"start": a, "length": b - a} for a, b in edges])
            columns = {f.name: batch.column(f.name) for f in fields}
            columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            columns["n_words"] = pa.array(counts, pa.int64())
            columns["removed"] = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))
            yield pa.record_batch(columns)

    spans_type = "cast(null as array<struct<start: int, length: int>>)"
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "removed": F.expr(spans_type)}).schema
    return joined.mapInArrow(run, schema)


def without(text: bytes, words: list[bytes], spans: list[list[int]]) -> bytes:
    """``text`` without some spans of its words and the white space after each."""
    starts, at = [], 0
    for word in words:
        at = text.index(word, at)
        starts.append(at)
        at += len(word)
    starts.append(len(text))
    kept, last = [], 0
    for a, b in spans:
        kept.append(text[last:starts[a]])
        last = starts[b]
    return b"".join([*kept, text[last:]])

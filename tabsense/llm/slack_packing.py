"""Packing documents into fixed-length sequences with minimum bin slack.

Each sequence starts with the longest piece at hand. A subset-sum over the
multiset of remaining lengths, kept as the bits of one integer, then finds the
counts of lengths that fill the rest of the sequence closest to capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import ID_BYTES, WordIds, ship_tokenizer
from .words import slices, utf8

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def fill(room: int, lengths: list[int], counts: dict[int, int]) -> list[tuple[int, int]]:
    """The (length, count) pairs whose sum comes closest to ``room`` without passing it.

    ``lengths`` are the keys of ``counts`` in ascending order. Bit i of
    ``reach`` says that some multiset sums to i; the bits before each length
    was added are kept, from which the counts are traced back.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        steps.append((length, reach))
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            reach |= (reach << length * take) & mask
            left -= take
            take *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        count = 0
        while not before >> total & 1:
            total -= length
            count += 1
        if count:
            chosen.append((length, count))
    return chosen


class Pool:
    """Pieces that wait for a sequence, by length."""

    def __init__(self):
        self.pieces: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        if length not in self.counts:
            insort(self.lengths, length)
            self.counts[length], self.pieces[length] = 0, []
        self.counts[length] += 1
        self.pieces[length].append(piece)
        self.tokens += length

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.tokens -= length
        piece = self.pieces[length].pop()
        if not self.counts[length]:
            del self.counts[length], self.pieces[length]
            del self.lengths[bisect_left(self.lengths, length)]
        return piece

    def sequence(self, capacity: int) -> list[tuple]:
        """The longest piece, those that fill the rest best, and the start of another where they leave a gap."""
        row = [self.take(self.lengths[-1])]
        room = capacity - len(row[0][2]) // ID_BYTES
        for length, n in fill(room, self.lengths, self.counts):
            row += [self.take(length) for _ in range(n)]
            room -= length * n
        if room:
            doc_id, start, ids, total = self.take(self.lengths[-1])
            row.append((doc_id, start, ids[:room * ID_BYTES], total))
            self.add((doc_id, start + room, ids[room * ID_BYTES:], total))
        return row


def cut(doc_id: int, ids: bytes, capacity: int) -> Iterator[tuple]:
    """(doc_id, start, ids, doc_tokens) pieces of at most ``capacity`` ids."""
    for at in range(0, len(ids), capacity * ID_BYTES):
        yield doc_id, at // ID_BYTES, ids[at:at + capacity * ID_BYTES], len(ids) // ID_BYTES


def remainder(pool: Pool) -> Iterator[list[tuple]]:
    """Less than one sequence, cut into sequences whose lengths are powers of two and so need no padding."""
    row, room = [], 1 << pool.tokens.bit_length() - 1 if pool.tokens else 0
    left = pool.tokens
    while pool.tokens:
        doc_id, start, ids, total = pool.take(pool.lengths[-1])
        while ids:
            part = ids[:room * ID_BYTES]
            row.append((doc_id, start, part, total))
            taken = len(part) // ID_BYTES
            start, ids, room, left = start + taken, ids[len(part):], room - taken, left - taken
            if not room:
                yield row
                row, room = [], 1 << left.bit_length() - 1 if left else 0


def pack(pieces: Iterator[tuple], capacity: int, window: int) -> Iterator[list[tuple]]:
    """Sequences of pieces. ``window`` ids are held while there are more to come, for a choice of lengths."""
    pool = Pool()
    for piece in pieces:
        pool.add(piece)
        if pool.tokens >= window:
            while pool.tokens > window // 2:
                yield pool.sequence(capacity)
    while pool.tokens >= capacity:
        yield pool.sequence(capacity)
    yield from remainder(pool)


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None,
                   window: int = 2_000_000) -> DataFrame:
    """Pack whole texts (columns ``doc_id`` and ``text``) into sequences of at most ``capacity`` token ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document
    before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Each document ends in
    ``end_id``; a null or empty text is that id alone. Documents are cut if they
    are longer than a sequence, fill a gap that no whole ones fill, or come last
    in a task, whose last sequences are powers of two long. So none needs padding.
    Repeated rows are packed as often as they come; other columns are ignored;
    an empty table gives no rows.

    Each task packs the rows it reads, so no text is shuffled, and holds
    ``window`` ids at most besides the batch it works on.
    """
    definition = ship_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition.value)
        number = TaskContext.get().partitionId() << 40

        def pieces() -> Iterator[tuple]:
            for batch in slices(batches):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                    yield from cut(doc_id, words.of_text(text, end_id), capacity)

        rows: list[tuple] = []
        for sequence in pack(pieces(), capacity, window):
            offset = 0
            for piece in sequence:
                rows.append((*piece, number, offset))
                offset += len(piece[2]) // ID_BYTES
            number += 1
            if len(rows) >= 2000:
                yield to_batch(rows)
                rows = []
        if rows:
            yield to_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW)], schema=ARROW)


def read_ids(ids: bytes) -> np.ndarray:
    """The ids of a piece as numbers."""
    return np.frombuffer(ids, "<u4")

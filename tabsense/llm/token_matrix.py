"""Training sequences as rows of a token-id matrix, packed best-fit decreasing.

Pieces are placed longest first, each into the open sequence with the least
room that still takes it. A segment tree over the room left, whose leaves count
the open sequences, finds that sequence in a dozen steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .slack_packing import cut
from .tokens import ID_BYTES, WordIds, ship_tokenizer
from .words import slices, utf8

SCHEMA = ("sequence_id long, n_tokens int, ids binary, cumulative_lengths array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_starts array<long>")
ARROW = pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.binary()),
                   ("cumulative_lengths", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())),
                   ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))])


class RoomTree:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: dict[int, list[int]] = {}

    def put(self, room: int, sequence: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = self.size + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.size + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence."""
    tree, sequences = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take_tightest(lengths[i])
        room, sequence = found or (capacity, len(sequences))
        if found is None:
            sequences.append([])
        sequences[sequence].append(i)
        if room > lengths[i]:
            tree.put(room - lengths[i], sequence)
    return sequences


def token_matrix(docs: DataFrame, capacity: int = 4096, end_id: int = 2, pad_id: int = 0,
                 tokenizer: str | None = None, window: int = 4_000_000) -> DataFrame:
    """Pack whole texts (columns ``doc_id`` and ``text``) into rows of ``capacity`` token ids.

    Returns one row per sequence: ``ids`` (``capacity`` little-endian unsigned
    32-bit ids, padded with ``pad_id``), ``n_tokens`` before the padding,
    ``cumulative_lengths`` of its segments from 0, ``position_resets`` (offsets
    at which positions start again from 0), and for each segment its document
    and how many of that document's ids come before it. Documents longer than
    a sequence are split and lose nothing. A null or empty text is ``end_id``
    alone; repeated rows are packed as often as they come; other columns are
    ignored; an empty table gives no rows.

    Each task packs the rows it reads in windows of ``window`` ids. Sequences
    that a window leaves less than 99 % full go into the next one.
    """
    definition = ship_tokenizer(docs.sparkSession, tokenizer)
    enough = capacity * 99 // 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition.value)
        number = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pieces, held, number
            rows, left = [], []
            lengths = [len(p[2]) // ID_BYTES for p in pieces]
            sequences = best_fit(lengths, capacity)
            loose = sum(total for s in sequences if (total := sum(lengths[i] for i in s)) < enough)
            last = last or loose > window // 2  # lengths that don't fit together better
            for sequence in sequences:
                own = [pieces[i] for i in sequence]
                ends = [0]
                for p in own:
                    ends.append(ends[-1] + len(p[2]) // ID_BYTES)
                if ends[-1] < enough and not last:
                    left += own
                    continue
                ids = b"".join(p[2] for p in own) + pad_id.to_bytes(ID_BYTES, "little") * (capacity - ends[-1])
                rows.append((number, ends[-1], ids, ends, ends[:-1], [p[0] for p in own], [p[1] for p in own]))
                number += 1
            pieces, held = left, sum(len(p[2]) for p in left) // ID_BYTES
            for at in range(0, len(rows), 500):
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 500]), ARROW)],
                                      schema=ARROW)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                for piece in cut(doc_id, words.of_text(text, end_id), capacity):
                    pieces.append(piece)
                    held += len(piece[2]) // ID_BYTES
                if held >= window:
                    yield from packed(last=False)
        yield from packed(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)

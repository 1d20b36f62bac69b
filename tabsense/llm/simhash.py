"""Near copies by SimHash fingerprints, found with pigeonring filtering.

A 64-bit fingerprint is a ring of four 16-bit segments. If two differ in at
most three bits, then from some segment on, every chain of 1, 2, 3 and 4
consecutive segments stays within its share of the three bits: 0, 1, 2 and 3.
Fingerprints are first brought together by 32 bits that such a chain leaves
equal, then pruned by their chains, and only then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .components import connected_components, saved
from .words import slices, utf8

SEED = 42
SEGMENT = 16
RING = 4
MOST_BITS = 3  # the keys below find every pair up to this distance
BLOCK = 1000  # fingerprints that are compared with each other in one go


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a whole text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()  # lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(``doc_id``, ``fingerprint``) of each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            found = pa.array([fingerprint(t, shingle) for t in utf8(batch, "text")], pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": found})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def chain_keys(fingerprint: Column) -> Column:
    """The 20 keys of a fingerprint: for each start in the ring, 32 bits that a chain from there may leave equal.

    The first segment is equal. The second holds one difference at most: it
    is equal too, or one half of it is, and then so is a half of the third.
    Each key names its start and choice, so that only like keys meet.
    """
    def bits(at: int, n: int) -> Column:
        return F.shiftrightunsigned(fingerprint, 64 - at % 64 - n).bitwiseAND(F.lit((1 << n) - 1))

    keys = []
    for start in range(0, 64, SEGMENT):
        first = F.shiftleft(bits(start, SEGMENT), 16)
        second, third = start + SEGMENT, start + 2 * SEGMENT
        choices = [bits(second, SEGMENT)] + [F.shiftleft(bits(second + a, 8), 8).bitwiseOR(bits(third + b, 8))
                                             for a in (0, 8) for b in (0, 8)]
        keys += [first.bitwiseOR(rest).bitwiseOR(F.lit((len(keys) + i) << 32)) for i, rest in enumerate(choices)]
    return F.array(*keys)


def near(one: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
    """Which of ``others`` lie within ``most`` bits of ``one``: chains first, then the full distance."""
    apart = one ^ others
    per_segment = np.stack([np.bitwise_count(apart >> np.uint64(48 - SEGMENT * i) & np.uint64(0xFFFF)) for i in range(RING)])
    alive, total = np.ones((RING, len(others)), bool), np.zeros((RING, len(others)), np.uint8)
    for length in range(1, RING):
        total = total + np.roll(per_segment, 1 - length, axis=0)
        alive &= total <= length * most // RING
    found = np.flatnonzero(alive.any(0))
    return found[np.bitwise_count(apart[found]) <= most]


def links(values: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """For distinct fingerprints, links that join exactly those which a series of near pairs joins; fewer than there are values."""
    waiting = np.sort(values)
    while len(waiting):
        root, reached, waiting = waiting[0], [waiting[0]], waiting[1:]
        while reached and len(waiting):
            found = near(reached.pop(), waiting, most)
            if len(found):
                reached.extend(waiting[found])
                yield from ((root, v) for v in waiting[found])
                waiting = np.delete(waiting, found)


def near_copies(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Group whole texts (columns ``doc_id`` and ``text``) whose fingerprints link at ``most_bits`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` reachable by links. Letters A-Z
    are lower-cased; texts shorter than a shingle are one shingle; null texts
    and texts without words have fingerprint 0, which links like any other.
    Other columns are ignored; an empty table gives no rows.

    Equal fingerprints are one from the start. Keys that only one fingerprint
    has are dropped; a key that many have is dealt out as pairs of blocks, so
    that no task holds more than two blocks, and each task returns a spanning
    set of links, never all pairs.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the keys find pairs up to {MOST_BITS} differing bits")
    of_docs = saved(fingerprints(docs, shingle))
    distinct = of_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    keyed = distinct.select("fingerprint", F.explode(chain_keys(F.col("fingerprint"))).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    groups = (keyed.join(shared, "key")
              .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .groupBy("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
              .agg(F.array_sort(F.collect_set("fingerprint")).alias("members")).where(F.size("members") > 1)
              .select("members").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for members in batch.column("members")
                     for link in links(np.array(members.values, np.int64).view(np.uint64), most_bits)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": ends[:, 0].copy(), "b": ends[:, 1].copy()})

    roots = connected_components(groups.mapInArrow(run, "a long, b long"))
    roots = roots.select(F.col("node").alias("fingerprint"), "root")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (of_docs.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))

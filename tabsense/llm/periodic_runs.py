"""Finding every run of repeated words in a text, and keeping one period of each.

A run is a stretch of words that are identical a fixed distance, its period,
apart. Inside a run, equal windows lie one period apart and so do their
minimizers. So for each scale of periods, windows of that size give their
minimizer, pairs of equal minimizers at a fitting distance are seeds, and each
seed is extended in both directions as far as the words agree. Periods that are
too short for windows are found by comparing all words with those a few places on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .words import fingerprints, portions, sliding_least, utf8

SHORTEST = 12  # words in a run
SHORT_PERIODS = 8  # periods below this are found by direct comparison
BATCH_BYTES = 2_000_000


def _longer(prints: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the words at ``a`` agree with those at ``b`` > ``a``: up to where, and back from where."""
    right, left = a.copy(), a.copy()
    shift = b - a
    for level in range(len(prints) - 1, -1, -1):
        blocks, size = prints[level], 1 << level
        last = len(blocks) - 1  # a stretch that would go beyond the end agrees with none
        same = blocks[np.minimum(right, last)] == blocks[np.minimum(right + shift, last)]
        right += np.where(same & (right + shift <= last), size, 0)
        at = np.maximum(left - size, 0)
        left -= np.where((left >= size) & (blocks[at] == blocks[np.minimum(at + shift, last)]), size, 0)
    return left, right + shift


def _seeds(grams: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places of equal minimizers, ``period`` to twice that apart; ``grams``: fingerprints of ``period`` / 2 words.

    Where a gram follows itself closely and evenly, the text has a shorter
    period there. Pairs inside two such rows are the same as those one step on,
    so only pairs with the end of a row are taken.
    """
    places = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    least = sliding_least(grams & ~low | places, period // 2) & low
    picked = least[np.concatenate([[True], least[1:] != least[:-1]])].astype(np.int64)
    order = np.argsort(grams[picked], kind="stable")
    place, gram = picked[order], grams[picked[order]]
    new = np.concatenate([[True], gram[1:] != gram[:-1]])
    group = new.cumsum() - 1
    key = group * (4 * len(grams) + 4 * period) + place  # places of other groups are out of reach
    step = np.diff(key, append=key[-1] + 4 * len(grams) + 4 * period)
    smallest = np.minimum.reduceat(step, np.flatnonzero(new))[group]
    ends = np.flatnonzero((step > period // 4) | (step != smallest))
    pairs = []
    for low_end, high_end, forward in ((period, 2 * period, True), (1 - 2 * period, 1 - period, False)):
        first = np.searchsorted(key, key[ends] + low_end)
        count = np.searchsorted(key, key[ends] + high_end) - first
        one = np.repeat(ends, count)
        other = np.repeat(first - np.concatenate([[0], count.cumsum()[:-1]]), count) + np.arange(count.sum())
        pairs.append((place[one], place[other]) if forward else (place[other], place[one]))
    return np.concatenate([pairs[0][0], pairs[1][0]]), np.concatenate([pairs[0][1], pairs[1][1]])


def find_runs(words: np.ndarray, sizes: list[int], shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of at least ``shortest`` words and two periods, in order.

    ``words`` holds numbers for the words of several texts, longest text first,
    with a number of its own after each text; ``sizes`` are the texts' lengths.
    """
    found = [np.zeros((3, 0), np.int64)]
    for period in range(1, min(SHORT_PERIODS, len(words))):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words[period:] == words[:-period], [False]])))
        found.append(np.stack([edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)]))
    longest = max(sizes, default=0)
    prints = fingerprints(words.astype(np.uint64), longest)
    ends = np.cumsum(np.array(sizes, np.int64) + 1)
    period = SHORT_PERIODS
    while 2 * period <= longest:
        reach = ends[np.count_nonzero(np.array(sizes) >= 2 * period) - 1]
        a, b = _seeds(prints[(period // 2).bit_length() - 1][:reach], period)
        if len(a):
            start, end = _longer(prints, a, b)
            found.append(np.unique(np.stack([start, end, b - a]), axis=1))
        period *= 2
    start, end, period = np.concatenate(found, axis=1)
    enough = end - start >= np.maximum(shortest, 2 * period)
    start, end, period = start[enough], end[enough], period[enough]
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # The same stretch also agrees at multiples of its period.
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with the runs of each whole ``text`` and what is left when each keeps only its first period.

    New columns, which replace any of the same name: ``n_words``; ``runs``, a
    list of (``start``, ``length``, ``period``) in words, by start and then period;
    and ``collapsed``, the remaining words joined by one space. A run has at least
    ``shortest`` words and two periods, and no neighbouring word continues it.
    Runs may overlap. Null and empty texts have no words, no runs and an
    empty ``collapsed``. Repeated rows get the same answer each.
    """
    docs = docs.drop("n_words", "runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", BATCH_BYTES):
            texts = [(text or b"").split() for text in utf8(batch, "text")]
            order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
            sizes = [len(texts[i]) for i in order]
            flat = pa.array([word for i in order for word in texts[i]], pa.large_binary()).dictionary_encode()
            numbers = flat.indices.to_numpy()
            begins = np.concatenate([[0], np.cumsum(sizes)])
            words = np.insert(numbers.astype(np.int64), begins[1:], len(flat.dictionary) + np.arange(len(sizes)))
            start, end, period = find_runs(words, sizes, shortest)
            begins += np.arange(len(begins))  # with one number after each text
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, start + period, 1)
            np.add.at(gone, end, -1)
            kept = gone.cumsum() == 0
            bounds = np.searchsorted(start, begins)
            collapsed: list[bytes] = [b""] * len(texts)
            place = np.zeros(len(texts), np.int64)
            for n, i in enumerate(order):
                place[i] = n
                own = texts[i]
                if bounds[n] < bounds[n + 1]:
                    own = compress(own, kept[begins[n]:begins[n] + sizes[n]].tolist())
                collapsed[i] = b" ".join(own)
            counts = np.diff(bounds)[place]
            take = np.repeat(bounds[place] - np.concatenate([[0], counts.cumsum()[:-1]]), counts) + np.arange(counts.sum())
            begin = np.repeat(begins[place], counts)
            spans = pa.StructArray.from_arrays([pa.array(start[take] - begin), pa.array((end - start)[take]), pa.array(period[take])],
                                               ["start", "length", "period"])
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["n_words"] = pa.array([len(text) for text in texts], pa.int64())
            columns["runs"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], counts.cumsum()]).astype(np.int32)), spans)
            columns["collapsed"] = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.record_batch(columns)

    runs = F.expr("cast(null as array<struct<start: long, length: long, period: long>>)")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "runs": runs, "collapsed": F.lit("")}).schema
    return docs.mapInArrow(run, schema)

"""Mining collocations: phrases whose words occur together far more often than apart.

Words get numbers by frequency. The number line is cut into bands of about equal
weight, and pairs of neighbouring words fall into tiles, one for each pair of
bands. A tile with few cells is counted in an array with a counter for each
cell; a wide one by sorting its cells. The frequent pairs of a tile are then
numbered by frequency themselves and counted with the words that follow them,
which gives the phrases of three words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import stored
from .words import utf8

BREAK = b"."
PLAIN = bytes(BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
BLOCK_WORDS = 500_000  # in one stored block of text
TILE_WORDS = 2_000_000  # that a tile stands for, on average
LEAST_BANDS = 16
DENSE_CELLS = 1 << 22  # up to so many cells, a tile has a counter for each


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 as bytes, as few for each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int64) if count else np.zeros(0, np.int64)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts of one language in blocks: the distinct words, their counts, and the text as places in that list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in waiting.items():
                coded = pa.array(words, pa.binary()).dictionary_encode()
                places = coded.indices.to_numpy()
                counts = np.bincount(places, minlength=len(coded.dictionary))
                yield pa.record_batch({"lang": [lang], "words": pa.array([coded.dictionary.cast(pa.string())], pa.list_(pa.string())),
                                       "counts": pa.array([counts], pa.list_(pa.int64())), "text": pa.array([_packed(places)], pa.binary())})

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch, "text")):
                words = (text or b"").lower().translate(PLAIN).replace(BREAK, b" . ").split()
                if words:
                    own = waiting.setdefault(lang, [])
                    own += words
                    own.append(BREAK)
                    size += len(words) + 1
                if size >= BLOCK_WORDS:
                    yield from flush()
                    waiting, size = {}, 0
        yield from flush()

    blocks = docs.mapInArrow(run, "lang string, words array<string>, counts array<long>, text binary")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with ``id``, their place by frequency from 0, over all languages.

    They are sorted over all tasks; each task's share is numbered from the sum of those before.
    """
    place = F.monotonically_increasing_id()  # the task's number above 33 bits for that of the row
    rows = stored(words.orderBy(F.desc("n"), "lang", "word").withColumn("place", place), "words-by-frequency")
    share = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in rows.groupBy(share.alias("share")).count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).tolist()
    starts = rows.sparkSession.createDataFrame([(s, b) for (s, _), b in zip(sizes, before)], "share long, before long")
    return (rows.withColumn("share", share).join(F.broadcast(starts), "share")
            .select("lang", "word", "n", (F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias("id")))


def _bands(words: DataFrame) -> np.ndarray:
    """Where bands of words with about equal weight start, and the end of the last one.

    Read off a histogram with a few rows for each power of two of the frequency.
    """
    step = F.floor(F.log2("n") * 8)
    rows = sorted(words.groupBy(step.alias("step")).agg(F.count("*"), F.sum("n")).collect(), reverse=True)
    places = np.concatenate([[0], np.cumsum([r[1] for r in rows])])
    weights = np.concatenate([[0], np.cumsum([r[2] for r in rows])]).astype(float)
    bands = max(LEAST_BANDS, math.ceil(math.sqrt(weights[-1] / TILE_WORDS)))
    return np.unique(np.interp(np.linspace(0, weights[-1], bands + 1), weights, places).round().astype(np.int64))


def counted(cells: np.ndarray, n: np.ndarray, size: int, dense_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``cells`` (numbers below ``size``), ascending, and the sums of their ``n``."""
    if size <= dense_cells:
        sums = np.bincount(cells, n, size).astype(np.int64)  # exact below 2 ** 53
        found = np.flatnonzero(sums)
        return found, sums[found]
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])[:len(cells)])
    return cells[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def _followed_pairs(blocks: DataFrame, words: DataFrame, bands: np.ndarray) -> DataFrame:
    """For each block and tile: the pairs of frequent words there with the word that follows (0: none), and their counts.

    ``next`` is the following word's number plus 1. ``part`` deals the blocks of a tile out to several tasks.
    """
    listed = blocks.select("block", "lang", F.posexplode("words").alias("place", "word"))
    known = (listed.join(words.select("lang", "word", "id"), ["lang", "word"])
             .groupBy("block").agg(F.collect_list("place").alias("places"), F.collect_list("id").alias("ids")))
    parts = math.isqrt(blocks.count()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            size = row.column("size")[0].as_py()
            places, ids = (row.column(c).flatten().to_numpy() for c in ("places", "ids"))
            number = np.zeros(size, np.int64)  # of each word of the block, from 1; 0: a rare word or a break
            order = np.argsort(ids)
            number[places[order]] = np.arange(1, len(ids) + 1)
            text = number[np.frombuffer(row.column("text")[0].as_py(), np.min_scalar_type(size - 1))]
            text = np.concatenate([text, [0, 0]])
            both = np.flatnonzero((text[:-2] > 0) & (text[1:-1] > 0))
            triples = np.stack([text[both + i] for i in range(3)])
            triples = triples[:, np.lexsort(triples)]
            starts = np.flatnonzero(np.concatenate([[True], (triples[:, 1:] != triples[:, :-1]).any(0)])[:len(both)])
            n = np.diff(starts, append=len(both))
            left, right, after = np.concatenate([[-1], ids[order]])[triples[:, starts]]
            row_band, column_band = (np.searchsorted(bands, x, "right") - 1 for x in (left, right))
            tile = row_band * len(bands) + column_band
            cell = (left - bands[row_band]) * np.diff(bands)[column_band] + right - bands[column_band]
            order = np.argsort(tile, kind="stable")
            tile, cell, after, n = tile[order], cell[order], after[order], n[order]
            starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]])[:len(tile)])
            yield _tiles(tile[starts], [(cell[a:b], after[a:b] + 1, n[a:b]) for a, b in zip(starts, np.append(starts[1:], len(tile)))],
                         row.column("part")[0].as_py())

    part = F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part")
    return (blocks.select("block", "text", F.size("words").alias("size"), part).join(known, "block").drop("block")
            .mapInArrow(run, TILES))


TILES = "tile long, part int, size long, cells binary, next binary, n binary"


def _tiles(tiles, entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]], part: int) -> pa.RecordBatch:
    packed = [pa.array([_packed(e[i]) for e in entries], pa.binary()) for i in range(3)]
    return pa.record_batch([pa.array(tiles, pa.int64()), pa.array([part] * len(entries), pa.int32()),
                            pa.array([len(e[0]) for e in entries], pa.int64()), *packed], names=["tile", "part", "size", "cells", "next", "n"])


def _merged(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The entries of each group of rows, which come in order of ``key``, with equal ones added up whenever they have doubled."""
    def add_up(entries: list[tuple]) -> tuple:
        cells, after, n = (np.concatenate(x) for x in zip(*entries))
        order = np.lexsort([after, cells])
        cells, after, n = cells[order], after[order], n[order]
        starts = np.flatnonzero(np.concatenate([[True], (cells[1:] != cells[:-1]) | (after[1:] != after[:-1])])[:len(cells)])
        return cells[starts], after[starts], np.add.reduceat(n, starts) if len(starts) else n

    current, entries, size, settled = None, [], 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            group = tuple(row[k] for k in key)
            if group != current:
                if entries:
                    yield current, add_up(entries)
                current, entries, size, settled = group, [], 0, 1_000_000
            entries.append(tuple(_unpacked(row[c], row["size"]) for c in ("cells", "next", "n")))
            size += row["size"]
            if size > 2 * settled:
                entries = [add_up(entries)]
                size = settled = len(entries[0][0])
                settled = max(settled, 1_000_000)
    if entries:
        yield current, add_up(entries)


def _frequent_phrases(tiles: DataFrame, bands: np.ndarray, least: int, dense_cells: int) -> DataFrame:
    """(``left``, ``right``, ``after``, ``n``) of the pairs of words (``after``: null) and triples found ``least`` times or more."""
    words, widths = int(bands[-1]), np.diff(bands)

    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tile, part), entries in _merged(batches, ["tile", "part"]):
            yield _tiles([tile], [entries], part)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tile,), (cells, after, n) in _merged(batches, ["tile"]):
            row, column = divmod(tile, len(bands))
            pairs, a = counted(cells, n, int(widths[row] * widths[column]), dense_cells)
            often = a >= least
            pairs, a = pairs[often], a[often]
            order = np.argsort(-a, kind="stable")
            rank = np.zeros(len(pairs), np.int64)
            rank[order] = np.arange(len(pairs))
            at = np.searchsorted(pairs, cells)
            at[at == len(pairs)] = 0
            known = (pairs[at] == cells) & (after > 0) if len(pairs) else np.zeros(len(cells), bool)
            triples, b = counted(rank[at[known]] * words + after[known] - 1, n[known], len(pairs) * words, dense_cells)
            often = b >= least
            triples, b = triples[often], b[often]
            first = pairs[order[triples // max(words, 1)]]
            both = np.concatenate([pairs, first])
            yield pa.record_batch({
                "left": bands[row] + both // widths[column], "right": bands[column] + both % widths[column],
                "after": pa.array(np.concatenate([np.zeros(len(pairs), np.int64), triples % max(words, 1)]),
                                  mask=np.arange(len(both)) < len(pairs)),
                "n": np.concatenate([a, b])})

    sums = tiles.repartition("tile", "part").sortWithinPartitions("tile", "part").mapInArrow(part_sums, TILES)
    return sums.repartition("tile").sortWithinPartitions("tile").mapInArrow(phrases, "left long, right long, after long, n long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)), exactly, for counts up to 10 ** 15."""
    a, left, right = (x.cast("decimal(15, 0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7, 0)"), left * right)


def collocations(docs: DataFrame, least: int = 10, cover_percent: int = 50, dense_cells: int = DENSE_CELLS) -> DataFrame:
    """Phrases of two and three words that occur ``least`` times or more in their language, with a score for how they stick together.

    Needs ``text`` and ``lang`` (null: ``und``). Texts are lower-cased (A-Z) and cut at
    ``.,;:!?`` and line breaks; no phrase crosses a cut. A phrase is cut into two parts
    where that gives the lowest score, ties at the first place: ``l`` and
    ``r`` count the parts, ``a`` the phrase, ``n`` all words of the language, and the score is
    floor(1,000,000 a² / (l r)). A pair within a triple that makes up ``cover_percent`` of
    its occurrences or more is left out. Null and empty texts have no words;
    repeated rows count each time; other columns are ignored. Tiles of up to
    ``dense_cells`` cells are counted with a counter for each cell.
    """
    blocks = _blocks(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"))
    counts = (blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).where(F.col("words") != BREAK.decode())
              .groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n")))
    counts = stored(counts, "word-counts")
    words = stored(_numbered(counts.where(F.col("n") >= least)), "numbered-words")
    bands = _bands(words)
    if len(bands) < 2:
        bands = np.array([0, 1])
    found = stored(_frequent_phrases(_followed_pairs(blocks, words, bands), bands, least, dense_cells), "frequent-phrases")

    def word(name: str) -> DataFrame:
        return words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    pairs, triples = found.where("after IS NULL").drop("after"), found.where("after IS NOT NULL")
    within = (triples.select(F.inline(F.array(F.struct("left", "right", "n"), F.struct(F.col("right").alias("left"), F.col("after").alias("right"), "n"))))
              .groupBy("left", "right").agg(F.max("n").alias("longer")))
    two = (pairs.join(within, ["left", "right"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {cover_percent} * n"))
           .join(word("left"), "left").join(word("right"), "right")
           .select(F.col("left").alias("id"), F.concat_ws(" ", "left_word", "right_word").alias("phrase"), F.col("n").alias("a"),
                   F.struct(_score(F.col("n"), F.col("left_n"), F.col("right_n")).alias("score"), F.lit(1).alias("cut"),
                            F.col("left_n").alias("l"), F.col("right_n").alias("r")).alias("best")))
    first, last = pairs.withColumnRenamed("n", "first_n"), pairs.select(F.col("left").alias("right"), F.col("right").alias("after"), F.col("n").alias("last_n"))
    cuts = [F.struct(_score(F.col("n"), F.col(x), F.col(y)).alias("score"), F.lit(cut).alias("cut"), F.col(x).alias("l"), F.col(y).alias("r"))
            for cut, x, y in ((1, "left_n", "last_n"), (2, "first_n", "after_n"))]
    three = (triples.join(first, ["left", "right"]).join(last, ["right", "after"]).join(word("left"), "left").join(word("right"), "right")
             .join(word("after"), "after")
             .select(F.col("left").alias("id"), F.concat_ws(" ", "left_word", "right_word", "after_word").alias("phrase"), F.col("n").alias("a"),
                     F.array_min(F.array(*cuts)).alias("best")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return (two.unionByName(three).join(words.select("id", "lang"), "id").join(totals, "lang")
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def top_collocations(docs: DataFrame, most: int = 2000, **how) -> DataFrame:
    """The ``most`` best ``collocations`` of each language, with their ``rank``: by score, then by count, then by phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(docs, **how).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters, by rank. A
document's language is the one from whose profile its own is least out of
place: the sum, over the document's n-grams, of the differences of rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .words import slices

UNDETERMINED = "und"
BLANK = 1  # stands for the end of a word in the number of an n-gram; 0 would make " a" the same as "a"
PARTS = 1_000_000  # that texts are dealt into by hash, to choose a share of them


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text, as numbers in ascending order, and their counts.

    Words are bounded by a blank, which n-grams may begin or end with.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.zeros(len(points) + 2, np.int64)
    padded[1:-1] = np.where(letter, points, 0)
    padded = padded[np.concatenate([[True], (padded[1:] != 0) | (padded[:-1] != 0)])]  # one blank between words
    inside = padded[1:-1] != 0
    padded[padded == 0] = BLANK
    first, middle, last = padded[:-2], padded[1:-1], padded[2:]
    grams = np.concatenate([middle[inside], (padded[:-1] << 21 | padded[1:]), (first << 42 | middle << 21 | last)[inside]])
    grams.sort()
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.diff(starts, append=len(grams))


def by_rank(grams: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` most frequent n-grams, ties in the order given."""
    return grams[np.argsort(-counts, kind="stable")[:most]]


@dataclass
class Profiles:
    """Ranks of n-grams in each language's profile; ``missing`` where a profile lacks one."""

    languages: list[str]
    grams: np.ndarray  # ascending
    ranks: np.ndarray  # n-grams x languages
    missing: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language (ties: first by name) and 1 minus its mean distance as a share of the largest."""
        own = by_rank(*ngrams(text), self.missing)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.missing)
        out_of_place = np.where(ranks < self.missing, np.abs(ranks - np.arange(len(own))[:, None]), self.missing).sum(0)
        best = int(out_of_place.argmin())
        return self.languages[best], 1 - float(out_of_place[best]) / (self.missing * len(own))


def learn_profiles(labelled: DataFrame, size: int = 400, rows_per_language: int = 20_000,
                   most_languages: int = 10_000) -> Profiles:
    """Learn a profile of ``size`` n-grams for each value of ``lang`` from whole texts (``text``).

    Each language is learned from about ``rows_per_language`` of its rows,
    chosen by a hash of the text; all, if it has fewer. Rows of the text with the
    smallest hash are always among them, so no language is left out. Rows with a
    null ``lang`` or ``text`` teach nothing. The profiles are held in memory, so more
    than ``most_languages`` are an error.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS))
    languages = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min(part).alias("least")).limit(most_languages + 1).collect()
    if len(languages) > most_languages:
        raise ValueError(f"column lang has more than most_languages={most_languages} values")
    if not languages:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64), size)
    upto = [(r["lang"], max(r["least"], int(PARTS * min(1.0, rows_per_language / r["n"])) - 1)) for r in languages]
    chosen = (labelled.join(F.broadcast(labelled.sparkSession.createDataFrame(upto, "lang string, upto long")), "lang")
              .where(part <= F.col("upto")).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                grams, counts = ngrams("\n".join(own))
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).collect())
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    for r in top:
        ranks[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["rank"] - 1
    return Profiles(languages, grams, ranks, size)


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from column ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0. Repeated rows
    get the same answer each; columns of ``docs`` named like the new ones are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("_found")).select(*kept, "_found.*")


def held_out(key: Column, parts: int = 3) -> Column:
    """True for the rows kept from learning: one part of ``parts``, by the CRC-32 of the key's text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == 1, F.lit(False))

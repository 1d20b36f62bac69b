"""Periodic runs against a plain search over all periods; all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsense.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, shortest=12):
    """(start, period, end) of all runs, by comparing the words with those of every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end) for (start, end), period in found.items())


def made_up_words(rng, size):
    """Random words, one long period, nearly periodic parts, and a Fibonacci word, which is full of runs."""
    kind = rng.randrange(6)
    if kind < 2:
        return [rng.randrange((2, 50)[kind]) for _ in range(size)]
    if kind == 2:
        part = [rng.randrange(3) for _ in range(rng.randrange(1, max(2, size // 3)))]
        return ([rng.randrange(9) for _ in range(rng.randrange(size // 4 + 1))] + part * size)[:size]
    if kind == 3:
        a, b = [0], [0, 1]
        while len(b) < size:
            a, b = b, b + a
        return b[:size]
    words, part = [], [rng.randrange(2) for _ in range(rng.randrange(1, 6))]
    while len(words) < size:
        words += part * rng.randrange(3, 30) + (part[:rng.randrange(len(part) + 1)] if kind == 4 else [rng.randrange(2, 4)])
    return words[:size]


def test_all_runs_are_found():
    rng = random.Random(3)
    for _ in range(150):
        texts = sorted((made_up_words(rng, rng.choice([0, 1, 5, 12, 30, 100, 300, 500])) for _ in range(3)), key=len, reverse=True)
        flat, want = [], []
        for n, text in enumerate(texts):
            want += [(start + len(flat), period, end + len(flat)) for start, period, end in plain_runs(text)]
            flat += [*text, 1000 + n]
        start, end, period = find_runs(np.array(flat), [len(t) for t in texts])
        assert list(zip(start.tolist(), period.tolist(), end.tolist())) == want


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [" ".join(f"w{n}" for n in made_up_words(rng, size)) for size in (0, 3, 12, 40, 200, 400, 2000) for _ in range(3)]
    texts += [None, "", " \n\t", "a " * 9000, "é  " * 13, "x" * 50_000, "no repeats here at all", texts[10]]
    return [(n, text, "clash") for n, text in enumerate(texts)] + [(5, texts[5], "clash"), (None, "b " * 12, None)]


def test_runs_of_texts_and_what_is_left(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        words = (row["text"] or "").encode().split()
        want = plain_runs(words) if len(words) < 5000 else [(0, 1, len(words))]
        assert row["n_words"] == len(words)
        assert [(r["start"], r["period"], r["start"] + r["length"]) for r in row["runs"]] == want
        gone = {i for start, period, end in want for i in range(start + period, end)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).where(F.col("n_words") >= 0).count() == 0

"""Collocations against a plain count of all phrases; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabsense.llm import collocations as mining


def plain_collocations(rows, least, cover=50):
    """(lang, phrase, a, l, r, n, score) by counting every phrase of every text."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        for p, a in often.items():
            if len(p) == 2 and 100 * longer[p] >= cover * a:
                continue
            score, _, left, right = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((lang, " ".join(p), a, left, right, totals[lang], score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"w{n}" for n in range(60)] + ["New", "YORK", "City", "é", "Ä", "x y"]
    weights = [1 / (n + 1) for n in range(len(words))]
    found = []
    for n in range(160):
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"] if rng.random() < .3 else [" "])
                       for w in rng.choices(words, weights, k=rng.choice([0, 1, 2, 30, 200])))
        found.append((["en", "fr", None][n % 3], text + rng.choice(["", " new york city"])))
    return found + [("en", None), ("en", ""), (None, "..!"), ("de", "once only"), ("en", "z" * 70_000), found[5], found[5]]


@pytest.mark.parametrize("dense, block", [(1 << 22, 500_000), (20, 700)])
def test_phrases_and_scores(spark, rows, monkeypatch, dense, block):
    monkeypatch.setattr(mining, "BLOCK_WORDS", block)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    want = plain_collocations(rows, 10)
    assert len(want) > 80
    assert sorted(tuple(r) for r in mining.collocations(docs, dense_cells=dense).collect()) == sorted(want)
    want.sort(key=lambda p: (p[0], -p[6], -p[2], p[1].encode()))
    top = [tuple(r) for r in mining.top_collocations(docs, most=5).orderBy("lang", "rank").collect()]
    by_lang = defaultdict(list)
    for lang, phrase, a, left, right, n, score in want:
        by_lang[lang].append((lang, len(by_lang[lang]) + 1, phrase, a, left, right, n, score))
    assert top == [row for own in by_lang.values() for row in own[:5]]


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012, 223_456_789_013, 323_456_789_014
    found = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert found.select(mining._score(found.a, found.l, found.r)).first()[0] == 1_000_000 * a * a // (left * right)


def test_both_ways_of_counting_agree():
    rng = np.random.default_rng(1)
    cells, n = rng.integers(0, 50, 1000), rng.integers(1, 9, 1000)
    assert all((a == b).all() for a, b in zip(mining.counted(cells, n, 50, 50), mining.counted(cells, n, 50, 0)))


def test_no_phrases(spark):
    for rows in ([], [("en", None)], [("en", "only a few words")]):
        assert mining.top_collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0

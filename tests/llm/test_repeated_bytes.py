"""Suffix sorting against plain sorting, and repeated stretches of bytes against a plain search; all texts are made up for the tests."""

import random
from collections import Counter

import pytest

from tabsense.llm import repeated_bytes
from tabsense.llm.repeated_bytes import remove_repeated_bytes, repeated_windows
from tabsense.llm.suffix_sorting import common_prefixes, suffix_array


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for n in range(3000):
        symbols = [rng.randrange(rng.randrange(1, 5)) for _ in range(rng.randrange(25))]
        if n % 5 == 0:
            symbols = (symbols[:4] * 9)[:20]
        found = suffix_array(symbols)
        assert found == sorted(range(len(symbols)), key=lambda i: symbols[i:])
        for a, b, shared in zip(found, found[1:], common_prefixes(symbols, found)[1:]):
            a, b = symbols[a:], symbols[b:]
            assert shared == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def plain_removal(texts, window):
    """For each text the spans covered by windows that occur twice."""
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    result = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        edges = [i for i in range(len(text) + 1) if (i < len(text) and gone[i]) != (i > 0 and gone[i - 1])]
        result.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return result


def made_up_texts():
    """Passages around the limit in length, near copies, copies, short periods, long runs of one character, and several bytes a character."""
    rng = random.Random(6)

    def prose(size):
        return "".join(rng.choice("abcdeé   \n") for _ in range(size))

    passage = prose(900)
    texts = [prose(rng.choice([10, 500, 1500])) for _ in range(30)]
    for size in (300, 330, 360, 380, 400, 420, 900):
        at = rng.randrange(901 - size)
        texts.append(prose(rng.randrange(300)) + passage[at:at + size] + prose(rng.randrange(300)))
    near = prose(2000)
    texts += [near[:at] + rng.choice("xyz") + near[at + 1:] for at in rng.sample(range(2000), 12)]
    return texts + [texts[4]] * 3 + [passage[:450] * 2, "x" * 3000, "ab " * 500, prose(50) + "x" * 700, "", None, None]


def test_repeated_windows_are_found():
    texts = [t.encode() for t in made_up_texts() if t]
    wanted = [{i for i in range(len(t) - 399) if n > 1 or seen[t[i:i + 400]] > 1} for seen in [Counter(
        t[i:i + 400] for t in texts for i in range(len(t) - 399))] for n, t in ((1, t) for t in texts)]
    assert [set(found.tolist()) for found in repeated_windows(texts, [1] * len(texts), 400)] == wanted
    alone = repeated_windows(texts[:1] + [texts[1] * 3], [2, 1], 400)
    assert len(alone[0]) == max(len(texts[0]) - 399, 0)


@pytest.mark.parametrize("window, chunk", [(400, 1 << 20), (320, 700)])
def test_repeated_bytes_go(spark, monkeypatch, window, chunk):
    monkeypatch.setattr(repeated_bytes, "CHUNK", chunk)
    rows = [(n, text, "clash") for n, text in enumerate(made_up_texts())]
    rows += [rows[2], (None, rows[3][1], None), (None, rows[8][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    found = remove_repeated_bytes(docs, window)
    assert found.columns == ["doc_id", "text", "n_bytes", "removed", "kept"]
    found = found.collect()
    assert len(found) == len(rows)
    want = dict(zip([r[1] for r in rows], plain_removal([(r[1] or "").encode() for r in rows], window)))
    for row in found:
        spans, kept = want[row["text"]]
        assert ([(s["start"], s["start"] + s["length"]) for s in row["removed"]], bytes(row["kept"])) == (spans, kept)
        assert row["n_bytes"] == len((row["text"] or "").encode())


def test_no_texts(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string"), window=10)

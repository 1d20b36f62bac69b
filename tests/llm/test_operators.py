"""Each operator against a plain, slow version of itself or a round trip, on small rows with odd ones among them.

All texts, conversations and pages here are made up for the tests.
"""

import hashlib
import json
import os
import random
import time
import zlib
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabsense.llm import chat, graph_search, language, mixing, product_search, simhash, slack_packing, spans, token_matrix, warc
from tabsense.llm.components import connected_components
from tabsense.llm.queries import conversation_digests

DOCS = "doc_id long, text string, lang string, source string, size long, found string"
WORDS = "the of and river stone light paper morning quiet garden letter window bread silver road cloud".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s"]) for _ in range(n))


def made_up_documents():
    """Copies, near copies, shared passages, very long and empty texts, nulls, repeated rows, columns with clashing names."""
    rng = random.Random(5)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.choice([1, 2, 5, 40, 300])) for _ in range(60)]
    texts += [texts[7]] * 5 + [t + " end" for t in texts[10:20]]
    texts += [f"{sentence(rng, 20)}\n{passage}\t{sentence(rng, 15)}" for _ in range(12)]
    texts += ["", None, None, "   \n", "?!", "a", sentence(rng, 9000), "x" * 70_000, "é" * 500, passage + " " + passage]
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None, "c"][i % 4], 1, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[61]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_up_documents()
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def split(text):
    return (text or "").encode().split()


# Chat formats

def test_layouts_become_the_same_turns(spark):
    turns = [("user", "hi"), ("assistant", "yes")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"instruction": "hi", "output": "yes"}, {"instruction": "hi", "input": "", "output": "yes"},
        {"prompt": "hi", "completion": "yes"}, {"answer": "yes", "question": "hi"},
        {"system_prompt": None, "question": "hi", "response": "yes"},
    ]
    texts = [json.dumps(r) for r in records] + [None, "no json", "[1]", '{"other": 1}', '{"role": null, "text": null}']
    df = spark.createDataFrame(list(enumerate(texts)), "n int, record string").withColumn("layout", F.lit("clash"))
    found = {r["n"]: r for r in chat.canonical_turns(df).collect()}
    for n in range(len(records)):
        assert [tuple(t) for t in found[n]["turns"]] == turns, records[n]
    for n in range(len(records), len(texts) - 1):
        assert found[n]["layout"] is None and found[n]["turns"] == []
    assert [tuple(t) for t in found[len(texts) - 1]["turns"]] == [("", "")]


def test_other_and_missing_fields_lose_no_turn(spark):
    records = [
        {"id": 5, "messages": [{"role": "user", "content": "hi", "at": 1}, {"role": "assistant"}, {"content": "no role"}, None]},
        {"source": {"name": "x"}, "conversations": [{"from": "human", "value": "hi"}]},
        {"instruction": "hi", "input": "there", "output": "yes", "text": "all of it"},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "n int, record string")
    found = [[tuple(t) for t in r["turns"]] for r in chat.canonical_turns(df).orderBy("n").collect()]
    assert found == [[("user", "hi"), ("assistant", ""), ("", "no role"), ("", "")], [("user", "hi")],
                     [("user", "hi"), ("user", "there"), ("assistant", "yes")]]


def test_content_in_parts_becomes_its_text(spark):
    parts = [{"type": "text", "text": "a"}, "b", {"type": "image", "url": "x"}, {"type": "text", "text": "c"}]
    records = [{"messages": [{"role": "user", "content": parts}, {"role": "assistant", "content": "yes"}]},
               {"messages": [{"role": "user", "content": parts[:2]}], "id": 1}, {"messages": [{"role": "user", "content": []}]}]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "n int, record string")
    rows = chat.canonical_turns(df).orderBy("n").collect()
    assert [[tuple(t) for t in r["turns"]] for r in rows] == [[("user", 'ab{"type": "image", "url": "x"}c'), ("assistant", "yes")], [("user", "ab")], [("user", "")]]
    assert {r["fingerprint"] for r in rows} == {chat.fingerprint(["messages[].content", "messages[].role"])}


def test_formatted_conversations_read_back(spark):
    texts = ["plain", "</turn>\n<turn user>", "\\", "\\<", "a\\\\>b", "", None, "line\nline", "😀 <é>"]
    rows = [(c, t, r, texts[(c + t) % len(texts)]) for c in range(9) for t, r in enumerate(["system", "user", "assistant", None, "as>s", "assistant"])]
    rows += [(3, 1, "user", "again"), (3, 1, "user", "again"), (None, None, "user", "x"), (20, None, "assistant", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = defaultdict(list)
    for c, t, r, x in sorted(rows, key=lambda r: tuple((v is not None, v) for v in r)):
        want[c].append((r or "", x or ""))
    for part_chars in (1_000_000, 10):
        found = defaultdict(list)
        for r in sorted(chat.format_conversations(df, "conv_id", "turn", part_chars=part_chars).collect(), key=lambda r: r["part"]):
            found[r["conv_id"]] += chat.read_back(r["formatted"])
            learned = [chat.unescape(r["formatted"][s["start"]:s["start"] + s["length"]]) for s in r["loss_spans"]]
            assert learned == [t for role, t in chat.read_back(r["formatted"]) if role == "assistant"]
        assert found == want
    digests = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    for c, turns in want.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert digests[c]["n_turns"] == len(turns)
        assert digests[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (digests[c]["loss_chars"], digests[c]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(df.limit(0)).count() == 0


# Language

def test_ngrams_are_counted_over_the_whole_text():
    text = "Ab, ab! é1a"
    grams, counts = language.ngrams(text)
    words = ["ab", "ab", "é", "a"]
    joined, want = " " + " ".join(words) + " ", defaultdict(int)
    for n in (1, 2, 3):
        for i in range(len(joined) - n + 1):
            gram = joined[i:i + n]
            if n == 2 or gram[n // 2] != " ":
                want[gram] += 1

    def number(gram):
        points = [language.BLANK if c == " " else ord(c) for c in gram]
        return sum(p << 21 * (len(points) - 1 - i) for i, p in enumerate(points))

    expected = defaultdict(int)
    for gram, n in want.items():
        expected[number(gram)] += n
    assert dict(zip(grams.tolist(), counts.tolist())) == expected


def test_held_out_languages_are_found(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    out = language.held_out(F.col("doc_id"))
    found = language.identify_language(df, language.learn_profiles(df.where(~out)))
    right, all_rows = found.where(out & F.col("lang").isNotNull()).agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * all_rows > 0


def test_each_language_is_learned_whatever_its_texts_share(spark):
    rows = [(f"l{n}", f"{chr(97 + n)}{chr(98 + n)} " * 9) for n in range(20) for _ in range(50)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"), rows_per_language=20)
    assert profiles.languages == sorted({lang for lang, _ in rows})
    with pytest.raises(ValueError):
        language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"), most_languages=19)


def slow_nearest(text, texts_by_lang, size):
    """The language whose profile is least out of place, by sorting n-grams and adding up distances one by one."""
    def profile(texts):
        counts = defaultdict(int)
        for word in "".join(c if c.isalpha() else " " for c in "\n".join(texts).lower()).split():
            word = f" {word} "
            for n in (1, 2, 3):
                for i in range(len(word) - n + 1):
                    if word[i:i + n].strip():
                        counts[word[i:i + n]] += 1
        number = {gram: sum((language.BLANK if c == " " else ord(c)) << 21 * (len(gram) - 1 - i) for i, c in enumerate(gram)) for gram in counts}
        return sorted(counts, key=lambda g: (-counts[g], number[g]))[:size]

    own = profile([text])
    ranks = {lang: {g: n for n, g in enumerate(profile(texts))} for lang, texts in texts_by_lang.items()}
    distance = {lang: sum(abs(r[g] - n) if g in r else size for n, g in enumerate(own)) for lang, r in ranks.items()}
    best = min(sorted(distance), key=distance.get)
    return best, 1 - distance[best] / (size * len(own))


def test_nearest_profile_is_that_of_a_slow_search(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdefg", "bb": "cdefghij", "cc": "aeiou\u00e9lmn"}
    texts = {lang: [" ".join("".join(rng.choices(own, k=rng.randrange(1, 7))) for _ in range(30)) for _ in range(8)] for lang, own in letters.items()}
    profiles = language.learn_profiles(spark.createDataFrame([(k, t) for k, own in texts.items() for t in own], "lang string, text string"), size=60)
    for _ in range(60):
        text = " ".join("".join(rng.choices("".join(letters.values()), k=4)) for _ in range(rng.randrange(1, 20)))
        lang, score = profiles.predict(text)
        assert (lang, pytest.approx(score)) == slow_nearest(text, texts, 60)


def test_odd_texts_have_no_language(docs, no_docs):
    profiles = language.learn_profiles(docs)
    for r in language.identify_language(docs.withColumn("score", F.lit("clash")), profiles).collect():
        has_letter = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] != "und") == has_letter and 0 <= r["score"] <= 1
    assert {r["lang_pred"] for r in language.identify_language(docs, language.learn_profiles(no_docs)).collect()} == {"und"}
    assert language.identify_language(no_docs, profiles).count() == 0


# Search

def made_up_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = (centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 12)) * .5) * rng.choice([.5, 1, 3], 700)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(700 + i, rows[40][1]) for i in range(60)]
    rows += [(800, None), (850, [float("nan")] * 12), (900, [None] + [1.0] * 11), (950, [float("inf")] * 12), (1000, []), (1050, [0.0] * 12), (1100, [1.0, 2.0])]
    return rows + rows[:3]


def brute(rows, queries, k, measure=np.float64):
    kept = {i: np.pad(np.array(v, measure), (0, 12 - len(v))) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all()}
    ids = np.array(sorted(kept))
    all_vectors = np.array([kept[i] for i in ids])
    out = {}
    for q in filter(queries, ids.tolist()):
        scores = all_vectors @ kept[q]
        out[q] = [(int(ids[i]), scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
    return out


def test_graph_search_finds_nearly_all(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    zero = [r for r in rows if r[0] != 1050]
    want = brute(zero, lambda i: i % 10 == 0, 20)
    found = defaultdict(list)
    for r in graph_search.nearest(df.where("vec_id % 10 = 0"), df, 20, shard_rows=200, width=40).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert found.keys() == want.keys() and all(len(found[q]) == 20 for q in want)
    scores = {q: {i: s for i, s in own} for q, own in brute(zero, lambda i: i % 10 == 0, 10_000).items()}
    assert all(abs(scores[q][i] - s) < 1e-9 for q, own in found.items() for i, s in own)
    recall = np.mean([s >= want[q][-1][1] - 1e-9 for q, own in found.items() for _, s in own])
    assert recall >= 0.95
    assert graph_search.nearest(df.limit(0), df, 20).count() == 0 and graph_search.nearest(df, df.limit(0), 20).count() == 0


def test_largest_products_are_exact(spark):
    rows = [(i, v and [None if x is None or not np.isfinite(x) else int(np.floor(x * 256)) for x in v]) for i, v in made_up_vectors()]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = defaultdict(list)
    for r in product_search.largest_products(df.where("vec_id % 5 = 0"), df, 5, bucket_rows=100, query_rows=40).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert found == brute(rows, lambda i: i % 5 == 0, 5, np.int64)
    assert product_search.largest_products(df.limit(0), df).count() == 0 and product_search.largest_products(df, df.limit(0)).count() == 0


# Near copies

def slow_fingerprint(text):
    words = [w.lower() for w in split(text)]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, most):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= most:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {v: top(v) for v in root}


def test_near_copies(docs, no_docs):
    rows = [(r["doc_id"], slow_fingerprint(r["text"])) for r in docs.collect()]
    groups, first = slow_groups([f for _, f in rows], 3), {}
    for d, f in rows:
        first[groups[f]] = min(d, first.get(groups[f], d))
    found = sorted((r[0], r[1] % 2 ** 64, r[2]) for r in simhash.near_copies(docs).collect())
    assert found == sorted((d, f, first[groups[f]]) for d, f in rows)
    assert simhash.near_copies(no_docs).count() == 0


def test_keys_and_chains_lose_no_pair(spark):
    rng = random.Random(2)
    ones = [rng.getrandbits(64) for _ in range(400)]
    others = [f ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 3]))) for f in ones]
    signed = [(x - (x >> 63 << 64), y - (y >> 63 << 64)) for x, y in zip(ones, others)]
    df = spark.createDataFrame(signed, "a long, b long")
    assert df.where(F.arrays_overlap(simhash.chain_keys(F.col("a")), simhash.chain_keys(F.col("b")))).count() == len(ones)
    for x, y in zip(ones, others):
        assert list(simhash.near(np.uint64(x), np.array([y, x ^ 0b1111], np.uint64), 3)) == [0]


def test_a_dense_group_is_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng, values = random.Random(4), [0]
    while len(values) < 120:
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(20), 3)))
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: docs)
    df = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    assert {r["component_id"] for r in simhash.near_copies(df).collect()} == {0}


def test_components(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5), (None, 1)]
    edges += [(2 ** 62 + i, 2 ** 63 - 1 - i) for i in range(20)]
    root = {n: n for e in edges for n in e if n is not None}
    for _ in range(60):
        for a, b in edges:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}


# Packing

@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_fill_is_as_close_as_possible():
    rng = random.Random(8)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(5)}
        room, sums = rng.randrange(0, 80), {0}
        for length, n in counts.items():
            sums = {s + length * i for s in sums for i in range(n + 1)}
        chosen = slack_packing.fill(room, sorted(counts), counts)
        assert all(n <= counts[length] for length, n in chosen)
        assert sum(length * n for length, n in chosen) == max(s for s in sums if s <= room)


def test_pieces_give_back_every_document(docs, no_docs, ids):
    rows = slack_packing.pack_documents(docs, capacity=256, window=3000).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    padding = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end and length > 0
            end += length
        assert end <= 256
        padding += 0 if end.bit_count() == 1 else 256 - end
    assert padding == 0
    found = sorted((r["doc_id"], r["start"], tuple(slack_packing.read_ids(r["ids"]).tolist()), r["doc_tokens"]) for r in rows)
    for doc in docs.dropDuplicates(["doc_id"]).collect():
        own = [f for f in found if f[0] == doc["doc_id"]]
        whole = ids(doc["text"])
        assert all(tuple(whole[start:start + len(part)]) == part and total == len(whole) for _, start, part, total in own)
    assert sum(len(f[2]) for f in found) == sum(len(ids(r["text"])) for r in docs.collect())
    assert slack_packing.pack_documents(no_docs).count() == 0


def test_token_matrix_gives_back_every_document(docs, no_docs, ids):
    found, rows = defaultdict(list), token_matrix.token_matrix(docs, capacity=256, window=3000).collect()
    for r in rows:
        row, ends = np.frombuffer(r["ids"], "<u4").tolist(), r["cumulative_lengths"]
        assert len(row) == 256 and ends[-1] == r["n_tokens"] and r["position_resets"] == ends[:-1] and not any(row[ends[-1]:])
        for a, b, doc_id, start in zip(ends, ends[1:], r["doc_ids"], r["doc_starts"]):
            found[doc_id].append((start, row[a:b]))
    copies = defaultdict(list)
    for r in docs.collect():
        copies[r["doc_id"]].append(ids(r["text"]))
    assert found.keys() == copies.keys()
    for doc_id, texts in copies.items():
        want = sorted((at, t[at:at + 256]) for t in texts for at in range(0, len(t), 256))
        assert sorted(found[doc_id]) == want
    assert token_matrix.token_matrix(no_docs).count() == 0


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(9)
    lengths = [rng.randrange(1, 101) for _ in range(500)]
    rooms, want = [], []
    for i in sorted(range(500), key=lambda i: (-lengths[i], i)):
        fitting = [r for r in rooms if r >= lengths[i]]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - lengths[i])
        want.append(lengths[i])
    found = token_matrix.best_fit(lengths, 100)
    assert sorted(100 - sum(lengths[i] for i in s) for s in found) == sorted(rooms)
    assert sorted(i for s in found for i in s) == list(range(500))


# WARC

def test_warc_derivatives(spark):
    page = "<html><head><title>A &amp; B</title><style>p {}</style></head><body><p>One <b>two</b></p><!-- no --><p>3 &lt; 4\n5</p></body></html>"
    body = page.encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\nServer: made-up\r\n\r\n" + body
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", None, bytearray(block), "x"), ("<urn:uuid:2>", None, None, "sha1:GIVEN", None, "x"),
            ("<urn:uuid:3>", "", "", "", bytearray(b""), "x")]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, payload_digest string, block binary, warc_type string")
    found = {(r["refers_to"], r["warc_type"]): r for r in warc.derivatives(df).collect()}
    assert len(found) == 6
    text, facts = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert bytes(text["block"]).decode() == "A & B\nOne two\n3 < 4 5"
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text["header"] and f"Content-Length: {len(text['block'])}\r\n" in text["header"]
    assert text["source_digest"] == warc.digest(body) and text["block_digest"] == warc.digest(bytes(text["block"]))
    assert f"conversion-id: {text['record_id']}" in bytes(facts["block"]).decode() and "http-header-server: made-up" in bytes(facts["block"]).decode()
    assert found["<urn:uuid:2>", "metadata"]["source_digest"] == "sha1:GIVEN"
    assert warc.derivatives(df.limit(0)).count() == 0


class PlainReader(HTMLParser):
    """The text of a well-formed page, by the parser of the standard library."""

    def __init__(self, page):
        super().__init__()
        self.parts, self.title, self.hidden, self.in_title = [], [], 0, False
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in warc.UNSEEN
        self.in_title |= tag == "title"
        self.parts += ["\n"] if tag in warc.BREAKS and not self.hidden else []

    def handle_endtag(self, tag):
        self.hidden -= tag in warc.UNSEEN
        self.in_title &= tag != "title"
        self.parts += ["\n"] if tag in warc.BREAKS and not self.hidden else []

    def handle_data(self, data):
        if self.in_title:
            self.title.append(data)
        elif not self.hidden:
            self.parts.append(" ".join(data.splitlines()) if data.strip() else " ")

    def text(self):
        lines = (" ".join(line.split()) for line in ["".join(self.title), *"".join(self.parts).split("\n")])
        return "\n".join(line for line in lines if line)


def test_page_text_is_that_of_a_plain_parser():
    rng = random.Random(9)

    def element(depth):
        kind = rng.randrange(8)
        if depth > 4 or kind < 3:
            return rng.choice(["word", " two words ", "3 &lt; 4", "a\nb", "&amp;", "\u00e9"])
        if kind == 3:
            return rng.choice(["<!-- <p>no</p> -->", "<script>if (a) { b }</script>", "<style>p {}</style>", "<br>", "<hr/>", '<img src="x">'])
        tag = rng.choice(["p", "div", "b", "a", "span", "LI", "h2", "pre-x"])
        return f"<{tag} class='x'>" + "".join(element(depth + 1) for _ in range(rng.randrange(4))) + f"</{tag}>"

    for _ in range(300):
        page = f"<html><head><title>A {rng.random()}</title></head><body>" + "".join(element(0) for _ in range(8)) + "</body></html>"
        if "pre-x" not in page:
            assert warc.page_text(page) == PlainReader(page).text()


@pytest.mark.parametrize("part", ["<!--", "<script>", "<p", "<title>", "<title", "<", "</", "<head><!-- ", "<style></script>"])
def test_unclosed_parts_of_long_pages_take_little_time(part):
    start = time.process_time()
    warc.page_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


# Mixing

def slow_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def test_mix_meets_its_targets(spark, docs, no_docs):
    rng = random.Random(3)
    many = spark.createDataFrame([(i, sentence(rng, rng.randrange(1, 60)), None, rng.choice(["a"] * 8 + ["b", "c", "d", None, "Z", "é"]), 1, "x")
                                  for i in range(3000)], DOCS)
    for table, near in ((many, 0.01), (docs, None)):
        rows = mixing.plan_mix(table).collect()
        assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in table.collect())
        sizes, taken = defaultdict(int), defaultdict(int)
        for r in rows:
            assert r["size"] == len(split(r["text"])) and 0 <= r["copies"] <= 3 and len(r["shards"]) == r["copies"]
            sizes[r["source"]] += r["size"]
            taken[r["source"]] += r["size"] * r["copies"]
        want = slow_targets(sizes)
        for r in rows:
            assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6 * (1 + want[r["source"]])
        if near:
            assert all(abs(taken[s] - want[s]) <= near * want[s] for s in want)
            assert set(map(repr, rows)) == {repr(r) for r in mixing.plan_mix(table.repartition(7)).collect()}
            per_shard = defaultdict(int)
            for r in rows:
                for s in r["shards"]:
                    per_shard[s] += 1
            assert len(per_shard) == 64
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and {r["size"] for r in mixed.collect()} == {1}
    assert mixing.plan_mix(no_docs).count() == mixing.mix(no_docs).count() == 0


# Repeated passages

def slow_removal(rows, window):
    first = {}
    for r in rows:
        words = split(r["text"])
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            first[run] = min(r["doc_id"], first.get(run, r["doc_id"]))
    out = []
    for r in rows:
        words = split(r["text"])
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < r["doc_id"]:
                gone[i:i + window] = [True] * window
        out.append((r["doc_id"], len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("part", [1000, 2])
def test_repeated_passages_go(docs, no_docs, monkeypatch, part):
    monkeypatch.setattr(spans, "PART", part)
    monkeypatch.setattr(spans, "SHARD_STATES", 500)
    rows = spans.remove_repeats(docs).collect()
    found = sorted((r["doc_id"], r["n_words"], sum(s["length"] for s in r["removed"]), b" ".join(split(r["text"]))) for r in rows)
    assert found == slow_removal(docs.collect(), 13)
    before = {(r["doc_id"], r["text"]) for r in docs.collect()}
    assert all((r["doc_id"], r["text"]) in before for r in rows if not r["removed"])
    assert spans.remove_repeats(no_docs).count() == 0


def test_automaton_knows_every_run():
    rng = random.Random(11)
    passages = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(3, 30))] for _ in range(12)]
    automaton = spans.SuffixAutomaton()
    for p in passages:
        automaton.add(p)
    runs = {tuple(p[i:j]) for p in passages for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
    text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(300)]
    for end, length in enumerate(automaton.matching_statistics(text), 1):
        assert length == max((n for n in range(1, end + 1) if tuple(text[end - n:end]) in runs), default=0)


def test_crc_of_ids_is_that_of_little_endian_numbers(ids):
    words = slack_packing.WordIds(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    for text in ["It's a TEST..., isn't it?", "<|endoftext|> <|EndOfText|>", "İstanbul ΣΑΣ ½ 12,3. 日本語", "á é́ naïve.", "' 's 'S '' .,"]:
        assert zlib.crc32(words.of_text(text.encode(), 2)) == zlib.crc32(np.array(ids(text), "<u4").tobytes())

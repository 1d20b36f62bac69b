"""Small hand-worked cases for the expressions behind the operators."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tabsense.functions.names import clean_header_names
from tabsense.functions.patterns import PATTERN_DETECTORS
from tabsense.functions.similarity import Texts, lcs_length, partial_score, score
from tabsense.functions.valuetypes import parse_datetime, value_type
from tabsense.operators import analytics as an
from tabsense.operators import profile as prof
from tabsense.operators import requests as rq
from tabsense.operators import semantic as sem


def test_scores():
    assert score("PAS", "PAT") == 67
    assert score("ab", "ac") == 50
    assert score("PAS", "pas") == 0
    assert partial_score("main street", "street") == 100
    assert partial_score("dark", "park") == 75
    assert partial_score("west", "st") == 100
    assert score("", "x") == 0 and partial_score("x", "") == 0


def test_header_names(spark):
    df = spark.createDataFrame([(["Order #", "Price ($)", "a b", "a-b", "A_B", "é"],)], "raw array<string>")
    out = df.select(clean_header_names(F.col("raw")).alias("n")).first()["n"]
    assert out == ["Order_num", "Price__dollar_", "a_b", "a_b_2", "A_B_3", "_"]


def test_value_types_and_dates(spark):
    # Made-up cell texts covering each class and the date layouts.
    values = ["7", "007", "-5", "3.14", ".5", "1.5e3", "None", "$1,200", " 12", "00/00/0000",
              "01/02/2010 03:04:05 PM", "1/2/2010 12:00:00 am", "2/30/2010", "2010/1/2", "Jan 5, 2010",
              "2010-01-02", "2010-01-02T13:14:15", "13/01/2010", "7."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = {r["v"]: (r["t"], r["ts"]) for r in df.select(
        "v", value_type(F.col("v")).alias("t"), parse_datetime(F.col("v")).alias("ts")).collect()}
    assert [rows[v][0] for v in ["7", "007", "-5", "3.14", ".5", "1.5e3"]] == ["INTEGER/REAL"] * 6
    assert [rows[v][0] for v in ["None", "$1,200", " 12", "00/00/0000", "2/30/2010", "13/01/2010", "7."]] == ["TEXT"] * 7
    assert rows["01/02/2010 03:04:05 PM"][1] == dt.datetime(2010, 1, 2, 15, 4, 5)
    assert rows["1/2/2010 12:00:00 am"][1] == dt.datetime(2010, 1, 2, 0, 0, 0)
    assert rows["Jan 5, 2010"][1] == dt.datetime(2010, 1, 5)
    assert rows["2010-01-02T13:14:15"][1] == dt.datetime(2010, 1, 2, 13, 14, 15)


def test_mixed_column_profile(spark):
    vals = ["1", "2", "2", "10", None, "01/02/2010 03:04:05 PM", "apple", "kiwi"]
    cells = spark.createDataFrame([("d", "c", v) for v in vals], "dataset string, column_name string, value string")
    vc = prof.value_counts(cells)
    cols = spark.createDataFrame([("d", "c")], "dataset string, column_name string")
    counts = prof.column_counts(vc, cols).first()
    assert (counts["non_empty"], counts["empty"], counts["distinct"]) == (7, 1, 7)
    assert prof.frequent_values(vc).where("rank = 1").first()["value"] == "2"
    types = prof.value_types(vc)
    num = prof.numeric_stats(types).first()
    assert (num["count"], num["min_value"], num["max_value"]) == (3, 1.0, 10.0)
    assert round(num["mean"], 4) == 4.3333 and round(num["stddev"], 4) == 4.9329
    d = prof.datetime_stats(types).first()
    assert (d["count"], d["min_value"]) == (1, "2010/01/02 15:04:05")
    t = prof.text_stats(types).first()
    assert (t["count"], t["average_length"]) == (2, 4.5)


def test_key_candidate_tolerance(spark):
    cols = spark.createDataFrame([("d", "a"), ("d", "b")], "dataset string, column_name string")
    rows = [("d", "a", str(i % 91)) for i in range(100)] + [("d", "b", str(i % 90)) for i in range(100)]
    vc = prof.value_counts(spark.createDataFrame(rows, "dataset string, column_name string, value string"))
    flags = {r["column_name"]: r["is_candidate"] for r in prof.key_candidates(prof.column_counts(vc, cols)).collect()}
    assert flags == {"a": True, "b": False}


def test_request_rules(spark):
    df = spark.createDataFrame([
        (1, "Noise - Street/Sidewalk", None, "10451"), (2, "Broken Water Main", None, "10475"),
        (3, "HEAT/HOT WATER", None, "10476"), (4, "noise - residential", None, "N/A"),
        (5, None, "Unspecified", "10451"), (6, "Taxi", None, "10451-1234"), (7, "x", None, "10451.0"),
    ], "unique_key long, complaint_type string, borough string, incident_zip string")
    out = {r["unique_key"]: (r["c"], r["b"]) for r in df.select(
        "unique_key", rq.canonical_complaint(F.col("complaint_type")).alias("c"),
        rq.impute_borough(F.col("borough"), F.col("incident_zip")).alias("b")).collect()}
    assert out[1] == ("Noise Complaint", "BRONX")
    assert out[2] == ("Broken Water Complaint", "BRONX")
    assert out[3] == ("HEAT/HOT WATER", None)
    assert out[4] == ("noise - residential", None)
    assert out[5] == (None, "Unspecified")
    assert out[6][1] == "BRONX" and out[7][1] == "BRONX"


def test_sparse_column_boundary(spark):
    rows = [(i, None if i < 6 else "x", None if i < 7 else "y") for i in range(10)]
    df = spark.createDataFrame(rows, "unique_key long, six string, seven string")
    assert rq.columns_to_drop(df.withColumn("park_facility_name", F.lit("a"))) == ["seven", "park_facility_name"]


def test_resolution_days_and_statuses(spark):
    ts = dt.datetime
    df = spark.createDataFrame([
        (1, ts(2010, 1, 1, 23, 59), ts(2010, 1, 2, 0, 1), "BRONX", "Closed"),
        (2, ts(2010, 1, 2), ts(2010, 1, 1), "BRONX", "Closed"),
        (3, ts(2010, 1, 2), None, "BRONX", "Open"),
        (4, ts(2010, 1, 2), None, "BRONX", None),
    ], "unique_key long, created_date timestamp_ntz, closed_date timestamp_ntz, borough string, status string")
    days = an.resolution_days(df).collect()
    assert [(r["unique_key"], r["days"]) for r in days] == [(1, 1)]
    counts = {r["status"]: r["n"] for r in an.status_counts(df).collect()}
    assert counts == {"Closed": 2, "Open": 1, None: 0}
    assert [(r["status"], r["n"]) for r in an.open_status_counts(df).collect()] == [("Open", 1)]


def test_patterns(spark):
    # Made-up values; the long ones would overflow the stack of a recursing pattern.
    phone, zipcode, website, lat_lon = "Phone Number", "Zipcode", "Websites", "Latitude/Longitude"
    cases = [(phone, "(212) 555-0100", True), (phone, "+1 212.555.0100", True), (phone, "555-0100", False),
             (zipcode, "10011", True), (zipcode, "BRONX", False), (zipcode, " 10451", False), (zipcode, "10451\n", False),
             (website, "https://www.example.org/a", True), (website, "example.com", True), (website, "www.com", True),
             (website, "http://www.com:80", True), (website, "a-b.example.com:8080/x y\nz", True), (website, "example.com-", False),
             (website, "example..com", False), (website, "example.com:", False), (website, "example.museum", False),
             (website, "EXAMPLE.COM", False), (website, "a." * 50_000 + "com", True), (website, "a." * 50_000, False),
             (website, "example.com/" + "x" * 100_000, True),
             (lat_lon, "40.7,-73.9", True), (lat_lon, "(40.7, -73.9)", True), (lat_lon, "3.14", False), (lat_lon, "91.0,10.0", False),
             (lat_lon, "90,180", True), (lat_lon, "-90.00,180.0", True), (lat_lon, "90.01,1.5", False), (lat_lon, "40,-73.9", False),
             (lat_lon, "1.5,179." + "9" * 100_000, True), (lat_lon, "1.5,  2.5", False)]
    df = spark.createDataFrame([(i, v) for i, (_, v, _) in enumerate(cases)], "i int, v string")
    found = {r["i"]: r for r in df.select("i", *[test(F.col("v")).alias(label) for label, test in PATTERN_DETECTORS.items()]).collect()}
    assert [found[i][label] for i, (label, _, _) in enumerate(cases)] == [want for _, _, want in cases]


def test_vote(spark):
    shares = spark.createDataFrame([
        ("d", "a", "Zipcode", 10, 8, 100, 40), ("d", "a", "Phone Number", 10, 0, 100, 0),
        ("d", "b", "Zipcode", 10, 7, 100, 90), ("d", "b", "Phone Number", 10, 0, 100, 0), ("d", "b", "Borough", 10, 1, 100, 50),
        ("d", "c", "Zipcode", 0, 0, 0, 0),
    ], "dataset string, column_name string, label string, distinct long, matched long, cells long, matched_cells long")
    voted = {r["column_name"]: (r["semantic_type"], r["count"])
             for r in sem.vote_labels(sem._shares(shares)).collect()}
    assert voted == {"a": ("Zipcode", 8), "b": ("Other", 10), "c": ("Other", 0)}
    by_cells = {tuple(r)[1:] for r in sem.vote_by_cells(shares).collect()}
    assert by_cells == {("a", "Other", 100, 1.0), ("b", "Zipcode", 90, 0.9), ("b", "Borough", 50, 0.5), ("c", "Other", 0, None)}
    assert {r["label"] for r in sem.vote_by_cells(shares, 0.4, {}).where("column_name = 'a'").collect()} == {"Zipcode"}


def test_texts_are_compared_only_with_terms_that_share_enough_characters():
    rng = random.Random(3)
    texts = ["", *["".join(rng.choices("abcdé 1", k=rng.randint(1, 30))) for _ in range(150)]]
    terms = ["", *["".join(rng.choices("abcéxy", k=rng.choice([1, 3, 8, 20, 70]))) for _ in range(25)]]
    numbers = Texts(texts)
    for term, common in numbers._in_common(terms):
        assert all(lcs_length(text, term) <= n == sum((Counter(text) & Counter(term)).values()) for text, n in zip(numbers.texts, common))
    for threshold in (0, 50, 70, 99):
        for found, one in ((numbers.best_scores, score), (numbers.best_partial_scores, partial_score)):
            best = [max(one(text, term) for term in terms) for text in texts]
            assert found(terms, threshold).tolist() == [b if b > threshold else 0 for b in best]

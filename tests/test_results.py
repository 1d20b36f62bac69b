"""Results of jobs compared with rows worked out in plain Python, over small tables with nulls and repeats."""

import gzip
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabsense.operators import dependencies, matching as mt
from tabsense.plans import inputs, lake, profile, requests, semantic
from tabsense.plans.isolation import run_isolated
from tabsense.sources.sinks import read_csv
from tabsense.sources.storage import list_files
from tabsense.sources.tables import read_table
from tabsense.streaming import jobs as streams
from tests.helpers import data_dir, norm_rows


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def column_values(spark, odd):
    """{(dataset, column): Counter of cells}, NULL included, header-only columns too."""
    found = {(r["dataset"], r["column_name"]): Counter() for r in lake.column_completeness(spark, odd).collect()}
    for r in lake.value_counts(spark, odd).collect():
        found[r["dataset"], r["column_name"]][r["value"]] += r["n"]
    return found


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_cleaned_log_is_lossless(spark, odd):
    want = requests.rq.clean_service_requests(requests.raw(spark, odd))
    got = requests.clean_service_requests(spark, odd)
    assert got.schema.simpleString() == want.schema.simpleString()
    expected = norm_rows(want.collect())
    assert norm_rows(got.collect()) == expected
    csv = read_csv(spark, f"{requests.cleaned_folder(spark, odd)}/csv", want.schema, timestampNTZFormat=requests.CSV_TIMESTAMP_FORMAT)
    assert norm_rows(csv.collect()) == expected


def test_cleaned_log_is_stored_compressed(spark, odd):
    folder = requests.cleaned_folder(spark, odd)
    for kind, ending in (("csv", ".csv.gz"), ("parquet", ".zstd.parquet")):
        files = [name for name in list_files(spark, f"{folder}/{kind}") if name.startswith("part-")]
        assert files and all(name.endswith(ending) for name in files)


def test_csv_keeps_awkward_text(spark):
    rows = [("",), (None,), (" a ",), ('say "so"',), ("a,b",), ("two\nlines",), ("\\",), ("\t",), ("a\\",)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, text string")
    path = new_folder() + "/csv"
    requests.write_csv(df, path)
    assert [r["text"] for r in read_csv(spark, path, df.schema).orderBy("i").collect()] == [r[0] for r in rows]


def test_cleaning_runs_once_per_log(spark, odd, monkeypatch):
    folder = new_folder()
    log = read_table(spark, odd, "service_requests")
    log.limit(50).write.parquet(f"{folder}/service_requests.parquet")
    assert requests.clean_service_requests(spark, folder).count() == 50
    clean, runs = requests.rq.clean_service_requests, []
    monkeypatch.setattr(requests.rq, "clean_service_requests", lambda df: runs.append(1) or clean(df))
    requests.volume_by_year(spark, folder).collect()
    assert not runs
    log.limit(20).write.mode("append").parquet(f"{folder}/service_requests.parquet")
    assert requests.clean_service_requests(spark, folder).count() == 70 and runs == [1]


def test_current_table_keeps_newest_version(spark, odd):
    columns = read_table(spark, odd, "service_requests").schema
    def log(status, updated, times=1):
        values = {"unique_key": 1, "status": status, "resolution_action_updated_date": updated}
        folder = new_folder()
        rows = [tuple(values.get(c) for c in columns.names)] * times
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/service_requests.parquet")
        return folder

    newer, older = log("Closed", "02/01/2015 01:00:00 PM", 2), log("Open", "01/01/2015 01:00:00 PM")
    table = new_folder()
    for folder in (newer, older, older):
        got = requests.request_latest_version(spark, folder, table=table).collect()
    assert [(r["status"], r["n_rows"], r["n_versions"]) for r in got] == [("Closed", 3, 2)]
    again = requests.request_latest_version(spark, older, table=table, delivery="second").collect()
    assert [(r["status"], r["n_rows"], r["n_versions"]) for r in again] == [("Closed", 4, 2)]


def test_backlog(spark, odd):
    rows = [(1, "BRONX", "01/05/2015 01:00:00 PM", "03/01/2015 01:00:00 AM", "Closed"),
            (1, "BRONX", "01/06/2015 01:00:00 PM", None, "Open"), (2, "BRONX", "01/31/2015 11:59:59 PM", None, "Open"),
            (3, "QUEENS", "03/02/2015 01:00:00 PM", "02/01/2015 01:00:00 AM", "closed"), (4, "QUEENS", "03/02/2015 01:00:00 PM", None, "CLOSED"),
            (5, "QUEENS", "unknown", None, None)]
    df = spark.createDataFrame(rows, "unique_key long, borough string, created_date string, closed_date string, status string")
    got = requests.an.backlog_by_month(df.withColumn("incident_zip", F.lit(None).cast("string"))).collect()
    assert sorted((r[0], r["month"].month, *r[2:]) for r in got) == [
        ("BRONX", 1, 2, 0, 2), ("BRONX", 2, 0, 0, 2), ("BRONX", 3, 0, 1, 1), ("QUEENS", 1, 0, 0, 0), ("QUEENS", 2, 0, 1, 0), ("QUEENS", 3, 1, 0, 0)]


def test_profile_report_content(spark, odd, column_values):
    reports = {r["dataset_name"]: r for r in profile.profile_table(spark, odd).collect()}
    numeric = {(r["dataset"], r["column_name"]): r for r in lake.numeric_stats(spark, odd).collect()}
    census = {r["dataset"]: r for r in lake.type_census(spark, odd).collect()}
    keys = {(r["dataset"], r["column_name"]) for r in lake.key_candidates(spark, odd).where("is_candidate").collect()}
    assert set(reports) == {d for d, _ in column_values}
    for dataset, report in reports.items():
        assert [c["position"] for c in report["columns"]] == list(range(1, len(report["columns"]) + 1))
        assert list(report["data_type_count"]) == list(census[dataset])[1:]
        assert report["key_column_candidates"] == [c["column_name"] for c in report["columns"] if (dataset, c["column_name"]) in keys]
        for c in report["columns"]:
            cells = column_values[dataset, c["column_name"]]
            assert c["number_empty_cells"] == cells[None]
            assert c["number_non_empty_cells"] == cells.total() - cells[None]
            assert c["number_distinct_values"] == sum(n > 0 for n in cells.values())
            top = sorted((v for v in cells if cells[v]), key=lambda v: (-cells[v], v is None, (v or "").encode()))[:5]
            assert c["frequent_values"] == top
            kinds = {t["type"]: t for t in c["data_types"]}
            stats = numeric.get((dataset, c["column_name"]))
            assert ("INTEGER/REAL" in kinds) == (stats is not None)
            if stats:
                assert (kinds["INTEGER/REAL"]["count"], float(kinds["INTEGER/REAL"]["max_value"])) == (stats["count"], stats["max_value"])


def test_failing_file_is_recorded(spark, odd, monkeypatch):
    todo = [r["file_name"] for r in profile.profile_lake(spark, odd).where("status = 'ok'").collect()]
    nest = profile.profile_reports

    def fail(typed, columns):
        broken = F.when(F.col("file_name") == todo[0], F.raise_error(F.lit("made to fail")).cast("string"))
        return nest(typed, columns.withColumn("file_name", F.coalesce(broken, "file_name")))

    monkeypatch.setattr(profile, "profile_reports", fail)
    out = new_folder()
    status = {r["file_name"]: r["status"] for r in profile.profile_lake(spark, odd, out_dir=out).collect()}
    assert status[todo[0]] == "failed" and all(status[f] == "ok" for f in todo[1:])
    record = spark.read.parquet(f"{out}/runs").where("status = 'failed'").collect()
    assert [r["file_name"] for r in record] == todo[:1] and "made to fail" in record[0]["reason"]


def test_isolation_tries_halves(spark):
    tried = []

    def work(part):
        own = [r["id"] for r in part.collect()]
        tried.append(len(own))
        if 37 in own:
            raise ValueError("no")

    failed = run_isolated(spark.range(200), work).collect()
    assert [(r["id"], r["reason"]) for r in failed] == [(37, "ValueError: no")] and len(tried) < 40


def test_isolation_bears_any_number_of_failures(spark):
    items = spark.sql("SELECT * FROM VALUES " + ", ".join(f"({i})" for i in range(160)) + " AS t(id)")
    recorded, outage = [], [False]

    def work(part):
        if outage[0] or any(r["id"] % 16 for r in part.collect()):
            raise ValueError("no")

    failed = run_isolated(items, work, record=lambda found: recorded.extend(r["id"] for r in found.collect())).collect()
    assert sorted(r["id"] for r in failed) == sorted(recorded) == [i for i in range(160) if i % 16]
    outage[0] = True
    with pytest.raises(ValueError):
        run_isolated(items, work)


def _shares_by_hand(column_values, terms, detectors, matches):
    want = {}
    for (dataset, column), cells in column_values.items():
        values = [v for v in cells if v is not None and cells[v]]
        for label in {d.label for d in detectors}:
            hit = [v for v in values if any(matches(d, v, terms[d.lexicon]) for d in detectors if d.label == label)]
            want[dataset, column, label] = (len(values), len(hit), sum(cells[v] for v in hit))
    return want


def test_word_list_shares_and_votes(spark, odd, column_values):
    terms, keys = defaultdict(set), {}
    for r in inputs.lexicon_phonetic_keys(spark, odd).collect():
        terms[r["lexicon"]].add(r["term"])
        keys[r["term"]] = r["phonetic_key"]
    values = sorted({v for cells in column_values.values() for v in cells if v is not None})
    df = spark.createDataFrame([(v,) for v in values], "v string")
    keys |= {r["v"]: r["k"] for r in df.select("v", mt.phonetic_key(F.col("v")).alias("k")).collect()}
    from tabsense.functions.similarity import partial_score, score
    known = {}

    def matches(d, value, listed):
        if (d, value) not in known:
            if d.method == "substring":
                known[d, value] = any(partial_score(value.lower(), t.lower()) > d.threshold for t in listed)
            elif d.method == "similarity":
                known[d, value] = any(score(value, t) > d.threshold for t in listed)
            else:
                known[d, value] = any(score(keys[value], keys[t]) > d.threshold for t in listed)
        return known[d, value]

    everything = {}
    for detectors, query in ((mt.SUBSTRING_DETECTORS, semantic.detect_substring_labels), (mt.SIMILARITY_DETECTORS, semantic.detect_similarity_labels),
                             (mt.PHONETIC_DETECTORS, semantic.detect_phonetic_labels), (mt.NAME_DETECTORS, semantic.detect_person_names)):
        want = _shares_by_hand(column_values, terms, detectors, matches)
        everything |= want
        got = {(r["dataset"], r["column_name"], r["label"] if "label" in r else "Name"): (r["distinct"], r["matched"])
               for r in query(spark, odd).collect()}
        assert got == {k: v[:2] for k, v in want.items()}
    for query in (semantic.detect_phone_columns, semantic.detect_zipcode_columns, semantic.detect_website_columns, semantic.detect_lat_lon_columns):
        for r in query(spark, odd).where("labelled").collect():
            everything[r["dataset"], r["column_name"], query.__name__] = (r["distinct"], r["matched"], None)
    votes = defaultdict(set)
    for r in semantic.label_columns(spark, odd).collect():
        votes[r["dataset"], r["column_name"]].add((r["semantic_type"], r["count"]))
    for column, cells in column_values.items():
        own = {k[2]: v for k, v in everything.items() if k[:2] == column}
        won = {v[1] for v in own.values() if v[0] and v[1] / v[0] >= 0.8}
        distinct = sum(n > 0 for v, n in cells.items() if v is not None)
        assert {n for _, n in votes[column]} == (won or {distinct})
    by_cells = {(r["dataset"], r["column_name"], r["label"]): r["count"] for r in semantic.label_columns_by_rows(spark, odd).collect()}
    for (dataset, column, label), (_, _, n) in everything.items():
        total = column_values[dataset, column].total() - column_values[dataset, column][None]
        if n is not None:
            least = 0.5 if label in semantic.sem.MIN_CELL_SHARES else 0.8
            assert by_cells.get((dataset, column, label)) == (n if total and n / total >= least else None)


def test_column_typing_resumes(spark, odd):
    out = new_folder()
    first = {(r["file_name"], r["column_name"]): r for r in semantic.semantic_type_lake(spark, odd, out_dir=out).collect()}
    votes = defaultdict(list)
    for r in semantic.label_columns(spark, odd).collect():
        votes[r["dataset"], r["column_name"]].append((r["semantic_type"], r["count"]))
    assert {"ok", "missing"} <= {r["status"] for r in first.values()}
    for (file, column), r in first.items():
        if r["status"] == "ok":
            assert [tuple(t) for t in r["semantic_types"]] == sorted(votes[file.split(".")[0].replace("-", "_"), column])
    again = {(r["file_name"], r["column_name"]): r["status"] for r in semantic.semantic_type_lake(spark, odd, out_dir=out).collect()}
    assert again == {k: "done_before" if r["status"] == "ok" else r["status"] for k, r in first.items()}
    covered = {r["column_file"] for r in inputs.semantic_report_rows(spark, odd).collect()}
    for r in semantic.semantic_type_resume(spark, odd).collect():
        entry = f"{r['file_name'].split('.')[0]}.{r['column_name']}.tsv.gz"
        assert r["status"] == ("done_before" if entry in covered else first[r["file_name"], r["column_name"]]["status"])


def test_value_variants(spark):
    rows = [("d", "c", v, n) for v, n in [("Main St.", 2), (" MAIN ST", 5), ("main-st", 5), ("Main  Street", 9), ("café", 1), ("cafe", 1), ("--", 3)]]
    got = lake.prof.value_variants(spark.createDataFrame(rows, "dataset string, column_name string, value string, n long")).collect()
    assert {(r["value"], r["n"], r["suggested"], r["group_n"]) for r in got} == {
        (v, n, " MAIN ST", 12) for v, n in [("Main St.", 2), (" MAIN ST", 5), ("main-st", 5)]}


def test_published_files_become_lake_lines(spark, odd):
    folder, target = new_folder(), new_folder()
    files = defaultdict(dict)
    for r in read_table(spark, odd, "lake_lines").select("file_name", "line_no", "line").distinct().collect():
        files[r["file_name"]][r["line_no"]] = r["line"]
    # Made-up lines with a byte-order mark, lone carriage returns and no final line feed.
    files["made-up00.tsv.gz"] = dict(enumerate(["﻿a\tb", "", "1\r2\t ", "end"]))
    for name, lines in files.items():
        text = "\n".join(lines[n] for n in sorted(lines)).encode()
        with gzip.open(os.path.join(folder, name), "wb") as f:
            f.write(text if name.startswith("made") else text + b"\n")
    with open(os.path.join(folder, "damaged0.tsv.gz"), "wb") as f:
        f.write(gzip.compress(b"a\tb\n" * 1000)[:-20])
    open(os.path.join(folder, "empty-00.tsv.gz"), "wb").close()
    got = inputs.ingest_lake_files(spark, folder, target)
    want = [(name, i, lines[n]) for name, lines in files.items() for i, n in enumerate(sorted(lines))]
    assert norm_rows(got.collect()) == norm_rows(want)
    assert [r["file_name"] for r in read_table(spark, target, "unreadable_files").collect()] == ["damaged0.tsv.gz"]


def test_published_file_that_the_reader_fails_on_is_recorded(spark):
    folder, target = new_folder(), new_folder()
    # Made-up files: one with padding, and one whose stored checksum says that the disk has changed it.
    with open(os.path.join(folder, "padded 100%.tsv.gz"), "wb") as f:
        f.write(gzip.compress(b"a\tb\n") + gzip.compress(b"1\t2\n") + b"\0" * 5000)
    with open(os.path.join(folder, "bad-disk.tsv.gz"), "wb") as f:
        f.write(gzip.compress(b"a\tb\n"))
    with open(os.path.join(folder, ".bad-disk.tsv.gz.crc"), "wb") as f:
        f.write(b"crc\0" + (512).to_bytes(4, "big") + b"\0\0\0\0")
    got = inputs.ingest_lake_files(spark, folder, target)
    assert norm_rows(got.collect()) == norm_rows([("padded 100%.tsv.gz", 0, "a\tb"), ("padded 100%.tsv.gz", 1, "1\t2")])
    assert [r["file_name"] for r in read_table(spark, target, "unreadable_files").collect()] == ["bad-disk.tsv.gz"]


def test_published_files_are_not_read_whole(spark):
    folder, most = new_folder(), "spark.sql.sources.binaryFile.maxLength"
    with gzip.open(os.path.join(folder, "long0000.tsv.gz"), "wb") as f:
        f.write(b"".join(b"%d\n" % (n * n) for n in range(50_000)))
    spark.conf.set(most, 1000)  # stands for the 2 GB that a single value can hold
    try:
        got = inputs.ingest_lake_files(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.unset(most)
    assert [(r["line_no"], r["line"]) for r in got] == [(n, str(n * n)) for n in range(50_000)]


def test_streams_read_tables_that_spark_wrote(spark, odd):
    folder = new_folder()
    read_table(spark, odd, "service_requests").repartition(12).write.parquet(f"{folder}/service_requests.parquet")
    got = streams.streaming_missing_rates(spark, folder, run_id="folder-table", max_files=1)
    want = norm_rows(requests.request_missing_rates(spark, odd).collect())
    assert norm_rows(got.collect()) == want
    again = streams.streaming_missing_rates(spark, folder, run_id="folder-table")  # from the compacted changelog
    assert norm_rows(again.collect()) == want


def test_stored_reports_and_names(spark, odd, column_values):
    listed = defaultdict(set)
    for r in inputs.lexicon_clean(spark, odd).collect():
        listed[r["lexicon"]].add(r["term"].lower())
    want = {(d, c, v, k in listed["first_names"], k in listed["last_names"]) for (d, c), cells in column_values.items()
            for v in cells if v is not None and (k := re.sub("^[\\s ]+|[\\s ]+$", "", v, flags=re.ASCII).lower()) in listed["first_names"] | listed["last_names"]}
    assert {tuple(r) for r in semantic.name_lexicon_match(spark, odd).collect()} == want
    hand = {(r["file_name"].split(".")[0].replace("-", "_"), r["column_name"]): r["semantic_type"] for r in read_table(spark, odd, "column_labels").collect()}
    hand = {k: v for k, v in hand.items() if k in column_values}
    detected = {(r["dataset"], r["column_name"]) for r in semantic.detect_zipcode_columns(spark, odd).where("labelled").collect()} & set(hand)
    labelled = {k for k, v in hand.items() if v == "Zipcode"}
    row = semantic.pattern_detector_accuracy(spark, odd).where("label = 'Zipcode'").first()
    assert (row["n_labelled"], row["n_detected"], row["n_both"]) == (len(labelled), len(detected), len(labelled & detected))
    confusion = Counter()
    for r in semantic.label_columns(spark, odd).collect():
        if (r["dataset"], r["column_name"]) in hand:
            confusion[hand[r["dataset"], r["column_name"]], r["semantic_type"]] += 1
    assert {(r["hand_label"], r["voted_label"]): r["n_columns"] for r in semantic.semantic_label_confusion(spark, odd).collect()} == confusion


def test_short_and_long_word_lists_score_alike(spark, monkeypatch, capsys):
    values = spark.createDataFrame([(v,) for v in ("Brooklyn", "brooklin", "12 main street", "", "Kestrel", "blue", "7")], "value string")
    lexicons = spark.createDataFrame([("boroughs", "Brooklyn"), ("boroughs", "Queens"), ("street_words", "street"), ("street_words", "road"),
                                      ("color_names", "blue"), ("color_names", "black"), ("last_names", "Kestrel"), ("last_names", None)], "lexicon string, term string")
    short = mt.score_values(spark, values, lexicons, mt.ALL_LEXICON_DETECTORS)
    short.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # one Python process a task, which gets values in small batches
    monkeypatch.setattr(mt, "TERMS_PER_BLOCK", 2)
    long = mt.score_values(spark, values, lexicons, mt.ALL_LEXICON_DETECTORS)
    assert norm_rows(short.collect()) == norm_rows(long.collect()) and short.count() > 4


def test_dependencies_of_lines_dealt_to_many_tasks(spark, monkeypatch, capsys):
    rows = [("f.tsv.gz", i, line) for i, line in enumerate(["code\tname", "a\t1", "a\t1", "a\t2", "b\t3"])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    monkeypatch.setattr(dependencies, "PAIRS_PER_TASK", 2)
    monkeypatch.setattr(dependencies, "LINES_TOGETHER", 1)
    found = dependencies.column_dependencies(lines)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out  # before lines become pairs, so that no task has to spill them
    assert norm_rows(found.collect()) == norm_rows([("f.tsv.gz", "code", "name", 4, 2, 3, 0.75, False), ("f.tsv.gz", "name", "code", 4, 3, 4, 1.0, True)])


def _count_plan(df, capsys, what):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count(what)


def test_dependencies_are_the_same_however_files_are_dealt(spark, monkeypatch, capsys):
    # Made-up files: empty and missing cells, lines that are too short, too long, empty or repeated, one without lines, one without header.
    body = ["a\t1\tx", "a\t1\tx", "a\t2\t", "b\t\tx\tmore", "b", "", None, "\t3\ty\r"]
    rows = [("long.tsv", n, line) for n, line in enumerate(["code\tname\tkind", *body * 5])] + [("short.tsv", n, line) for n, line in enumerate(["k\tv\tw", *body])]
    rows += [("header.tsv", 0, "k\tv"), ("twice.tsv", 0, "k\tv"), ("twice.tsv", 0, "k\tv"), ("twice.tsv", 1, "a\tb"), ("none.tsv", 1, "a\tb")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = dependencies.column_dependencies(lines)
    want = norm_rows(found.collect())
    assert len(want) == 6 + 6 + 2 + 4
    assert {("long.tsv", "code", "name", 15, 1, 10, 10 / 15, False), ("twice.tsv", "k", "v", 2, 1, 2, 1.0, True)} <= {tuple(r) for r in found.collect()}
    monkeypatch.setattr(dependencies, "PAIRS_PER_TASK", 20)
    for pairs, lines_together in ((70, 10), (20, 3)):  # the long file by column, then by line
        monkeypatch.setattr(dependencies, "FINISHED_PAIRS_PER_TASK", pairs)
        monkeypatch.setattr(dependencies, "LINES_TOGETHER", lines_together)
        dealt = dependencies.column_dependencies(lines)
        sent = _count_plan(dealt, capsys, "Exchange hashpartitioning")
        assert (sent == 3) == (pairs == 70)  # lines and the two sides of the last join; no counts, unless a file is long
        assert norm_rows(dealt.collect()) == want


def test_current_status_of_versions_that_tie(spark, odd, capsys):
    columns = read_table(spark, odd, "service_requests").schema
    folder, time = new_folder(), "02/01/2015 01:00:00 PM"

    def add(*rows):
        names = ("unique_key", "resolution_action_updated_date", "closed_date", "borough", "status", "location")
        found = [dict(zip(names, row)) for row in rows]
        spark.createDataFrame([tuple(r.get(c) for c in columns.names) for r in found], columns).write.mode("append").parquet(f"{folder}/service_requests.parquet")

    # Made-up requests whose versions have the same update time, or none that can be read.
    add((1, time, None, "BRONX", "Open", "b"), (1, time, "x", "QUEENS", "Closed", "a"), (2, None, None, None, "Open", "a"), (2, "?", None, "BRONX", "Closed", "a"),
        (3, None, None, "BRONX", None, "a"), (3, None, None, "BRONX", None, "b"), (4, time, None, "BRONX", "Open", "a"), (4, time, None, "BRONX", "Open", "a"))
    for batch in range(2):
        got = streams.streaming_current_status(spark, folder, run_id=os.path.basename(folder))
        want = requests.request_latest_version(spark, folder).groupBy("borough", "status").count()
        assert norm_rows(got.collect()) == norm_rows(want.collect())
        assert (_count_plan(got, capsys, "Window") > 0) == (batch > 0)  # the only batch has each request once
        add((4, time, None, "QUEENS", "Open", None), (5, None, None, None, None, None), (3, time, None, "BRONX", "Closed", None))
    state = streams.latest_version_updates(read_table(spark, folder, "service_requests"), ["borough", "status"]).schema["v"].dataType.names
    assert "closed_date" in state and "location" not in state  # what can't change the counts is neither sent nor kept


def test_current_status_goes_on_from_a_state_with_all_columns(spark, odd):
    folder, log = new_folder(), read_table(spark, odd, "service_requests")
    run = os.path.basename(folder)
    log.where("unique_key % 2 = 0").write.parquet(f"{folder}/service_requests.parquet")
    streams.run_to_end(streams.latest_version_updates(streams.read_stream(spark, folder, "service_requests")), streams.stream_dir(spark, "current_status", run))
    log.where("unique_key % 2 = 1").write.mode("append").parquet(f"{folder}/service_requests.parquet")
    got = [streams.streaming_current_status(spark, folder, run_id=r).collect() for r in (run, None)]
    assert norm_rows(got[0]) == norm_rows(got[1]) and sum(r["n"] for r in got[0]) == log.select("unique_key").distinct().count()

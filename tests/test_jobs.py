"""Jobs without reference SQL, checked against brute force, exact round trips or stated bounds."""

import math
import os
import random
import shutil
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabsense.functions.similarity import lcs_length
from tabsense.operators import matching as mt
from tabsense.plans import lake, profile, requests, semantic
from tabsense.sources.lexicons import clean_lexicons
from tabsense.sources.tables import read_table
from tabsense.streaming import jobs as streams
from tests.helpers import data_dir, norm_rows


def _brute_score(a, b):
    if not a or not b:
        return 0
    n = len(a) + len(b)
    return (400 * lcs_length(a, b) + n) // (2 * n)


def _brute_partial(a, b):
    if not a or not b:
        return 0
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    return max(_brute_score(s, t[i:i + len(s)]) for i in range(len(t) - len(s) + 1))


def _lake_values_and_terms(spark, folder):
    vals = [r["value"] for r in lake.value_counts(spark, folder).where("value IS NOT NULL")
            .select("value").distinct().collect()]
    terms = defaultdict(list)
    for r in clean_lexicons(read_table(spark, folder, "lexicon_terms")).collect():
        terms[r["lexicon"]].append(r["term"])
    return vals, terms


def test_fuzzy_matches_equal_brute_force(spark):
    folder = data_dir("sf0.001")
    vals, terms = _lake_values_and_terms(spark, folder)
    want = set()
    for d in mt.SIMILARITY_DETECTORS:
        for v in vals:
            best = max((_brute_score(v, t) for t in terms[d.lexicon]), default=0)
            if best > 50:
                want.add((d.lexicon, v, best))
    got = {tuple(r) for r in semantic.fuzzy_best_match(spark, folder).collect()}
    assert got == want


def test_partial_matches_equal_brute_force(spark):
    folder = data_dir("sf0.001")
    vals, terms = _lake_values_and_terms(spark, folder)
    want = set()
    for d in mt.SUBSTRING_DETECTORS:
        lowered = [t.lower() for t in terms[d.lexicon]]
        for v in vals:
            best = max((_brute_partial(v.lower(), t) for t in lowered), default=0)
            if best > 70:
                want.add((d.lexicon, v, best))
    got = {tuple(r) for r in semantic.partial_fuzzy_match(spark, folder).collect()}
    assert got == want


def test_salted_dimension_join_matches_broadcast(spark):
    ll = lake.lines(spark, data_dir("odd"))
    from tabsense.sources import lake as lake_src
    a = lake_src.lake_cells(ll)
    b = lake_src.lake_cells(ll, max_broadcast_bytes=0)
    assert norm_rows(a.collect()) == norm_rows(b.collect())


def _split_table(spark, folder, table, parts, tmp, seed=3):
    """Write ``table`` as ``parts`` Parquet files in shuffled row order (header lines last for the lake)."""
    pdf = read_table(spark, folder, table).toPandas()
    pdf = pdf.sample(frac=1.0, random_state=seed)
    if "line_no" in pdf.columns:
        pdf = pd.concat([pdf[pdf.line_no != 0], pdf[pdf.line_no == 0]])
    out = os.path.join(tmp, "src", table)
    os.makedirs(out, exist_ok=True)
    chunks = [pdf.iloc[i::parts] for i in range(parts)] if "line_no" not in pdf.columns else \
        [pdf.iloc[i * len(pdf) // parts:(i + 1) * len(pdf) // parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        chunk.to_parquet(os.path.join(out, f"part-{i:03d}.parquet"), index=False)
    return os.path.join(tmp, "src"), out


def test_streaming_lake_counts_restart(spark):
    folder = data_dir("odd")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table_dir = _split_table(spark, folder, "lake_lines", 4, tmp)
    held = os.path.join(tmp, "held")
    os.makedirs(held)
    for name in sorted(os.listdir(table_dir))[2:]:
        shutil.move(os.path.join(table_dir, name), os.path.join(held, name))
    streams.streaming_lake_value_counts(spark, src, run_id="t1", max_files=1)
    for name in os.listdir(held):
        shutil.move(os.path.join(held, name), os.path.join(table_dir, name))
    got = streams.streaming_lake_value_counts(spark, src, run_id="t1", max_files=1)
    want = lake.value_counts(spark, folder)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_streaming_request_results_equal_batch(spark):
    folder = data_dir("odd")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, _ = _split_table(spark, folder, "service_requests", 3, tmp)
    latest = requests.request_latest_version(spark, folder)
    from tabsense.functions.valuetypes import parse_twelve_hour
    want_volume = (latest.groupBy("borough", F.year(parse_twelve_hour(F.col("created_date"))).alias("year"))
                   .agg(F.count("*").alias("n_requests")))
    want_status = latest.groupBy("borough", "status").agg(F.count("*").alias("n"))
    got_volume = streams.streaming_request_volume(spark, src, max_files=1)
    got_status = streams.streaming_current_status(spark, src, max_files=1)
    assert norm_rows(got_volume.collect()) == norm_rows(want_volume.collect())
    assert norm_rows(got_status.collect()) == norm_rows(want_status.collect())
    got_missing = streams.streaming_missing_rates(spark, src, max_files=1)
    assert norm_rows(got_missing.collect()) == norm_rows(requests.request_missing_rates(spark, folder).collect())


def test_latest_version_brute_force(spark):
    folder = data_dir("odd")
    raw = read_table(spark, folder, "service_requests").toPandas()
    got = {r["unique_key"]: r for r in requests.request_latest_version(spark, folder).collect()}
    assert len(got) == raw["unique_key"].nunique()
    for key, grp in raw.groupby("unique_key"):
        row = got[key]
        assert row["n_rows"] == len(grp)
        assert row["n_versions"] == len(grp.astype(str).drop_duplicates())
        parsed = pd.to_datetime(grp["resolution_action_updated_date"], format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
        if parsed.notna().any():
            assert pd.Timestamp(pd.to_datetime(row["resolution_action_updated_date"],
                                               format="%m/%d/%Y %I:%M:%S %p")) == parsed.max()


def test_approx_bounds(spark):
    folder = data_dir("sf0.01")
    vc = lake.value_counts(spark, folder).toPandas()
    card = {(r["dataset"], r["column_name"]): r["est_distinct"]
            for r in profile.approx_column_cardinality(spark, folder).collect()}
    exact = vc[vc.value.notna()].groupby(["dataset", "column_name"]).size().to_dict()
    for key, est in card.items():
        c = exact.get(key, 0)
        assert abs(est - c) <= 0.05 * max(c, 20)
    heavy = {(r["dataset"], r["column_name"], r["value"]): r["est_n"]
             for r in profile.approx_frequent_values(spark, folder).collect()}
    m = vc.groupby(["dataset", "column_name"])["n"].sum().to_dict()
    for r in vc.itertuples():
        key = (r.dataset, r.column_name, None if pd.isna(r.value) else r.value)
        total = m[(r.dataset, r.column_name)]
        if r.n >= 0.01 * total:
            assert key in heavy
        if r.n < 0.005 * total:
            assert key not in heavy
        if key in heavy:
            assert abs(heavy[key] - r.n) <= 0.001 * total


def test_samples(spark):
    folder = data_dir("sf0.01")
    a = profile.sample_distinct_values(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = profile.sample_distinct_values(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert norm_rows(a.collect()) == norm_rows(b.collect())
    rows = profile.sample_rows(spark, folder).groupBy("dataset", "column_name").count().collect()
    cells = (lake.lake_cells(spark, folder).where("value IS NOT NULL")
             .groupBy("dataset", "column_name").count().collect())
    m = {(r[0], r[1]): r[2] for r in cells}
    for r in rows:
        mc = m[(r[0], r[1])]
        assert abs(r[2] - 0.1 * mc) <= 4 * math.sqrt(0.1 * mc) + 1


def test_profile_lake_resumes(spark):
    folder = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["file_name"]: r["status"] for r in profile.profile_lake(spark, folder, out_dir=out).collect()}
    assert "missing" in first.values() and "ok" in first.values()
    second = {r["file_name"]: r["status"] for r in profile.profile_lake(spark, folder, out_dir=out).collect()}
    for f, s in first.items():
        assert second[f] == ("done_before" if s in ("ok", "done_before") else s)
    reports = spark.read.json(f"{out}/reports")
    assert reports.select("dataset_name").distinct().count() == sum(1 for s in first.values() if s == "ok")


def _stopping(writer, after):
    """``writer``, but the run is stopped from outside at a later call."""
    calls = []

    def write(*args, **kwargs):
        calls.append(args)
        if len(calls) > after:
            raise KeyboardInterrupt
        return writer(*args, **kwargs)

    return write


def test_profile_lake_goes_on_after_a_stop(spark, monkeypatch):
    folder = data_dir("odd")
    out, whole = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    want = profile.profile_lake(spark, folder, out_dir=whole).collect()
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(profile, "write_json_lines", _stopping(profile.write_json_lines, 1))
        profile.profile_lake(spark, folder, out_dir=out, part_lines=40)
    finished = {r["file_name"] for r in spark.read.parquet(f"{out}/runs").where("status = 'ok'").collect()}
    todo = {r["file_name"] for r in want if r["status"] == "ok"}
    assert finished and finished < todo
    got = profile.profile_lake(spark, folder, out_dir=out, part_lines=40).collect()
    assert {r["file_name"]: r["status"] for r in got} == {r["file_name"]: "done_before" if r["file_name"] in finished else r["status"] for r in want}
    assert norm_rows(r[:2] + r[3:] for r in got) == norm_rows(r[:2] + r[3:] for r in want)
    reports = [spark.read.json(f"{path}/reports").drop("run", "dataset") for path in (out, whole)]
    assert norm_rows(reports[0].collect()) == norm_rows(reports[1].collect())


def test_column_typing_goes_on_after_a_stop(spark, monkeypatch):
    folder = data_dir("odd")
    out, whole = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    want = semantic.semantic_type_lake(spark, folder, out_dir=whole).collect()
    typed_now = sum(r["status"] == "ok" for r in want)
    assert typed_now > 3
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(semantic.sem, "vote", _stopping(semantic.sem.vote, 1))
        semantic.semantic_type_lake(spark, folder, out_dir=out, part_columns=typed_now // 3)
    finished = {tuple(r)[:2] for r in spark.read.parquet(f"{out}/typed").collect()}
    assert 0 < len(finished) < typed_now
    got = semantic.semantic_type_lake(spark, folder, out_dir=out).collect()
    assert {tuple(r)[:2] for r in got if r["status"] == "done_before"} == finished
    typed = [spark.read.schema(semantic.TYPED_SCHEMA).parquet(f"{path}/typed") for path in (out, whole)]
    assert norm_rows(typed[0].collect()) == norm_rows(typed[1].collect())


def test_classifier_beats_majority_on_held_out_columns(spark):
    folder = data_dir("sf0.1")
    lk = semantic._Lake(spark, folder)
    features, _ = semantic._features(lk)
    features = features.cache()
    labelled = lk.labelled()
    held = F.pmod(F.xxhash64("dataset", "column_name"), F.lit(4)) == 0
    from tabsense.operators import evaluation as ev
    model, _ = ev.train_classifier(features, labelled.where(~held))
    test = labelled.where(held)
    pred = ev.predict_types(model, features.join(test.select("dataset", "column_name"), ["dataset", "column_name"]))
    joined = pred.join(test, ["dataset", "column_name"]).collect()
    accuracy = sum(r["predicted_type"] == r["semantic_type"] for r in joined) / len(joined)
    majority = Counter(r["semantic_type"] for r in test.collect()).most_common(1)[0][1] / len(joined)
    assert accuracy > majority

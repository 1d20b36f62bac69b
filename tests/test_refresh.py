"""Replacing lake files by later exports; the lines are made up for the tests."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tabsense.plans import refresh
from tabsense.sources import snapshots
from tests.helpers import data_dir

EXPORTS = "file_name string, export_no long, line_no long, line string"


def write_lake(spark, lines, exports):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(name, n, line) for name, own in lines.items() for n, line in enumerate(own)]
    spark.createDataFrame(rows, refresh.LINES).write.parquet(f"{path}/lake_lines.parquet")
    spark.createDataFrame(exports, EXPORTS).repartition(3).write.parquet(f"{path}/lake_reexports.parquet")
    return path


def lake_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_headers_and_lines_of_replaced_files(spark):
    lines = {"a.tsv.gz": ["x\ty #\tz", "1\t2\t3", "", "4\t5\t6"], "b.tsv.gz": ["p", "1"], "c.tsv.gz": ["q", "1"]}
    exports = [("a.tsv.gz", 2, 1, "7\t8"), ("a.tsv.gz", 2, 0, "z\tX\tnew"), ("a.tsv.gz", 1, 0, "old"), ("a.tsv.gz", 1, 1, "gone"),
               ("a.tsv.gz", 2, 1, "7\t8"), ("b.tsv.gz", 1, 1, "no header"), ("d.tsv.gz", 1, 0, "first"), ("d.tsv.gz", 1, 1, "")]
    folder = write_lake(spark, lines, exports)
    got = {r["file_name"]: tuple(r)[1:] for r in refresh.refresh_lake(spark, folder, f"{folder}/out").collect()}
    assert got == {"a.tsv.gz": (2, ["X", "new"], ["x", "y_num"], 3, 1), "b.tsv.gz": (1, [], ["p"], 1, 1),
                   "d.tsv.gz": (1, ["first"], [], 0, 1)}
    assert lake_of(refresh.read_refreshed_lake(spark, f"{folder}/out")) == [
        ("a.tsv.gz", 0, "z\tX\tnew"), ("a.tsv.gz", 1, "7\t8"), ("b.tsv.gz", 1, "no header"), ("c.tsv.gz", 0, "q"), ("c.tsv.gz", 1, "1"),
        ("d.tsv.gz", 0, "first"), ("d.tsv.gz", 1, "")]
    reported = {r["dataset_name"] for r in refresh.read_refreshed_reports(spark, f"{folder}/out").collect()}
    assert reported == {"a", "d"}  # a file without a header has no columns to report


@pytest.mark.parametrize("stop_in", ["write_json_lines", "replace_buckets", "write_new_file"])
def test_a_stopped_run_changes_nothing_and_a_second_one_finishes(spark, monkeypatch, stop_in):
    lines = {f"f{n}.tsv.gz": ["a\tb", f"{n}\t1", f"{n}\t2"] for n in range(9)}
    folder = write_lake(spark, lines, [("f1.tsv.gz", 1, n, line) for n, line in enumerate(["a\tc", "5\t6"])])
    target = f"{folder}/out"
    refresh.refresh_lake(spark, folder, target)
    first = lake_of(refresh.read_refreshed_lake(spark, target))
    assert len(first) == 8 * 3 + 2
    later = write_lake(spark, lines, [("f1.tsv.gz", 2, 0, "a\td"), ("f2.tsv.gz", 1, 0, "a"), ("f2.tsv.gz", 1, 1, "9")])

    def stop(*args, **kwargs):
        if stop_in == "write_new_file":  # half of the commit is written
            path = args[1].removeprefix("file:")
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w") as file:
                file.write(args[2][:20])
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(snapshots if stop_in == "write_new_file" else refresh, stop_in, stop)
        with pytest.raises(InterruptedError):
            refresh.refresh_lake(spark, later, target)
    assert lake_of(refresh.read_refreshed_lake(spark, target)) == first
    for _ in range(2):
        refresh.refresh_lake(spark, later, target)
        want = [r for r in first if r[0] not in ("f1.tsv.gz", "f2.tsv.gz")]
        assert lake_of(refresh.read_refreshed_lake(spark, target)) == sorted(
            want + [("f1.tsv.gz", 0, "a\td"), ("f2.tsv.gz", 0, "a"), ("f2.tsv.gz", 1, "9")])


def test_whole_lake(spark):
    folder = data_dir("odd")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = refresh.refresh_lake(spark, folder, target).collect()
    old, new = (pq.read_table(f"{folder}/{t}.parquet").to_pandas() for t in ("lake_lines", "lake_reexports"))
    newest = new.groupby("file_name")["export_no"].max()
    assert {r["file_name"]: r["export_no"] for r in got} == newest.to_dict()
    new = new[new["export_no"] == new["file_name"].map(newest)].drop_duplicates(["file_name", "line_no"])
    want = [*old[~old["file_name"].isin(newest.index)][["file_name", "line_no", "line"]].itertuples(index=False, name=None),
            *new[["file_name", "line_no", "line"]].itertuples(index=False, name=None)]
    assert lake_of(refresh.read_refreshed_lake(spark, target)) == sorted(want)

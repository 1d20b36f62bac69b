"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["service_requests", "lake_lines", "manifest_lines", "lexicon_terms", "column_labels",
          "profile_runs", "report_files"]


def data_dir(name: str) -> str:
    """A test data folder (``sf0.001``, ``sf0.01``, ``odd`` ...) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm_value(v):
    if isinstance(v, float):
        return None if v != v else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm_value(v.asDict(recursive=True))
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: repr(t))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> list[tuple]:
    return duck(folder).execute(sql).fetchall()


def assert_same(spark_df, sql_rows, columns: list[str] | None = None):
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got = norm_rows(spark_df.collect())
    want = norm_rows(sql_rows)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra={extra} missing={missing}")

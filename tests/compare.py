"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("merchants", "customers", "payment_instruments", "plans", "installments",
          "pii_changes", "access_tickets", "cleared_parties")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(rows(actual, cols), key=lambda r: tuple((x is None, x) for x in (r[cols.index(k)] for k in key)))
    e = sorted(rows(expected, cols), key=lambda r: tuple((x is None, x) for x in (r[cols.index(k)] for k in key)))
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        assert all(_same(x, y, tol) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(df, folder: str, sql: str, key: list[str], tol: float = 1e-9):
    assert_frames_match(df.toPandas(), duck(folder, sql), key, tol)

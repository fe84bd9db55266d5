"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

import datetime as dt
import glob
import os
from zoneinfo import ZoneInfo

import duckdb


def audit_literal(now: dt.datetime) -> str:
    """The audit time for ``now`` as a DuckDB literal (Helsinki wall clock, seconds)."""
    wall = now.astimezone(ZoneInfo("Europe/Helsinki")).replace(tzinfo=None, microsecond=0)
    return f"TIMESTAMPTZ '{wall.isoformat(sep=' ')}+00'"


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_sql(folder: str, sql: str, now=None):
    if "{audit}" in sql:
        sql = sql.replace("{audit}", audit_literal(now))
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, folder, sql, now=None, ordered=False):
    got_cols, got = rows_of_df(df)
    want_cols, want = rows_of_sql(folder, sql, now)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"

"""Run reference SQL with DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("accidents", "roads", "vehicles", "persons", "person_feed")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def normalise(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        return (2, "nan") if math.isnan(v) else (3, round(v, 9))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False) -> None:
    names, want = duckdb_rows(folder, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    got = rows_of(df)
    want = [tuple(normalise(v) for v in r) for r in want]
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want)
    assert got == want

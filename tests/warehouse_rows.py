"""Compare a job's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ("broker_feed", "listing_feed", "transaction_feed", "landing_files", "delivery_log")


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        return ("n", float(f"{float(v):.9g}"))
    return ("s", v)


def canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, source_dir: str):
    got = canon(df.collect())
    want = canon(duck(source_dir).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want

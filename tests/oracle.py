"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(values, digits=6):
    out = [tuple(_norm(x, digits) for x in r) for r in values]
    return sorted(out, key=repr)


def assert_same(df, sf_dir: str, sql: str, digits: int = 6):
    got = rows(df.collect(), digits)
    want = rows(duck(sf_dir, sql), digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

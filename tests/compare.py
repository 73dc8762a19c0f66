"""Compare query results from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEED_TABLES = ("trips", "stations", "station_status_log", "bike_price_lines", "rate_sheets", "weather_lines",
               "bike_registry", "usage_history")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, Decimal)):
        return float(v) if isinstance(v, float) else v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
            out.append((1, f"{float(v):+.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if isinstance(a, Decimal) and isinstance(b, Decimal) and rel == 0:
            return a == b
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not (len(g) == len(w) and all(_close(x, y, rel) for x, y in zip(g, w)))]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} expected {bad[0][1]}"

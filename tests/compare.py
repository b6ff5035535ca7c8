"""Comparing a Spark result with rows from another engine, order-free, floats with a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["queue_messages", "gateway_posts", "player_history", "match_log", "send_log"]


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 5)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_cols, spark_rows, ref_cols, ref_rows, tol: float = 1e-7):
    idx = [ref_cols.index(c) for c in spark_cols]
    ref = [tuple(_norm(r[i]) for i in idx) for r in ref_rows]
    got = sorted(spark_rows, key=_key)
    ref = sorted(ref, key=_key)
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    for a, b in zip(got, ref):
        for c, x, y in zip(spark_cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} != {y} in {a} vs {b}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), f"{c}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} vs {b}"

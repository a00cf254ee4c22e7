"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

FEED_TABLES = (
    "service_txns",
    "service_orders",
    "workshops",
    "legacy_service_txns",
    "case_reviews",
    "detector_settings",
    "lineitem",
    "orders",
    "events",
)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _parts(row: tuple) -> tuple[tuple, tuple]:
    exact, approx = [], []
    for v in row:
        if isinstance(v, (float, Decimal)):
            exact.append("<num>")
            approx.append(float(v))
        else:
            exact.append(_norm(v, 17))
            approx.append(None)
    return tuple(exact), tuple(approx)


def _sort_key(row: tuple):
    exact, approx = _parts(row)
    return repr(exact), tuple(float("-inf") if a is None else a for a in approx)


def _close(a: float | None, b: float | None, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Equal as multisets: non-numeric values exactly, numbers within ``rel``."""
    if len(got) != len(want):
        g = Counter(_parts(r)[0] for r in got)
        w = Counter(_parts(r)[0] for r in want)
        return False, f"{len(got)} vs {len(want)} rows; only in Spark: {list((g - w).elements())[:5]}; only in SQL: {list((w - g).elements())[:5]}"
    for a, b in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        ea, fa = _parts(a)
        eb, fb = _parts(b)
        if ea != eb or not all(_close(x, y, rel) for x, y in zip(fa, fb)):
            return False, f"first difference: Spark {a} vs SQL {b}"
    return True, ""

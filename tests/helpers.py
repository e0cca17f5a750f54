"""Compare a Spark result with rows computed another way, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, places - 1 - mag)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same_rows(actual, expected, label=""):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\nunexpected: {extra}\nmissing: {missing}")

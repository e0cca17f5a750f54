"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def sunday_week_start(d: Column | str) -> Column:
    """The Sunday on or before a date, so that weeks keep their year-end days together."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_sub(c, F.dayofweek(c) - 1)

"""Daily panel operators: one row per entity and date.

Windows are always partitioned by the entity key, so one entity's tail never leaks
into the next, and they only look backwards, so callers may cut off dates at or
after ``as_of`` before the window (the cut then reaches the Parquet scan) while the
lower bound of a report is applied after it, leaving warm-up rows in place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.functions.numeric import round_half_even


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def resolve_duplicates(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key; every other column takes its own maximum.

    Repeated rows and second rows with other figures for the same key collapse
    into one. The aggregate is combined map-side, so a hot key costs one partial
    row per task before the shuffle.
    """
    keys = _cols(keys)
    rest = [c for c in (columns or df.columns) if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in rest])


def clean_county_panel(county_daily: DataFrame) -> DataFrame:
    """Rows with a county code, with repeated (fips, date) rows merged by maximum.

    The rows are hash-partitioned by county before merging, so the merge and every
    later per-county window (and a join on the county code) reuse one shuffle
    instead of shuffling by (fips, date) and then again by fips. A county's series
    is bounded by its number of days, so this key cannot grow hot.
    """
    rows = county_daily.filter(F.col("fips").isNotNull()).repartition("fips")
    return resolve_duplicates(rows, ["fips", "date"])


def entity_window(keys: str | Sequence[str], order: str = "date") -> Window:
    return Window.partitionBy(*_cols(keys)).orderBy(order)


def daily_delta(col: str, keys: str | Sequence[str], order: str = "date", first: Column | None = None) -> Column:
    """Cumulative to daily: value minus the previous row's; the first row is ``first`` (null)."""
    w = entity_window(keys, order)
    delta = F.col(col) - F.lag(col).over(w)
    return delta if first is None else F.coalesce(delta, first)


def rolling_mean(col: str | Column, keys: str | Sequence[str], n: int = 7, order: str = "date") -> Column:
    """Mean of the row and its ``n - 1`` predecessors; null unless all ``n`` are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    w = entity_window(keys, order).rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def doubling_time(df: DataFrame, col: str, keys: str | Sequence[str], n: int = 7, floor: int = 100,
                  out: str = "doubling_time", order: str = "date") -> DataFrame:
    """``(n - 1) ln 2 / ln(c / c_{n-1 rows back})`` counted only over rows with ``c >= floor``.

    Rows below the floor get null, as does a flat series (ratio 1). A falling
    series gives a negative time, which is kept.
    """
    flag = "__above_floor"
    keys = _cols(keys)
    w = Window.partitionBy(*keys, flag).orderBy(order)
    ratio = F.try_divide(F.col(col).cast("double"), F.col("__back").cast("double"))
    value = F.when(F.col(flag) & (ratio > 0) & (ratio != 1.0),
                   F.lit((n - 1) * math.log(2)) / F.ln(ratio))
    return (df.withColumn(flag, F.coalesce(F.col(col) >= floor, F.lit(False)))
              .withColumn("__back", F.lag(col, n - 1).over(w))
              .withColumn(out, value).drop(flag, "__back"))


def per_capita(col: str | Column, population: str | Column, per: float = 100_000.0) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    p = F.col(population) if isinstance(population, str) else population
    return F.try_divide(c.cast("double") * F.lit(per), p.cast("double"))


def tier_cutoff(population: str, rate: float, per: float = 100_000.0, places: int = 2) -> Column:
    """Count per ``per`` residents that a rate stands for, rounded half to even."""
    return round_half_even(F.lit(rate) * F.col(population).cast("double") / F.lit(per), places)


def assign_tier(rate: Column, bounds: Sequence[float] = (1.0, 4.0, 7.0)) -> Column:
    """Tier 1 below a, 2 below b, 3 up to and including c, otherwise 4; null stays null."""
    a, b, c = bounds
    return (F.when(rate.isNull(), F.lit(None).cast("int"))
             .when(rate < a, 1).when(rate < b, 2).when(rate <= c, 3).otherwise(4))


def last_n_rows(df: DataFrame, keys: str | Sequence[str], n: int, order: str = "date") -> DataFrame:
    """The latest ``n`` rows of each entity (planned as a per-partition window group limit)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(order).desc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def keep_active(df: DataFrame, keys: str | Sequence[str], as_of: str, max_lag_days: int = 8,
                order: str = "date") -> DataFrame:
    """Whole history of entities whose latest date is at least ``as_of - max_lag_days``."""
    w = Window.partitionBy(*_cols(keys))
    return (df.withColumn("__latest", F.max(order).over(w))
              .filter(F.col("__latest") >= F.date_sub(F.lit(as_of).cast("date"), max_lag_days))
              .drop("__latest"))


def rank_by_date(df: DataFrame, col: str, by: str | Sequence[str] = "date", rank: str = "rank",
                 max_rank: str = "max_rank") -> DataFrame:
    """Dense rank of ``col`` descending within each ``by`` group (null values get no
    rank), and the group's largest rank."""
    w = Window.partitionBy(*_cols(by))
    ranked = F.when(F.col(col).isNotNull(), F.dense_rank().over(w.orderBy(F.col(col).desc())))
    return df.withColumn(rank, ranked.cast("int")).withColumn(max_rank, F.max(rank).over(w))


def interpolate_gaps(df: DataFrame, keys: str | Sequence[str], cols: Sequence[str],
                     order: str = "date", flag: str = "filled") -> DataFrame:
    """Create the calendar days missing between consecutive reported days.

    Each created day lies on the straight line from the left anchor to the right
    one, truncated toward zero, even when the series falls; a null anchor gives
    null. Reported rows are kept unchanged and flagged false. Only the gap rows are
    generated, one ``sequence`` per gap, so the work is proportional to the output.
    Integer arithmetic (``div`` truncates toward zero) keeps the result exact.
    """
    keys = _cols(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    anchors = df.select(
        *keys, F.col(order).alias("__a"), F.lead(order).over(w).alias("__b"),
        *[F.col(c).cast("long").alias(f"__{c}_a") for c in cols],
        *[F.lead(c).over(w).cast("long").alias(f"__{c}_b") for c in cols],
    )
    gaps = (anchors.withColumn("__g", F.datediff("__b", "__a"))
                   .filter(F.col("__g") > 1)
                   .withColumn("__k", F.explode(F.sequence(F.lit(1), F.col("__g") - 1))))
    created = gaps.select(
        *keys, F.date_add("__a", F.col("__k")).alias(order),
        *[F.expr(f"(__{c}_a * __g + (__{c}_b - __{c}_a) * __k) div __g").alias(c) for c in cols],
        F.lit(True).alias(flag),
    )
    reported = df.select(*keys, order, *[F.col(c).cast("long").alias(c) for c in cols], F.lit(False).alias(flag))
    return reported.unionByName(created)

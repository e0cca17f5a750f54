"""Join operators with explicit key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def assert_unique(df: DataFrame, keys: str | Sequence[str], what: str = "key") -> DataFrame:
    """Pass rows through, failing the job if any key value occurs twice.

    The check sits in a filter so Catalyst cannot prune it; its window shares the
    hash partitioning on the key with a following sort-merge join.
    """
    keys = _cols(keys)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    msg = F.concat(F.lit(f"repeated {what}: "), F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    return (df.withColumn("__n", cnt)
              .filter(F.when(F.col("__n") > 1, F.raise_error(msg)).otherwise(F.lit(True)))
              .drop("__n"))


def join_validated(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                   how: str = "inner") -> DataFrame:
    """Many-to-one join that fails when the right side repeats a key.

    Null keys never match. Spark picks broadcast or sort-merge from the measured
    size of the right side (AQE re-checks it at run time).
    """
    checked = assert_unique(right.filter(F.col(right_on).isNotNull()), right_on, right_on)
    return left.join(checked, left[left_on] == checked[right_on], how)


def update_from(target: DataFrame, source: DataFrame, target_key: str, source_key: str,
                sets: dict[str, str]) -> DataFrame:
    """Fill target columns from the one matching source row; unmatched rows keep their values.

    A matched source value of null is written as null (a match marker decides, not
    ``coalesce``). A source key with two different rows fails the job.
    """
    src = assert_unique(source.filter(F.col(source_key).isNotNull()), source_key, source_key)
    src = src.select(F.col(source_key).alias("__k"), F.lit(True).alias("__hit"),
                     *[F.col(s).alias(f"__v_{t}") for t, s in sets.items()])
    joined = target.join(src, target[target_key] == src["__k"], "left")
    out = joined
    for t in sets:
        base = F.col(t) if t in target.columns else F.lit(None).cast(src.schema[f"__v_{t}"].dataType)
        out = out.withColumn(t, F.when(F.col("__hit"), F.col(f"__v_{t}")).otherwise(base))
    return out.drop("__k", "__hit", *[f"__v_{t}" for t in sets])

"""Order-dependent helpers that stay distributed: global running sums and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.session import shared_dir


def global_running_sum(df: DataFrame, order: str | Sequence[str], values: Sequence[str],
                       partitions: int | None = None, exclusive: bool = True) -> DataFrame:
    """Add ``<v>_before`` (sum of ``v`` over all rows ordering strictly before, when
    ``exclusive``) for each value column, over the whole table.

    A window without PARTITION BY would pull every row into one task. Instead the rows
    are range-partitioned on ``order`` (sampled bounds split hot ranges) and written
    once as a checkpoint, so that every later step sees the same partitions. Each
    partition takes a local running sum, and a table of one total per partition,
    bounded by the partition count, supplies each partition's offset. ``order`` must be
    unique per row (aggregate ties first).
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = [order] if isinstance(order, str) else list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).withColumn("__pid", F.spark_partition_id()).checkpoint())
    frame = (Window.partitionBy("__pid").orderBy(*keys)
             .rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0))
    local = ranged.withColumns({f"__local_{v}": F.coalesce(F.sum(v).over(frame), F.lit(0)) for v in values})
    totals = ranged.groupBy("__pid").agg(*[F.sum(v).alias(f"__tot_{v}") for v in values])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0)).alias(f"__off_{v}")
                                       for v in values])
    out = local.join(F.broadcast(offsets), "__pid")
    return out.select(*df.columns, *[(F.col(f"__local_{v}") + F.col(f"__off_{v}")).alias(f"{v}_before")
                                     for v in values])


def compared(order: Sequence[Column], cursor: Sequence, to: str) -> Column:
    """Whether a row lies at, after or before a position in an ascending order of several columns.

    ``cursor`` holds values of the first of them, as many as needed; rows that agree with
    it in all its values lie at the position. ``to`` is one of >=, >, <= and <.
    """
    if to not in (">=", ">", "<=", "<"):
        raise ValueError(f"no comparison {to!r}")
    found = F.lit(to.endswith("="))
    for column, value in reversed(list(zip(order, cursor))):
        found = (column > value if to[0] == ">" else column < value) | ((column == value) & found)
    return found


def numbered(df: DataFrame, groups: str, order: Sequence[str], out: str = "pos") -> DataFrame:
    """Number the rows of each group from 1 in ``order``, however many rows a group has.

    The groups lie one after another in a distributed order of the whole table, so no
    task holds a group. ``order`` must be unique within a group.
    """
    running = global_running_sum(df.withColumn("__one", F.lit(1).cast("long")), [groups, *order], ["__one"])
    starts = running.groupBy(groups).agg(F.min("__one_before").alias("__start"))
    return running.join(starts, groups).select(*df.columns, (F.col("__one_before") - F.col("__start") + 1).cast("int").alias(out))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """First ``k`` rows in ``order`` (planned as a partial top-k per task and a final merge)."""
    top = df.orderBy(*order).limit(k)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


def global_dense_rank(df: DataFrame, col: str, out: str = "rank", descending: bool = True) -> DataFrame:
    """Dense rank of a numeric column over the whole table without a single-task window:
    the distinct values get their positions from a range-partitioned running count and
    are joined back. Null values get a null rank."""
    key = -F.col(col) if descending else F.col(col)
    vals = (df.select(col).filter(F.col(col).isNotNull()).distinct()
              .withColumn("__key", key.cast("double")).withColumn("__one", F.lit(1).cast("long")))
    ranked = global_running_sum(vals, "__key", ["__one"]).select(
        col, (F.col("__one_before") + 1).cast("int").alias(out))
    return df.join(ranked, col, "left").select(*df.columns, out)


def distinct_top_k(df: DataFrame, score: str, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """First ``k`` distinct rows in ``order``, where ``order`` starts with ``score``
    descending, without shuffling every row for the de-duplication.

    Only rows scoring at least the k-th largest distinct score can be among the
    first k distinct rows, so that one number is found first (a partial top-k over
    the distinct score values), and the de-duplication and final top-k run on the
    rows that reach it; the bound is a plain literal filter, which the Parquet scan
    uses to skip row groups.
    """
    kth = (df.select(score).filter(F.col(score).isNotNull()).distinct()
             .orderBy(F.col(score).desc()).limit(k).agg(F.min(score)).first()[0])
    if kth is None:
        return top_k(df.limit(0), order, k, rank_col)
    cand = df.filter(F.col(score) >= F.lit(kth)).distinct()
    return top_k(cand, order, k, rank_col)

"""Bulk table changes expressed as jobs: table in, new table out.

Plain Parquet tables cannot be updated in place, so every change reads the old
table and produces the new one; callers write it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def add_columns(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Add typed null columns (structs included) that are not there yet; existing
    columns and their values are left alone, so running it twice changes nothing."""
    present = {c.lower() for c in df.columns}
    new = {name: F.lit(None).cast(dtype) for name, dtype in fields.items() if name.lower() not in present}
    return df.withColumns(new) if new else df


def update_where(df: DataFrame, where: Column, sets: dict[str, Column]) -> DataFrame:
    """Apply ``sets`` to rows matching ``where``; a null predicate leaves the row alone.

    All sets go into one ``withColumns`` so each reads the values from before the update.
    """
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Delete rows matching ``where``; a null predicate keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def insert_checked(batch: DataFrame, key: str, not_null: Sequence[str], parent: DataFrame,
                   parent_key: str, child_key: str) -> DataFrame:
    """Outcome of inserting each batch row into an empty keyed table.

    Checks, first failure wins: 'null field', 'duplicate key' (every copy of a key
    occurring twice in the batch is refused), 'missing parent', else 'inserted'.
    The key count is an aggregate joined back, so a hot key is combined map-side.
    """
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(F.col(parent_key).alias("__p")).distinct().withColumn("__has_parent", F.lit(True))
    j = (batch.join(counts, key, "left")
              .join(parents, F.col(child_key) == F.col("__p"), "left"))
    nulls = F.lit(False)
    for c in not_null:
        nulls = nulls | F.col(c).isNull()
    status = (F.when(nulls, "null field").when(F.col("__n") > 1, "duplicate key")
               .when(F.col("__has_parent").isNull(), "missing parent").otherwise("inserted"))
    return j.withColumn("status", status).drop("__n", "__p", "__has_parent")


def delete_cascade(parents: DataFrame, children: DataFrame, targets: DataFrame, parent_key: str,
                   child_parent_key: str, policy: str = "cascade") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete target parents with their children, or refuse parents that still have children.

    ``targets`` holds the parent keys to delete. Returns (actions, remaining
    parents, remaining children); actions has one row per affected key with
    'deleted' or 'blocked'.
    """
    t = targets.select(F.col(parent_key).alias("__t")).distinct()
    kids = children.select(F.col(child_parent_key).alias("__t")).distinct()
    if policy == "restrict":
        blocked = t.join(kids, "__t", "left_semi")
        deleted = t.join(kids, "__t", "left_anti")
        actions = (deleted.select(F.col("__t").alias("key"), F.lit("deleted").alias("action"))
                   .unionByName(blocked.select(F.col("__t").alias("key"), F.lit("blocked").alias("action"))))
        remaining_parents = parents.join(deleted, parents[parent_key] == deleted["__t"], "left_anti")
        return actions, remaining_parents, children
    if policy != "cascade":
        raise ValueError(f"unknown policy {policy!r}")
    actions = t.select(F.col("__t").alias("key"), F.lit("deleted").alias("action"))
    remaining_parents = parents.join(t, parents[parent_key] == t["__t"], "left_anti")
    remaining_children = children.join(t, children[child_parent_key] == t["__t"], "left_anti")
    return actions, remaining_parents, remaining_children


def apply_guarded(balances: DataFrame, moves: DataFrame, account: str = "account", balance: str = "balance",
                  source: str = "source", dest: str = "dest", amount: str = "amount",
                  cap: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Move amounts between accounts only when the source covers them.

    One move per account per batch: a move whose source or destination appears in
    another move of the batch is refused as 'conflict', because chained moves would
    need a sequential order. A move is 'insufficient' when the source balance is
    below the amount, 'capped' when the destination would exceed ``cap``, and
    'applied' otherwise. Returns (move outcomes, new balances); money is conserved.
    """
    m = moves
    touches = m.select(F.col(source).alias("__acct")).unionByName(m.select(F.col(dest).alias("__acct")))
    busy = touches.groupBy("__acct").agg(F.count(F.lit(1)).alias("__uses"))
    src_b = balances.select(F.col(account).alias("__src"), F.col(balance).alias("__src_bal"))
    dst_b = balances.select(F.col(account).alias("__dst"), F.col(balance).alias("__dst_bal"))
    busy_s = busy.select(F.col("__acct").alias("__src"), F.col("__uses").alias("__src_uses"))
    busy_d = busy.select(F.col("__acct").alias("__dst"), F.col("__uses").alias("__dst_uses"))
    j = (m.withColumn("__src", F.col(source)).withColumn("__dst", F.col(dest))
          .join(src_b, "__src", "left").join(dst_b, "__dst", "left")
          .join(busy_s, "__src", "left").join(busy_d, "__dst", "left"))
    status = (F.when((F.col("__src_uses") > 1) | (F.col("__dst_uses") > 1) | (F.col("__src") == F.col("__dst")), "conflict")
               .when(F.col("__src_bal").isNull() | F.col("__dst_bal").isNull(), "unknown account")
               .when(F.col("__src_bal") < F.col(amount), "insufficient"))
    if cap is not None:
        status = status.when(F.col("__dst_bal") + F.col(amount) > F.lit(cap), "capped")
    outcomes = j.withColumn("status", status.otherwise("applied"))
    applied = outcomes.filter(F.col("status") == "applied")
    deltas = (applied.select(F.col("__src").alias("__acct"), (-F.col(amount)).alias("__d"))
              .unionByName(applied.select(F.col("__dst").alias("__acct"), F.col(amount).alias("__d")))
              .groupBy("__acct").agg(F.sum("__d").alias("__delta")))
    new_bal = (balances.join(deltas, balances[account] == deltas["__acct"], "left")
                       .withColumn(balance, F.col(balance) + F.coalesce(F.col("__delta"), F.lit(0)))
                       .drop("__acct", "__delta"))
    keep = [c for c in moves.columns] + ["status"]
    return outcomes.select(*keep), new_bal


def latest_versions(cells: DataFrame, keys: Sequence[str], version: Sequence[str], n: int = 1) -> DataFrame:
    """Newest ``n`` versions per key (for example row, family and qualifier)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(v).desc() for v in version])
    return cells.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def copy_families(src: DataFrame, dst: DataFrame, families: Sequence[str], ts) -> DataFrame:
    """Merge the newest version of every cell in the chosen column families of ``src``
    into ``dst`` under the new timestamp ``ts``.

    Cells are (row_key, family, qualifier, ts, value). A copied cell replaces a
    destination cell with the same coordinates and timestamp; other versions stay.
    """
    fam = F.array(*[F.lit(f) for f in families])
    newest = latest_versions(src.filter(F.array_contains(fam, F.col("family"))),
                             ["row_key", "family", "qualifier"], ["ts"], 1)
    copied = newest.withColumn("ts", F.lit(ts).cast("timestamp"))
    keys = ["row_key", "family", "qualifier", "ts"]
    kept = dst.join(copied.select(*keys), keys, "left_anti")
    return kept.unionByName(copied.select(*dst.columns))


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str], mode: str = "replace",
           action: str | None = None) -> DataFrame:
    """Write ``rows`` into ``target`` by key.

    'replace': a matched row is replaced and a new key is inserted. 'merge': only the
    non-null fields of ``rows`` overwrite the target's, new keys are inserted.
    'update': matched rows change as in 'merge', new keys are dropped.

    ``rows`` that repeat a key are refused: the job that reads the result fails. With
    ``action``, that column tells 'updated', 'created' and 'kept' rows apart.
    """
    keys = list(key)
    values = [c for c in target.columns if c not in keys]
    r = rows.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in values if c in rows.columns],
                    F.when(F.count("*").over(Window.partitionBy(*keys)) == 1, F.lit(True))
                    .otherwise(F.raise_error(F.lit("a key is repeated in the rows to upsert")).cast("boolean"))
                    .alias("__in_rows"))
    t = target.withColumn("__in_target", F.lit(True))
    j = t.join(r, keys, "full")
    out = []
    for c in values:
        new = F.col(f"__new_{c}") if c in rows.columns else F.lit(None).cast(target.schema[c].dataType)
        if mode == "replace":
            expr = F.when(F.col("__in_rows"), new).otherwise(F.col(c))
        else:
            expr = F.when(F.col("__in_rows") & new.isNotNull(), new).otherwise(F.col(c))
        out.append(expr.alias(c))
    res = j.select(*keys, *out, "__in_target", "__in_rows")
    if mode == "update":
        res = res.filter(F.col("__in_target").isNotNull())
    elif mode not in ("replace", "merge"):
        raise ValueError(f"unknown mode {mode!r}")
    if action:
        res = res.withColumn(action, F.when(F.col("__in_rows").isNull(), "kept")
                             .when(F.col("__in_target").isNull(), "created").otherwise("updated"))
    return res.drop("__in_target", "__in_rows")


def delete_keys(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Delete every row whose key is listed in ``keys``; null keys match nothing and stay."""
    return df.join(keys.select(*key).distinct(), list(key), "left_anti").select(*df.columns)

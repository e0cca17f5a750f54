"""Readers, writers and generic table changes on small hand-made rows."""

import json
import os

import pytest

from pyspark.sql import functions as F

from tidepool.operators import changes as M
from tidepool.sources import files


def test_json_records(spark, tmp_path):
    # Made-up catalog records for the reader test.
    doc = {"products": [{"id": "A", "price": {"units": 1, "nanos": 5}}, {"id": "B", "price": None}]}
    (tmp_path / "catalog.json").write_text(json.dumps(doc, indent=2))
    out = files.load_json_records(spark, str(tmp_path), "products array<struct<id:string, price:struct<units:bigint, nanos:int>>>", "products")
    assert sorted(r.id for r in out.collect()) == ["A", "B"]


def test_scan_objects(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.txt").write_text("hello")
    (tmp_path / "a" / "y.md").write_text("skip")
    (tmp_path / "z.txt").write_text("héllo")
    out = {os.path.basename(r.path): (r.bytes, bytes(r.content).decode()) for r in files.scan_objects(spark, str(tmp_path), ".txt").collect()}
    assert out == {"x.txt": (5, "hello"), "z.txt": (6, "héllo")}


def test_update_where_reads_old_values_and_null_predicate(spark):
    df = spark.createDataFrame([(1, 10.0, 3.0), (None, 5.0, 1.0)], "flag int, a double, b double")
    out = M.update_where(df, F.col("flag") == 1, {"a": F.col("b"), "b": F.col("a")}).collect()
    assert [(r.a, r.b) for r in out] == [(3.0, 10.0), (5.0, 1.0)]


def test_add_columns_only_when_absent(spark):
    df = spark.createDataFrame([(1, "x")], "id int, note string")
    out = M.add_columns(df, {"note": "int", "risk": "struct<score:double,grade:string>"})
    assert dict(out.dtypes) == {"id": "int", "note": "string", "risk": "struct<score:double,grade:string>"}
    assert out.first().note == "x"


def test_insert_checked_outcomes(spark):
    batch = spark.createDataFrame([(1, "p1", 1), (2, "p1", 1), (2, "p2", 1), (3, None, 1), (4, "zz", 1)],
                                  "event_id int, product_id string, quantity int")
    parent = spark.createDataFrame([("p1",), ("p2",)], "id string")
    got = sorted((r.event_id, r.status) for r in M.insert_checked(batch, "event_id", ["product_id", "quantity"], parent, "id", "product_id").collect())
    assert got == [(1, "inserted"), (2, "duplicate key"), (2, "duplicate key"), (3, "null field"), (4, "missing parent")]


def test_delete_cascade_policies(spark):
    parents = spark.createDataFrame([("a",), ("b",)], "k string")
    kids = spark.createDataFrame([("a", 1), ("a", 2)], "k string, n int")
    targets = parents
    acts, rp, rc = M.delete_cascade(parents, kids, targets, "k", "k", "restrict")
    assert sorted(tuple(r) for r in acts.collect()) == [("a", "blocked"), ("b", "deleted")]
    assert [r.k for r in rp.collect()] == ["a"] and rc.count() == 2
    acts, rp, rc = M.delete_cascade(parents, kids, targets, "k", "k", "cascade")
    assert rp.count() == 0 and rc.count() == 0


def test_upsert_modes(spark):
    t = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, n int")
    r = spark.createDataFrame([(2, None, 25), (3, "c", None)], "id int, name string, n int")
    rep = sorted(tuple(x) for x in M.upsert(t, r, ["id"], "replace").collect())
    assert rep == [(1, "a", 10), (2, None, 25), (3, "c", None)]
    mer = sorted(tuple(x) for x in M.upsert(t, r, ["id"], "merge").collect())
    assert mer == [(1, "a", 10), (2, "b", 25), (3, "c", None)]
    upd = sorted(tuple(x) for x in M.upsert(t, r, ["id"], "update").collect())
    assert upd == [(1, "a", 10), (2, "b", 25)]
    assert sorted(tuple(x) for x in M.upsert(t, r, ["id"], "merge").collect()) == sorted(
        tuple(x) for x in M.upsert(M.upsert(t, r, ["id"], "merge"), r, ["id"], "merge").collect())


def test_apply_guarded_conserves_and_refuses(spark):
    bal = spark.createDataFrame([(1, 100.0), (2, 0.0), (3, 50.0), (4, 10.0), (5, 0.0)], "account long, balance double")
    moves = spark.createDataFrame([(1, 2, 30.0), (3, 4, 80.0), (5, 1, 1.0)], "source long, dest long, amount double")
    out, new = M.apply_guarded(bal, moves, cap=1000.0)
    st = {(r.source, r.dest): r.status for r in out.collect()}
    assert st == {(1, 2): "conflict", (3, 4): "insufficient", (5, 1): "conflict"}
    moves = spark.createDataFrame([(1, 2, 30.0), (3, 4, 20.0)], "source long, dest long, amount double")
    out, new = M.apply_guarded(bal, moves, cap=25.0)
    st = {(r.source, r.dest): r.status for r in out.collect()}
    assert st == {(1, 2): "capped", (3, 4): "capped"}
    out, new = M.apply_guarded(bal, moves)
    assert {r.status for r in out.collect()} == {"applied"}
    nb = {r.account: r.balance for r in new.collect()}
    assert nb == {1: 70.0, 2: 30.0, 3: 30.0, 4: 30.0, 5: 0.0}


def test_latest_versions_and_copy_families(spark):
    cells = spark.createDataFrame([("r1", "f", "q", "2024-01-01", "old"), ("r1", "f", "q", "2024-01-02", "new"),
                                   ("r1", "g", "q", "2024-01-01", "g1")], "row_key string, family string, qualifier string, ts string, value string") \
        .withColumn("ts", F.col("ts").cast("timestamp"))
    assert [r.value for r in M.latest_versions(cells, ["row_key", "family", "qualifier"], ["ts"]).orderBy("family").collect()] == ["new", "g1"]
    dst = cells.filter("family = 'g'")
    out = M.copy_families(cells, dst, ["f"], "2024-02-01 00:00:00")
    assert sorted((r.family, r.value) for r in out.collect()) == [("f", "new"), ("g", "g1")]

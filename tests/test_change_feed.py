"""The change feed keeps state only for documents that can have events."""

import datetime as dt

import pandas as pd

from tidepool.streaming import documents
from tidepool.streaming.documents import run_change_events

CHANGES = "change_id bigint, path string, commit_time timestamp, kind string, data string"


def test_only_cities_have_state(spark, tmp_path):
    rows = [(i, path, dt.datetime(2024, 6, 1), "set", '{"name": "a", "population": 2000000}') for i, path in enumerate(
        ["cities/a", "cities/a/landmarks/m", "landmarks/n", "cities"])]
    spark.createDataFrame(rows, CHANGES).write.parquet(
        f"{tmp_path}/doc_changes.parquet")
    events = spark.read.parquet(run_change_events(spark, str(tmp_path), f"{tmp_path}/out"))
    assert {(r.change_id, r.change_type) for r in events.collect()} == {(0, "added"), (0, "created")}
    state = spark.read.format("statestore").load(f"{tmp_path}/out/_checkpoint")
    assert [r[0] for r in state.select("key.*").collect()] == ["cities/a"]


def test_only_columns_that_events_need_are_converted(spark, tmp_path, monkeypatch):
    def column_names(key, batches, state):
        names = ",".join(next(batches).columns)
        yield pd.DataFrame([(1, names, "seen", 0, "")], columns=["change_id", "path", "change_type", "population", "name_upper"])

    monkeypatch.setattr(documents, "change_events", column_names)
    spark.createDataFrame([(1, "cities/a", dt.datetime(2024, 6, 1), "set", "{}")], CHANGES).write.parquet(f"{tmp_path}/doc_changes.parquet")
    events = spark.read.parquet(run_change_events(spark, str(tmp_path), f"{tmp_path}/out"))
    assert [r.path for r in events.collect()] == ["change_id,path,kind,data"]


def test_events_of_odd_changes(spark, tmp_path):
    # Made-up changes: one that comes twice, some without data or path, an update of a missing document.
    first = (1, "cities/a", None, "set", '{"name": "a", "population": 2000000}')
    rows = [first, first, (2, "cities/a", None, "update", None), (3, "cities/b", None, "update", '{"population": 3000000}'),
            (4, None, None, "set", '{"population": 3000000}'), (5, "cities/c", None, "set", None), (6, "cities/a", None, "delete", None)]
    spark.createDataFrame(rows, CHANGES).write.parquet(f"{tmp_path}/doc_changes.parquet")
    events = spark.read.parquet(run_change_events(spark, str(tmp_path), f"{tmp_path}/out"))
    assert sorted(map(tuple, events.collect()), key=str) == [
        (1, "cities/a", "added", 2000000, None), (1, "cities/a", "created", None, "A"),
        (5, "cities/c", "created", None, None), (6, "cities/a", "removed", None, None)]

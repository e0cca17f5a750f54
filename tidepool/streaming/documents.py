"""Change feed of a standing query over documents, as a stateful stream.

Changes are grouped by document path; each path keeps its current document as
state, so the stream never replays the log. Per change, the document before and
after is tested against the query: entering gives 'added', leaving (deletion
included) 'removed', and a change inside the result set 'modified'. State of a
deleted document is dropped. The same step also reports document creations.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.sources.tables import stream_table

CHANGE_SCHEMA = "change_id bigint, path string, commit_time timestamp, kind string, data string"
EVENT_SCHEMA = "change_id bigint, path string, change_type string, population bigint, name_upper string"
STATE_SCHEMA = "doc string, last_change_id bigint"
MIN_POPULATION = 1_000_000


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _collection(path: str) -> str | None:
    segs = path.split("/")
    return segs[-2] if len(segs) >= 2 else None


def _apply(doc: dict | None, kind: str, data: str | None) -> dict | None:
    """One change applied to a document (None when absent)."""
    if kind == "delete":
        return None
    fields = json.loads(data) if data else {}
    if kind == "set":
        return {k: (v["__increment"] if _is_increment(v) else v) for k, v in fields.items()}
    if kind == "update" and doc is not None:
        new = dict(doc)
        for k, v in fields.items():
            if _is_increment(v):
                cur = new.get(k)
                new[k] = cur + v["__increment"] if _is_number(cur) else v["__increment"]
            else:
                new[k] = v
        return new
    return doc


def _is_increment(v) -> bool:
    return isinstance(v, dict) and set(v) == {"__increment"}


def _matches(path: str, doc: dict | None) -> bool:
    if doc is None or _collection(path) != "cities":
        return False
    p = doc.get("population")
    return _is_number(p) and p >= MIN_POPULATION


def _population(doc: dict | None):
    p = None if doc is None else doc.get("population")
    return p if isinstance(p, int) and not isinstance(p, bool) else None


def change_events(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one path's changes of a micro-batch in change_id order and emit events."""
    (path,) = key
    doc, last = None, -1
    if state.exists:
        text, last = state.get
        doc = json.loads(text) if text is not None else None
    rows = [row for batch in batches for row in zip(batch["change_id"], batch["kind"], batch["data"])]
    out = []
    for cid, kind, data in sorted(rows, key=lambda row: row[0]):
        if cid <= last:
            continue
        before = doc
        doc = _apply(doc, kind, data)
        last = cid
        m0, m1 = _matches(path, before), _matches(path, doc)
        if m1 and not m0:
            out.append((cid, path, "added", _population(doc), None))
        elif m0 and not m1:
            out.append((cid, path, "removed", _population(doc), None))
        elif m0 and m1 and json.dumps(before, sort_keys=True) != json.dumps(doc, sort_keys=True):
            out.append((cid, path, "modified", _population(doc), None))
        if kind == "set" and before is None and _collection(path) == "cities":
            name = doc.get("name")
            out.append((cid, path, "created", None, name.upper() if isinstance(name, str) else None))
    if doc is None:
        state.remove()
    else:
        state.update((json.dumps(doc), int(last)))
    if out:
        yield pd.DataFrame(out, columns=["change_id", "path", "change_type", "population", "name_upper"])


def change_event_stream(changes: DataFrame) -> DataFrame:
    """Events of the changes; documents that are no cities have none, so they need no state.

    Every column is converted to pandas once per document, so only those that events need go there.
    """
    cities = changes.filter(F.split_part("path", F.lit("/"), F.lit(-2)) == "cities")
    return cities.select("change_id", "path", "kind", "data").groupBy("path").applyInPandasWithState(
        change_events, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_change_events(spark: SparkSession, source_dir: str, out_dir: str, table: str = "doc_changes",
                      max_files_per_trigger: int | None = None) -> str:
    """Run the change-event stream over the files available now; events are appended
    to ``out_dir/events`` with a checkpoint so a restart continues."""
    changes = stream_table(spark, source_dir, table, CHANGE_SCHEMA, max_files_per_trigger)
    q = (change_event_stream(changes).writeStream.format("parquet").outputMode("append")
         .option("path", f"{out_dir}/events").option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out_dir}/events"

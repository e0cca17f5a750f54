"""Document jobs checked against a plain sequential replay of the change log."""

import json

import pytest


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _incr(v):
    return isinstance(v, dict) and set(v) == {"__increment"}


def replay(rows):
    docs, last = {}, {}
    events = []
    for cid, path, ts, kind, data in sorted(rows):
        before = docs.get(path)
        if kind == "set":
            d = json.loads(data)
            docs[path] = {k: (v["__increment"] if _incr(v) else v) for k, v in d.items()}
            last[path] = cid
        elif kind == "update":
            if path in docs:
                doc = dict(docs[path])
                for k, v in json.loads(data).items():
                    if _incr(v):
                        cur = doc.get(k)
                        doc[k] = cur + v["__increment"] if _is_num(cur) else v["__increment"]
                    else:
                        doc[k] = v
                docs[path] = doc
                last[path] = cid
        elif kind == "delete":
            docs.pop(path, None)
            last.pop(path, None)
        events.append((cid, path, kind, before, docs.get(path)))
    return docs, last, events


@pytest.fixture(scope="module")
def changes(duck):
    return duck.execute("SELECT change_id, path, commit_time, kind, data FROM doc_changes").fetchall()


def _s(d, k):
    v = d.get(k)
    return v if isinstance(v, str) else None


def _cities(docs):
    return {p: d for p, d in docs.items() if p.split("/")[-2] == "cities"}


def _feed(changes):
    _, _, events = replay(changes)
    out = set()
    for cid, path, kind, before, after in events:
        def m(d):
            p = None if d is None else d.get("population")
            return path.split("/")[-2] == "cities" and d is not None and _is_num(p) and p >= 1_000_000
        pop = after.get("population") if after is not None and _is_int(after.get("population")) else None
        if m(after) and not m(before):
            out.add((cid, path, "added", pop))
        elif m(before) and not m(after):
            out.add((cid, path, "removed", pop))
        elif m(before) and m(after) and before != after:
            out.add((cid, path, "modified", pop))
    return out


def test_document_change_feed_restart(spark, sf, changes, tmp_path):
    import glob
    import shutil
    from tidepool.streaming.documents import EVENT_SCHEMA, run_change_events
    df = spark.read.parquet(f"{sf}/doc_changes.parquet")
    live = tmp_path / "live"
    live.mkdir()
    for i, cond in enumerate(["change_id <= 1000", "change_id > 1000"]):
        df.filter(cond).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        shutil.copy(glob.glob(str(tmp_path / f"p{i}" / "*.parquet"))[0], live / f"doc_changes-{i}.parquet")
        run_change_events(spark, str(live), str(tmp_path / "out"), table="doc_changes*")
    ev = spark.read.schema(EVENT_SCHEMA).parquet(str(tmp_path / "out" / "events"))
    got = {tuple(r) for r in ev.filter("change_type <> 'created'").select("change_id", "path", "change_type", "population").collect()}
    assert got == _feed(changes)


def test_document_change_feed_over_several_micro_batches(spark, sf, changes, tmp_path):
    import glob
    import shutil
    from tidepool.streaming.documents import EVENT_SCHEMA, run_change_events
    df = spark.read.parquet(f"{sf}/doc_changes.parquet")
    live = tmp_path / "live"
    live.mkdir()
    bounds = [(0, 700), (700, 1400), (1400, 10 ** 9)]
    for i, (lo, hi) in enumerate(bounds):
        df.filter(f"change_id > {lo} AND change_id <= {hi}").coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        shutil.copy(glob.glob(str(tmp_path / f"p{i}" / "*.parquet"))[0], live / f"doc_changes-{i}.parquet")
    run_change_events(spark, str(live), str(tmp_path / "out"), table="doc_changes*", max_files_per_trigger=1)
    ev = spark.read.schema(EVENT_SCHEMA).parquet(str(tmp_path / "out" / "events"))
    got = {tuple(r) for r in ev.filter("change_type <> 'created'").select("change_id", "path", "change_type", "population").collect()}
    assert got == _feed(changes)

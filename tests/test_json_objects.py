"""Edits of JSON objects by path, on objects made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tests.test_documents import _incr
from tidepool.operators import json_objects as J

OBJECTS = [
    {"a": [1, "x", "x", None, {"b": "x"}], "n": 5, "o": {"p": {"q": 1, "r": "s"}}, "quo\"te": "é\n\\"},
    {"a": ["y"], "n": 1.5, "o": "text"}, {"a": "x", "n": "5", "o": None}, {}]


@pytest.mark.parametrize("path,change,plain", [
    ("a", J.append_missing("x"), lambda v: v if isinstance(v, list) and "x" in v else (v if isinstance(v, list) else []) + ["x"]),
    ("a", J.remove_all("x"), lambda v: [x for x in v if x != "x"] if isinstance(v, list) else v),
    ("n", J.add(50), lambda v: v + 50 if isinstance(v, (int, float)) else 50),
    ("n", J.remove(), lambda v: None), ("o.p.q", J.set_to('R"'), lambda v: 'R"'), ("new", J.set_to("z"), lambda v: "z")])
def test_edits_equal_plain_ones(spark, path, change, plain):
    rows = [(i, json.dumps(o)) for i, o in enumerate(OBJECTS)]
    docs = spark.createDataFrame(rows, "i int, text string").select("i", J.fields_of(F.col("text")).alias("data"))
    got = J.patch_objects(docs, F.col("i") >= 0, [(path, change)]).select("i", J.object_text(F.col("data")).alias("text")).collect()
    for r in got:
        want = json.loads(json.dumps(OBJECTS[r["i"]]))
        *way, last = path.split(".")
        at = want
        for name in way:
            at[name] = at[name] if isinstance(at.get(name), dict) else {}
            at = at[name]
        new = plain(at.get(last))
        if new is None and (last not in at or at[last] is not None):
            at.pop(last, None)
        else:
            at[last] = new
        assert json.loads(r["text"]) == want


def test_rows_that_do_not_match_stay(spark):
    docs = spark.createDataFrame([(1, {"a": "1"}), (None, {"a": "1"})], "i int, data map<string,string>")
    got = J.patch_objects(docs, F.col("i") > 1, [("a", J.remove())]).collect()
    assert [(r["data"], r["patched"]) for r in got] == [({"a": "1"}, False)] * 2

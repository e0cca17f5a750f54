import json

from tidepool.operators.annotate import annotate_batches
from tidepool.plans.annotate import annotate_documents


def _model():
    def model(xs):
        if any(x == "bad" for x in xs):
            raise ValueError("bad item")
        return [[] if x == "" else [x.upper()] for x in xs]
    return model


def test_bad_item_does_not_fail_its_batch(spark):
    rows = [(i, "bad" if i == 3 else ("" if i == 5 else f"t{i}")) for i in range(23)]
    df = spark.createDataFrame(rows, "id int, text string")
    got = {r.id: (r.result, r.error) for r in annotate_batches(df, _model, "text", ["id"], 10).collect()}
    assert len(got) == 23
    assert got[3][0] is None and "bad item" in got[3][1]
    assert got[5] == ("[]", None)
    assert got[4] == (json.dumps(["T4"]), None)


def test_annotate_documents(spark, sf, duck):
    out = annotate_documents(spark, sf).collect()
    n, nulls = duck.execute("SELECT count(*), count(*) FILTER (WHERE text IS NULL) FROM documents").fetchall()[0]
    assert len(out) == n
    assert sum(r.error is not None for r in out) == nulls

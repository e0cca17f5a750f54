import json

from tidepool.operators.nested import bindings_for_role, first_nested, tally_likelihoods


def test_first_nested(spark):
    # Made-up post records in the shape of a link-sharing site's JSON.
    posts = [(1, json.dumps({"preview": {"images": [{"source": {"url": "http://x/1.jpg"}}, {"source": {"url": "http://x/2.jpg"}}]}})),
             (2, json.dumps({"preview": {"images": []}})), (3, json.dumps({"title": "no preview"})), (4, "{broken")]
    df = spark.createDataFrame(posts, "id int, data string")
    got = [(r.id, r.url) for r in first_nested(df, "data", "$.preview.images[0].source.url", "url").collect()]
    assert got == [(1, "http://x/1.jpg")]


def test_bindings_for_role(spark):
    # Made-up access policies.
    pol = [("p1", json.dumps({"bindings": [{"role": "roles/viewer", "members": ["user:a", "user:b"]},
                                          {"role": "roles/owner", "members": ["user:c"]}]})),
           ("p2", json.dumps({"bindings": [{"role": "roles/owner", "members": ["user:d"]}]})),
           ("p3", json.dumps({}))]
    df = spark.createDataFrame(pol, "project string, policy string")
    got = sorted(tuple(r) for r in bindings_for_role(df, "roles/viewer").collect())
    assert got == [("p1", "roles/viewer", "user:a"), ("p1", "roles/viewer", "user:b")]


def test_tally_likelihoods(spark):
    rows = [("img1", "LIKELY", "VERY_UNLIKELY"), ("img1", "LIKELY", "POSSIBLE"), ("img2", "VERY_LIKELY", None)]
    df = spark.createDataFrame(rows, "image string, joy string, sorrow string")
    got = {(r.image, r.attribute): (r.likely, r.possible, r.very_likely)
           for r in tally_likelihoods(df, "image", ["joy", "sorrow"]).collect()}
    assert got == {("img1", "joy"): (2, 0, 0), ("img1", "sorrow"): (0, 1, 0),
                   ("img2", "joy"): (0, 0, 1), ("img2", "sorrow"): (0, 0, 0)}

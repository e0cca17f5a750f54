import json

import pytest
from tidepool.plans import scores as S


def test_publish_score_messages_round_trip(spark, sf, duck):
    msgs = S.publish_score_messages(spark, sf).collect()
    decoded = (json.loads(bytes(m.data).decode()) for m in msgs)
    parsed = sorted(((d["player_id"], d["score"], d["ts"][:19]) for d in decoded), key=str)
    rows = duck.execute("SELECT player_id, score, ts FROM game_scores").fetchall()
    exp = sorted(((p, s, t.strftime("%Y-%m-%dT%H:%M:%S")) for p, s, t in rows), key=str)
    assert parsed == exp


def test_distinct_top_k_with_heavy_repeats(spark):
    from pyspark.sql import functions as F
    from tidepool.operators.ordering import distinct_top_k
    rows = [(1, 999, 5)] * 50 + [(2, 999, 5), (3, 500, 1), (4, 400, 1), (5, 400, 2), (6, None, 3)]
    df = spark.createDataFrame(rows, "player_id long, score long, ts long")
    order = [F.col("score").desc(), F.col("player_id").asc(), F.col("ts").asc()]
    got = [tuple(r) for r in distinct_top_k(df, "score", order, 4, "rank").select("rank", "player_id", "score").collect()]
    assert got == [(1, 1, 999), (2, 2, 999), (3, 3, 500), (4, 4, 400)]

"""Hard negatives against a search of all pairs, on vectors made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def mined(vectors):
    return sorted(map(tuple, hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect()))


def expected(rows):
    rows = {i: ([math.floor(256 * x) for x in v], y) for i, v, y in rows}
    out = []
    for a in rows:
        if a % 5:
            continue
        scores = {i: sum(x * y for x, y in zip(v, rows[a][0])) for i, (v, _) in rows.items()}
        order = sorted(rows, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1] and i != a][:5]:
            close = [i for i in order if rows[i][1] != rows[a][1] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(close[:3])]
    return sorted(out)


@pytest.mark.parametrize("seed,blocks", [(1, 1), (2, 3), (3, 7)])
def test_same_as_all_pairs(spark, monkeypatch, seed, blocks):
    """Few directions and coarse components give many equal scores."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 300 * 4 * 8 // blocks)
    monkeypatch.setattr(hard_negatives, "STEP", 4)
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)], rng.choice([0, 0, 1, 2])) for i in range(300)]
    got = mined(spark.createDataFrame(rows, SCHEMA))
    assert len(got) > 300 and got == expected(rows)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.75, 0.5], 2), (3, [0.0, 0.0], 2), (4, [0.75], 3)]
    odd = [(5, None, 1), (10, [1.0, None], 1), (15, [float("nan"), 1.0], 1), (20, [float("inf"), 1.0], 2), (25, [1.0, 1.0], None),
           (None, [1.0, 1.0], 1), (0, [1.0, 0.0], 1), (2, [0.75, 0.5], 2)]
    vectors = spark.createDataFrame(good + odd, SCHEMA).withColumns({c: F.lit(c) for c in ("id", "cluster", "wanted", "vector", "score")})
    assert mined(vectors) == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 4, 65536, 49152)]
    assert mined(vectors.limit(0)) == []

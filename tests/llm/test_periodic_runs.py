"""Periodic runs against a search of every period and place, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import periodic_runs


def runs_by_search(words):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            if length >= max(6, 4 * period) and all(part[:-p] != part[p:] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(5))
def test_same_runs_as_by_search(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = []
        for _ in range(rng.randint(1, 6)):
            n, kinds = rng.choice([0, 1, 5, 6, 30, 100, 250]), rng.choice([1, 2, 3, 50])
            words = [rng.randint(1, kinds) for _ in range(n)]
            if n and rng.random() < 0.6:
                a = rng.randrange(n)
                period = rng.randint(1, max(1, (n - a) // 4))
                words[a:] = [words[a + i % period] for i in range(n - a)]
            texts.append(words)
        at, runs = periodic_runs.runs_of([np.array(t, np.int64) for t in texts])
        assert [[tuple(r) for r in runs[at == k].tolist()] for k in range(len(texts))] == [runs_by_search(t) for t in texts]


def test_shared_prefixes_equal_comparison():
    rng = random.Random(3)
    for n in (1, 20, 21, 22, 400):
        words = [rng.randint(1, 2) for _ in range(n // 2)] * 2 or [1]
        of = periodic_runs.SharedPrefixes(np.array(words))
        pairs = [(rng.randrange(len(words)), rng.randrange(len(words) + 1)) for _ in range(300)]
        i, j = np.array([p for p in pairs if p[0] != p[1]]).T
        plain = [next((k for k in range(n + 1) if a + k >= len(words) or b + k >= len(words) or words[a + k] != words[b + k])) for a, b in zip(i, j)]
        assert of(i, j).tolist() == plain


def test_texts_are_cut_to_one_round(spark):
    rows = [(1, "so la  mi\nla mi la mi la mi\tend"), (2, "ha " * 50), (3, None), (4, ""), (5, " \n"), (5, " \n"), (None, "a b"),
            (7, "é x " * 6), (8, "x " * 300000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumns({"runs": F.lit(1), "n_words": F.lit(2), "top": F.lit(3)})
    found = periodic_runs.collapse_runs(docs)
    got = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()}
    assert found.count() == 9 and got == {
        1: (10, [(1, 8, 2)], "so la mi end"), 2: (50, [(0, 50, 1)], "ha"), 3: (0, [], ""), 4: (0, [], ""), 5: (0, [], ""),
        None: (2, [], "a b"), 7: (6, [(0, 6, 1)], "é x"), 8: (300000, [(0, 300000, 1)], "x")}
    digest = {r["doc_id"]: r for r in periodic_runs.run_digest(found).collect()}
    assert tuple(digest[1])[1:6] == (1, 1, 8, 2, 4000) and tuple(digest[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_digest(periodic_runs.collapse_runs(docs.limit(0))).count() == 0

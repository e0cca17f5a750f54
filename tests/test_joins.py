import pytest

from tidepool.operators.joins import assert_unique, join_validated, update_from


def test_update_from_fills_matches_and_keeps_others(spark):
    target = spark.createDataFrame([("1", "x"), ("2", "y"), ("3", "z")], "k string, name string")
    source = spark.createDataFrame([("1", "one"), ("2", None), (None, "nobody")], "k string, name string")
    got = sorted(tuple(r) for r in update_from(target, source, "k", "k", {"name": "name"}).collect())
    assert got == [("1", "one"), ("2", None), ("3", "z")]


def test_update_from_fails_on_ambiguous_source(spark):
    target = spark.createDataFrame([("1", None)], "k string, name string")
    source = spark.createDataFrame([("1", "a"), ("1", "b")], "k string, name string")
    with pytest.raises(Exception):
        update_from(target, source, "k", "k", {"name": "name"}).collect()


def test_join_validated_null_keys_never_match(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "rk string, w int")
    rows = join_validated(left, right, "k", "rk", "left").select("k", "v", "w").collect()
    got = sorted((tuple(r) for r in rows), key=str)
    assert got == sorted([("a", 1, 10), (None, 2, None)], key=str)


def test_assert_unique_passes_unique_rows(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    assert assert_unique(df, "k").count() == 2

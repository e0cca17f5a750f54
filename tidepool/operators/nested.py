"""Operators over nested records: first nested value, policy bindings, annotation tallies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Likelihood levels of image annotations, least to most likely.
LIKELIHOODS = ["UNKNOWN", "VERY_UNLIKELY", "UNLIKELY", "POSSIBLE", "LIKELY", "VERY_LIKELY"]


def first_nested(df: DataFrame, json_col: str, path: str, out: str) -> DataFrame:
    """The value at a JSON path such as ``$.preview.images[0].source.url`` of each
    record; records where it is missing or not text are dropped."""
    v = F.try_variant_get(F.try_parse_json(F.col(json_col)), path, "string")
    return df.withColumn(out, v).filter(F.col(out).isNotNull())


def bindings_for_role(policies: DataFrame, role: str, id_col: str = "project",
                      policy_col: str = "policy") -> DataFrame:
    """Projects whose policy JSON ({"bindings": [{"role", "members": [...]}]}) grants
    ``role``, one row per bound member."""
    schema = "struct<bindings: array<struct<role: string, members: array<string>>>>"
    parsed = policies.select(id_col, F.from_json(F.col(policy_col), schema).alias("p"))
    return role_members(parsed.select(id_col, "p.bindings"), role, [id_col])


def role_members(policies: DataFrame, role: str, ids: Sequence[str], bindings: str = "bindings") -> DataFrame:
    """The ``ids`` of policies with a binding of ``role``, one row per non-null member of each such binding."""
    bound = policies.select(*ids, F.explode(bindings).alias("b")).filter(F.col("b.role") == role)
    return bound.select(*ids, F.col("b.role").alias("role"), F.explode("b.members").alias("member")).filter("member IS NOT NULL")


def tally_likelihoods(annotations: DataFrame, key: str, attributes: Sequence[str],
                      levels: Sequence[str] = ("LIKELY", "POSSIBLE", "VERY_LIKELY")) -> DataFrame:
    """Per key, how many annotations sit at each likelihood level for each attribute
    (for example joy, sorrow, anger and surprise of face annotations)."""
    long = annotations.unpivot([key], list(attributes), "attribute", "likelihood")
    aggs = [F.count_if(F.col("likelihood") == lv).alias(lv.lower()) for lv in levels]
    return long.groupBy(key, "attribute").agg(*aggs)

"""Whole-file sources: recursive ingest of objects under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def scan_objects(spark: SparkSession, root: str, suffix: str = "*") -> DataFrame:
    """Every file under ``root`` (recursively) whose name matches ``*<suffix>``, as
    (path, bytes, content, modified); content is the raw bytes."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", f"*{suffix}" if not suffix.startswith("*") else suffix).load(root))
    return df.select("path", F.col("length").alias("bytes"), "content", F.col("modificationTime").alias("modified"))


def load_json_records(spark: SparkSession, path: str, schema: str, field: str | None = None) -> DataFrame:
    """Records from JSON files (one document per file); with ``field``, one row per
    element of that top-level array of structs. A file that isn't valid JSON, or doesn't
    fit the schema, fails the job when it is read."""
    df = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return df.select(F.inline(F.col(field))) if field else df

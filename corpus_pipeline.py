"""Prepare a table of documents for training: filter, remove duplicates, mix sources, tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import bpe, line_dedup, mixing, near_dedup, toxicity
from tidepool.session import freed_shuffles, new_output_dir
from tidepool.sources.tables import read_table

# Each stage takes (spark, docs, folder) and returns the next one's documents.
STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("line_dedup", line_dedup.drop_repeated_lines),
    ("near_dedup", near_dedup.keep_one_of_each),
    ("mixing", mixing.take_mix),
    ("tokens", bpe.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep, once for each copy in the mix.

    Every stage's result is written as Parquet under the shared folder and read again,
    so a failure later on never repeats it.
    """
    docs = read_table(spark, sf_dir, "documents")
    base = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        with freed_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs

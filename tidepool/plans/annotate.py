"""Batch annotation of the document corpus with a caller-supplied model."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.annotate import annotate_batches as run_annotations
from tidepool.plans.registry import job
from tidepool.sources.tables import read_table


def text_profile_model():
    """A small deterministic model: word count and the most common letter of each text.
    It refuses missing text, which exercises the per-item error path."""
    def model(texts: list) -> list:
        out = []
        for t in texts:
            if t is None:
                raise ValueError("no text")
            letters = Counter(ch for ch in t.lower() if ch.isalpha())
            top = min(letters.items(), key=lambda kv: (-kv[1], kv[0]))[0] if letters else None
            out.append({"n_words": len(t.split()), "top_letter": top})
        return out
    return model


@job
def annotate_documents(spark: SparkSession, root: str, batch_size: int = 10) -> DataFrame:
    """Run the text profile model over every document in batches of ten; errors stay per item."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return run_annotations(docs, text_profile_model, "text", ["doc_id"], batch_size)

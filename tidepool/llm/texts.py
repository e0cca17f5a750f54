"""Run a Python function over document texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.sources.tables import read_table

# Text handed to one call of a function: bounds a worker's memory whatever a batch holds.
SLICE_BYTES = 4 << 20

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The ids and texts of table ``documents``."""
    return read_table(spark, folder, "documents", ["doc_id", "text"])


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``SLICE_BYTES`` of text (one row at least)."""
    start, held = 0, 0
    for i, size in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        if held and held + (size or 0) > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(docs: DataFrame, function: Callable[[list[str]], Sequence], fields: dict[str, str | pa.DataType],
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, then ``fields`` as ``function`` gives them.

    ``function`` takes a list of texts (null texts arrive empty) and returns one
    sequence per field. Ids pass through unchanged, nulls and repeats included; no
    other column of ``docs`` is read. A field's type is one of ``ARROW_TYPES`` or, for
    nested values, a pair of the Spark type text and the Arrow type.
    """
    pairs = {n: t if isinstance(t, tuple) else (t, ARROW_TYPES[t]) for n, t in fields.items()}
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {id_type}", *(f"`{n}` {t}" for n, (t, _) in pairs.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                columns = function([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(c if isinstance(c, pa.Array) else pa.array(c, t)
                                       for c, (_, t) in zip(columns, pairs.values(), strict=True))],
                    names=[id_col, *pairs])

    return docs.select(id_col, F.col(text_col).cast("string").alias(text_col)).mapInArrow(run, schema)


def text_score(score: Callable[[str], float], text: str | Column = "text") -> Column:
    """A column of ``score`` of each whole text (null counts as empty)."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: score(t or ""), na_action=None).astype(float)

    return of(text)

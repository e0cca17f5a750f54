"""Run a caller's model over a table in small batches inside executor tasks.

The model is built once per task (not per row), fed lists of ``batch_size``
inputs, and its answers come back as JSON text. When a batch fails, its items are
retried one at a time, so one bad item never fails the others; an item that
still fails gets an error message instead of a result. An empty answer (for
example '[]') is a result, not an error.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Model = Callable[[list], list]


def _run_batch(model: Model, items: list, retries: int) -> tuple[list, list]:
    try:
        out = model(items)
        if len(out) != len(items):
            raise ValueError(f"model returned {len(out)} answers for {len(items)} inputs")
        return [json.dumps(o) for o in out], [None] * len(items)
    except Exception:
        results, errors = [], []
        for x in items:
            err = None
            for _ in range(max(1, retries)):
                try:
                    results.append(json.dumps(model([x])[0]))
                    err = None
                    break
                except Exception as e:
                    err = f"{type(e).__name__}: {e}"
            if err is not None:
                results.append(None)
            errors.append(err)
        return results, errors


def annotate_batches(df: DataFrame, make_model: Callable[[], Model], input_col: str, keep: list[str],
                     batch_size: int = 10, retries: int = 3) -> DataFrame:
    """Add ``result`` (JSON text) and ``error`` columns computed by the caller's model."""
    cols = list(dict.fromkeys(keep + [input_col]))
    fields = [f for f in df.select(*keep).schema.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", result string, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in batches:
            results, errors = [], []
            values = pdf[input_col].tolist()
            for start in range(0, len(values), batch_size):
                r, e = _run_batch(model, values[start:start + batch_size], retries)
                results.extend(r)
                errors.extend(e)
            out = pdf[keep].copy()
            out["result"] = results
            out["error"] = errors
            yield out

    return df.select(*cols).mapInPandas(run, schema)

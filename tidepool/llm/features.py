"""Hashed n-gram indicators of texts, and the samples of labelled rows that models learn from."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.texts import map_texts

WORDS = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def _bins(hashes: np.ndarray, salt: int, bits: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (((hashes + np.uint64(salt)) * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


def _indicators(bins: np.ndarray, bits: int) -> np.ndarray:
    seen = np.zeros(1 << bits, bool)
    seen[bins] = True
    return np.flatnonzero(seen).astype(np.int32)


def word_indicators(text: str, bits: int) -> np.ndarray:
    """Bins of the distinct lower-case words of a text (punctuation apart) and of their
    first four and five letters, which inflected forms of a word share."""
    words = set(WORDS.findall(text.lower()))
    parts = [list(words), list({w[:4] for w in words}), list({w[:5] for w in words})]
    return _indicators(np.concatenate([_bins(_hash(p), i, bits) for i, p in enumerate(parts)]), bits)


def form_indicators(text: str, bits: int) -> np.ndarray:
    """Bins of a text's distinct byte trigrams and word pairs, where a word repeated
    within a pair or a stretch of three counts as the same pair whatever the word is."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    grams = raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:]
    words = _hash(text.split())
    with np.errstate(over="ignore"):
        pairs = np.where(words[:-1] == words[1:], np.uint64(1), words[:-1] * np.uint64(31) + words[1:])
    near = np.full(int((words[:-2] == words[2:]).any()), 2, np.uint64)
    return _indicators(np.concatenate([_bins(grams, 1, bits), _bins(pairs, 2, bits), _bins(near, 3, bits)]), bits)


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's text, modulo ``folds`` (null for a null id)."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def first_by_hash(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones on every run: the smallest by a hash of the id."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(size)


def sampled_features(docs: DataFrame, sample: DataFrame, indicators: Callable[[str, int], np.ndarray], bits: int,
                     id_col: str, text_col: str) -> tuple[list[np.ndarray], np.ndarray]:
    """Indicators and ``y`` of the documents named in ``sample`` (id, y), in a fixed order.

    ``sample`` is bounded by the caller, so it is broadcast to the scan and its
    features fit the driver. Of several rows with one id, the smallest text counts.
    """
    chosen = (docs.select(id_col, text_col).join(F.broadcast(sample.select(id_col, "y")), id_col)
              .groupBy(id_col, "y").agg(F.min(text_col).alias(text_col)))
    found = map_texts(chosen.withColumn(id_col, F.struct(id_col, "y")),
                      lambda texts: [[indicators(t, bits).tobytes() for t in texts]], {"bins": "binary"},
                      id_col, text_col)
    # One partition at a time, so that the rows are held once only.
    rows = sorted(tuple(r) for r in found.select(f"{id_col}.*", "bins").toLocalIterator())
    return [np.frombuffer(b, np.int32) for _, _, b in rows], np.array([y for _, y, _ in rows], np.int64)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

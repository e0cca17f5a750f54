"""Keep texts whose n-grams are as likely in trusted text as in the raw corpus, by built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm.features import first_by_hash
from tidepool.llm.texts import read_texts
from tidepool.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
BINS = 4096
ORDER = 3
# A text is kept if its n-grams are on average at most this much (in log) likelier in the raw corpus.
MIN_RATIO = -0.1
MIN_WORDS = 50
# Trusted texts that the target counts come from, at most.
MAX_TRUSTED = 50_000
MAX_REPEATED_PERCENT = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window are sorted
    by window and place to see which words the repeated ones cover.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))), 1, F.greatest(F.size(h) - 2, F.lit(0))))

    def covered(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.array_sort(F.transform(F.filter(
            p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])), lambda x: x["i"])))
        return let(again, lambda a: F.aggregate(F.transform(a, lambda x, i: F.least(F.coalesce(F.get(a, i + 1) - x, F.lit(3)), F.lit(3))),
                                                F.lit(0), lambda s, x: s + x))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def form_bins(text: Column) -> Column:
    """Bins of the n-grams (one to ``ORDER`` words) of a text's word forms.

    A form keeps what junk and prose differ in whatever the words are: runs of capitals,
    small letters and digits shrink to one sign each, all other characters stay.
    """
    forms = F.coalesce(text, F.lit(""))
    for run, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^\p{Lu}]]+", "a"), (r"\p{N}+", "0")):
        forms = F.regexp_replace(forms, run, sign)

    def grams(h: Column, n: int) -> Column:
        return F.transform(h, lambda x, i: F.pmod(
            F.xxhash64(F.lit(n), x, *(F.get(h, i + k) for k in range(1, n))), F.lit(BINS)))

    return let(F.transform(words_of(forms), lambda w: F.xxhash64(w)),
               lambda h: F.concat(*(grams(h, n) for n in range(1, ORDER + 1))))


def bin_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Per bin the log of its share in trusted texts over its share in all texts.

    The raw counts are of every n-gram of every document, those of trusted text of at most
    ``MAX_TRUSTED`` documents, chosen by a hash of the id; both are smoothed by one. Counts are
    combined before the shuffle, and only ``BINS`` sums reach the driver. Without any
    trusted text all ratios are 0.
    """
    marks = first_by_hash(trusted.select(F.col(id_col).alias("__trusted")).na.drop().distinct(), "__trusted", MAX_TRUSTED)
    grams = (docs.select(id_col, text_col).join(F.broadcast(marks), F.col(id_col) == F.col("__trusted"), "left")
             .select(F.col("__trusted").isNotNull().cast("int").alias("t"), F.explode(form_bins(F.col(text_col))).alias("bin")))
    counts = {r["bin"]: (r["target"] + 1, r["raw"] + 1) for r in grams.groupBy("bin").agg(
        F.sum("t").alias("target"), F.count("*").alias("raw")).collect()}
    target, raw = (sum(c[k] for c in counts.values()) + BINS - len(counts) for k in (0, 1))
    if target == BINS:
        return [0.0] * BINS
    return [math.log(t / target) - math.log(r / raw) for t, r in (counts.get(b, (1, 1)) for b in range(BINS))]


def likelihood_ratio(ratios: list[float], text: Column) -> Column:
    """Mean log-likelihood ratio of a text's n-grams (0 without words)."""
    weights = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    return let(form_bins(text), lambda b: F.aggregate(b, F.lit(0.0), lambda s, x: s + F.get(weights, x.cast("int")))
               / F.greatest(F.size(b), F.lit(1)))


def rate_texts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, counts, ``ratio`` and whether it is ``kept``.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``. ``base_failed`` marks fewer than ``MIN_WORDS`` words or over
    ``MAX_REPEATED_PERCENT`` of them repeated; other texts are kept if ``ratio`` reaches
    ``MIN_RATIO``. Null texts have no words. Repeated rows each get a row; other columns
    are ignored. ``trusted`` names the documents of the target text by id.
    """
    ratios = bin_ratios(docs, trusted, id_col, text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_words(w).cast("bigint").alias("n_repeat_words")))
    rated = docs.select(
        id_col, counts.alias("c"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        likelihood_ratio(ratios, text).alias("ratio"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (rated.select(id_col, "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words", "ratio")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO)))


def document_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with those labelled good as trusted text."""
    trusted = read_table(spark, folder, "labels", ["doc_id", "quality"]).filter("quality = 1")
    return rate_texts(read_texts(spark, folder), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")

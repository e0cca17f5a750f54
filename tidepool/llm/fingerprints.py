"""Fingerprints of texts that add up: sums of wide vectors hashed from their passages, by built-in functions only.

A sum does not depend on the order of passages, and passages can be added to or taken
from a fingerprint without the rest of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidepool.llm.quality_ratio import let
from tidepool.llm.texts import read_texts

# Paragraphs are hashed sentence by sentence: a passage ends with its line or with a
# full stop, question or exclamation mark.
PASSAGE_END = r"\n|(?<=[.!?])\s+"
# A passage hashes to HASHES * 63 bits, one for each place of the vector. Sums are kept
# modulo 2^20, three places to a number with a free bit above each for the carry.
HASHES = 4
STEPS = 21
ONES = 1 | 1 << 21 | 1 << 42
PLACE = (1 << 20) - 1
KEEP = PLACE * ONES
CARRY = ONES << 20


def passages(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")


def fingerprint(text: Column) -> Column:
    """Number of passages and the packed sums of their vectors; zeros without passages."""
    def sums(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(STEPS - 1)), lambda s: F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda total, h: (
                total + F.call_function("shiftright", h, s).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(KEEP))))

    def hashes(parts: Column, salt: int) -> Column:
        return F.transform(parts, lambda p: F.xxhash64(F.lit(salt), p))

    return let(passages(text), lambda parts: F.concat(
        F.array(F.size(parts).cast("bigint").bitwiseAND(F.lit(PLACE))),
        *[let(hashes(parts, k), sums) for k in range(HASHES)]))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(KEEP)))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the passages of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x + (F.lit(CARRY) - y)).bitwiseAND(F.lit(KEEP)))


def as_text(sums: Column) -> Column:
    return F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def places(sums: Column) -> Column:
    """Per place, passages whose bit is set less those whose bit is not."""
    def centred(count: Column) -> Column:
        value = (2 * count - sums[0] + F.lit(5 * (PLACE + 1) // 2)).bitwiseAND(F.lit(PLACE))
        return (value - F.lit((PLACE + 1) // 2)).cast("double")

    return F.flatten(F.transform(F.slice(sums, 2, HASHES * STEPS), lambda x: F.array(*[
        centred(F.shiftright(x, 21 * k).bitwiseAND(F.lit(PLACE))) for k in range(3)])))


def likeness(a: Column, b: Column) -> Column:
    """Share of common passages as the two sums show it (cosine, 0 to 1): 1 for equal
    fingerprints, near 0 for unrelated texts."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0.0), lambda s, i: s + i)
    cosine = let(places(a), lambda x: let(places(b), lambda y: dot(x, y) / F.greatest(
        F.sqrt(dot(x, x)) * F.sqrt(dot(y, y)), F.lit(1e-9))))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def with_next(docs: DataFrame, carried: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``next_<c>`` for each carried column: its value in the next row by descending id
    (null last, equal ids by text), and after the last row in the first.

    Rows are dealt to buckets by id, bounded at quantiles found once, and ordered within
    them. The first row of each bucket is copied to the end of the bucket before it.
    """
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx(id_col, [i / n for i in range(1, n)], 100 * n)).first()[0]
    bounds = sorted(set(found or []))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))] or [F.lit(0)])
    limits = F.array(*map(F.lit, bounds)) if bounds else F.array(F.lit(None).cast("bigint"))
    bucket = F.when(F.col(id_col).isNull(), -1).otherwise(F.aggregate(
        steps, F.lit(0), lambda at, s: F.when(F.get(limits, at + s - 1) <= F.col(id_col), at + s).otherwise(at)))
    rows = docs.select(id_col, text_col, *carried, bucket.alias("__bucket"))
    tops = docs.select(id_col, bucket.alias("__at")).groupBy("__at").agg(F.max(id_col).alias("__top"))
    around = Window.orderBy("__at")
    tops = tops.withColumn("__before", F.coalesce(F.lead("__at").over(around), F.min("__at").over(Window.partitionBy())))
    firsts = (rows.join(F.broadcast(tops), (F.col("__bucket") == F.col("__at")) & F.col(id_col).eqNullSafe(F.col("__top")))
              .groupBy("__before").agg(F.min(F.struct(text_col, *carried)).alias("r"), F.max(id_col).alias(id_col))
              .select(id_col, "r.*", F.col("__before").alias("__bucket"), F.lit(1).alias("__copy")))
    order = Window.partitionBy("__bucket").orderBy("__copy", F.desc_nulls_last(id_col), text_col)
    both = rows.withColumn("__copy", F.lit(0)).unionByName(firsts)
    return (both.withColumns({f"next_{c}": F.lead(c).over(order) for c in [text_col, *carried]})
            .filter("__copy = 0").drop("__copy", "__bucket"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose second half is taken
    from the next document, with how alike the fingerprints are."""
    docs = read_texts(spark, folder).withColumn("text", F.coalesce("text", F.lit("")))
    rows = with_next(docs.withColumn("sums", fingerprint(F.col("text"))), ["sums"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("bigint").alias("n_chars"), "sums", "next_sums", edited.alias("edited"))
    rows = rows.withColumn("edited_sums", fingerprint(F.col("edited")))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("sums")).alias("fingerprint"), as_text(F.col("edited_sums")).alias("edited_fingerprint"),
                       likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
                       likeness(F.col("sums"), F.col("next_sums")).alias("near_next"))

"""Keep one of each group of near-duplicate lines in a corpus, by built-in functions only.

Lines are similar if their sets of short character shingles are. To find candidates, a
line is keyed by its longest pairs of neighbouring words: long words are rare, so lines
that share two such pairs are few and mostly copies. All lines that share a key and are not
yet linked through other lines are compared on their whole sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm.graph import connected_components
from tidepool.llm.quality_ratio import let
from tidepool.llm.texts import read_texts
from tidepool.session import freed_shuffles, new_output_dir

# Characters in a shingle; one starts at every character. With four, one changed letter
# leaves lines of 39 characters or more, some eight words, similar if no shingle recurs.
SHINGLE = 4
SIMILARITY = 0.8
# Word pairs in a line's signature; each two of them are a key. A changed word takes two pairs
# away, so lines that differ by one word always have a key in common.
WORD_PAIRS = 5
# Lines of fewer words (or of a script without spaces) are signed by their shingles. A changed
# letter takes four away, so lines that differ by one letter always have a key in common.
MIN_WORDS = 5
SHINGLES_SIGNED = SHINGLE + 2
# Shorter lines (headings, numbered items) can differ in meaning by one character, so only
# exact copies of them count as repeats.
MIN_CHARS = 20
# Any character but ASCII white space.
INK = r"[^\x20\x09-\x0D]"


def shingles(line: Column, width: int = SHINGLE) -> Column:
    """Distinct hashes of all runs of ``width`` characters, or of a shorter line as a whole."""
    # Four bytes for each character, so that a run is found without reading the line from its start.
    return let(F.encode(line, "UTF-32"), lambda b: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.octet_length(b) - 4 * width, F.lit(0)), F.lit(4)),
        lambda i: F.xxhash64(F.substring(b, i + 1, F.lit(4 * width))))))


def smallest(hashes: Column, n: int) -> Column:
    """The ``n`` smallest distinct values; of one repeated very often, maybe fewer."""
    return let(F.sort_array(hashes), lambda s: F.slice(F.array_distinct(F.slice(s, 1, 20 * n)), 1, n))


def each_two(hashes: Column, n: int) -> Column:
    """A hash of each two of up to ``n`` values, or the only value."""
    return let(hashes, lambda s: F.when(F.size(s) < 2, s).otherwise(F.flatten(F.transform(s, lambda x, i: F.transform(
        F.slice(s, i + 2, n), lambda y: F.xxhash64(x, y))))))


def word_keys(words: Column) -> Column:
    """Hashes of each two of the longest pairs of a word and the next one."""
    def ranked(word: Column, following: Column) -> Column:
        # The length, in the five highest bits, comes first in the order.
        size = F.least(F.octet_length(word) + F.coalesce(F.octet_length(following), F.lit(0)), F.lit(31))
        return F.shiftrightunsigned(F.xxhash64(word, following), 6) - F.shiftleft(size.cast("bigint"), 58)
    return each_two(smallest(F.transform(words, lambda w, i: ranked(w, F.get(words, i + 1))), WORD_PAIRS), WORD_PAIRS)


def keys_of(line: Column) -> Column:
    """The keys under which a line meets similar ones."""
    by_shingles = each_two(smallest(shingles(line), SHINGLES_SIGNED), SHINGLES_SIGNED)
    return let(F.split(line, " "), lambda w: F.when(F.size(w) < MIN_WORDS, by_shingles).otherwise(word_keys(w)))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again: a checkpoint that is compressed."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``pos``, ``line`` and ``code`` (its hash) of every line but blank ones."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return rows.filter(F.col("line").rlike(INK)).withColumn("code", F.xxhash64("line"))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of codes ``a`` and ``b`` whose lines' shingle sets are as alike as asked for."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = (pairs.join(texts.select(F.col("code").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("code").alias("b"), F.col("line").alias("line_b")), "b"))
    # A changed letter costs a line four shingles, so similar lines share half of their words at
    # least (unless words have some 18 letters on average). Most candidates share far fewer.
    words_of = lambda c: F.array_distinct(F.split(c, " "))
    near = let(words_of(F.col("line_a")), lambda a: let(words_of(F.col("line_b")), lambda b:
               (F.least(F.size(a), F.size(b)) < MIN_WORDS) | (2 * F.size(F.array_intersect(a, b)) >= F.greatest(F.size(a), F.size(b)))))
    alike = let(shingles(F.col("line_a")), lambda a: let(shingles(F.col("line_b")), lambda b: let(
        F.size(F.array_intersect(a, b)), lambda common: common >= SIMILARITY * (F.size(a) + F.size(b) - common))))
    return both.filter(F.when(near, alike)).select("a", "b")


def parities(texts: DataFrame) -> DataFrame:
    """Per ``code`` the number ``n`` of the line's shingles, and whether the number in each of 1,024 classes is odd."""
    hashes = texts.select("code", F.explode(shingles(F.col("line"))).alias("h"))
    bit = F.expr("shiftleft(1L, CAST(shiftright(h, 4) & 63 AS INT))")
    return hashes.groupBy("code").agg(F.count("*").alias("n"), *(
        F.bit_xor(F.when(F.col("h").bitwiseAND(15) == i, bit).otherwise(F.lit(0))).alias(f"odd{i}") for i in range(16)))


def may_be_similar(a: str, b: str) -> Column:
    """False only if ``parities`` rule out that two lines' shingle sets are similar.

    Each class of another parity holds a shingle that only one of the lines has.
    """
    apart = reduce(Column.__add__, (F.bit_count(F.col(f"{a}.odd{i}").bitwiseXOR(F.col(f"{b}.odd{i}"))) for i in range(16)))
    return apart <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def similar_lines(lines: DataFrame, keyed: DataFrame) -> DataFrame:
    """``id`` and ``root`` of lines, by their codes: groups that connect all lines whose shingle
    sets have a Jaccard similarity of ``SIMILARITY`` or more and that share a key.

    ``keyed`` has the ``code`` and ``key`` of each line. Under every key all lines are first
    compared with the one of the smallest code, which links most groups of near copies at
    little cost. Then every two lines that are not linked yet are compared, unless their
    parities tell them apart.
    """
    keyed = keyed.repartition("key").distinct()
    ends = keyed.groupBy("key").agg(F.min("code").alias("low"), F.max("code").alias("high")).filter("low < high")
    shared = staged(keyed.join(ends.select("key", "low"), "key"), "line_keys")
    texts = staged(lines.select("code", "line").join(shared.select("code").distinct().hint("shuffle_hash"), "code")
                   .groupBy("code").agg(F.min("line").alias("line")), "line_texts")
    near = confirmed(shared.filter("code != low").select(F.col("code").alias("a"), F.col("low").alias("b")), texts)
    roots = connected_components(near)
    placed = shared.join(roots, F.col("code") == F.col("id"), "left").select("key", "code", F.coalesce("root", "code").alias("root"))
    several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    rest = staged(placed.join(several.select("key"), "key"), "line_rest")
    sides = rest.join(parities(texts.join(rest.select("code").distinct(), "code")), "code")
    left, right = sides.alias("left"), sides.alias("right")
    pairs = left.join(right, (F.col("left.key") == F.col("right.key")) & (F.col("left.code") < F.col("right.code"))
                      & (F.col("left.root") != F.col("right.root")) & may_be_similar("left", "right"))
    links = confirmed(pairs.select(F.col("left.code").alias("a"), F.col("right.code").alias("b")), texts)
    return connected_components(links.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with lines to drop: ``doc_id``, ``text_hash`` and their positions ``dropped``.

    Of every group of equal or similar lines the first stays, by id (null last) and place.
    """
    lines = lines_of(docs)
    long_enough = F.char_length(F.trim("line")) >= MIN_CHARS
    places = staged(lines.select("doc_id", "text_hash", "pos", "code", F.when(long_enough, keys_of(F.col("line"))).alias("keys")), "line_places")
    roots = similar_lines(lines.filter(long_enough), places.select("code", F.explode("keys").alias("key")))
    copied = places.groupBy("code").count().filter("count > 1").select("code")
    linked = roots.select(F.col("id").alias("code")).unionByName(roots.select(F.col("root").alias("code")))
    groups = copied.unionByName(linked).distinct().join(roots, F.col("code") == F.col("id"), "left").select("code", F.coalesce("root", "code").alias("root"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "pos")
    members = staged(places.drop("keys").join(groups, "code").select("root", place.alias("place")), "line_members")
    firsts = members.groupBy("root").agg(F.min("place").alias("stays"))
    return (members.join(firsts, "root").filter("place != stays").select("place.*")
            .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("dropped")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, ``text`` without repeated lines, and ``__lines`` and ``__dropped``, their numbers.

    Blank lines always stay; of lines under ``MIN_CHARS`` characters only exact copies go. Rows repeated with
    the same id and text count as one document and keep the same lines. Null and empty
    texts stay as they are.
    """
    with freed_shuffles(docs.sparkSession):
        drops = repeated_lines(docs).select(
            F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__positions"))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    parts = F.split("text", "\n")
    left = let(parts, lambda p: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(p) - 1), F.col("__positions")), lambda i: F.get(p, i)), "\n"))
    return joined.select(
        *[F.when(F.col("__positions").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(c)
          for c in docs.columns],
        F.coalesce(F.size(parts), F.lit(0)).alias("__lines"), F.coalesce(F.size("__positions"), F.lit(0)).alias("__dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that an earlier document or line has already."""
    return without_repeats(read_texts(spark, folder)).select(
        "doc_id", F.col("__lines").cast("bigint").alias("n_lines"), F.col("__dropped").cast("bigint").alias("n_dropped"), "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without repeated lines, with ``n_chars`` as it is then.

    A document goes if nothing but blank lines is left of it.
    """
    kept = without_repeats(docs).filter((F.col("__dropped") == 0) | F.col("text").rlike(INK))
    return kept.select(*[F.when(F.col("__dropped") == 0, F.col(c)).otherwise(F.char_length("text")).alias(c)
                         if c == "n_chars" else F.col(c) for c in docs.columns])

"""Corpus operators: inverted indexes, conjunctive search, vocabularies, word chains.

Postings stay rows (token, doc_id): a common token is many rows spread over many
tasks, never one long list in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidepool.functions import text as T

# Tasks for each partition of documents where every word becomes a row. Such a row takes
# some 30 times the room of its word in a compressed file.
WORD_TASKS_PER_PARTITION = 16


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One posting per distinct letter token and document."""
    return docs.select(F.explode(F.array_distinct(T.letter_tokens(F.col(text_col)))).alias("token"),
                       F.col(id_col).alias("doc_id"))


def search_all_terms(index: DataFrame, docs: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents holding every distinct token of each query, with a snippet.

    Query tokens join the postings; a document answers a query when its hit count
    equals the query's token count, so a token without postings empties the
    answer. The text is joined last, only for answering documents. Returns
    (answers, rejected queries with a reason).
    """
    qt = queries.select("query_id", F.array_distinct(T.letter_tokens(F.col("text"))).alias("toks"))
    rejected = qt.filter(F.size("toks") == 0).select("query_id", F.lit("query has no words").alias("reason"))
    terms = qt.filter(F.size("toks") > 0).select("query_id", F.size("toks").alias("n_terms"),
                                                 F.explode("toks").alias("token"))
    hits = (terms.join(index, "token").groupBy("query_id", "doc_id")
                 .agg(F.count(F.lit(1)).alias("hits"), F.max("n_terms").alias("n_terms"))
                 .filter(F.col("hits") == F.col("n_terms")))
    answers = hits.join(docs.select("doc_id", T.snippet(F.col("text")).alias("snippet")), "doc_id").select(
        "query_id", "doc_id", "snippet")
    return answers, rejected


def normalized_index(docs: DataFrame, stopwords: Sequence[str], stems: DataFrame | None = None) -> DataFrame:
    """Lower-case, strip '.', ',' and ':', split on white space, drop stopwords, then
    replace tokens found in the (token, stem) table by their stem.

    Each document's terms are made distinct inside its row; only when a stem table
    can map two words to one stem is a (term, document) de-duplication shuffle needed.
    """
    cleaned = F.regexp_replace(F.lower(F.col("text")), r"[.,:]", "")
    sw = F.array(*[F.lit(s) for s in stopwords])
    toks = F.filter(T.whitespace_tokens(cleaned), lambda t: ~F.array_contains(sw, t))
    terms = docs.select("doc_id", F.explode(F.array_distinct(toks)).alias("token"))
    if stems is None or stems.isEmpty():
        return terms.select(F.col("token").alias("term"), "doc_id")
    terms = (terms.join(stems.select("token", F.col("stem")), "token", "left")
                  .select("doc_id", F.coalesce("stem", "token").alias("token")))
    return terms.select(F.col("token").alias("term"), "doc_id").distinct()


def _dealt(docs: DataFrame) -> DataFrame:
    """Documents dealt by id over more tasks, for steps that hold a row per word in memory."""
    return docs.repartition(WORD_TASKS_PER_PARTITION * docs.rdd.getNumPartitions(), "doc_id")


def word_transitions(docs: DataFrame, prefix_len: int = 2) -> DataFrame:
    """Counts of each next word after every ``prefix_len``-word prefix; each document
    starts with empty words, so chains restart per document.

    The shifted word arrays are zipped element-wise (linear in the text), never
    indexed position by position. A chain is counted as one text, its words joined by
    spaces: one short key takes less room in memory and shuffle than a column per word.
    Words hold no white space, so the text splits back into the same words.

    Most chains are rare, so counting them before the shuffle keeps nearly all of them in
    memory. Documents are dealt over more tasks first, which leaves few chains to each.
    """
    docs = _dealt(docs)
    toks = docs.filter(F.col("text").isNotNull()).select(T.whitespace_tokens(F.col("text")).alias("__t"))
    padded = F.concat(F.array_repeat(F.lit(""), prefix_len), F.col("__t"))
    n = F.size("__t")
    shifted = [F.slice(padded, j + 1, n).alias(f"w{j + 1}") for j in range(prefix_len)]
    zipped = F.arrays_zip(*shifted, F.col("__t").alias("next"))
    names = [*(f"w{j + 1}" for j in range(prefix_len)), "next"]
    chains = toks.select(F.inline(zipped)).select(F.concat_ws(" ", *names).alias("chain"))
    counts = chains.groupBy("chain").agg(F.count(F.lit(1)).alias("n"))
    words = [F.substring_index(F.substring_index("chain", " ", i + 1), " ", -1) for i in range(len(names))]
    return counts.select(*[word.alias(name) for word, name in zip(words, names)], "n")


def fit_vocabulary(docs: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent tokens with ids from 1 (ties by token).

    Counting is a combinable aggregate; the cap is a partial top-k, and only the
    kept tokens are numbered.
    """
    counts = (docs.select(F.explode(T.vocabulary_tokens(F.col("text"))).alias("token"))
                  .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    order = [F.col("count").desc(), F.col("token").asc()]
    top = counts.orderBy(*order).limit(size)
    return top.select("token", F.row_number().over(Window.orderBy(*order)).cast("int").alias("id"), "count")


def encode_sequences(docs: DataFrame, vocab: DataFrame, length: int) -> DataFrame:
    """Fixed-length id arrays: known tokens only, the last ``length`` kept in order,
    left-padded with 0.

    Finding the last tokens sorts all known ones, so documents are dealt over more tasks
    first. As they are dealt by id, no later step has to shuffle tokens.
    """
    docs = _dealt(docs)
    pos = docs.select("doc_id", F.posexplode(T.vocabulary_tokens(F.col("text"))).alias("pos", "token"))
    known = pos.join(F.broadcast(vocab.select("token", "id")), "token")
    w = Window.partitionBy("doc_id").orderBy(F.col("pos").desc())
    last = known.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= length)
    seqs = last.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("__s"))
    ids = F.transform(F.col("__s"), lambda x: x["id"])
    out = docs.select("doc_id").join(seqs, "doc_id", "left")
    arr = F.coalesce(ids, F.array().cast("array<int>"))
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(length) - F.size(arr)), arr)
    return out.select("doc_id", padded.cast("array<int>").alias("ids"))


def bucket_sentiment(posts: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Label each post from its own score: negative below 0, mixed in [0, 0.1),
    neutral at exactly 0.1, positive above; posts without text are dropped.

    The score is compared as a decimal so that 0.1 means exactly one tenth.
    """
    s = F.col(score_col).cast("decimal(20,10)")
    tenth = F.lit("0.1").cast("decimal(20,10)")
    label = (F.when(s.isNull(), F.lit(None).cast("string")).when(s < 0, "negative").when(s < tenth, "mixed")
              .when(s == tenth, "neutral").otherwise("positive"))
    kept = posts.filter(F.col(text_col).isNotNull() & (F.trim(F.col(text_col)) != ""))
    return kept.withColumn("sentiment", label)

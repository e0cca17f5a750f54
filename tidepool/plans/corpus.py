"""Document corpus jobs: search indexes, storage report, vocabularies, word chains,
language classification, and the page URL inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions import text as T
from tidepool.operators import text as X
from tidepool.plans.registry import job
from tidepool.session import new_output_dir
from tidepool.operators.ml import fit_text_classifier, predict_top_class
from tidepool.sources.tables import path_has_data, read_table, spread

# The keyword queries answered by the search job, as (query_id, text).
SEARCH_QUERIES = [(1, "the"), (2, "river light"), (3, "Light  RIVER"), (4, ""), (5, "!!"), (6, "qqqzzz the")]
# Words left out of the normalized index.
STOPWORDS = ("the", "a", "an", "and", "of", "to", "in", "is")


def _docs(spark: SparkSession, root: str, cols=("doc_id", "text")) -> DataFrame:
    return spread(read_table(spark, root, "documents", list(cols)))


@job
def build_search_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Inverted index of the corpus, written as a table and read back."""
    path = out_dir or new_output_dir(spark, "search_index")
    X.build_index(_docs(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


BUILD_SEARCH_INDEX_SQL = """SELECT DISTINCT lower(t) AS token, doc_id FROM (SELECT doc_id, unnest(regexp_extract_all(text, '\\p{L}+')) AS t FROM documents)"""


@job
def search_all_terms(spark: SparkSession, root: str, queries: Sequence[tuple[int, str]] = tuple(SEARCH_QUERIES),
                     out_dir: str | None = None) -> DataFrame:
    """Answer keyword queries conjunctively with snippets; queries without words are
    written to a reject output."""
    docs = _docs(spark, root)
    index = X.build_index(docs)
    q = spark.createDataFrame(list(queries), "query_id int, text string")
    answers, rejected = X.search_all_terms(index, docs, q)
    rejected.write.mode("errorifexists").parquet(out_dir or new_output_dir(spark, "search_rejects"))
    return answers


@job
def update_search_index(spark: SparkSession, root: str, index_path: str | None = None,
                        ledger_path: str | None = None) -> DataFrame:
    """Index only documents missing from the ledger of processed documents.

    Postings of the new documents are appended to the index and every new
    document, empty or not, to the ledger, so a second run finds nothing to do.
    A fresh ledger starts from the labelled documents.
    """
    base = new_output_dir(spark, "search_update") if index_path is None or ledger_path is None else None
    index_path = index_path or f"{base}/index"
    ledger_path = ledger_path or f"{base}/ledger"
    if not path_has_data(spark, ledger_path):
        read_table(spark, root, "labels", ["doc_id"]).write.mode("append").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    docs = _docs(spark, root)
    new = docs.join(ledger, "doc_id", "left_anti")
    staged = new_output_dir(spark, "search_update_batch")
    new.write.parquet(staged)
    batch = spark.read.parquet(staged)
    X.build_index(batch).write.mode("append").parquet(index_path)
    summary = batch.select("doc_id", F.size(F.array_distinct(T.letter_tokens(F.col("text")))).cast("long").alias("n"))
    summary = summary.select("doc_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_tokens"))
    summary = summary.withColumn("has_text", F.col("n_tokens") > 0)
    summary.write.mode("errorifexists").parquet(f"{staged}_summary")
    batch.select("doc_id").write.mode("append").parquet(ledger_path)
    return spark.read.parquet(f"{staged}_summary")


@job
def build_normalized_index(spark: SparkSession, root: str, stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    """Distinct (term, document) pairs of lower-cased, punctuation-stripped words without stopwords."""
    stems = spark.createDataFrame([], "token string, stem string")
    return X.normalized_index(_docs(spark, root), stopwords, stems)


@job
def storage_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents and stored UTF-8 text bytes per source and language."""
    d = _docs(spark, root, ("source", "lang", "text"))
    return d.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("n_docs"),
                                           F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("long").alias("bytes"))


STORAGE_REPORT_SQL = """SELECT source, lang, count(*) AS n_docs, CAST(sum(coalesce(octet_length(encode(text)), 0)) AS BIGINT) AS bytes
FROM documents GROUP BY source, lang"""


@job
def word_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Next-word counts for every two-word prefix of the corpus."""
    return X.word_transitions(_docs(spark, root))


@job
def fit_vocabulary(spark: SparkSession, root: str, size: int = 20000) -> DataFrame:
    """The 20,000 most frequent words with ids from 1 by frequency."""
    return X.fit_vocabulary(_docs(spark, root), size)


@job
def encode_sequences(spark: SparkSession, root: str, length: int = 50, size: int = 20000) -> DataFrame:
    """Each document as 50 vocabulary ids: the last known words in order, left-padded with 0."""
    docs = _docs(spark, root)
    return X.encode_sequences(docs, X.fit_vocabulary(docs, size), length)


@job
def classify_text_language(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Learn the language of a document from its words and emit the top class with its
    probability for every document with text."""
    docs = _docs(spark, root, ("doc_id", "text", "lang")).filter(F.col("text").isNotNull())
    train = docs.filter(F.col("lang").isNotNull())
    model = fit_text_classifier(train, "text", "lang")
    model.write().save(model_dir or new_output_dir(spark, "language_model"))
    return predict_top_class(model, docs).select("doc_id", "predicted", "confidence")


@job
def list_page_prefix(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Direct child folders and files under ``prefix`` in the object names of page URLs."""
    pages = read_table(spark, root, "pages", ["url"])
    name = F.regexp_extract("url", r"^[^/]*/[^/]*/[^/]*/(.*)$", 1)
    objs = pages.filter(F.col("url").rlike(r"^[^/]*/[^/]*/[^/]*/")).select(name.alias("name"))
    objs = objs.filter(F.col("name").startswith(prefix)).select(F.substring(F.col("name"), len(prefix) + 1, 1 << 30).alias("rest"))
    slash = F.instr("rest", "/")
    entry = F.when(slash > 0, F.substring(F.col("rest"), F.lit(1), slash)).otherwise(F.col("rest"))
    kind = F.when(slash > 0, "folder").otherwise("file")
    return objs.select(entry.alias("entry"), kind.alias("kind")).filter(F.col("entry") != "").distinct()


LIST_PAGE_PREFIX_SQL = """WITH o AS (SELECT regexp_extract(url, '^[^/]*/[^/]*/[^/]*/(.*)$', 1) AS rest FROM pages WHERE regexp_matches(url, '^[^/]*/[^/]*/[^/]*/'))
SELECT DISTINCT CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/')) ELSE rest END AS entry,
  CASE WHEN strpos(rest, '/') > 0 THEN 'folder' ELSE 'file' END AS kind FROM o
WHERE (CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/')) ELSE rest END) <> ''"""


@job
def select_log_entries(spark: SparkSession, root: str, logger: str = "error") -> DataFrame:
    """Entries of one logger: time and payload as stored."""
    ev = read_table(spark, root, "events", ["event_id", "ts", "event_type", "props"])
    return ev.filter(F.col("event_type") == logger).select("event_id", "ts", F.col("props").alias("payload"))


SELECT_LOG_ENTRIES_SQL = """SELECT event_id, ts, props AS payload FROM events WHERE event_type = 'error'"""

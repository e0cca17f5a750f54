"""Corpus jobs against SQL or against plain Python versions over the same table."""

import re
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark
from tidepool.plans import corpus as P

LETTERS = re.compile(r"[^\W\d_]+")


def py_letter_tokens(text):
    return [t.lower() for t in LETTERS.findall(text or "")]


@pytest.fixture(scope="module")
def docs(duck):
    return duck.execute("SELECT doc_id, text, lang FROM documents").fetchall()


CASES = [
    ("storage_report", P.storage_report, P.STORAGE_REPORT_SQL),
    ("list_page_prefix", P.list_page_prefix, P.LIST_PAGE_PREFIX_SQL),
    ("select_log_entries", P.select_log_entries, P.SELECT_LOG_ENTRIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf)), rows_of_duck(duck, sql), name)


def test_build_search_index(spark, sf, docs):
    exp = {(t, d) for d, text, _ in docs for t in py_letter_tokens(text)}
    got = {(r.token, r.doc_id) for r in P.build_search_index(spark, sf).collect()}
    assert got == exp


def test_search_all_terms(spark, sf, docs):
    toks = {d: set(py_letter_tokens(t)) for d, t, _ in docs}
    text = {d: t for d, t, _ in docs}
    exp = set()
    for qid, q in P.SEARCH_QUERIES:
        qt = set(py_letter_tokens(q))
        if not qt:
            continue
        for d, ts in toks.items():
            if qt <= ts:
                t = text[d]
                exp.add((qid, d, t[:100] + "..." if len(t) > 100 else t))
    got = {tuple(r) for r in P.search_all_terms(spark, sf).collect()}
    assert got == exp
    assert any(q == 1 for q, _, _ in got)


def test_update_search_index_runs_once(spark, sf, duck, tmp_path):
    idx, led = str(tmp_path / "index"), str(tmp_path / "ledger")
    first = P.update_search_index(spark, sf, idx, led).collect()
    labelled = {r[0] for r in duck.execute("SELECT doc_id FROM labels").fetchall()}
    all_docs = {r[0]: r[1] for r in duck.execute("SELECT doc_id, text FROM documents").fetchall()}
    assert {r.doc_id for r in first} == set(all_docs) - labelled
    for r in first:
        n = len(set(py_letter_tokens(all_docs[r.doc_id])))
        assert (r.n_tokens, r.has_text) == (n, n > 0)
    assert P.update_search_index(spark, sf, idx, led).count() == 0
    postings = {(r.token, r.doc_id) for r in spark.read.parquet(idx).collect()}
    assert postings == {(t, d) for d in set(all_docs) - labelled for t in py_letter_tokens(all_docs[d])}


def test_build_normalized_index(spark, sf, docs):
    exp = set()
    for d, t, _ in docs:
        if t is None:
            continue
        for tok in re.sub(r"[.,:]", "", t.lower()).split():
            if tok and tok not in P.STOPWORDS:
                exp.add((tok, d))
    assert {tuple(r) for r in P.build_normalized_index(spark, sf).collect()} == exp


def test_word_transitions(spark, sf, docs):
    c = Counter()
    for _, t, _ in docs:
        if t is None:
            continue
        w = ["", ""] + t.split()
        for i in range(2, len(w)):
            c[(w[i - 2], w[i - 1], w[i])] += 1
    assert {(r.w1, r.w2, r.next): r.n for r in P.word_transitions(spark, sf).collect()} == dict(c)


# Made-up texts: none, empty, blank, repeated ids, a repeated passage and unusual white space.
ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "a b a b a b"), (4, "a b"), (5, "  x\u2003y\x1cz\u00e9 "), (None, "a b")]


def test_word_transitions_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    got = {tuple(r) for r in P.X.word_transitions(docs).collect()}
    assert got == {("", "", "a", 3), ("", "a", "b", 3), ("a", "b", "a", 2), ("b", "a", "b", 2),
                   ("", "", "x", 1), ("", "x", "y", 1), ("x", "y", "z\u00e9", 1)}
    assert {tuple(r) for r in P.X.word_transitions(docs, 1).collect()} == {
        ("", "a", 3), ("a", "b", 5), ("b", "a", 2), ("", "x", 1), ("x", "y", 1), ("y", "z\u00e9", 1)}


def test_word_transitions_shuffles_one_key_per_chain(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    plan = P.X.word_transitions(docs)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"keys=\[(\w+)#\d+\]", plan) == ["chain", "chain"]


def test_word_transitions_deals_documents_over_more_tasks_as_they_grow(spark):
    for parts in (1, 3):
        docs = spark.range(100, numPartitions=parts).selectExpr("id AS doc_id", "concat('a b ', id) AS text")
        plan = P.X.word_transitions(docs)._jdf.queryExecution().executedPlan().toString()
        tasks = int(re.search(r"hashpartitioning\(doc_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)[1])
        assert tasks == parts * P.X.WORD_TASKS_PER_PARTITION


def _vocab_tokens(t):
    for ch in P.T.VOCAB_FILTER_CHARS:
        t = t.replace(ch, " ")
    return [x for x in t.lower().split(" ") if x] if t else []


def test_fit_vocabulary_and_encode(spark, sf, docs):
    c = Counter(tok for _, t, _ in docs if t for tok in _vocab_tokens(t.lower()))
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20000]
    exp = {tok: (i + 1, n) for i, (tok, n) in enumerate(ranked)}
    got = {r["token"]: (r["id"], r["count"]) for r in P.fit_vocabulary(spark, sf).collect()}
    assert got == exp
    ids = {tok: i for tok, (i, _) in exp.items()}
    enc = {r.doc_id: list(r.ids) for r in P.encode_sequences(spark, sf).collect()}
    for d, t, _ in docs:
        seq = [ids[x] for x in _vocab_tokens(t.lower() if t else "") if x in ids][-50:]
        assert enc[d] == [0] * (50 - len(seq)) + seq


def test_encode_sequences_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    vocab = spark.createDataFrame([("a", 1), ("b", 2)], "token string, id int")
    got = sorted(((r.doc_id, list(r.ids)) for r in P.X.encode_sequences(docs, vocab, 5).collect()), key=str)
    none = [0] * 5
    # Texts of one id share a sequence, which each of their rows gets.
    assert got == sorted([(1, none), (2, none), (3, none), (4, [2, 1, 2, 1, 2]), (4, [2, 1, 2, 1, 2]), (5, none),
                          (None, none)], key=str)


def test_encode_sequences_sorts_tokens_in_more_tasks_as_documents_grow(spark):
    vocab = spark.createDataFrame([("a", 1)], "token string, id int")
    for parts in (1, 3):
        docs = spark.range(100, numPartitions=parts).selectExpr("id AS doc_id", "concat('a b ', id) AS text")
        plan = P.X.encode_sequences(docs, vocab, 5)._jdf.queryExecution().executedPlan().toString()
        shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#\d+L, (\d+)\), (\w+)", plan)
        assert set(shuffles) == {("doc_id", str(parts * P.X.WORD_TASKS_PER_PARTITION), "REPARTITION_BY_NUM")}


def test_classify_text_language(spark, sf, docs):
    out = {r.doc_id: r for r in P.classify_text_language(spark, sf).collect()}
    labelled = [(d, lang) for d, t, lang in docs if t is not None and lang is not None]
    right = sum(out[d].predicted == lang for d, lang in labelled)
    assert right >= 0.9 * len(labelled)
    assert all(0.0 <= r.confidence <= 1.0 for r in out.values())
    assert len(out) == sum(1 for _, t, _ in docs if t is not None)


def test_normalized_index_with_stems(spark):
    from tidepool.operators.text import normalized_index
    # Made-up sentences for the stemming test.
    docs = spark.createDataFrame([(1, "Running runs: the RUN."), (2, None), (3, "a an")], "doc_id long, text string")
    stems = spark.createDataFrame([("running", "run"), ("runs", "run")], "token string, stem string")
    got = sorted(tuple(r) for r in normalized_index(docs, ("the", "a", "an"), stems).collect())
    assert got == [("run", 1)]

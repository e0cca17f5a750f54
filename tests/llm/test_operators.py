"""Training-text operators against plain Python versions, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidepool.llm import (bpe, fingerprints, graph, license_scan, line_dedup, mixing, near_dedup, quality_model,
                          quality_ratio, token_store, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ne") for b in ("ra", "li", "mo", "tu", "en", "is", "or")]


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def table(spark, texts, first=0):
    rows = [(first + i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a null id, a repeated row, a long text and columns named like results."""
    rows = [(1, None, "en", "a", 0), (2, "", None, None, None), (3, prose(3), "en", "a", 9), (3, prose(3), "en", "a", 9),
            (None, prose(4), "en", "b", 9), (5, "word " * 30000, "en", "b", 9), (6, " \n\n ", "en", "b", 9)]
    extra = {c: F.lit(c) for c in ("score", "size", "code", "line", "node", "component", "copies", "ids")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra)


def test_license_matches_with_edits():
    scan = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES).scan
    n, found = scan("Released under the MIT License. cc by nc cc-by-nc")
    assert n == 11 and [(m["label"], m["phrase"], m["first_word"], m["last_word"]) for m in found] == [
        ("mit", True, 1, 4), ("cc-by-nc", True, 5, 7), ("cc-by-nc", True, 8, 10)]
    _, found = scan("it is under the mit licence now")
    assert [(m["label"], m["phrase"], m["edits"]) for m in found] == [("mit", False, 1)]
    assert scan("under the big tree") == (4, []) and scan("") == (0, [])


def test_every_edit_within_the_bound_is_found():
    notice = license_scan.Notice("x", "permission is hereby granted free of charge", 3)
    scan = license_scan.Scanner([], [notice]).scan
    rng = random.Random(1)
    for _ in range(200):
        text = list(notice.words)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(1, len(text) - 1)] = rng.choice("abcdefgh")
        assert scan("so " + "".join(text) + " end")[1], "".join(text)


def test_less_exact_notice_before_an_exact_one_is_found():
    _, found = license_scan.Scanner((), license_scan.NOTICES).scan("GNU General Public Licence, GNU General Public License")
    assert [(m["label"], m["first_word"], m["last_word"], m["edits"]) for m in found] == [("gpl", 0, 3, 1), ("gpl", 4, 7, 0)]


def test_many_inexact_notices_take_linear_time():
    scan = license_scan.Scanner([], license_scan.NOTICES).scan
    began = time.process_time()
    _, found = scan("gnu general public licence v2 " * 8000)
    assert [m["first_word"] for m in found if m["label"] == "gpl"] == list(range(0, 40000, 5))
    assert time.process_time() - began < 20


def test_fingerprints_add_up(spark):
    a, b = "One day. Two days.\nThree?", "Four. Five."
    f = fingerprints.fingerprint
    row = spark.range(1).select(
        (fingerprints.add(f(F.lit(a)), f(F.lit(b))) == f(F.lit("Five.\nThree?\nTwo days. One day.\nFour."))).alias("sum"),
        (fingerprints.subtract(f(F.lit(a + "\n" + b)), f(F.lit(b))) == f(F.lit(a))).alias("difference"),
        fingerprints.likeness(f(F.lit(a)), f(F.lit(b))).alias("apart"), fingerprints.likeness(f(F.lit(a)), f(F.lit(a))).alias("same"),
        fingerprints.likeness(f(F.lit("")), f(F.lit(a))).alias("empty")).first()
    assert row["sum"] and row["difference"] and row["same"] == 1.0 and row["apart"] < 0.3 and row["empty"] == 0.0


def test_next_document_goes_round(spark):
    docs = table(spark, [f"t{i}" for i in range(40)])
    got = {r["text"]: r["next_text"] for r in fingerprints.with_next(docs, []).collect()}
    assert got == {f"t{i}": f"t{(i - 1) % 40}" for i in range(40)}


def test_counts_match_plain_python(spark):
    texts = ["a b c a b c a b", "x  # *\nx  # *\n\n y", None, "", "u v w", "k k k k"] + [prose(i, 60) + "\n" + prose(i % 3, 60) for i in range(6)]
    got = {r["doc_id"]: r for r in quality_ratio.rate_texts(table(spark, texts), table(spark, texts).limit(3)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if seen[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_codec_equals_one_call_and_survives_long_runs():
    codec = bpe.Codec(bpe.rank_path())
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(bpe.rank_path()), special_tokens={})
    runs = [" " * 1500, "\n" * 1200 + " ", "\t" * 1001]
    for text in ["", "it's  fine\n\n x", "ab" * 4000] + [f"a{r}b {r}" for r in runs] + [prose(1, 40000)]:
        assert codec.encode(text) == plain.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
    long = "x" + " " * 1_000_000 + "y"
    assert codec.decode(codec.encode(long)) == long.encode()


def test_token_store_round_trip():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    encoder = token_store.Encoder(path)
    texts = ["a  b", " x", "", "tab\t x\n\ny  ", "<|endoftext|> hi", "é  z", "  q", "日本語 12３", prose(5)]
    ids, sizes = encoder.encode(pa.array(texts + [None]))
    ends = np.cumsum(sizes)
    for text, end, size in zip(texts + [""], ends, sizes):
        assert ids[end - size:end].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]
    many = np.random.default_rng(1).integers(0, 50257, 150_000).astype(np.uint32)
    assert (token_store.from_planes(token_store.to_planes(many)) == many).all()


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    roots = {r["id"]: r["root"] for r in graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    least = {x: x for e in edges for x in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    assert {x: roots.get(x, x) for x in least} == least


def near_copies():
    base, texts = prose(7, 120).split(), []
    for i in range(12):
        words = list(base)
        for k in range(i % 5):
            words[(i * 17 + k * 23) % 120] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    return texts + [prose(i, 90) for i in range(20, 30)] + ["three words only", "Three WORDS only", "", None, "other"]


def test_near_duplicates_match_brute_force(spark):
    texts = near_copies()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.group_documents(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in range(len(texts))}


def test_large_blocks_meet_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 4)
    texts = near_copies()
    whole = {tuple(r) for r in near_dedup.group_documents(table(spark, texts)).select("doc_id", "component_id").collect()}
    monkeypatch.undo()
    assert whole == {tuple(r) for r in near_dedup.group_documents(table(spark, texts)).select("doc_id", "component_id").collect()}


def test_repeated_and_similar_lines_stay_once(spark):
    a, b = prose(1, 30), prose(2, 30)
    texts = [f"{a}\n{b}", f"own line of text number one\n{a}\nshort", b.replace(WORDS[0], WORDS[0] + "x", 1) + "\n\nshort", None, a]
    docs = table(spark, texts)
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert got == {0: texts[0], 1: "own line of text number one\nshort", 2: "", 3: None, 4: ""}
    assert {r["doc_id"] for r in line_dedup.drop_repeated_lines(spark, docs, "").collect()} == {0, 1, 3}


def one_letter_off(line, at):
    """``line`` with the first letter from ``at`` on replaced: text made up to be a faulty copy."""
    at = next(i for i in range(at, len(line)) if line[i].isalpha())
    return line[:at] + "q" + line[at + 1:]


def test_similar_lines_of_one_template_all_meet(spark):
    rng = random.Random(5)
    own = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    lines = [" ".join([prose(1, 34), *(own() for _ in range(8))]) for _ in range(150)]
    docs = table(spark, ["\n".join(lines), "\n".join(one_letter_off(x, len(x) - 20) for x in lines)])
    assert {r["doc_id"]: r["__dropped"] for r in line_dedup.without_repeats(docs).collect()} == {0: 0, 1: 150}


def test_lines_with_one_changed_letter_are_similar(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    lines = [" ".join(word() for _ in range(n)) for n in range(8, 16) for _ in range(20)]
    docs = table(spark, ["\n".join(lines), "\n".join(one_letter_off(x, len(x) // 2) for x in lines)])
    assert {r["doc_id"]: r["__dropped"] for r in line_dedup.without_repeats(docs).collect()} == {0: 0, 1: 160}


def test_lines_of_the_same_frequent_words_share_no_key(spark):
    rng = random.Random(8)
    own = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(9))
    lines = [" ".join(["of the in a to it is"] * 5 + [own() for _ in range(5)]) for _ in range(300)]
    keys = spark.createDataFrame([(x,) for x in lines], "line string").select(F.explode(line_dedup.keys_of(F.col("line"))).alias("key"))
    assert keys.distinct().count() == keys.count() >= 300


def test_parities_rule_out_unlike_lines_only(spark):
    base = prose(9, 40).split()
    # Copies made up to differ from the first line in more and more words.
    lines = [" ".join(w[::-1] if i < n else w for i, w in enumerate(base)) for n in range(40)]
    sets = [{x[i:i + 4] for i in range(len(x) - 3)} for x in lines]
    sides = line_dedup.parities(spark.createDataFrame(list(enumerate(lines)), "code bigint, line string"))
    passed = {(r[0], r[1]) for r in sides.alias("a").join(sides.alias("b"), line_dedup.may_be_similar("a", "b")).select("a.code", "b.code").collect()}
    alike = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)}
    assert alike <= passed and len(alike) > 40 and len(passed) < 800


def test_short_copies_go_and_short_variants_stay(spark):
    docs = table(spark, ["Part 1\nPart 2", "Part 2\n\nPart 3\nPart 1"])
    assert {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()} == {0: "Part 1\nPart 2", 1: "\nPart 3"}


def test_copies_with_blank_lines_go_whole(spark):
    text = f"{prose(1, 30)}\n\n{prose(2, 30)}\n \t\r\n{prose(3, 30)}\n"
    docs = table(spark, [text, text, text, "\n\n"])
    assert {r["doc_id"] for r in line_dedup.drop_repeated_lines(spark, docs, "").collect()} == {0, 3}


def test_targets_are_shared_by_weight(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 5000), ("d", 10), (None, 700)]
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(sizes, "source string, source_size bigint")).collect()}
    weights = dict(zip("abcd", (5, 2, 1, 5))) | {None: 2}
    want, left, free = {}, 1.5 * sum(n for _, n in sizes), dict(sizes)
    while over := [s for s in free if left * weights[s] / sum(weights[x] for x in free) > 2 * free[s]]:
        for s in over:
            want[s] = 2 * free.pop(s)
            left -= want[s]
    want |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    assert got == pytest.approx(want)


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), "en", rng.choice("aaabc"), 0) for i in range(900)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))
    by = mix.groupBy("source").agg(F.sum(F.col("size") * (F.col("copies") * F.col("rows") + F.col("more"))).alias("t"), F.first("target").alias("target"), F.max("copies").alias("m"))
    assert all(abs(r["t"] - r["target"]) <= 120 and r["m"] <= 2 for r in by.collect())


def test_repeated_rows_take_turns(spark):
    rows = [(1, "five words are in here", "en", "a", 0)] * 1000 + [(2, "w " * 4000, "en", "b", 0)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).filter("source = 'a'").first()
    taken = mix["size"] * (mix["copies"] * mix["rows"] + mix["more"])
    assert abs(taken - mix["target"]) <= 5 and 0 <= mix["more"] <= mix["rows"] == 1000


def test_models_on_held_out_rows():
    rng = random.Random(4)
    good = [prose(i, rng.randint(20, 90)) for i in range(300)]
    poor = [prose(1000 + i, rng.randint(20, 90)).upper().replace(" ", "!! ") for i in range(120)]
    rows = [(quality_model.form_indicators(t, 16), k) for k, ts in ((1, good), (0, poor)) for t in ts]
    rng.shuffle(rows)
    model = quality_model.train([b for b, _ in rows[:300]], np.array([k for _, k in rows[:300]]))
    assert np.mean([(model.score(b) >= quality_model.THRESHOLD) == k for b, k in rows[300:]]) > 0.95
    # "zorg" and "blarg" stand for insults made up for the test.
    bad = [prose(2000 + i, 40) + rng.choice([" zorg", " blarg"]) for i in range(300)]
    mixed = [prose(3000 + i, 40) for i in range(900)] + [prose(5000 + i, 40) + " zorg" for i in range(100)]
    bins = [toxicity.word_indicators(t, 18) for t in bad[:200] + mixed]
    model = toxicity.train(bins, np.arange(len(bins)) < 200, 0.1)
    called = lambda t: model.weights[toxicity.word_indicators(t, 18)].sum() + model.bias > 0
    assert np.mean([called(t) for t in bad[200:]]) > 0.9 and np.mean([called(t) for t in good]) < 0.05


LABELS = "doc_id bigint, y int"


def runs(spark, docs):
    """Every operator on ``docs``, as rows per input row or None where rows may go."""
    labels = spark.createDataFrame([(3, 1), (5, 0), (None, 1), (3, None)], LABELS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    from tidepool.session import new_output_dir
    out = new_output_dir(spark, "tokens")
    token_store.write_tokens(docs, out, path)
    return {
        "licenses": license_scan.scan_licenses(docs), "next": fingerprints.with_next(docs, []),
        "quality": docs.select(quality_model.quality_score(quality_model.learn_quality(docs, labels))),
        "toxicity": docs.select(toxicity.toxicity_score(toxicity.learn_toxicity(docs, labels))),
        "tokens": bpe.token_digests(docs, bpe.rank_path()), "ratio": quality_ratio.rate_texts(docs, labels),
        "store": token_store.read_tokens(spark, out), "lines": line_dedup.without_repeats(docs),
        "groups": near_dedup.group_documents(docs),
        "mix": mixing.mix_sources(docs).withColumn("r", F.explode(F.sequence(F.lit(1), "rows")))}


def test_odd_rows_each_get_a_result(spark, odd):
    assert {k: v.count() for k, v in runs(spark, odd).items()} == dict.fromkeys(runs(spark, odd.limit(0)), 7)


def test_empty_tables_give_empty_results(spark, odd):
    assert all(v.count() == 0 for v in runs(spark, odd.limit(0)).values())


def test_stages_keep_columns_and_clean_rows(spark, odd):
    kept = near_dedup.keep_one_of_each(spark, odd, "")
    assert kept.columns == odd.columns and kept.count() == 6
    assert mixing.take_mix(spark, odd, "").columns == odd.columns
    assert line_dedup.drop_repeated_lines(spark, odd, "").columns == odd.columns


def test_digests_are_of_ids_and_bytes(spark):
    row = bpe.token_digests(table(spark, ["hello world"]), bpe.rank_path()).first()
    ids = bpe.Codec(bpe.rank_path()).encode("hello world")
    assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert row["decoded_sha256"] == hashlib.sha256(b"hello world").hexdigest()

"""Find short license notices in texts, also when a few characters differ."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.texts import map_texts, read_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Notice:
    """A notice as lower-case words, its label and the character edits it tolerates."""
    label: str
    words: str
    edits: int = 0


# Phrases that name a license outright, and the edits each may carry.
PHRASES = (
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc"),
)
# Openings of well-known license texts.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache", "licensed under the apache license", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl-2", "subject to the terms of the mozilla public license", 4),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
)

MATCH = ("array<struct<label:string,phrase:boolean,first_word:bigint,last_word:bigint,edits:int,likeness:double>>",
         pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()),
                             ("last_word", pa.int64()), ("edits", pa.int32()), ("likeness", pa.float64())])))


def seeds_of(notice: Notice) -> list[tuple[str, int]]:
    """Cut a notice into one piece more than its edits, with each piece's offset.

    ``k`` edits can touch at most ``k`` of ``k + 1`` pieces, so every acceptable
    occurrence holds one piece unchanged.
    """
    n, parts = len(notice.words), notice.edits + 1
    cuts = [n * i // parts for i in range(parts + 1)]
    return [(notice.words[a:b], a) for a, b in zip(cuts, cuts[1:])]


class Scanner:
    """Search for phrases exactly and for all notices within their edits."""

    def __init__(self, phrases: Sequence[Notice], notices: Sequence[Notice]):
        self.phrases = list(phrases)
        self.notices = [n for n in (*phrases, *notices) if n.edits]
        found: dict[str, list[tuple[bool, int, int]]] = {}
        for i, p in enumerate(self.phrases):
            found.setdefault(f" {p.words} ", []).append((True, i, 0))
        for i, n in enumerate(self.notices):
            for seed, offset in seeds_of(n):
                found.setdefault(seed, []).append((False, i, offset))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in found.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()
        self.fuzzy = [regex.compile(f"(?b)(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.edits}}}")
                      for n in self.notices]

    def occurrences(self, i: int, line: str, lo: int, hi: int) -> Iterator[regex.Match]:
        """Disjoint matches of a notice, from left to right.

        Stretches of bounded length are searched, so time grows with the text however often
        it repeats a notice. The best match of a stretch counts, then those before it.
        """
        edits, length = self.notices[i].edits, len(self.notices[i].words)
        while hi - lo >= length - edits:
            end = min(lo + 4 * (length + edits), hi)
            sure = end - length - edits if end < hi else hi
            m = self.fuzzy[i].search(line, lo, end)
            if not m:
                lo = sure
                continue
            for earlier in self.occurrences(i, line, lo, m.start()):
                yield earlier
                lo = earlier.end()
            if m.start() <= sure:
                yield m
                lo = m.end()
            else:  # The stretch may have cut it off: look again from its start.
                lo = max(lo, m.start() - edits)

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Number of words, and the matches in order of place."""
        words = WORDS.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
        line = f" {' '.join(words)} "
        exact: list[tuple[int, int, Notice]] = []
        windows: dict[int, list[list[int]]] = {}
        for end, (length, uses) in self.automaton.iter(line):
            for phrase, i, offset in uses:
                start = end - length + 1
                if phrase:
                    exact.append((start + 1, end, self.phrases[i]))
                    continue
                n = self.notices[i]
                lo, hi = max(0, start - offset - n.edits), start - offset + len(n.words) + n.edits
                near = windows.setdefault(i, [])
                if near and lo <= near[-1][1]:
                    near[-1][1] = max(near[-1][1], hi)
                else:
                    near.append([lo, hi])
        hits = [(a, b, n, 0, True) for a, b, n in exact]
        known = {(a, n.label) for a, _, n in exact}
        for i, spans in windows.items():
            n = self.notices[i]
            for lo, hi in spans:
                for m in self.occurrences(i, line, lo, min(hi, len(line))):
                    edits = sum(m.fuzzy_counts)
                    a = m.start() + (line[m.start()] == " ")
                    if edits or (a, n.label) not in known:
                        hits.append((a, m.end(), n, edits, False))
        out, at, word = [], 1, 0
        for a, b, n, edits, phrase in sorted(hits, key=lambda h: (h[0], h[1], h[2].label)):
            word += line.count(" ", at, a)
            at = max(at, a)
            out.append({"label": n.label, "phrase": phrase, "first_word": word,
                        "last_word": word + line[a:b].rstrip().count(" "), "edits": edits,
                        "likeness": 1 - edits / len(n.words)})
        return len(words), out


def scan_licenses(docs: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_words`` and ``matches`` (label, whether it is an exact
    phrase, first and last word from 0, character edits, likeness).

    Texts are compared as lower-case words (A-Z only) joined by single spaces. Pieces of
    each notice are looked up exactly by one automaton; around every piece found, a
    bounded-error regular expression decides, so no occurrence within the edits is
    missed. Null and empty texts have no words and no matches. Repeated rows each get
    their own row; other columns are ignored.
    """
    made: list[Scanner] = []

    def scan(texts: list[str]) -> tuple[list[int], list[list[dict]]]:
        if not made:
            made.append(Scanner(phrases, notices))
        found = [made[0].scan(t) for t in texts]
        return [n for n, _ in found], [m for _, m in found]

    return map_texts(docs, scan, {"n_words": "bigint", "matches": MATCH}, id_col, text_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document: exact phrases, then all labels found and how
    close the best match is (1 is exact, 0 none)."""
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    base = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(base, lambda m: m["first_word"])
    return scan_licenses(read_texts(spark, folder)).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["likeness"])), F.lit(0.0)).alias("score"))

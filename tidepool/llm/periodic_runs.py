"""Find stretches of text in which the same words come round again and again, and cut them to one round.

The suffixes of a text are compared by samples: only those that start at places of a
difference cover are sorted. Of any two places, a few words on, both are sampled, so the
length of what two suffixes share takes a few word comparisons and one range minimum.
For each period a grid of places is asked how far the text agrees with itself one period
on, which finds every run of four periods or more.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.texts import map_texts

# Every difference modulo 21 is one of two elements of the cover.
CYCLE = 21
COVER = np.array([3, 6, 7, 12, 14])
# A run holds at least so many periods, and so many words.
MIN_PERIODS = 4
MIN_WORDS = 6

RUNS = ("array<struct<start:bigint,length:bigint,period:bigint>>",
        pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))

_PLACE_IN_COVER = np.full(CYCLE, -1)
_PLACE_IN_COVER[COVER] = np.arange(len(COVER))
# By the difference of two places modulo CYCLE: where in the cycle the first one has to be for both to be sampled.
_MEET = np.zeros(CYCLE, np.int64)
for _first in COVER:
    _MEET[(COVER - _first) % CYCLE] = _first


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal, ``most`` at most, compared one by one."""
    shared, left = most.copy(), np.arange(len(i))
    for k in range(most.max(initial=0)):
        left = left[most[left] > k]
        same = words[i[left] + k * step] == words[j[left] + k * step]
        shared[left[~same]] = k
        left = left[same]
    return shared


class SharedPrefixes:
    """Lengths of what two suffixes of a sequence of positive whole numbers have in common."""

    def __init__(self, words: np.ndarray):
        # The end is marked by numbers that occur nowhere else, so no two suffixes are equal.
        end = int(words.max(initial=0)) + 1 + np.arange(3 * CYCLE)
        self.words = np.concatenate([words, end])
        cycles = len(words) // CYCLE + 2
        sampled = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()
        levels = [self._first_ranks(sampled, int(end[-1]).bit_length())]
        while levels[-1].max() < len(sampled) - 1:
            levels.append(self._double(levels[-1], len(COVER) << (len(levels) - 1)))
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        self.minima = [self._neighbours_share(levels, sampled, order[:-1], order[1:])]
        while len(self.minima[-1]) > (half := 1 << (len(self.minima) - 1)):
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    @staticmethod
    def _ranks(keys: list[np.ndarray]) -> np.ndarray:
        """Dense ranks of rows by their keys, the most telling key first."""
        order = np.lexsort(keys[::-1])
        steps = np.zeros(len(order), np.int64)
        for k in keys:
            steps[1:] |= k[order[1:]] != k[order[:-1]]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(steps)
        return ranks

    def _first_ranks(self, sampled: np.ndarray, bits: int) -> np.ndarray:
        """Ranks of the sampled suffixes by their first ``CYCLE`` words, several of them packed in a key."""
        keys, each = [], 63 // bits
        for at in range(0, CYCLE, each):
            key = np.zeros(len(sampled), np.int64)
            for k in range(at, min(at + each, CYCLE)):
                key = key << bits | self.words[sampled + k]
            keys.append(key)
        return self._ranks(keys)

    def _double(self, ranks: np.ndarray, step: int) -> np.ndarray:
        """Ranks by twice as many words; ``step`` samples on lie the words after those already ranked."""
        onward = np.zeros(len(ranks), np.int64)
        onward[:-step] = ranks[step:] + 1
        return self._ranks([ranks * (len(ranks) + 1) + onward])

    def _neighbours_share(self, levels: list[np.ndarray], sampled: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][a] == levels[k][b]
            a, b = a + same * (len(COVER) << k), b + same * (len(COVER) << k)
            shared += same * (CYCLE << k)
        return shared + agreeing(self.words, sampled[a], sampled[b], np.full(len(a), CYCLE))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``i`` and ``j`` (never the same place)."""
        apart = (_MEET[(j - i) % CYCLE] - i) % CYCLE
        shared = agreeing(self.words, i, j, apart)
        on = np.flatnonzero(shared == apart)
        a, b = (self.rank[(p // CYCLE) * len(COVER) + _PLACE_IN_COVER[p % CYCLE]] for p in (i[on] + apart[on], j[on] + apart[on]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.minima[k]
            shared[on[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return shared


def repeating_places(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which the text may be in a run; every run holds one with its period.

    ``ends[p]`` is where the texts end that are long enough for period ``p``. A run agrees
    with itself one period on at ``MIN_PERIODS - 1`` periods in a row, so one place of a
    grid that wide lies in it, and ``MIN_WORDS - 1`` words around that place agree.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for period in range(1, len(ends)):
        step, end = (MIN_PERIODS - 1) * period, ends[period]
        at = np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step
        if len(at):
            found.append((at, np.full(len(at), period)))
    at, period = (np.concatenate(x) for x in zip(*found))
    few = np.full(len(at), MIN_WORDS - 1)
    near = agreeing(words, at, at + period, few) + agreeing(words, at - 1, at + period - 1, few, -1) >= few
    return at[near], period[near]


def runs_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts at once: the text of each run, and rows of start, length and period.

    A text is an array of positive numbers, one for each word. A run is a stretch of at
    least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods that can't be extended; its
    period is the smallest one. Rows are ordered by text, start and period.
    """
    none = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    # The longest texts come first, so those long enough for a period are the beginning of the whole.
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= MIN_WORDS]
    if not len(order):
        return none
    sizes = sizes[order]
    # A number of its own after each text keeps texts apart.
    apart = max(int(t.max(initial=0)) for t in texts) + 1
    parts = [np.append(texts[t], apart + k) for k, t in enumerate(order)]
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    ends = starts[np.searchsorted(-sizes, -MIN_PERIODS * np.arange(sizes[0] // MIN_PERIODS + 1), side="right")]
    at, period = repeating_places(np.concatenate(parts), ends)
    if not len(at):
        return none

    # Only texts with such a place are sorted.
    text = np.searchsorted(starts, at, side="right") - 1
    chosen, text = np.unique(text, return_inverse=True)
    words = np.concatenate([parts[k] for k in chosen])
    kept_starts = np.concatenate([[0], np.cumsum(sizes[chosen] + 1)])
    at = at - starts[chosen][text] + kept_starts[text]
    before = SharedPrefixes(words[::-1])(len(words) - at - period, len(words) - at)
    length = before + SharedPrefixes(words)(at, at + period) + period
    real = (length >= MIN_PERIODS * period) & (length >= MIN_WORDS)
    text, start, length, period = order[chosen][text][real], (at - kept_starts[text] - before)[real], length[real], period[real]

    # A stretch is found again with multiples of its period.
    by_place = np.lexsort([period, length, start, text])
    text, start, length, period = (x[by_place] for x in (text, start, length, period))
    new = np.ones(len(start), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    text, runs = text[new], np.stack([start, length, period], 1)[new]
    by_text = np.lexsort([runs[:, 2], runs[:, 0], text])
    return text[by_text], runs[by_text]


def collapse(texts: list[str]) -> list[pa.Array | list]:
    """Number of words, runs, and the words left of each text when every run keeps its first period only."""
    # Bytes are split at ASCII white space, text at any.
    split = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    codes = pd.factorize(np.array([w for ws in split for w in ws] + [None], object)[:-1])[0] + 1
    texts_of_runs, runs = runs_of(np.split(codes, np.cumsum(sizes)[:-1]))
    bounds = np.searchsorted(texts_of_runs, np.arange(len(texts) + 1))
    left = []
    for k, words in enumerate(split):
        own = runs[bounds[k]:bounds[k + 1]]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = compress(words, np.cumsum(change)[:-1] == 0)
        left.append(b" ".join(words).decode())
    values = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], ["start", "length", "period"])
    return [pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), pa.array(left)]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_words``, its ``runs`` and its text ``collapsed``.

    Words are parted by ASCII white space and compared byte by byte. ``runs`` holds start
    (in words, from 0), length and period of every run, by start and period. ``collapsed``
    joins the words that are left by one space. Null, empty and blank texts have no
    words and no runs. Repeated rows each get a row; other columns are ignored.
    """
    return map_texts(docs, collapse, {"n_words": "bigint", "runs": RUNS, "collapsed": "string"}, id_col, text_col)


def run_digest(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the longest one (ties: the first, then the shortest
    period; nulls without runs), and SHA-256 sums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                  (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select(id_col, "collapsed", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("top"),
                            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256")).select(
        id_col, "n_runs", (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"), "runs_sha256",
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

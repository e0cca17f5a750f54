"""Find, for labelled vectors, rows of other labels that score almost as high as rows of their own.

Anchors are clustered by direction. Within a block of rows, each cluster sorts the
candidates once by an upper bound of their score with any of its members, which follows
from the angles to the cluster's centre. Every member walks that list until the bound
proves that no later candidate can enter its result. Results of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.llm.features import first_by_hash
from tidepool.session import shared_dir

# Components are multiplied by this and rounded down, so that scores are exact whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores so many percent of the positive's score.
BAND = (50, 95)
# Clusters of anchors, and the anchors that their centres are fitted on.
CLUSTERS = 32
SAMPLE = 4096
# Memory for the vectors of a block, and the fewest rows for which one is worth while.
BLOCK_BYTES = 64 << 20
LEAST_ROWS = 4096
# Members of a cluster that share one list at a time.
GROUP = 4096
# The first step of a walk; each step is twice as long as the one before.
STEP = 256
# Whole numbers below this have exact inner products as floating-point numbers.
EXACT = 1 << 20

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled vectors as rows of ``width`` whole numbers; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows if np.abs(rows).max(initial=0) < EXACT else rows.astype(np.int64)


def centres_of(sample: np.ndarray) -> np.ndarray:
    """Unit vectors in the middle of groups of alike directions (spherical k-means)."""
    units = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-12)
    centres = units[:CLUSTERS]
    for _ in range(10):
        nearest = (units @ centres.T).argmax(1)
        sums = np.stack([units[nearest == k].sum(0) for k in range(len(centres))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centres)
    return centres


class Block:
    """Candidate rows, and the searches of anchors among them."""

    def __init__(self, rows: pa.Table, width: int):
        ids = rows["id"].to_numpy()
        # Rows are sorted by id, label and vector; the first of each id counts.
        new = np.append(True, ids[1:] != ids[:-1])
        self.ids, self.labels = ids[new], rows["label"].to_numpy()[new]
        self.vectors = matrix(rows["vector"].combine_chunks(), width)[new]
        self.sizes = np.linalg.norm(self.vectors.astype(float), axis=1)

    def search(self, members: pa.Table, centre: np.ndarray) -> Iterator[tuple]:
        """Rows of ``FOUND`` for the members of one cluster."""
        anchors = matrix(members["vector"].combine_chunks(), len(centre))
        sizes = np.linalg.norm(anchors.astype(float), axis=1)
        wide = self._angles(anchors, sizes, centre).max()
        bounds = self.sizes * np.cos(np.clip(self._angles(self.vectors, self.sizes, centre) - wide, 0, np.pi))
        order = np.argsort(-bounds)
        ids, labels, vectors, bounds = self.ids[order], self.labels[order], self.vectors[order], bounds[order]
        for i, (anchor, label, wanted) in enumerate(zip(*(members[c].to_pylist() for c in ("id", "label", "wanted")))):
            # Without scores of positives, the positives themselves are looked for.
            allowed = labels != label if wanted else (labels == label) & (ids != anchor)
            for goal in self._walk(ids, vectors, bounds * sizes[i], anchors[i], allowed, wanted):
                for found, score in zip(*goal[2:]):
                    yield anchor, *goal[:2], int(found), int(score)

    @staticmethod
    def _angles(vectors: np.ndarray, sizes: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(vectors @ centre / np.maximum(sizes, 1e-12), -1, 1))

    @staticmethod
    def _walk(ids, vectors, bounds, anchor, allowed, wanted) -> list[list]:
        """For each positive (its id and score) the best candidates in its band, by score and id."""
        most = NEGATIVES if wanted else POSITIVES
        goals = [[w["id"], w["score"], ids[:0], np.zeros(0, np.int64)] for w in wanted or [{"id": None, "score": None}]]
        open_goals, at, step = goals, 0, STEP
        while open_goals and at < len(ids):
            scores = (vectors[at:at + step] @ anchor).astype(np.int64)
            fit = np.flatnonzero(allowed[at:at + step])
            scores, fit = scores[fit], ids[at:at + step][fit]
            at, step = at + step, 2 * step
            # Rounding is far below this margin.
            ceiling = bounds[at] + 1e-6 * abs(bounds[at]) + 0.5 if at < len(ids) else 0
            still = []
            for goal in open_goals:
                _, positive, held, held_scores = goal
                inside = np.ones(len(scores), bool) if positive is None else (
                    (100 * scores >= BAND[0] * positive) & (100 * scores <= BAND[1] * positive))
                if len(held) == most:
                    inside &= scores >= held_scores[-1]
                if inside.any():
                    held, held_scores = np.append(held, fit[inside]), np.append(held_scores, scores[inside])
                    best = np.lexsort([held, -held_scores])[:most]
                    goal[2:] = held, held_scores = held[best], held_scores[best]
                full = len(held) == most and held_scores[-1] > ceiling
                if not full and (positive is None or 100 * ceiling >= BAND[0] * positive):
                    still.append(goal)
            open_goals = still
        return goals


def search_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, centres: np.ndarray) -> DataFrame:
    """What the anchors find in each block. Anchors have a ``cluster``, and in ``wanted`` the positives to match."""
    width = centres.shape[1]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        """Rows of one block and cluster at a time, at most ``GROUP`` of them if they are anchors."""
        key, parts, held = None, [], 0
        for batch in batches:
            keys = np.stack([batch["block"].to_numpy(), batch["cluster"].to_numpy()], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end == start:
                    continue
                if parts and (tuple(keys[start]) != key or key[1] >= 0 and held >= GROUP):
                    yield key[1], pa.Table.from_batches(parts)
                    parts, held = [], 0
                key = tuple(keys[start])
                parts.append(batch.slice(start, end - start))
                held += end - start
        if parts:
            yield key[1], pa.Table.from_batches(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, of = None, None
        for cluster, part in groups(batches):
            if cluster < 0:
                block, of = Block(part, width), part["block"][0].as_py()
            elif part["block"][0].as_py() == of:
                found = list(block.search(part, centres[cluster]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)],
                    names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("cluster"),
                             "id", "label", "vector", F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("wanted"))
    copies = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "cluster", "id", "label", "vector", "wanted")
    return (candidates.unionByName(copies).repartition(blocks, "block")
            .sortWithinPartitions("block", "cluster", "id", "label", "vector").mapInArrow(run, FOUND))


def best_of(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each anchor and positive, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label") -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` marks, against all rows.

    A score is the inner product of two vectors, each component multiplied by ``SCALE``
    and rounded down. Higher scores come first, then smaller ids. An anchor's positives
    are its first ``POSITIVES`` other rows of the same label. For each positive the first
    ``NEGATIVES`` rows of other labels are returned whose scores are within ``BAND``
    percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a null or non-finite component, take no
    part. Of rows with the same id, the one of the smallest label and vector counts.
    Shorter vectors count as filled up with zeros. Other columns are ignored. Scores
    must fit a bigint.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = whole.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector"))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-n * width * 8 // BLOCK_BYTES), min(slots, -(-n // LEAST_ROWS)), 1)

    chosen = (whole.filter(is_anchor).select(F.col(id_col).cast("bigint").alias("id"), F.struct(
        F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector")).alias("row"))
              .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    sample = first_by_hash(chosen, "id", SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    centres = centres_of(matrix(sample, width)) if len(sample) else np.zeros((1, width))

    @F.pandas_udf("int")
    def cluster(v: pd.Series) -> pd.Series:
        return pd.Series((matrix(pa.array(v, pa.list_(pa.float64())), width) @ centres.T).argmax(1))

    anchors = chosen.withColumn("cluster", cluster("vector")).checkpoint()
    unmatched = anchors.withColumn("wanted", F.lit(None).cast("array<struct<id:bigint,score:bigint>>"))
    positives = best_of(search_blocks(rows, unmatched, blocks, centres), POSITIVES).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "score"))).alias("wanted"))
    matched = anchors.join(positives, F.col("id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    return best_of(search_blocks(rows, matched, blocks, centres), NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

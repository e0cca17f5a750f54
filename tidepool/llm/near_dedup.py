"""Near-duplicate documents by word shingles: b-bit signatures, a multi-index Hamming join, exact confirmation."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.graph import connected_components
from tidepool.llm.texts import map_texts, read_texts
from tidepool.session import shared_dir

WORDS = 5
# Documents are linked if they share this percentage of all their shingles.
PERCENT = 85
# A signature holds VALUES minima of BITS bits.
VALUES = 48
BITS = 16
# Documents and shingles that one task compares with one another or with as many others.
TILE_DOCUMENTS = 1024
TILE_SHINGLES = 1_000_000

_MULTIPLIERS = np.random.default_rng(20240501).integers(1 << 62, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of every text's word shingles.

    Words are lower-cased (A-Z only) and parted by ASCII white space; fewer than
    ``WORDS`` words make one shingle, none an empty set.
    """
    words = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    flat = [w for ws in words for w in ws]
    hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False) if flat else np.zeros(0, np.uint64)
    sets, at = [], 0
    with np.errstate(over="ignore"):
        for ws in words:
            h = hashes[at:at + len(ws)]
            at += len(ws)
            width = min(len(ws), WORDS)
            if not width:
                sets.append(np.zeros(0, np.uint64))
                continue
            total = np.full(len(ws) - width + 1, width, np.uint64)
            for k in range(width):
                total = _scramble(total + h[k:len(ws) - width + 1 + k])
            sets.append(np.unique(total))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``VALUES`` minima, cut to ``BITS`` bits, for every set (none of them empty)."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    flat, out = np.concatenate(sets), np.empty((len(sets), VALUES), np.uint16)
    with np.errstate(over="ignore"):
        for k, m in enumerate(_MULTIPLIERS):
            out[:, k] = _scramble(np.minimum.reduceat(flat * m, starts)) & np.uint64((1 << BITS) - 1)
    return out


def signature_distance(percent: int) -> int:
    """Values in which the signatures of linked documents may differ: the mean for pairs
    just as alike as asked for and over four standard deviations."""
    p = 1 - percent / 100
    return math.ceil(VALUES * p + 4.2 * math.sqrt(VALUES * p * (1 - p)))


def chunk_keys(rows: np.ndarray, distance: int) -> np.ndarray:
    """Keys under which signatures meet if they differ in at most ``distance`` values.

    Signatures are split into so many chunks that one of them has a single error at
    most, so a key for every chunk with each of its values left out in turn covers all
    the errors to be allowed.
    """
    chunks = distance // 2 + 1
    keys = np.empty((len(rows), VALUES), np.uint64)
    values = rows.astype(np.uint64)
    edges = [VALUES * i // chunks for i in range(chunks + 1)]
    with np.errstate(over="ignore"):
        for a, b in zip(edges, edges[1:]):
            for out in range(a, b):
                total = np.full(len(rows), out + 1, np.uint64)
                for k in range(a, b):
                    if k != out:
                        total = _scramble(total + values[:, k])
                keys[:, out] = total
    return keys


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (a digest of the shingle
    set, null if empty) and ``signature``."""
    def of(texts: list[str]) -> list[list]:
        sets = shingle_sets(texts)
        full = [s for s in sets if len(s)]
        signed = iter(signatures(full)) if full else iter(())
        return [[len(s) for s in sets], [digest(s) if len(s) else None for s in sets],
                [next(signed).tobytes() if len(s) else None for s in sets]]

    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text")
    return map_texts(rows, of, {"n_shingles": "bigint", "node": "binary", "signature": "binary"}, "row").select(
        "row.*", "n_shingles", "node", "signature")


def candidate_blocks(sketches: DataFrame, distance: int) -> DataFrame:
    """``code`` and ``block`` of the nodes whose signature may lie within ``distance`` of another's.

    Nodes that meet under a key fall into one block. ``code`` is the head of the node's
    digest; should two nodes share it, their blocks merge, which loses nothing.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, VALUES)
                codes = np.repeat(batch.column(0).to_numpy(), VALUES)
                yield pa.RecordBatch.from_arrays([pa.array(chunk_keys(rows, distance).view(np.int64).reshape(-1)), pa.array(codes)],
                                                 names=["key", "code"])

    keyed = (sketches.filter("node is not null").select(code_of("node").alias("code"), "signature").distinct()
             .mapInArrow(keys, "key bigint, code bigint"))
    shared = keyed.groupBy("key").agg(F.min("code").alias("a"), F.max("code").alias("last")).filter("a < last")
    links = keyed.join(shared.select("key", "a"), "key").select("a", F.col("code").alias("b"))
    found = connected_components(links)
    return found.select(F.col("id").alias("code"), F.col("root").alias("block")).unionByName(
        found.select(F.col("root").alias("code"), F.col("root").alias("block")).distinct())


def code_of(node: str):
    return F.conv(F.substring(F.hex(node), 1, 15), 16, 10).cast("bigint")


def tiles(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each block to tasks so that every pair that can be linked meets once.

    A block of moderate size is one task. Larger ones are split by set size into classes,
    of which only neighbours can be as alike as asked for, and classes into tiles by hash;
    each pair of tiles is a task. Adds ``task`` and ``side``: within a task, members of
    side 0 and 1 are compared, or all members if there is only side 2.
    """
    parts = lambda: F.ceil(F.greatest(F.count("*") / F.lit(TILE_DOCUMENTS), F.sum("n_shingles") / F.lit(TILE_SHINGLES))).cast("int")
    width = math.log(100 / percent) * 1.0001
    classed = members.withColumn("class", F.floor(F.log(F.col("n_shingles")) / F.lit(width)).cast("int"))
    large = classed.groupBy("block").agg(parts().alias("parts")).filter("parts > 1").select("block")
    split = (classed.join(large, "block").groupBy("block", "class").agg(parts().alias("parts")).groupBy("block")
             .agg(F.map_from_entries(F.collect_list(F.struct("class", "parts"))).alias("splits")))
    own = F.pmod(F.xxhash64("node"), F.element_at("splits", F.col("class"))).cast("int")

    def with_class(step: int):
        others = F.coalesce(F.try_element_at("splits", F.col("class") + step), F.lit(0))
        return F.transform(F.filter(F.sequence(F.lit(0), others), lambda j: j < others), lambda j: F.struct(
            (F.col("class") + step).alias("class"), j.alias("part")))

    meets = F.transform(F.concat(with_class(-1), with_class(0), with_class(1)), lambda other: F.struct(
        F.least(other, F.struct("class", F.col("part").alias("part"))).alias("first"),
        F.greatest(other, F.struct("class", F.col("part").alias("part"))).alias("second")))
    placed = (classed.join(split, "block", "left").withColumn("part", F.when(F.col("splits").isNotNull(), own))
              .withColumn("meets", F.when(F.col("splits").isNotNull(), meets)))
    mine = F.struct("class", F.col("part").alias("part"))
    return placed.withColumn("meet", F.explode_outer("meets")).select(
        *members.columns, F.struct("block", "meet").alias("task"),
        F.when(F.col("meet").isNull() | (F.col("meet.first") == F.col("meet.second")), 2)
        .when(F.col("meet.first") == mine, 0).otherwise(1).alias("side"))


def linked_pairs(nodes: list[bytes], sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect all sets which are alike, without those that follow from others.

    Pairs near enough by signature are confirmed on the whole sets unless already
    connected.
    """
    order = np.argsort(sides, kind="stable")
    nodes, sets = [nodes[i] for i in order], [sets[i] for i in order]
    first = int((sides == 0).sum())
    rows, root, distance = signatures(sets), np.arange(len(sets)), signature_distance(percent)
    flat, coded = np.unique(np.concatenate(sets), return_inverse=True)
    coded = np.split(coded, np.cumsum([len(s) for s in sets])[:-1])
    mark, links = np.zeros(len(flat), bool), []
    for i in range(first or len(sets)):
        start = first or i + 1
        near = start + np.flatnonzero((rows[start:] != rows[i]).sum(axis=1) <= distance)
        near = near[root[near] != root[i]]
        if not len(near):
            continue
        mark[coded[i]] = True
        for j in near:
            if root[j] != root[i]:
                common = int(mark[coded[j]].sum())
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    links.append((nodes[i], nodes[j]))
                    root[root == root[j]] = root[i]
        mark[coded[i]] = False
    return links


def find_links(docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``, nodes whose sets are alike; enough links to connect every component."""
    blocks = candidate_blocks(sketches, signature_distance(percent))
    members = (sketches.filter("node is not null").withColumn("code", code_of("node")).join(blocks, "code")
               .groupBy("block", "node", "n_shingles").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))).checkpoint()
    wanted = members.select("node", F.col("row.doc_id").alias("__id"), F.col("row.text_hash").alias("__hash"))
    texts = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")))
    sets = map_texts(texts, lambda rows: [[s.tobytes() for s in shingle_sets(rows)]], {"shingles": "binary"}, "node")
    dealt = tiles(members.select("block", "node", "n_shingles"), percent).join(sets, "node").select("task", "side", "node", "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return pd.DataFrame(linked_pairs(group["node"].tolist(), sets, group["side"].to_numpy(), percent), columns=["a", "b"])

    return dealt.groupBy("task").applyInPandas(compare, "a binary, b binary")


def group_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate groups of all rows of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component`` (a node that stands for
    the group, null for texts without words) and ``component_id``, the least id in it.
    Documents are linked if they share ``percent`` % of all their distinct shingles, and
    grouped if links lead from one to the other. Texts without words are linked with
    nothing. Equal sets are compared once, whatever the number of copies. Repeated rows
    each get a row; null ids count only where a group has no other.
    """
    shared_dir(docs.sparkSession)
    sketches = sketch(docs).checkpoint()
    roots = connected_components(find_links(docs, sketches, percent))
    rows = sketches.join(roots, F.col("node") == F.col("id"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("component"))
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", "component",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return group_documents(read_texts(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the least id, then the least text hash.

    Documents that share four fifths of their shingles are near-duplicates here. Rows
    whose text has no word all stay.
    """
    groups = group_documents(docs, 80)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    best = groups.filter("component is not null").groupBy("component").agg(F.min(order).alias("row")).select(
        F.col("row.doc_id").alias("__id"), F.col("row.text_hash").alias("__hash"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    keyed = docs.withColumn("__text_hash", F.xxhash64("text"))
    chosen = keyed.join(best, same).dropDuplicates(["doc_id", "__text_hash"]).select(*docs.columns)
    wordless = F.coalesce(F.col("text"), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")
    return chosen.unionByName(docs.filter(wordless))

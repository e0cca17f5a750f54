"""Token ids in a compact table: fixed-size blocks turned into byte planes, each plane compressed.

Every row of the table is a chunk of whole documents in order of id. Its ``planes`` hold
``BLOCK`` ids after another, the lowest bytes of a block first, then the next higher
ones; high bytes vary little and nearly vanish. ``first`` is the chunk's first id within
its ``part``, and ``doc_ids`` and ``sizes`` are the index of the documents in it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from tidepool.llm.bpe import PATTERN, SPACE
from tidepool.llm.texts import read_texts, slices
from tidepool.session import new_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK = 1 << 16
# Segments whose ids a worker remembers; beyond it starts afresh.
REMEMBERED = 400_000

CHUNKS = ("part int, chunk int, first bigint, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, "
          "planes array<binary>")


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 0x100 + i for i, b in enumerate(others)}


class Encoder:
    """The ids of many texts at a time, as the tokenizer gives them for each.

    A space after other text always starts a new match of the tokenizer's split pattern.
    Texts are cut there, and each distinct segment is encoded once. Texts where a space
    follows white space are left to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.split = regex.compile(PATTERN)
        self.after_space: dict[str, list[int]] = {}

    def segment(self, text: str) -> list[int]:
        return [t.id for match in self.split.findall(text)
                for t in self.model.tokenize(match.encode().decode("latin-1").translate(self.letters))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``END_ID``, and how many belong to each text."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, f"[{SPACE_RE2}] ")
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        if len(self.after_space) > REMEMBERED:
            self.after_space = {}
        known, ids = self.after_space, []
        for word in coded.dictionary.to_pylist():
            found = known.get(word)
            if found is None:
                found = known[word] = self.segment(" " + word)
            ids.append(found)
        # The first segment of a text has no space before it.
        use = coded.indices.to_numpy().copy()
        use[starts] = len(ids) + np.arange(len(texts))
        heads = pc.list_element(cut, 0).to_pylist()
        ids += [self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids if odd else self.segment(head)
                for i, (odd, head) in enumerate(zip(whole.to_pylist(), heads))]
        ids.append([END_ID])
        ends = np.append(starts[1:], len(use))
        use = np.insert(use, ends, len(ids) - 1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        counts = sizes[use]
        places = np.repeat((np.cumsum(sizes) - sizes)[use] - (np.cumsum(counts) - counts), counts)
        places += np.arange(len(places))
        totals = np.concatenate([[0], np.cumsum(counts)])
        edges = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
        return flat[places], np.diff(totals[edges])


SPACE_RE2 = regex.sub(r"\\[xu]([0-9a-f]{2,4})", r"\\x{\1}", SPACE)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of ids."""
    packer = zstandard.ZstdCompressor(level=1)
    blocks = (ids[i:i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK))
    return [packer.compress(np.ascontiguousarray(b[:, k]).tobytes()) for b in blocks for k in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpacker = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[i:i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts to a new table at ``path``, in ascending order of id.

    Null ids come first, equal ids in order of text; null texts hold the end id alone.
    Each task writes one range of ids, so the parts follow one another; columns other
    than id and text are ignored.
    """
    made: list[Encoder] = []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = made[0] if made else made.append(Encoder(tokenizer)) or made[0]
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        for rows in (s for b in batches for s in slices(b, 1)):
            ids, sizes = encoder.encode(rows.column(1))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([rows.column(0).cast(pa.int64()).to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int64())), "n_ids": pa.array([len(ids)], pa.int64()),
                "planes": pa.array([to_planes(ids)], pa.list_(pa.binary()))})
            chunk, first = chunk + 1, first + len(ids)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(id_col, text_col).repartitionByRange(n, id_col, F.xxhash64(text_col)).sortWithinPartitions(id_col, text_col)
     .mapInArrow(pack, CHUNKS).write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a table of tokens: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian
    32-bit numbers."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids, sizes = from_planes(row["planes"]), np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + ends - sizes, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, sizes)], pa.int64())})

    placed = chunks.join(F.broadcast(parts), "part").select(
        "doc_ids", "sizes", "planes", (F.col("__before") + F.col("first")).alias("start"))
    return placed.mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and read back where each lies and its checksum."""
    path = new_output_dir(spark, "tokens")
    write_tokens(read_texts(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_tokens(spark, path)

"""Encode texts to byte-level BPE ids with tiktoken, and decode them to bytes."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.texts import map_texts, read_texts

# The split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Characters encoded at a time, and runs of white space that are matched here instead:
# the library's pattern engine runs out of stack on longer ones.
PIECE_CHARS = 100_000
SPACE_RUN = 1_000

# White space as the split pattern knows it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACE}]{{{SPACE_RUN},}}")
BEFORE_SPACE = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encode and decode whole texts of any length, as one call on the whole text would."""

    def __init__(self, path: str):
        ranks = load_ranks(path)
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``. White space after other text always starts a new match of
        the pattern, so long texts are cut there."""
        if len(text) <= SPACE_RUN:
            return self.split.encode_ordinary(text)
        ids: list[int] = []
        at = 0
        for run in LONG_SPACE.finditer(text):
            ids += self._pieces(text, at, run.start())
            # Before other text, the last white space of a run is not part of its match.
            at = run.end() - (run.end() < len(text))
            ids += self.whole.encode_ordinary(text[run.start():at])
        return ids + self._pieces(text, at, len(text))

    def _pieces(self, text: str, start: int, end: int) -> list[int]:
        ids: list[int] = []
        while start < end:
            cut = BEFORE_SPACE.search(text, start + PIECE_CHARS, end) if end - start > PIECE_CHARS else None
            stop = cut.start() if cut else end
            ids += self.split.encode_ordinary(text[start:stop])
            start = stop
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self.split.decode_bytes(ids)


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def _codec(path: str, made: dict[str, Codec] = {}) -> Codec:
    if path not in made:
        made[path] = Codec(path)
    return made[path]


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``ids``, the token ids of its whole text (null: none)."""
    return map_texts(docs, lambda texts: [[_codec(path).encode(t) for t in texts]],
                     {"ids": ("array<int>", pa.list_(pa.int32()))}, id_col, text_col)


def token_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids (decimal, comma-joined)
    and of the bytes the ids decode to.

    Ids never leave the task that made them. Null and empty texts have no tokens;
    repeated rows each get a row; columns other than id and text are ignored.
    """
    def digest(texts: list[str]) -> list[list]:
        codec, sizes, encoded, decoded = _codec(path), [], [], []
        for text in texts:
            ids = codec.encode(text)
            sizes.append(len(ids))
            encoded.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        return [sizes, encoded, decoded]

    return map_texts(docs, digest, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"},
                     id_col, text_col)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document."""
    return token_digests(read_texts(spark, folder), rank_path())


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``."""
    return encode_texts(docs, rank_path())

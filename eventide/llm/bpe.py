"""Byte-level BPE encoding by tree reduction, and decoding.

A long text is halved until its parts are short, the parts are encoded on their own, and
neighbours are joined: the last tokens of the left part and the first of the right part
are encoded again as one window. The window grows until it begins and ends where a word
character meets white space. No match of the split pattern crosses such a place, whatever
stands around it, so tokens outside the window cannot change.
"""

from __future__ import annotations

import hashlib
import os
import re
from base64 import b64decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How text is cut before merging; the rank files were made with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 8192
FIRST_WINDOW = 64
SETTLED = re.compile(r"(?<=\w)(?=[ \n])")
#: White space (as Unicode defines it) that goes on for so long never reaches the pattern, which fails on it.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


class TreeEncoder:
    """Encodes and decodes texts with the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.leaf_chars = leaf_chars
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.leaf, self.match = encoding.encode_ordinary, encoding._encode_single_piece
        self.bytes_of = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes_of[rank] = token
        self.names = [str(i) for i in range(len(self.bytes_of))]

    def encode(self, text: str) -> list[int]:
        """The tokens of a whole text.

        The pattern matches a long gap up to its last character, which belongs to what
        follows, or up to its end if nothing does. So the text can be cut there.
        """
        ids, start = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            ids += self.tree(text[start : gap.start()]) + self.match(text[gap.start() : end].encode())
            start = end
        return ids + self.tree(text[start:]) if ids else self.tree(text)

    def tree(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.tree(left), right, self.tree(right))

    def join(self, left: str, head: list[int], right: str, tail: list[int]) -> list[int]:
        """The tokens of ``left + right``, given those of each."""
        width, start, end = FIRST_WINDOW, 0, len(right)
        while width < 2 * max(len(left), len(right)):
            before = [m.start() for m in SETTLED.finditer(left[-width:])]
            after = SETTLED.search(right[:width])
            if before and after:
                start, end = max(0, len(left) - width) + before[-1], after.start()
                break
            width *= 2
        keep = self.tokens_in(reversed(head), left[start:])
        skip = self.tokens_in(tail, right[:end])
        return head[: len(head) - keep] + self.leaf(left[start:] + right[:end]) + tail[skip:]

    def tokens_in(self, tokens, text: str) -> int:
        """How many of the tokens make up ``text``, which they begin with."""
        rest, n = len(text.encode()), 0
        for token in tokens:
            if not rest:
                break
            rest -= len(self.bytes_of[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> TreeEncoder:
    return TreeEncoder(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of a tokenizer folder (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def with_token_ids(docs: DataFrame, ranks: bytes, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the token ids of each whole text; a null text has none. Extra columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        e = encoder(shared.value)
        # Each text's ids turn into four bytes apiece before the next text is encoded.
        rows = [np.array(e.encode(t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))

    return docs.withColumn(name, ids(F.col(text)))


def with_decoded(docs: DataFrame, ranks: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        e = encoder(shared.value)
        return pa.array((None if r is None else e.decode(r) for r in rows.to_pylist()), pa.binary())

    return docs.withColumn(name, decoded(F.col(ids)))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document, how its text encodes and whether it decodes: counts and SHA-256 digests.

    ``ids_sha256`` is the digest of the decimal ids joined by commas, ``decoded_sha256`` that
    of the bytes decoded from them. Ids stay in the task that made them. Null text: as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        e, rows = encoder(shared.value), []
        for text in texts:
            ids = e.encode(text.as_py() or "")
            joined = ",".join(map(e.names.__getitem__, ids))
            rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(e.decode(ids)).hexdigest()))
        n, by_ids, by_bytes = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(by_ids, pa.string()), pa.array(by_bytes, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; one row of digests each."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())

"""An interpolated modified Kneser-Ney bigram model, counted in Spark and read from sorted arrays.

Counting takes two passes over the corpus. The first counts words; a word's id is its place
in the sorted array of all word hashes. The second counts pairs (previous word, word) as one
64-bit number made of both ids. Tasks count what they read before anything is shuffled, so a
word or pair is sent once by each task however common it is, and shards split the hash range
evenly. Each shard's sorted arrays lie in the job's shared folder, where the workers that
score texts map them into memory: they load only the pages they look at.

Every text ends with an end token, which is also what stands before its first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes import BYTE_VALUES, Hashed, text_blocks
from eventide.llm.store import OpenArrays, lookup, shard_bits, shard_slices, write_array
from eventide.session import fresh_path

END = np.uint64(0x5851F42D4C957F2D)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Upper-case A to Z hash like their lower-case forms.
FOLDED = BYTE_VALUES.copy()
FOLDED[65:91] = BYTE_VALUES[97:123]
#: A task sends its counts on once it holds so many distinct items.
HELD = 6_000_000
COUNTS = "shard int, items binary, counts binary"


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts of a column in order, and how many each text has."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, ends in text_blocks(column):
        word = ~SPACE[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        # A word never runs on into the next text.
        edges = ends[(ends > 0) & (ends < len(data))]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        n = np.diff(np.searchsorted(starts, ends))
        out = np.full(len(starts) + len(n), END, np.uint64)
        out[np.arange(len(starts)) + np.repeat(np.arange(len(n)), n)] = Hashed(data, FOLDED).of(starts, stops)
        found.append(out)
        sizes.append(n + 1)
    return np.concatenate(found), np.concatenate(sizes)


def summed(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct items with their total counts."""
    order = np.argsort(items)
    items, counts = items[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]])) if len(items) else np.zeros(0, np.int64)
    return items[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class Tally:
    """Counts of distinct items within a task, sent on as one row for each shard."""

    def __init__(self, slices):
        self.slices, self.parts, self.held = slices, [], 0

    def add(self, items: np.ndarray) -> Iterator[pa.RecordBatch]:
        distinct, counts = np.unique(items, return_counts=True)
        self.parts.append((distinct, counts))
        self.held += len(distinct)
        if self.held > HELD:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            items, counts = summed(*map(np.concatenate, zip(*self.parts, strict=True)))
            for shard, a, b in self.slices(items):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([items[a:b].tobytes()]), pa.array([counts[a:b].astype(np.uint32).tobytes()])],
                    ["shard", "items", "counts"])
        self.parts, self.held = [], 0


def merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """The shard of a group of tallies, and its items with their total counts."""
    parts = [(np.frombuffer(i.as_py(), np.uint64), np.frombuffer(c.as_py(), np.uint32)) for i, c in zip(table["items"], table["counts"], strict=True)]
    items, counts = map(np.concatenate, zip(*parts, strict=True))
    return table["shard"][0].as_py(), *summed(items, counts.astype(np.int64))


def discounts(of: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 1, 2, and 3 or more; ``of[k]`` items have count k.

    A corpus too small to say takes off half as much as can be.
    """
    n1, n2, n3, n4 = (float(x) for x in of[1:5])
    ratio = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    raw = [1 - 2 * ratio * n2 / n1 if n1 else 0.5, 2 - 3 * ratio * n3 / n2 if n2 else 1.0, 3 - 4 * ratio * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *(x if 0 < x < k else k / 2 for k, x in enumerate(raw, 1))])


@dataclass
class Model:
    """Where a trained model lies, and its totals; small enough to send to every task."""

    folder: str
    bits: int
    starts: np.ndarray = field(repr=False)
    words: int = 0
    tokens: int = 0
    pairs: int = 0
    discount: np.ndarray | None = None
    follows: np.ndarray | None = None
    spread: float = 1.0


class Reader:
    """Looks words and pairs up in a model's mapped arrays."""

    def __init__(self, folder: str, bits: int, starts: np.ndarray):
        self.bits, self.starts, self.open = bits, starts, OpenArrays(folder)

    def array(self, shard: int, name: str) -> np.ndarray:
        return self.open[f"{name}-{shard}"]

    def words(self, hashes: np.ndarray, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ids of ascending word hashes, -1 where unknown, and their values in the named arrays."""
        ids, values = np.full(len(hashes), -1, np.int64), [np.zeros(len(hashes)) for _ in names]
        for shard, a, b in shard_slices(hashes, self.bits):
            if self.starts[shard + 1] > self.starts[shard]:
                at = lookup(self.array(shard, "words"), hashes[a:b])
                known = np.flatnonzero(at >= 0)
                ids[a + known] = at[known] + self.starts[shard]
                for value, name in zip(values, names, strict=True):
                    value[a + known] = self.array(shard, name)[at[known]]
        return ids, values

    def pairs(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of ascending pairs, 0 where unknown."""
        counts = np.zeros(len(pairs))
        edges = np.searchsorted(pairs, self.starts.astype(np.uint64) << np.uint64(32))
        for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                at = lookup(self.array(shard, "pairs"), pairs[a:b])
                counts[a:b] = np.where(at >= 0, self.array(shard, "pair_counts")[at], 0)
        return counts


@lru_cache(maxsize=1)
def reader(folder: str, bits: int, starts: bytes) -> Reader:
    return Reader(folder, bits, np.frombuffer(starts, np.int64))


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count a corpus and write the model into the session's shared folder.

    Null texts count as empty, that is, as an end token alone. An empty table gives a model
    that knows no word.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(text).alias("text"))
    folder, bits = fresh_path(spark, "ngrams"), shard_bits(texts)

    def count_words(batches):
        tally = Tally(lambda items: shard_slices(items, bits))
        for batch in batches:
            yield from tally.add(tokens(batch["text"])[0])
        yield from tally.flush()

    def write_words(table: pa.Table) -> pa.Table:
        shard, items, counts = merged(table)
        write_array(folder, f"words-{shard}", items)
        write_array(folder, f"counts-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(items)], "total": [int(counts.sum())]})

    sizes = np.zeros((1 << bits, 2), np.int64)
    for row in texts.mapInArrow(count_words, COUNTS).groupBy("shard").applyInArrow(write_words, "shard int, n long, total long").collect():
        sizes[row["shard"]] = row["n"], row["total"]
    starts = np.concatenate([[0], np.cumsum(sizes[:, 0])])
    model = Model(folder, bits, starts, int(starts[-1]), int(sizes[:, 1].sum()))

    def by_word(items: np.ndarray, shift: int) -> list[tuple[int, int, int]]:
        cuts = np.searchsorted(items, starts.astype(np.uint64) << np.uint64(shift))
        return [(s, a, b) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]

    def count_pairs(batches):
        words, tally = reader(folder, bits, starts.tobytes()), Tally(lambda items: by_word(items, 32))
        for batch in batches:
            distinct, place = np.unique(tokens(batch["text"])[0], return_inverse=True)
            ids = words.words(distinct)[0].astype(np.uint64)[place]
            if len(ids):
                end = ids[-1]
                yield from tally.add((np.concatenate([[end], ids[:-1]]) << np.uint64(32)) | ids)
        yield from tally.flush()

    def write_pairs(table: pa.Table) -> pa.Table:
        shard, items, counts = merged(table)
        write_array(folder, f"pairs-{shard}", items)
        write_array(folder, f"pair_counts-{shard}", counts.astype(np.uint32))
        own, n = (items >> np.uint64(32)).astype(np.int64) - starts[shard], int(starts[shard + 1] - starts[shard])
        write_array(folder, f"followed-{shard}", np.bincount(own, counts, n))
        for k in (1, 2, 3):
            write_array(folder, f"kinds{k}-{shard}", np.bincount(own, np.minimum(counts, 3) == k, n).astype(np.uint32))
        # How many different words each word follows: sent to the shard of that word.
        words, before = np.unique(items & np.uint64(0xFFFFFFFF), return_counts=True)
        of = np.bincount(np.minimum(counts, 5), minlength=6).astype(np.int64).tobytes()
        parts = by_word(words, 0)
        return pa.table({
            "shard": pa.array([s for s, _, _ in parts], pa.int32()), "items": pa.array([words[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "counts": pa.array([before[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary()),
            "kinds": pa.array([of if k == 0 else None for k in range(len(parts))], pa.binary())})

    def write_before(table: pa.Table) -> pa.Table:
        shard, items, counts = merged(table)
        dense = np.zeros(int(starts[shard + 1] - starts[shard]), np.int64)
        dense[items.astype(np.int64) - starts[shard]] = counts
        write_array(folder, f"before-{shard}", dense)
        kinds = sum((np.frombuffer(x.as_py(), np.int64) for x in table["kinds"] if x.is_valid), np.zeros(6, np.int64))
        return pa.table({"pairs": [int(counts.sum())], "before": [np.bincount(np.minimum(counts, 5), minlength=6).astype(np.int64).tobytes()], "kinds": [kinds.tobytes()]})

    totals = (texts.mapInArrow(count_pairs, COUNTS).groupBy("shard").applyInArrow(write_pairs, f"{COUNTS}, kinds binary")
              .groupBy("shard").applyInArrow(write_before, "pairs long, before binary, kinds binary").collect())
    add = lambda name: sum((np.frombuffer(r[name], np.int64) for r in totals), np.zeros(6, np.int64))
    model.pairs, model.discount, model.follows = sum(r["pairs"] for r in totals), discounts(add("kinds")), discounts(add("before"))
    if model.pairs:
        _, one, two, *more = add("before")
        model.spread = float(model.follows[1:] @ [one, two, sum(more)]) / model.pairs
    return model


def with_scores(docs: DataFrame, model: Model, text: str = "text", name: str = "lm") -> DataFrame:
    """Add the struct ``name`` for each whole text; a null text is an empty one.

    It holds n_tokens, n_known (tokens that the training texts have), base_score (log10
    probability by add-one word counts), and score (that of the model). The perplexity of a
    text is 10 ** (-score / n_tokens).
    """

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        hashes, sizes = tokens(texts)
        arrays = reader(model.folder, model.bits, model.starts.tobytes())
        distinct, place = np.unique(hashes, return_inverse=True)
        ids, (count, before, followed, *kinds) = arrays.words(distinct, "counts", "before", "followed", "kinds1", "kinds2", "kinds3")
        base = np.log10((count + 1) / (model.tokens + model.words + 1))
        # Words by how many others they follow; what is taken off is spread over all words and one unknown.
        types, off = max(model.pairs, 1), model.follows[np.minimum(before, 3).astype(int)] if model.words else 0.0
        unigram = np.maximum(before - off, 0) / types + model.spread / (model.words + 1)
        taken = sum(d * k for d, k in zip(model.discount[1:], kinds, strict=True))
        rest = np.where(followed > 0, taken / np.maximum(followed, 1), 1.0)
        end = np.searchsorted(distinct, END)
        previous = np.concatenate([[end], place[:-1]]) if len(place) else place
        both = np.flatnonzero((ids[previous] >= 0) & (ids[place] >= 0))
        pairs = (ids[previous[both]].astype(np.uint64) << np.uint64(32)) | ids[place[both]].astype(np.uint64)
        order = np.argsort(pairs)
        seen = np.zeros(len(place))
        seen[both[order]] = arrays.pairs(pairs[order])
        kept = np.maximum(seen - model.discount[np.minimum(seen, 3).astype(int)], 0) / np.maximum(followed[previous], 1)
        probability = np.log10(kept + rest[previous] * unigram[place])
        edges = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        total = lambda x: np.add.reduceat(x, edges) if len(edges) else x
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(total((count > 0)[place].astype(np.int64))), pa.array(total(base[place])), pa.array(total(probability))],
            ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn(name, score(F.col(text)))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))
    model = train(docs.where("NOT held_out"))
    return with_scores(docs, model).select(
        "doc_id", "held_out", "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")

"""Toxicity of texts: subword embeddings averaged into a linear softmax.

A text is the bag of the character n-grams of its words, word edges included. Each n-gram has a
small vector; their average goes through a linear softmax over "clean" and "toxic", and vectors and
softmax are trained together. A misspelt word that no training text has still shares most of its
n-grams with the word it stands for, and so its meaning.

Everything after the average is linear. So, once trained, each n-gram is worth one number, and a
text's score takes one look-up per n-gram, whatever the size of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import materialize

GRAMS = (3, 4, 5)
BUCKET_BITS = 20
DIMENSIONS = 4
#: The classifier learns from so many texts of each label, and from so many characters of each.
SAMPLE_TEXTS = 2000
SAMPLE_CHARS = 4000
#: An n-gram that fewer sampled texts hold stays at zero.
LEAST_TEXTS = 5
EPOCHS = 12
BATCH_TEXTS = 32
RATE = 2.0
TOXIC_FROM = 0.7
#: Texts are scored in blocks of about this many characters.
BLOCK_CHARS = 1 << 19
STEP = np.uint64(0xD1342543DE82EF95)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the lower-case texts, and which text it is from.

    ASCII characters other than letters and digits divide words.
    """
    joined = " ".join(["", *texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    edge = np.zeros(128, bool)
    edge[[c for c in range(128) if not chr(c).isalnum()]] = True
    gap = (points < 128) & edge[np.minimum(points, 127)]
    values = np.where(gap, 32, points).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts))
    rolling, inside, found, owners = values, np.ones(len(values), bool), [], []
    for n in range(2, max(GRAMS) + 1):
        # A gap may stand at either end of an n-gram, never within it.
        rolling = rolling[:-1] * STEP + values[n - 1 :]
        inside = inside[:-1] & ~gap[n - 2 : len(gap) - 1] if n > 2 else inside[:-1]
        if n in GRAMS:
            at = np.flatnonzero(inside)
            found.append(((rolling[at] ^ (rolling[at] >> np.uint64(29))) * STEP >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            # An n-gram that starts in the gap before a text belongs to that text.
            owners.append(owner[np.minimum(at, len(owner) - 1)] if len(owner) else at)
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class Classifier:
    """What each n-gram adds to the log odds of "toxic", times the share it has in a text."""

    worth: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of "toxic" for each lower-case text."""
        number, total = np.zeros(len(texts)), np.zeros(len(texts))
        for rows, parts in blocks(texts):
            grams, owner = subwords(parts)
            owner = rows[owner]
            number += np.bincount(owner, minlength=len(texts))
            total += np.bincount(owner, self.worth[grams], len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -40, 40)))


def blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The texts in blocks of about ``BLOCK_CHARS``: whose parts they are, and the parts.

    A text longer than a block is cut at a space, or anywhere if a block has none.
    """
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = len(text)
            if end - start > BLOCK_CHARS:
                end = text.rfind(" ", start + 1, start + BLOCK_CHARS) + 1 or start + BLOCK_CHARS
            rows.append(row)
            parts.append(text[start:end])
            held += end - start
            if held > BLOCK_CHARS:
                yield np.array(rows), parts
                rows, parts, held = [], [], 0
            start = end
    if parts:
        yield np.array(rows), parts


def bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct n-grams and their shares, without those that few texts have."""
    every = []
    for text in texts:
        grams, counts = np.unique(subwords([text])[0], return_counts=True)
        every.append((grams, (counts / max(counts.sum(), 1)).astype(np.float32)))
    known = np.bincount(np.concatenate([g for g, _ in every]), minlength=1 << BUCKET_BITS) >= LEAST_TEXTS
    return [(g[known[g]], s[known[g]]) for g, s in every]


class Batch:
    """Some texts' bags as one list of (n-gram, text, share), in both orders."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray):
        self.toxic, sizes = toxic, [len(g) for g, _ in texts]
        grams, self.share = (np.concatenate(x) for x in zip(*texts, strict=True))
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        self.by_gram = np.argsort(grams, kind="stable").astype(np.int32)
        self.grams, counts = np.unique(grams, return_counts=True)
        self.first, self.place = np.cumsum(counts) - counts, np.searchsorted(self.grams, grams).astype(np.int32)

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        """The average vector of each text."""
        own = vectors[self.grams][self.place] * self.share[:, None]
        return np.stack([np.bincount(self.text, own[:, d], len(self.toxic)) for d in range(own.shape[1])], 1)

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """What the texts' values add up to for each n-gram, by its shares."""
        if not len(self.grams):
            return np.zeros((0, per_text.shape[1]), np.float32)
        return np.add.reduceat((per_text[self.text] * self.share[:, None])[self.by_gram], self.first)


def fit(texts: list[str], toxic: list[int], share: float | None = None, seed: int = 11) -> Classifier:
    """Train on lower-case texts by stochastic gradient descent with a rate of its own for each vector.

    ``share`` is how much of what will be scored is expected to be toxic; without it, as much as of
    ``texts``. With only one label to learn from, every text gets that label's share.
    """
    labels = np.array(toxic, bool)
    prior = labels.mean() if len(labels) else 0.0
    expected = np.clip(prior if share is None else share, 1e-3, 1 - 1e-3)
    odds = lambda p: float(np.log(p / (1 - p)))
    if not 0 < prior < 1:
        return Classifier(np.zeros(1 << BUCKET_BITS, np.float32), odds(expected))
    rng = np.random.default_rng(seed)
    order, every = rng.permutation(len(texts)), bags(texts)
    batches = [Batch([every[r] for r in rows], labels[rows]) for rows in np.array_split(order, max(1, len(order) // BATCH_TEXTS))]
    del every
    vectors, softmax, bias = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32), rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2)
    moved, turned = np.full(len(vectors), 1e-8, np.float32), np.full(softmax.shape, 1e-8, np.float32)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(batches)):
            batch = batches[k]
            average = batch.averages(vectors)
            odds_of = average @ softmax + bias
            power = np.exp(odds_of - odds_of.max(1, keepdims=True))
            error = power / power.sum(1, keepdims=True)
            error[np.arange(len(error)), batch.toxic.astype(int)] -= 1
            to_vectors, to_softmax = batch.spread((error @ softmax.T).astype(np.float32)), average.T @ error
            moved[batch.grams] += (to_vectors**2).mean(1)
            turned += to_softmax**2
            vectors[batch.grams] -= RATE * to_vectors / np.sqrt(moved[batch.grams])[:, None]
            softmax -= 0.1 * RATE * to_softmax / np.sqrt(turned)
            bias -= 0.1 * error.mean(0)
    worth = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Classifier(worth.astype(np.float32), float(bias[1] - bias[0]) + odds(expected) - odds(prior))


def learn(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> Classifier:
    """A classifier from (doc_id, text) and (doc_id, toxic) rows.

    It learns from up to ``texts`` different texts of each label, the first in hashed order, and from
    one passage of each, so the sample fits the driver whatever the tables' size. Null labels and
    texts teach nothing. A text with both labels counts for both.
    """
    # Only hashes are joined and ranked; the texts themselves are read for the chosen ones alone.
    marked = (docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
              .join(labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")), "doc_id")
              .groupBy("toxic", "hash").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy("hash"))
    marked = materialize(marked, "toxic-labels")
    share = marked.agg(F.sum(F.col("toxic") * F.col("n")) / F.sum("n")).first()[0]
    chosen = marked.withColumn("rank", rank).where(F.col("rank") <= texts).select("toxic", "hash")
    place = F.pmod("hash", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    rows = (docs.select("text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), "hash")
            .select("toxic", "hash", F.lower(F.substring("text", place, F.lit(SAMPLE_CHARS))).alias("text"))
            .groupBy("toxic", "hash").agg(F.min("text").alias("text")).orderBy("toxic", "hash").collect())
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows], share)


def with_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``, the probability from 0 to 1 that each whole text is toxic.

    A text without words, null included, gets what is expected of any text. Other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores([t or "" for t in texts.to_pylist()]))

    return docs.withColumn(name, score(F.lower(F.col(text))))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    classifier = learn(docs.where("NOT held_out"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(docs, classifier, name="score").select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))

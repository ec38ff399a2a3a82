"""Hard negatives for contrastive training, found with rotated one-bit codes.

A vector is turned by a random rotation and reduced to the signs of its components: its code, one
bit each. Beside the code stands its alignment, the cosine between the turned vector and the code.
An anchor keeps more of itself: ``PLANES`` bits for each component, so its product with a code is a
few popcounts. From these two follows an interval that holds the true product for certain: what a
vector has outside its code's direction meets what the anchor has outside it, and by
Cauchy-Schwarz their product is no larger than the product of both lengths.

The search first drops rows whose interval says that they cannot be among the wanted ones. It then
scores the remaining rows in whole numbers, so results are exact.

Rows stay where they are read. The anchors, a small share of them, are written to the job's shared
folder once, and every task reads them from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.store import open_array, write_array
from eventide.llm.vectors import finite_vectors
from eventide.session import fresh_path, materialize

PLANES = 6
#: A task compares so many rows at once with so many anchors.
ROWS_AT_ONCE = 32768
ANCHORS_AT_ONCE = 32
POSITIVES = 5
NEGATIVES = 10
#: A hard negative scores at least and at most these percentages of the positive.
BAND = (30, 90)
PAIRS = "anchor_id long, other_id long, wanted double, score double"


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    turn, upper = np.linalg.qr(np.random.Generator(np.random.PCG64(size)).normal(size=(size, size)))
    return turn * np.sign(np.diag(upper))


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class Codes:
    """One-bit codes of some vectors, each with its length and its alignment with the code."""

    def __init__(self, vectors: np.ndarray):
        self.size = vectors.shape[1]
        turned = vectors @ rotation(self.size)
        self.length = np.sqrt((vectors**2).sum(1))
        self.bits = packed_bits(turned > 0)
        # A zero vector is aligned with nothing, and its length makes every product zero.
        self.along = np.abs(turned).sum(1) / np.sqrt(self.size) / np.where(self.length > 0, self.length, 1)
        self.beside = np.sqrt(np.clip(1 - self.along**2, 0, None))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest product that each anchor (row) can have with each vector (column)."""
        turned = anchors @ rotation(self.size)
        low = turned.min(1, keepdims=True)
        step = np.maximum(turned.max(1, keepdims=True) - low, 1e-12) / ((1 << PLANES) - 1)
        levels = np.rint((turned - low) / step).astype(np.int64)
        error = np.sqrt(((turned - low - levels * step) ** 2).sum(1, keepdims=True))
        # sum(code * anchor), with code +1 or -1, is twice the sum where the bit is set, less the whole sum.
        ones = np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        weighted = np.zeros((len(anchors), len(self.bits)))
        for plane in range(PLANES):
            of_anchor = packed_bits((levels >> plane) & 1)
            for word in range(self.bits.shape[1]):
                weighted += float(1 << plane) * np.bitwise_count(of_anchor[:, word, None] & self.bits[None, :, word])
        whole = levels.sum(1, keepdims=True) * step + self.size * low
        product = (2 * (weighted * step + ones * low) - whole) / np.sqrt(self.size)
        norm = np.sqrt((anchors**2).sum(1, keepdims=True))
        # The anchor's own part beside the code, as large as the rounding of its levels allows.
        least = np.maximum(np.abs(product) - error, 0)
        beside = np.sqrt(np.clip(norm**2 - least**2, 0, None))
        slack = (self.along * error + self.beside * beside) * self.length + 1e-6 * (1 + norm * self.length)
        middle = self.along * product * self.length
        return middle - slack, middle + slack


def reach(certain: np.ndarray, lower: np.ndarray, count: int) -> np.ndarray:
    """For each row: the ``count``-th largest lower bound among certain members, or minus infinity."""
    if (certain.sum(1) < count).all():
        return np.full((len(lower), 1), -np.inf)
    return -np.partition(np.where(certain, -lower, np.inf), count - 1, axis=1)[:, count - 1 : count]


def in_reach(codes: Codes, anchors: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray, count: int) -> np.ndarray:
    """The vectors that can be among the ``count`` best of some anchor in one of its bands, by row."""
    lower, upper = codes.intervals(anchors)
    found = np.zeros(allowed.shape[1], bool)
    for low, high in zip(least.T[:, :, None], most.T[:, :, None], strict=True):
        certain = allowed & (lower >= low) & (upper <= high)
        bar = np.maximum(reach(certain, lower, count), low)
        found |= (allowed & (upper >= bar) & (lower <= high)).any(0)
    return np.flatnonzero(found)


def best_in_bands(codes: Codes, vectors: np.ndarray, ids: np.ndarray, anchors: np.ndarray, allowed: np.ndarray,
                  least: np.ndarray, most: np.ndarray, count: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its bands: the ``count`` highest-scoring allowed vectors with a score from ``least`` to ``most``.

    Both hold a row for each anchor and a column for each band, with NaN where an anchor has fewer bands. All
    bands share the intervals and the scores. Ties go to the smaller id. Yields (anchor's row, band's column,
    vectors' rows, scores).
    """
    rows = in_reach(codes, anchors, allowed, least, most, count)
    every, allowed = anchors @ vectors[rows].T, allowed[:, rows]
    for row, band in np.argwhere(~np.isnan(least)):
        near = np.flatnonzero(allowed[row] & (every[row] >= least[row, band]) & (every[row] <= most[row, band]))
        scores = every[row, near]
        if len(near) > count:
            # Everything that scores as high as the last place, before ties are settled by id.
            high = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
            near, scores = near[high], scores[high]
        order = np.lexsort((ids[rows[near]], -scores))[:count]
        yield row, band, rows[near[order]], scores[order]


def write_anchors(anchors: DataFrame) -> tuple[str, dict[int, list[str]]]:
    """Write (vec_id, label, v, wanted) rows to the shared folder; the file names by size of the vectors.

    ``wanted`` lists the scores that the anchor's pairs are measured by, or one null where there are none yet.
    """
    folder = fresh_path(anchors.sparkSession, "anchors")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.diff(batch["v"].offsets.to_numpy())
            counts = np.diff(batch["wanted"].offsets.to_numpy())
            wanted = np.full((len(counts), counts.max(initial=0)), np.nan)
            wanted[np.arange(wanted.shape[1]) < counts[:, None]] = batch["wanted"].flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
            keys = np.stack([batch[c].cast(pa.int64()).to_numpy(zero_copy_only=False) for c in ("vec_id", "label")], 1)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                data = batch["v"].take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
                name = f"{part}-{(n := n + 1)}"
                write_array(folder, f"{name}-keys", keys[rows])
                write_array(folder, f"{name}-wanted", wanted[rows])
                write_array(folder, f"{name}-vectors", data)
                yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "name": [name]})

    files: dict[int, list[str]] = {}
    for row in anchors.select("vec_id", "label", "v", "wanted").mapInArrow(write, "size int, name string").collect():
        files.setdefault(row["size"], []).append(row["name"])
    return folder, files


def search(rows: DataFrame, anchors: DataFrame, allowed: Callable[..., np.ndarray], band: Callable[..., tuple], count: int) -> DataFrame:
    """(anchor_id, other_id, wanted, score): each task's ``count`` best rows for every anchor and score it wants.

    ``allowed(labels, anchor_labels)`` compares labels, and ``band(wanted)`` gives the least and the
    largest score. An anchor never finds its own id. Only vectors of one length meet.
    """
    folder, files = write_anchors(anchors)

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(table["v"].combine_chunks().offsets.to_numpy())
        for size in np.unique(sizes):
            part = table.take(pa.array(np.flatnonzero(sizes == size)))
            ids, labels = (part[c].to_numpy().astype(np.int64) for c in ("vec_id", "label"))
            vectors = part["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), size)
            codes = Codes(vectors)
            for name in files.get(int(size), []):
                keys, scores_of, data = (open_array(folder, f"{name}-{part}") for part in ("keys", "wanted", "vectors"))
                for start in range(0, len(keys), ANCHORS_AT_ONCE):
                    some = slice(start, start + ANCHORS_AT_ONCE)
                    (own, label), wanted = np.array(keys[some]).T, np.array(scores_of[some])
                    fits = allowed(labels[None, :], label[:, None]) & (ids[None, :] != own[:, None])
                    best = [(np.full(len(near), own[row]), ids[near], np.full(len(near), wanted[row, column]), scores) for row, column, near, scores
                            in best_in_bands(codes, vectors, ids, np.array(data[some]), fits, *band(wanted), count)]
                    if best:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*best, strict=True)], ["anchor_id", "other_id", "wanted", "score"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
                yield from found(pa.Table.from_batches(held))
                held = []
        if held:
            yield from found(pa.Table.from_batches(held))

    return rows.select("vec_id", "label", "v").mapInArrow(task, PAIRS)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within ``band``.

    Both sides are (vec_id, label, v) rows whose components are whole numbers, as doubles. A score is the
    inner product with the anchor. Positives are the anchor's best ``positives`` rows of its own label;
    a negative scores between the two percentages of the positive's score, both included. Ties go to
    the smaller vec_id. Where rows share a vec_id, each takes part, but only one of them as an anchor.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    anchors = materialize(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a")).select("vec_id", "a.*"), "anchors")
    everything = lambda wanted: (np.full(wanted.shape, -np.inf), np.full(wanted.shape, np.inf))
    same = search(rows, anchors.withColumn("wanted", F.array(F.lit(None).cast("double"))), np.equal, everything, positives)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    chosen = materialize(same.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
                         .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"), "place"), "positives")
    # Positives of equal score want the same negatives, so these are searched once. An anchor meets each row once for all its positives.
    wanted = (chosen.select(F.col("anchor_id").alias("vec_id"), "positive_score").distinct()
              .groupBy("vec_id").agg(F.collect_list("positive_score").alias("wanted")).join(anchors, "vec_id"))
    # The scores are whole numbers, and so are the bounds once rounded inwards.
    within = lambda wanted: (np.ceil(band[0] * wanted / 100), np.floor(band[1] * wanted / 100))
    other = search(rows, wanted, np.not_equal, within, negatives)
    best = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "other_id")
    first = other.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    whole = lambda name: F.col(name).cast("long")
    return (chosen.join(first.withColumnRenamed("wanted", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), whole("positive_score").alias("positive_score"),
                    whole("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with a seventh of the labels moved to the next one.

    The moved labels stand for the noise of labels made by a model.
    """
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where("label IS NOT NULL")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = (finite_vectors(table.withColumn("label", label), keep=("label",))
            .withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double"))))
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))

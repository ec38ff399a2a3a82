"""Near-copies by ProbMinHash: signatures of shingles, banding and an exact check.

Every distinct shingle of a text sends arrivals of a Poisson process, each to a random
register, which keeps the earliest. All processes have the same rate, however often a shingle
stands in the text, so two texts agree in a register with the probability that the exact
check measures: the Jaccard similarity of their distinct shingles. Once every register holds an earlier
arrival than a shingle's next one, that shingle is done; most end after one or two.

Texts that agree in a whole band of registers meet in a bucket. First, its members are compared
with one leader, the member that meets most texts over all bands, which in a group of edited
copies is the text they come from. Members that the leader does not match are compared with a
leader of their own in the next round. A few rounds join large groups of copies without
expanding them into pairs.

Then every bucket that still holds texts of different classes is settled. In a small one, all
texts of different classes are compared. Members of larger mixed buckets, such as texts around
the same boilerplate, are compared if they share one of their rarest shingles: two texts whose common shingles are all among the frequent ones of either have too few
in common. This leaves out no near-copies, so two texts that meet in a bucket always end in one
class if they are near-copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bytes import mix
from eventide.llm.ngrams import tokens
from eventide.llm.store import open_array, write_array
from eventide.session import fresh_path, materialize

WORDS = 5
SIMILAR = 0.8
#: So many leaders of each bucket are tried before it is settled.
ROUNDS = 2
BANDS = 20
ROWS = 5
#: Mixed buckets of at most this many texts are compared in full, larger ones by their rarest shingles.
SMALL = 16
#: So many texts are hashed at once.
HASHED = 500
STEP = np.uint64(0xD1342543DE82EF95)
SIGNED = "doc_id long, same long, buckets array<long>, file string, start long, size int"


def shingles(words: np.ndarray) -> np.ndarray:
    """Fingerprints of every ``WORDS`` words in a row; a shorter text is one shingle."""
    width = min(WORDS, len(words))
    out = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for k in range(width):
        out = mix(out * STEP + words[k : k + len(out)])
    return out


def signature(elements: np.ndarray, registers: int) -> np.ndarray:
    """The element that reaches each register first."""
    best, holder = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    times, state = np.zeros(len(elements)), elements
    while len(elements):
        state = mix(state + STEP)
        times = times - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52))
        register = (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, register, times)
        won = best[register] == times
        holder[register[won]] = elements[won]
        active = times < best.max()
        elements, times, state = elements[active], times[active], state[active]
    return holder


def buckets(holder: np.ndarray) -> np.ndarray:
    """One number for each band of registers."""
    out = np.arange(BANDS, dtype=np.uint64)
    for column in holder.reshape(BANDS, ROWS).T:
        out = mix(out * STEP + column)
    return out.view(np.int64)


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; only ``HASHED`` texts are held hashed at a time."""
    for first in range(0, len(column), HASHED):
        hashes, sizes = tokens(column.slice(first, HASHED))
        for end, size in zip(np.cumsum(sizes), sizes, strict=True):
            yield hashes[end - size : end - 1]


def signed(docs: DataFrame, folder: str) -> DataFrame:
    """Fingerprint, buckets and shingle set of each text; the sets lie in ``folder``, by file and offset."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sets, start, file = [], [], 0, uuid.uuid4().hex
            for words in text_words(batch["text"]):
                if not len(words):
                    rows.append((None, None, None, 0, 0))
                    continue
                distinct = np.unique(shingles(words))
                same = mix(words + np.arange(len(words), dtype=np.uint64) * STEP).sum(dtype=np.uint64)
                rows.append((int(same.view(np.int64)), buckets(signature(distinct, BANDS * ROWS)), file, start, len(distinct)))
                # The upper half of a fingerprint tells the shingles of two texts apart.
                sets.append((distinct >> np.uint64(32)).astype(np.uint32))
                start += len(distinct)
            write_array(folder, file, np.concatenate(sets) if sets else np.zeros(0, np.uint32))
            same, keys, files, starts, lengths = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(same, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(files, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int32())], ["doc_id", "same", "buckets", "file", "start", "size"])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNED)


def similar(pairs: DataFrame, folder: str, least: float) -> DataFrame:
    """The (node, leader) pairs whose shingle sets have a Jaccard similarity of ``least`` or more."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Files stay mapped for this task only: workers live on, and mapped pages count as theirs.
        shingle_file = lru_cache(maxsize=1024)(partial(open_array, folder))
        for batch in batches:
            keep = []
            for row in batch.select(["a", "b"]).to_pylist():
                small, large = sorted((row["a"]["size"], row["b"]["size"]))
                if small >= least * large:
                    a, b = (shingle_file(x["file"])[x["start"] : x["start"] + x["size"]] for x in (row["a"], row["b"]))
                    both = len(np.intersect1d(a, b, assume_unique=False))
                    keep.append(both >= least * (small + large - both))
                else:
                    keep.append(False)
            yield batch.select(["node", "leader"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(check, "node long, leader long")


def spread(table: DataFrame) -> DataFrame:
    """A table to join by sorting both sides.

    All tables here grow with the texts. Sent whole to every machine instead, each would pass through the
    driver's memory first.
    """
    return table.hint("merge")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the smallest node that links lead to.

    Each pass moves links towards smaller nodes, first those of larger neighbours, then those
    of smaller ones, so that chains shrink by a constant factor. It ends when nothing moves.
    """
    edges, before = materialize(links.select(F.greatest("node", "leader").alias("u"), F.least("node", "leader").alias("v")).distinct(), "edges"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(spread(lowest), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        near = edges.join(spread(lowest), "u")
        edges = materialize(near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(near.select("u", F.col("m").alias("v")))
                            .where("u <> v").distinct(), "edges")


def mixed(groups: DataFrame) -> DataFrame:
    """The rows of each ``key`` with more than one ``root``.

    Adds ``outside``, whether a row is outside the largest class of its key, and ``members``, the key's rows.
    """
    classes = groups.groupBy("key", "root").agg(F.count("*").alias("n"))
    largest = classes.groupBy("key").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("members")).where("members > top.n")
    return groups.join(spread(largest), "key").withColumn("outside", F.col("root") != F.col("top.root")).drop("top")


def across(groups: DataFrame, least: float) -> DataFrame:
    """(node, leader) for texts of different classes that share a key and may be near-copies by it.

    ``place`` says how many shingles a text has from the key on, in an order common to all
    texts: near-copies of ``size`` a and b share least / (1 + least) * (a + b) or more, none of
    them before the first common key. Two members of a key's largest class never meet, so a
    large group of copies costs little.
    """
    share = least / (1 + least)
    # The smaller text of a pair has to pass this by itself.
    first = groups.where(F.col("place") + 1e-6 >= 2 * share * F.col("size")).select("key", "node", "root", "outside", "place", "size")
    second = groups.select("key", F.col("node").alias("leader"), F.col("root").alias("other"), F.col("outside").alias("far"),
                           F.col("place").alias("there"), F.col("size").alias("length"))
    close = (F.col("root") != F.col("other")) & (F.least("place", "there") + 1e-6 >= share * (F.col("size") + F.col("length")))

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.withColumnRenamed("key", "same_key").join(spread(b), (F.col("same_key") == F.col("key")) & close)

    pairs = met(first.where("outside"), second).unionByName(met(first.where("NOT outside"), second.where("far")))
    return pairs.select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")).distinct()


def rare_shingles(texts: DataFrame, folder: str, least: float) -> DataFrame:
    """(key, node, size, place): the rarest shingles of each text, one of which any two near-copies share.

    Near-copies have at least ``least`` of either text's shingles in common. The rarest common
    one is followed by all others in both texts, so it stands that far from the frequent end.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_file = lru_cache(maxsize=1024)(partial(open_array, folder))
        for batch in batches:
            for row in batch.to_pylist():
                at = row["at"]
                keys = np.unique(shingle_file(at["file"])[at["start"] : at["start"] + at["size"]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), row["node"])), pa.array(np.full(len(keys), at["size"], np.int32))], ["key", "node", "size"])

    every = texts.select("node", "at").mapInArrow(read, "key long, node long, size int")
    counts = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "key"))
    return every.join(spread(counts), "key").withColumn("place", place).where(F.col("place") + 1e-6 >= least * F.col("size")).drop("n")


def near_copies(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """(doc_id, class_id) for each row of ``docs``: the smallest doc_id among its near-copies.

    Texts are near-copies if ``least`` of their distinct five-word shingles are common to both,
    or if a chain of such texts joins them. Case of A to Z and white space do not count.
    Texts with the same words share one signature. A text without words, null included, is in
    a class of its own. Rows that repeat a doc_id each get a row.
    """
    folder = fresh_path(docs.sparkSession, "shingles")
    rows = materialize(signed(docs, folder), "signatures")
    texts = rows.where("same IS NOT NULL").groupBy(F.col("same").alias("node")).agg(
        F.min(F.struct("buckets", "file", "start", "size")).alias("t"))
    where = materialize(texts.select("node", "t.*"), "texts")
    members = where.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    left = members.join(spread(shared), "bucket")
    left = met = materialize(left.join(spread(left.groupBy("node").agg(F.sum("n").alias("met"))), "node").select("bucket", "node", "met"), "members")
    where = where.select("node", F.struct("file", "start", "size").alias("at"))

    def matches(pairs: DataFrame) -> DataFrame:
        placed = (pairs.join(spread(where.select(F.col("node").alias("leader"), F.col("at").alias("b"))), "leader")
                  .join(spread(where.select("node", F.col("at").alias("a"))), "node"))
        return materialize(similar(placed, folder, least), "links")

    # An empty range needs no Python workers, which an empty list would start on every machine.
    links = rows.sparkSession.range(0).select(F.col("id").alias("node"), F.col("id").alias("leader"))
    for turn in range(ROUNDS):
        if turn:
            left = materialize(pairs.join(spread(found), ["node", "leader"], "left_anti").select("bucket", "node", "met"), "members")
        leaders = left.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("top"), F.count("*").alias("n")).where("n > 1").select("bucket", F.col("top.node").alias("leader"))
        pairs = left.join(spread(leaders), "bucket").where("node <> leader")
        found = matches(pairs.select("node", "leader").distinct())
        if found.isEmpty():
            break
        links = links.unionByName(found)
    roots = where.join(spread(components(links)), "node", "left").select("node", "at", F.coalesce("root", "node").alias("root"))
    size = F.col("at.size")
    buckets_left = materialize(mixed(met.join(spread(roots), "node").select(F.col("bucket").alias("key"), "node", "root", size.alias("size"), size.alias("place"))), "mixed")
    links = links.unionByName(matches(across(buckets_left.where(F.col("members") <= SMALL), least)))
    crowded = materialize(buckets_left.where(F.col("members") > SMALL).select("node", "root").distinct().join(spread(where), "node"), "crowded")
    if not crowded.isEmpty():
        rare = rare_shingles(crowded, folder, least).join(spread(crowded.select("node", "root")), "node")
        links = links.unionByName(matches(across(materialize(mixed(materialize(rare, "rare-shingles")), "mixed"), least)))
    named = rows.select("doc_id", "same").join(spread(components(links).withColumnRenamed("node", "same")), "same", "left").withColumn("root", F.coalesce("root", "same"))
    classes = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(spread(classes), "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Removal of long passages that stand earlier in the corpus, with an index of sampled suffixes.

A passage is ``LENGTH`` bytes. Which suffixes of a text enter the index follows from the text
itself: among the fingerprints of the short strings in a passage, the least is its *anchor*.
Neighbouring passages mostly share an anchor, and each such run of passages gives one suffix
to the index, in the order of its fingerprint. Equal passages have equal anchors wherever
they stand, so none is missed.

1. Every task sorts the suffixes of the texts it reads into an array. In each shard of the
   anchor range, these arrays join a family of levels: a new array is merged with levels
   no larger than itself, so sizes grow geometrically, and each merge finds the runs that
   stand in both and keeps the earlier place.
2. A run that stands earlier as a whole needs nothing more. Where only its anchor is shared,
   its passages are compared one by one, through a second family of the same kind.
3. Texts are read once more, and every byte that a repeated passage covers goes.

The levels' repeated entries lie in the shared folder, where workers map them. Neither texts
nor pairs of places are shuffled, and a passage is sent once by each task however often it
repeats. Strings are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes import Hashed, mix, text_blocks
from eventide.llm.store import OpenArrays, lookup, shard_bits, shard_slices, write_array
from eventide.session import fresh_path

LENGTH = 100
ANCHOR = 40
#: A task sends its suffixes on once it holds so many, and reads texts in blocks of this size.
HELD = 500_000
BLOCK_BYTES = 256 << 10
#: So much input makes one shard of the index.
SHARD_BYTES = 8 << 20
COLUMNS = {"anchor": np.uint64, "run": np.uint64, "doc": np.int64, "place": np.int64, "many": np.uint8}
SCHEMA = "shard int, " + ", ".join(f"{name} binary" for name in COLUMNS)


class Suffixes(dict):
    """Columns of one suffix array: anchor, run fingerprint, document, place in it, and whether
    the run stands more than once. Sorted by run, each run with its earliest place."""

    @classmethod
    def of(cls, **columns: np.ndarray) -> Suffixes:
        return cls({k: columns[k].astype(t, copy=False) for k, t in COLUMNS.items()})

    def __len__(self) -> int:
        return len(self["run"])

    def take(self, rows) -> Suffixes:
        return Suffixes({k: v[rows] for k, v in self.items()})

    def merge(self, other: Suffixes) -> Suffixes:
        return Suffixes({k: np.concatenate([v, other[k]]) for k, v in self.items()}).distinct()

    def distinct(self) -> Suffixes:
        """Sort by run; of the places of a run keep the earliest, and mark it if another differs."""
        if not dict.get(self, "run", np.zeros(0)).size:
            return self
        rows = self.take(np.argsort(self["run"]))
        new = np.concatenate([[True], rows["run"][1:] != rows["run"][:-1]])
        starts = np.flatnonzero(new)
        if len(starts) == len(new):
            return rows
        group = np.cumsum(new) - 1
        shared = np.flatnonzero(np.bincount(group)[group] > 1)
        order = shared[np.lexsort((rows["place"][shared], rows["doc"][shared], group[shared]))]
        heads = order[np.concatenate([[True], group[order][1:] != group[order][:-1]])]
        tails = order[np.concatenate([group[order][1:] != group[order][:-1], [True]])]
        differ = (rows["doc"][heads] != rows["doc"][tails]) | (rows["place"][heads] != rows["place"][tails])
        many = np.maximum.reduceat(rows["many"], starts)
        many[group[heads]] |= differ.astype(np.uint8)
        first = starts.copy()
        first[group[heads]] = heads
        return rows.take(first) | {"many": many}

    def __or__(self, other: dict) -> Suffixes:
        return Suffixes({**self, **other})


class Levels:
    """A family of suffix arrays of geometrically growing size."""

    def __init__(self):
        self.levels: list[Suffixes] = []

    def add(self, new: Suffixes) -> None:
        while self.levels and len(self.levels[-1]) <= len(new):
            new = new.merge(self.levels.pop())
        self.levels.append(new)

    def whole(self) -> Suffixes:
        while len(self.levels) > 1:
            self.levels.append(self.levels.pop().merge(self.levels.pop()))
        return self.levels[0]


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours, by their first."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


class Runs:
    """The passages of consecutive texts, in runs that share an anchor and a text."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.hashed = Hashed(data)
        short = self.hashed.windows(ANCHOR)
        anchors = least(short, LENGTH - ANCHOR + 1) if len(data) >= LENGTH else np.zeros(0, np.uint64)
        # A run ends with its text, and where the next passage no longer holds the anchor that this one begins with.
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (short[: len(anchors)] == anchors)[:-1]
        new[ends[ends < len(anchors)]] = True
        at = np.flatnonzero(new)
        row = np.searchsorted(ends, at, "right") - 1
        # Passages that would run on into the next text are left out.
        count = np.minimum(np.append(at[1:], len(anchors)), ends[row + 1] - LENGTH + 1) - at
        self.first, self.row, self.count = at[count > 0], row[count > 0], count[count > 0]
        # Least fingerprints are small numbers: mixed again, they spread over all shards.
        self.anchor = mix(anchors[self.first])
        self.place = self.first - ends[self.row]
        self.run = self.hashed.of(self.first, self.first + self.count - 1 + LENGTH)

    def passages(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For some of the runs: the start of each of their passages, and the run that it is in."""
        counts = self.count[runs]
        owner = np.repeat(runs, counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.first[owner] + within, owner


class Index:
    """Looks up runs or passages among those that stand more than once."""

    def __init__(self, folder: str, kind: str, bits: int):
        self.kind, self.bits, self.open = kind, bits, OpenArrays(folder)

    def array(self, shard: int, name: str) -> np.ndarray:
        return self.open[f"{self.kind}-{name}-{shard}"]

    def earlier(self, anchor: np.ndarray, run: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which entries stand earlier as a whole, and which runs share their anchor with a different run."""
        shared, first_doc, first_place = np.zeros(len(run), bool), doc.copy(), place.copy()
        order = np.argsort(anchor)
        for shard, a, b in shard_slices(anchor[order], self.bits):
            rows = order[a:b]
            at = lookup(self.array(shard, "run"), run[rows])
            found = at >= 0
            if found.any():
                first_doc[rows[found]], first_place[rows[found]] = self.array(shard, "doc")[at[found]], self.array(shard, "place")[at[found]]
            if self.kind == "runs":  # A single passage is its own anchor.
                shared[rows] = lookup(self.array(shard, "anchor"), anchor[rows]) >= 0
        before = (first_doc < doc) | ((first_doc == doc) & (first_place < place))
        return before, shared & ~before


#: The two kinds of one job; an index of an earlier job is unmapped when the next one starts.
@lru_cache(maxsize=2)
def index(folder: str, kind: str, bits: int) -> Index:
    return Index(folder, kind, bits)


def gather(suffixes: Callable[[np.ndarray, Runs], dict], bits: int):
    """A task's work: sort the suffixes of its texts and send each shard its part."""

    def rows(new: Suffixes) -> Iterator[pa.RecordBatch]:
        order = np.argsort(new["anchor"])
        for shard, a, b in shard_slices(new["anchor"][order], bits):
            part = new.take(order[a:b]).distinct()
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *(pa.array([part[k].tobytes()]) for k in COLUMNS)], ["shard", *COLUMNS])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Suffixes] = []
        for batch in batches:
            docs = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, data, ends in text_blocks(batch["text"], BLOCK_BYTES):
                held.append(Suffixes.of(**suffixes(docs[first : first + len(ends) - 1], Runs(data, ends))))
                if sum(map(len, held)) > HELD:
                    yield from rows(joined(held))
        if held:
            yield from rows(joined(held))

    return task


def joined(parts: list[Suffixes]) -> Suffixes:
    """One array of all parts, column by column; the list is emptied to free its memory."""
    whole = Suffixes({k: np.concatenate([p.pop(k) for p in parts]) for k in COLUMNS})
    parts.clear()
    return whole


def levels_writer(folder: str, kind: str) -> Callable[[pa.Table], pa.Table]:
    """A shard's work: add one task's array after the other to the levels, and write what repeats."""

    def write(table: pa.Table) -> pa.Table:
        levels, shard = Levels(), table["shard"][0].as_py()
        for batch in table.select(list(COLUMNS)).to_pylist():
            levels.add(Suffixes({k: np.frombuffer(batch[k], t) for k, t in COLUMNS.items()}))
        every = levels.whole()
        repeated = every.take(every["many"] > 0)
        for name in ("run", "doc", "place"):
            write_array(folder, f"{kind}-{name}-{shard}", repeated[name])
        if kind == "runs":
            anchors = np.sort(every["anchor"])
            write_array(folder, f"{kind}-anchor-{shard}", np.unique(anchors[1:][anchors[1:] == anchors[:-1]]))
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(every)]})

    return write


def build_index(docs: DataFrame) -> tuple[str, int]:
    """Index every repeated run and passage of (doc_id, text) rows; the folder and its shard bits."""
    folder, bits = fresh_path(docs.sparkSession, "repeats"), shard_bits(docs, SHARD_BYTES)

    def whole_runs(docs_of: np.ndarray, runs: Runs) -> dict:
        return {"anchor": runs.anchor, "run": runs.run, "doc": docs_of[runs.row], "place": runs.place, "many": np.zeros(len(runs.run))}

    def single_passages(docs_of: np.ndarray, runs: Runs) -> dict:
        _, shared = index(folder, "runs", bits).earlier(runs.anchor, runs.run, docs_of[runs.row], runs.place)
        starts, owner = runs.passages(np.flatnonzero(shared))
        own = runs.hashed.of(starts, starts + LENGTH)
        return {"anchor": own, "run": own, "doc": docs_of[runs.row[owner]], "place": runs.place[owner] + starts - runs.first[owner], "many": np.zeros(len(own))}

    # Every shard gets an empty array of suffixes, so that even one without texts has its files.
    empty = docs.sparkSession.range(1 << bits).select(F.col("id").cast("int").alias("shard"), *(F.lit(b"").alias(name) for name in COLUMNS))
    for kind, suffixes in (("runs", whole_runs), ("passages", single_passages)):
        rows = docs.mapInArrow(gather(suffixes, bits), SCHEMA).unionByName(empty)
        rows.groupBy("shard").applyInArrow(levels_writer(folder, kind), "shard int, n long").agg(F.sum("n")).collect()
    return folder, bits


def removed_bytes(docs_of: np.ndarray, data: np.ndarray, ends: np.ndarray, folder: str, bits: int) -> np.ndarray:
    """Which bytes of the texts a passage covers that also starts earlier."""
    runs = Runs(data, ends)
    doc = docs_of[runs.row]
    whole, shared = index(folder, "runs", bits).earlier(runs.anchor, runs.run, doc, runs.place)
    starts, owner = runs.passages(np.flatnonzero(shared))
    own = runs.hashed.of(starts, starts + LENGTH)
    single, _ = index(folder, "passages", bits).earlier(own, own, doc[owner], runs.place[owner] + starts - runs.first[owner])
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, np.concatenate([runs.first[whole], starts[single]]), 1)
    np.add.at(edges, np.concatenate([runs.first[whole] + runs.count[whole] - 1, starts[single]]) + LENGTH, -1)
    return np.cumsum(edges[:-1]) > 0


def with_repeats(docs: DataFrame, name: str = "repeats", kept_text: bool = False) -> DataFrame:
    """Add the struct ``name``: what is left of each whole text once repeated passages are gone.

    A byte goes if a string of 100 bytes that covers it also starts earlier: in a row of
    smaller doc_id, or before in the same text. Null texts count as empty and null doc_ids
    as the smallest. Rows that repeat a doc_id count as one document; of an exactly repeated
    row both are kept. The struct holds n_bytes, n_removed, n_spans (maximal removed runs)
    and kept_sha256, or with ``kept_text`` the text itself, from which a character goes only
    if all its bytes do.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text")
    folder, bits = build_index(keyed)
    last = "kept string" if kept_text else "kept_sha256 string"

    @F.arrow_udf(f"struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, {last}>")
    def clean(ids: pa.Array, texts: pa.Array) -> pa.Array:
        docs_of, rows = ids.to_numpy(zero_copy_only=False), []
        for first, data, ends in text_blocks(texts, BLOCK_BYTES):
            gone = removed_bytes(docs_of[first : first + len(ends) - 1], data, ends, folder, bits)
            if kept_text:
                # A character is its first byte and the continuation bytes (10xxxxxx) after it.
                heads = np.flatnonzero((data & 0xC0) != 0x80)
                whole = np.logical_and.reduceat(gone, heads) if len(heads) else gone
                gone = np.repeat(whole, np.diff(np.concatenate([heads, [len(data)]]))) if len(heads) else gone
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[ends[ends < len(data)]] = gone[ends[ends < len(data)]]
            # How many removed bytes, and how many beginnings of removed runs, stand before each text.
            removed, spans = (np.searchsorted(np.flatnonzero(marks), ends) for marks in (gone, begins))
            left, cuts = data[~gone], ends - removed
            for size, n, runs, a, b in zip(*(np.diff(c).tolist() for c in (ends, removed, spans)), cuts[:-1], cuts[1:], strict=True):
                kept = left[a:b].tobytes()
                rows.append((size, n, runs, kept.decode() if kept_text else hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          ["n_bytes", "n_removed", "n_spans", last.split()[0]])

    # So marked, the texts are cleaned once even if a filter reads the result.
    clean = clean.asNondeterministic()
    return docs.withColumn(name, clean(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), F.col("text")))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are removed."""
    return with_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "repeats.*")

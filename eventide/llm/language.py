"""Language identification by cross-parsing against suffix automata.

For each language, a suffix automaton recognises every substring of a sample of its text.
A text is then parsed greedily into the longest phrases each automaton knows: the language
whose sample needs the fewest phrases, normalised by the sample's length, wins.

All blocks of a batch take each step together, so one array lookup moves thousands of
parses by one byte. A parse starts anew every ``BLOCK`` bytes, which adds at most one phrase
to each block in every language.

Each automaton is built once, by a task of its own, and written to the job's shared folder.
Workers map it from there, so that all workers of a machine share one copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bytes import text_blocks
from eventide.llm.store import open_array, write_array
from eventide.session import fresh_path

#: The sample a language is learned from: so many passages, of so many characters at most.
SAMPLE_PASSAGES = 300
PASSAGE_CHARS = 150
BLOCK = 256
UNKNOWN = "und"
LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = new
            at = link[at]
        if at >= 0:
            target = follow[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                clone = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = clone
                while at >= 0 and follow[at].get(byte) == target:
                    follow[at][byte] = clone
                    at = link[at]
        last = new
    return follow


class CrossParser:
    """Counts the phrases that texts need in each language's automaton."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        texts = {k: " ".join(bytes(b if b in LETTERS or b > 127 else 32 for b in samples[k].encode()).decode(errors="replace").split()).encode() for k in self.names}
        seen = sorted(set(b"".join(texts.values())) - {32})
        # Codes: 0 pads, 1 is a gap between words, 2 a byte that no sample has.
        self.code = np.full(256, 2, np.int32)
        self.code[[b for b in range(128) if b not in LETTERS]] = 1
        self.code[seen] = np.arange(3, 3 + len(seen))
        self.width = 3 + len(seen)
        self.texts = [texts[k] for k in self.names]
        self.weights = np.array([math.log2(len(text) + 2) for text in self.texts])

    @cached_property
    def tables(self) -> list[np.ndarray]:
        """The table of each language, in the order of ``names``."""
        return [self.table(text) for text in self.texts]

    def table(self, text: bytes) -> np.ndarray:
        """For state and code: the next state, times two, plus one where a new phrase begins."""
        follow = suffix_automaton(text)
        steps = np.full((len(follow), self.width), -1, np.int32)
        for state, edges in enumerate(follow):
            for byte, to in edges.items():
                steps[state, self.code[byte]] = to
        first = np.maximum(steps[0], 0)
        steps = np.where(steps >= 0, steps * self.width * 2, first * self.width * 2 + 1).astype(np.int32)
        steps[:, 0] = np.arange(len(follow)) * self.width * 2
        return steps.ravel()

    def phrases(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Phrases per text (rows) and language (columns)."""
        codes = self.code[data]
        row = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))
        gap = codes == 1
        keep = ~(gap[1:] & gap[:-1] & (row[1:] == row[:-1])) if len(codes) else gap
        keep = np.concatenate([[True], keep]) if len(codes) else keep
        codes, sizes = codes[keep], np.bincount(row[keep], minlength=len(ends) - 1)
        blocks = -(-sizes // BLOCK)
        starts = np.concatenate([[0], np.cumsum(blocks)])
        padded = np.zeros(starts[-1] * BLOCK, np.int32)
        shift = np.repeat(starts[:-1] * BLOCK - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        padded[np.arange(len(codes)) + shift] = codes
        lanes = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        out = np.zeros((len(sizes), len(self.names)))
        owner = np.repeat(np.arange(len(sizes)), blocks)
        for k, table in enumerate(self.tables):
            state, count = np.zeros(lanes.shape[1], np.int32), np.ones(lanes.shape[1], np.int32)
            for codes_now in lanes:
                step = table[state + codes_now]
                count += step & 1
                state = step >> 1
            out[:, k] = np.bincount(owner, count, len(sizes))
        return out

    def best(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning language of each row, and its lead over the next, from 0 to 1."""
        cost = phrases * self.weights
        order = np.argsort(cost, axis=1, kind="stable")
        first = np.take_along_axis(cost, order[:, :1], 1)[:, 0]
        second = np.take_along_axis(cost, order[:, 1:2], 1)[:, 0] if len(self.names) > 1 else np.full(len(cost), np.inf)
        lead = np.where(second > 0, 1 - first / np.maximum(second, 1e-9), 0.0)
        return order[:, 0], np.clip(lead, 0, 1)


def write_tables(spark: SparkSession, samples: dict[str, str]) -> str:
    """Build the table of each language in a task of its own; returns the folder they lie in."""
    folder = fresh_path(spark, "language-tables")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = CrossParser(samples)
            for k in batch["id"].to_pylist():
                write_array(folder, str(k), model.table(model.texts[k]))
            yield batch

    spark.range(0, len(samples), 1, len(samples)).mapInArrow(build, "id long").collect()
    return folder


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, str], ...], folder: str) -> CrossParser:
    """A parser with the tables that ``write_tables`` laid down."""
    model = CrossParser(dict(samples))
    model.tables = [open_array(folder, str(k)) for k in range(len(model.names))]
    return model


def learn_samples(labelled: DataFrame, passages: int = SAMPLE_PASSAGES) -> dict[str, str]:
    """For each ``lang``, up to ``passages`` short passages from different texts in hashed order.

    Copies of a text count once, so they leave room for others. The sample is bounded, so it fits the driver whatever the table's size. Rows with no
    label or no letter teach nothing.
    """
    place = F.pmod(F.col("_hash"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    rows = (labelled.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
            .select("lang", "text", F.xxhash64("text").alias("_hash"))
            .select("lang", "_hash", F.lower(F.substring(F.col("text"), place, F.lit(PASSAGE_CHARS))).alias("passage")).distinct()
            .withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_hash", "passage")))
            .where(F.col("_rank") <= passages).orderBy("lang", "_rank").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["passage"])
    return {lang: " ".join(texts) for lang, texts in samples.items()}


def with_language(docs: DataFrame, samples: dict[str, str], text: str = "text", name: str = "language") -> DataFrame:
    """Add the struct ``name`` (lang_pred, score) for each whole text.

    A null text, one without a letter, and any text when there are no samples get ``und``
    with score 0. The score is how much cheaper the winner parses than the runner-up.
    Languages that tie are taken in code-point order.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not samples:
        return docs.withColumn(name, nothing)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))
    folder = write_tables(docs.sparkSession, samples)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        model = parser(shared.value, folder)
        langs, scores = [pa.array([], pa.string())], [np.zeros(0)]
        for _, data, ends in text_blocks(texts):
            winner, lead = model.best(model.phrases(data, ends))
            langs.append(pa.array(np.array(model.names, object)[winner], pa.string()))
            scores.append(lead)
        return pa.StructArray.from_arrays([pa.concat_arrays(langs), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    # So marked, the texts are parsed once even if a filter reads the result.
    identify = identify.asNondeterministic()
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(name, F.when(has_letter, identify(F.lower(F.col(text)))).otherwise(nothing))


def held_out(docs: DataFrame) -> DataFrame:
    """Mark the quarter of the documents that nothing is learned from."""
    return docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = held_out(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    samples = learn_samples(docs.where("NOT held_out"))
    return (with_language(docs.select("doc_id", "held_out", "text"), samples)
            .select("doc_id", "held_out", "language.lang_pred", "language.score"))

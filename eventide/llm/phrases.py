"""Phrases whose words stand together far more often than apart, grown best-first.

Phrases form a tree: below each stand those that go on with one more word. A phrase is never more
frequent than its beginning or its end, and its score falls with the counts of its first and last word. So
the counts of one level bound the scores of all phrases below, and a branch that cannot reach the
score of the phrases already found is never counted.

1. Words are counted per language. Frequent ones get numbers, and texts are written as numbers.
2. Pairs are counted. Those that no longer phrase can replace set a first bar for each language: the
   score of its last place in the result. Other phrases only matter if they reach the bar.
3. Each further pass over the numbers counts what may still reach the bar, and how often the phrases
   that did go on with the same word. This settles which of them a longer phrase replaces, and raises the bar.

Tasks add up what they read before anything is shuffled. The levels' sorted arrays lie in the job's
shared folder, where workers map them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bytes import Hashed, mix, text_blocks
from eventide.llm.ngrams import FOLDED, Tally, merged
from eventide.llm.store import OpenArrays, lookup, shard_bits, write_array
from eventide.session import fresh_path, materialize

LEAST_COUNT = 30
LONGEST = 4
BEST = 2000
#: A phrase gives way to a longer one that has this share (in percent) of its occurrences.
REPLACED = 80
SCALE = 2_000_000
NO_LANGUAGE = "und"
PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
GAP = PIECE_END | np.isin(np.arange(256), [0x20, 0x09])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A task sends its counts on once it holds so many distinct items.
HELD = 2_000_000
GROWN, AFTER, BEFORE = range(3)


class Words:
    """The words of some texts in order: their fingerprints by language, and where pieces begin."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, languages: np.ndarray):
        word = ~GAP[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        # A word never runs on into the next text.
        edges = ends[(ends > 0) & (ends < len(data))]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        self.data, self.starts, self.stops = data, np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(ends, self.starts, "right") - 1
        self.keys = mix(Hashed(data, FOLDED).of(self.starts, self.stops) + languages[self.text])
        pieces = np.concatenate([[0], np.cumsum(PIECE_END[data])])
        self.opens = np.ones(len(self.starts), bool)
        self.opens[1:] = (pieces[self.starts[1:]] != pieces[self.stops[:-1]]) | (self.text[1:] != self.text[:-1])

    def spelled(self, which: np.ndarray) -> pa.Array:
        """Some of the words in lower case."""
        sizes = self.stops[which] - self.starts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[which] - ends[:-1], sizes)
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(LOWER[self.data[at]])]).cast(pa.string())


def language_keys(languages: list[str]) -> np.ndarray:
    """A fingerprint of each language's name, other than that of a word spelled like it.

    Both are added up: with equal ones, the word ``es`` in ``en`` would count as the word ``en`` in ``es``.
    """
    names = pa.array(languages, pa.string())
    return np.concatenate([mix(Hashed(data).of(ends[:-1], ends[1:])) for _, data, ends in text_blocks(names)] or [np.zeros(0, np.uint64)])


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words]]:
    for batch in batches:
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        known = list(dict.fromkeys(languages))
        names = dict(zip(known, language_keys(known), strict=True))
        keys = np.array([names[x] for x in languages], np.uint64)
        for first, data, ends in text_blocks(batch["text"]):
            rows = slice(first, first + len(ends) - 1)
            yield languages[rows], Words(data, ends, keys[rows])


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, key, n) for every word of (lang, text) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, words in word_blocks(batches):
            keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages[words.text[first]], pa.string()), words.spelled(first), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                ["lang", "word", "key", "n"])

    return texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word").agg(F.min("key").alias("key"), F.sum("n").alias("n"))


@lru_cache(maxsize=1)
def open_arrays(folder: str) -> OpenArrays:
    return OpenArrays(folder)


class Level:
    """The numbered phrases of one length, found by item: the number of a phrase's beginning and that of its last word.

    A word's item is its fingerprint. ``cuts`` has the first item of each shard, ``starts`` the first number.
    """

    def __init__(self, folder: str, name: str, cuts: np.ndarray, starts: np.ndarray):
        self.folder, self.name, self.cuts, self.starts = folder, name, cuts, starts

    def slices(self, items: np.ndarray) -> list[tuple[int, int, int]]:
        """(shard, start, end) of each shard that has some of the ascending items."""
        at = np.concatenate([np.searchsorted(items, self.cuts), [len(items)]])
        return [(s, a, b) for s, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a]

    def find(self, items: np.ndarray, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
        """The number of each item plus one, or 0 if it has none, and its values in the named arrays."""
        distinct, place = np.unique(items, return_inverse=True)
        numbers, values = np.zeros(len(distinct), np.int64), [np.zeros(len(distinct), np.int64) for _ in names]
        for shard, a, b in self.slices(distinct):
            if self.starts[shard + 1] > self.starts[shard]:
                arrays = open_arrays(self.folder)
                at = lookup(arrays[f"{self.name}-item-{shard}"], distinct[a:b])
                known = np.flatnonzero(at >= 0)
                numbers[a + known] = at[known] + self.starts[shard] + 1
                for value, name in zip(values, names, strict=True):
                    value[a + known] = arrays[f"{self.name}-{name}-{shard}"][at[known]]
        return numbers[place], [v[place] for v in values]

    def next_cuts(self) -> np.ndarray:
        """Where the shards of the next level begin: each has the phrases that begin with one of this level's shards."""
        return self.starts[:-1].astype(np.uint64) << np.uint64(32)


def numbered(rows: DataFrame, shards: int) -> tuple[DataFrame, np.ndarray]:
    """Add ``number`` to (shard, item) rows, in the order of both, and the first number of each shard."""
    sizes = np.zeros(shards, np.int64)
    for row in rows.groupBy("shard").count().collect():
        sizes[row["shard"]] = row["count"]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if starts[-1] >= 1 << 31:
        raise ValueError("more frequent phrases than can be numbered; raise the least count")
    first = rows.sparkSession.createDataFrame([(s, int(n)) for s, n in enumerate(starts[:-1]) if sizes[s]], "shard int, first long")
    place = F.row_number().over(Window.partitionBy("shard").orderBy("item")) - 1
    return rows.withColumn("_place", place).join(F.broadcast(first), "shard").withColumn("number", F.col("first") + F.col("_place")).drop("_place", "first"), starts


def write_level(rows: DataFrame, folder: str, name: str, values: list[str]) -> None:
    """Write the items and ``values`` of numbered rows as one sorted array for each shard."""

    def write(table: pa.Table) -> pa.Table:
        order = np.argsort(table["item"].to_numpy().view(np.uint64))
        for column in ("item", *values):
            array = table[column].to_numpy()[order]
            write_array(folder, f"{name}-{column}-{table['shard'][0]}", array.view(np.uint64) if column == "item" else array)
        return pa.table({"n": [len(order)]})

    rows.select("shard", "item", *values).groupBy("shard").applyInArrow(write, "n long").agg(F.sum("n")).collect()


def coded_texts(texts: DataFrame, level: Level) -> DataFrame:
    """The texts as numbers of words plus one; a 0 stands between pieces and in place of rare words."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in word_blocks(batches):
            numbers = level.find(words.keys)[0]
            at = np.arange(len(numbers)) + np.cumsum(words.opens)
            codes = np.zeros(at[-1] + 1 if len(at) else 0, np.uint32)
            codes[at] = numbers
            keep = codes > 0
            keep[1:] |= codes[:-1] > 0
            yield pa.RecordBatch.from_arrays([pa.array([codes[keep].tobytes()], pa.binary())], ["codes"])

    return texts.mapInArrow(code, "codes binary")


def count_next(coded: DataFrame, levels: list[Level]) -> DataFrame:
    """Count phrases one word longer than those of the last level: (kind, shard, item, n).

    GROWN rows are the phrases that may matter, by what bounds their count. AFTER and BEFORE rows tell
    for each ``open`` phrase of the last level the highest count with one more word on that side; the
    phrase's number is the item. Counts below the least are left out.
    """
    length, last = len(levels), levels[-1]
    final = length + 1 == LONGEST
    shards = Level("", "", last.next_cuts(), last.starts)
    high = np.uint64(32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [Tally(shards.slices) for _ in range(3)]

        def sent(kind: int, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in rows:
                yield pa.RecordBatch.from_arrays([pa.array([kind], pa.int32()), *row.columns], ["kind", "shard", "items", "counts"])

        for batch in batches:
            for row in batch["codes"]:
                words = np.frombuffer(row.as_py(), np.uint32).astype(np.int64)
                items = {kind: np.zeros(0, np.uint64) for kind in (AFTER, BEFORE)}
                joined = lambda numbers, others: (numbers - 1).astype(np.uint64) << high | (others - 1).astype(np.uint64)
                if length == 1:
                    both = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
                    items[GROWN] = joined(words[both], words[both + 1])
                else:
                    # ``at`` holds where the phrases of one length begin that have a number, ``numbers`` those numbers.
                    at, numbers = np.flatnonzero(words), words[words > 0]
                    for k, level in enumerate(levels[1:], 1):
                        follows = np.flatnonzero(at + k < len(words))
                        follows = follows[words[at[follows] + k] > 0]
                        at, numbers = at[follows], numbers[follows]
                        names = ("n", "after", "before", "open") if level is last else ()
                        numbers, values = level.find(joined(numbers, words[at + k]), *names)
                        known = numbers > 0
                        at, numbers, values = at[known], numbers[known], [v[known] for v in values]
                    n, after, before, is_open = values
                    both = np.flatnonzero(at[1:] == at[:-1] + 1)
                    bound = np.minimum(n[both], n[both + 1])
                    reaches = (np.maximum if final else np.minimum)(after[both], before[both + 1])
                    both = both[bound >= reaches]
                    items[GROWN] = joined(numbers[both], words[at[both] + length])
                    own, numbers = at[is_open > 0], numbers[is_open > 0]
                    for kind, beside in ((AFTER, own + length), (BEFORE, own - 1)):
                        inside = np.flatnonzero((beside >= 0) & (beside < len(words)))
                        inside = inside[words[beside[inside]] > 0]
                        items[kind] = joined(numbers[inside], words[beside[inside]])
                for kind, found in items.items():
                    if len(found):
                        yield from sent(kind, tallies[kind].add(found))
                    if tallies[kind].held > HELD:
                        yield from sent(kind, tallies[kind].flush())
        for kind, tally in enumerate(tallies):
            yield from sent(kind, tally.flush())

    def total(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        shard, items, counts = merged(table)
        items, counts = items[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
        if kind != GROWN and len(items):
            items, first = np.unique(items >> high, return_index=True)
            counts = np.maximum.reduceat(counts, first)
        return pa.table({"kind": pa.array(np.full(len(items), kind, np.int32)), "shard": pa.array(np.full(len(items), shard, np.int32)),
                         "item": items.view(np.int64), "n": counts.astype(np.int64)})

    return (coded.mapInArrow(count, "kind int, shard int, items binary, counts binary")
            .groupBy("kind", "shard").applyInArrow(total, "kind int, shard int, item long, n long"))


def score(n: Column, heads: Column, tails: Column) -> Column:
    """The lowest-scoring cut of a phrase: struct (score, cut, l, r)."""
    exact = lambda x: x.cast("decimal(20,0)")
    share = lambda left, right: F.call_function("div", exact(n) * SCALE, exact(left) + exact(right)).cast("long")

    def cut(k: Column) -> Column:
        left, right = F.element_at(heads, k), F.element_at(tails, F.size(heads) - k)
        return F.struct(share(left, right).alias("score"), k.alias("cut"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size(heads) - 1), cut))


def scored(grown: DataFrame, before: DataFrame, ends: DataFrame) -> DataFrame:
    """Phrases with their text, language and best cut, from the beginning and the end of each.

    ``heads`` and ``tails`` hold the counts of all beginnings and all ends, shortest first, the phrase itself included.
    """
    begins = before.select(F.col("number").alias("_begin"), "lang", "first", F.col("heads").alias("_heads"), F.col("end").alias("_middle"))
    rows = grown.withColumn("_begin", F.shiftright("item", 32)).join(begins, "_begin")
    last = F.col("item").bitwiseAND(F.lit(0xFFFFFFFF))
    # The end of a pair is its second word; that of a longer phrase is found by its own item.
    rows = rows.withColumn("_end", F.when(F.col("_middle").isNull(), last).otherwise(F.shiftleft("_middle", 32).bitwiseOR(last)))
    rows = rows.join(ends, "_end").withColumn("heads", F.array_append("_heads", F.col("n"))).withColumn("tails", F.array_append("_tails", F.col("n")))
    return (rows.withColumn("phrase", F.concat_ws(" ", "first", "_phrase")).withColumn("best", score(F.col("n"), F.col("heads"), F.col("tails")))
            .select("number", "shard", "item", "n", "lang", "first", "phrase", "heads", "tails", F.col("_number").alias("end"), "best"))


def ends_of(level: DataFrame, key: str) -> DataFrame:
    return level.select(F.col(key).alias("_end"), F.col("number").alias("_number"), F.col("phrase").alias("_phrase"), F.col("tails").alias("_tails"))


def with_bar(rows: DataFrame, certain: DataFrame, best: int) -> DataFrame:
    """Add ``bar``: the score of the ``best``-th certain phrase of the row's language, or 0 if it has fewer."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    bars = (certain.select("lang", F.col("best.score").alias("score")).withColumn("place", place).where(F.col("place") <= best)
            .groupBy("lang").agg(F.max("place").alias("places"), F.min("score").alias("lowest")).where(F.col("places") == best))
    return rows.join(bars.select("lang", F.col("lowest").alias("bar")), "lang", "left").withColumn("bar", F.coalesce("bar", F.lit(0)))


def replaced(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Add ``gone``: whether a phrase one word longer has most of the phrase's occurrences."""
    longer = counted.where(F.col("kind") != GROWN).groupBy(F.col("item").alias("number")).agg(F.max("n").alias("_longer"))
    return rows.join(longer, "number", "left").withColumn("gone", F.coalesce(F.col("_longer") * 100 >= F.col("n") * REPLACED, F.lit(False))).drop("_longer")


def best_phrases(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words in each language, from (lang, text) rows.

    A to Z count as lower case. Texts are cut at ``. , ; : ! ?`` and line ends into pieces, and these at
    spaces and tabs into words. A phrase stands within a piece, at least 30 times (a). Cut into two
    parts that stand l and r times, it scores floor(2000000 * a / (l + r)); its lowest-scoring cut
    counts. It is left out if one of the phrases around it has 80 % of its occurrences. Null
    texts are empty, rows of null ``lang`` are the language ``und``, and repeated rows count each.

    Returns lang, rank (by score, then a, then phrase in byte order), phrase, a, l, r, n (all words of the language), score.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    folder, bits = fresh_path(spark, "phrases"), shard_bits(texts)
    every = materialize(count_words(texts), "words")
    totals = every.groupBy("lang").agg(F.sum("n").alias("words"))
    frequent = every.where(F.col("n") >= LEAST_COUNT).withColumn("shard", F.shiftrightunsigned("key", 64 - bits).cast("int")).withColumnRenamed("key", "item")
    words, starts = numbered(frequent, 1 << bits)
    words = materialize(words.select("number", "shard", "item", "n", "lang", F.col("word").alias("first"), F.col("word").alias("phrase"),
                                     F.array("n").alias("heads"), F.array("n").alias("tails"), F.lit(None).cast("long").alias("end")), "level")
    write_level(words, folder, "1", [])
    levels = [Level(folder, "1", np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits), starts)]
    coded = materialize(coded_texts(texts, levels[0]), "coded")

    shortest, settled = words, None
    for length in range(2, LONGEST + 1):
        counted = materialize(count_next(coded, levels), "counted")
        if settled is not None:
            settled.append(replaced(shortest.where("open = 1"), counted).where("NOT gone"))
        grown, starts = numbered(counted.where(F.col("kind") == GROWN).drop("kind"), 1 << bits)
        rows = scored(grown, shortest, ends_of(shortest, "number" if length == 2 else "item"))
        if length == 2:
            # No phrase around a pair is more frequent than the pairs that overlap it.
            rows, settled = materialize(rows, "pairs"), []
            after = rows.groupBy(F.shiftright("item", 32).alias("end")).agg(F.max("n").alias("_after"))
            before = rows.groupBy("end").agg(F.max("n").alias("_before")).withColumnRenamed("end", "_first")
            around = F.greatest(F.coalesce("_after", F.lit(0)), F.coalesce("_before", F.lit(0)))
            certain = (rows.join(after, "end", "left").join(before, F.shiftright("item", 32) == F.col("_first"), "left")
                       .where(around * 100 < F.col("n") * REPLACED))
        else:
            certain = settled[0]
        rows = with_bar(rows, certain, best)
        # With at most n occurrences, a phrase that begins or ends with a word of count f scores SCALE * n / (f + n) at most.
        needed = lambda f: F.ceil(F.col("bar") * f / (SCALE - F.col("bar"))).cast("long")
        shortest = materialize(rows.withColumn("open", (F.col("best.score") >= F.col("bar")).cast("long"))
                               .withColumn("after", needed(F.element_at("heads", 1))).withColumn("before", needed(F.element_at("tails", 1))), "level")
        if length < LONGEST:
            write_level(shortest, folder, str(length), ["n", "after", "before", "open"])
            levels.append(Level(folder, str(length), levels[-1].next_cuts(), starts))
    settled.append(shortest.where("open = 1"))
    found = None
    for part in settled:
        part = part.select("lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", "best.score")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.col("phrase").cast("binary"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return best_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text"))

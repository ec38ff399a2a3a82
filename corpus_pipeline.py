"""From raw documents to training tokens: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it kept, and
returns a DataFrame. All but the last return the columns of documents.

Rows are told apart by all their columns, never by doc_id alone, so null and repeated ids do no harm.
Rows equal in every column count as copies. An empty table stays empty, and columns that documents
do not have are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import read_ranks, with_token_ids
from eventide.llm.language import UNKNOWN, learn_samples, with_language
from eventide.llm.mixing import mix, words
from eventide.llm.near_copies import near_copies, spread
from eventide.llm.repeats import with_repeats
from eventide.session import fresh_path, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_key(docs: DataFrame) -> DataFrame:
    """The columns of documents and ``_key``, a fingerprint of the whole row."""
    return docs.select(*COLUMNS, F.xxhash64(*COLUMNS, *(F.isnull(c) for c in COLUMNS)).alias("_key"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without one, null ones included, go.

    Where no row has both a label and a letter, nothing can be learned and all rows stay as they are.
    """
    samples = learn_samples(docs)
    if not samples:
        return docs.select(*COLUMNS)
    named = with_language(docs.select(*COLUMNS), samples)
    return named.where(F.col("language.lang_pred") != UNKNOWN).withColumn("lang", F.col("language.lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies: that of the smallest doc_id, null last.

    Texts without words are near-copies of none. Of rows equal in every column one stays.
    """
    keyed = with_key(docs)
    classes = near_copies(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "class_id").distinct()
    first = (keyed.select("_key", "doc_id").join(spread(classes), "_key")
             .groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_key")).alias("first")).select("first._key"))
    return keyed.join(spread(first), "_key").dropDuplicates(["_key"]).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of the texts; texts with nothing left, null ones included, go.

    Earlier means in a row of smaller doc_id, null first; rows of one doc_id do not shorten each other.
    """
    kept = with_repeats(docs.select(*COLUMNS), kept_text=True).withColumn("text", F.col("repeats.kept"))
    return kept.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares.

    A document stands as often as the mix takes its words; a part of a document becomes a
    whole one with the probability of that part, by a hash of the row. Texts without words go.
    Rows equal in every column stand as often as the mix takes all of them.
    """
    keyed = with_key(docs)
    taken = mix(materialize(keyed.select(F.col("_key").alias("doc_id"), "source", words(F.col("text")).alias("size")), "mix-sizes")).where("taken > 0")
    chance = F.pmod(F.xxhash64("_key", F.lit("copies")), F.lit(1_000_000)) / 1e6
    copies = (taken.groupBy(F.col("doc_id").alias("_key")).agg(F.sum(F.col("taken") / F.col("size")).alias("times"))
              .select("_key", F.floor(F.col("times") + chance).cast("int").alias("copies")).where("copies > 0"))
    return (keyed.join(spread(copies), "_key").dropDuplicates(["_key"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text; a null text has none."""
    return with_token_ids(docs.select("doc_id", "lang", "source", "text"), read_ranks()).drop("text")


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

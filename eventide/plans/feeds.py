"""One message table for all feeds, keyed by (topic, kpartition, koffset)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventide.session import fresh_path, materialize
from eventide.sources.feeds import MESSAGE_ID, distinct_messages, read_feed

FEEDS = ["pay_feed", "spend_feed", "status_feed", "typed_feed", "cell_feed", "area_feed", "metric_feed"]
COLUMNS = ["topic", "kpartition", "koffset", "msg_key", "value", "arrival_ts"]


def read_message_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(*COLUMNS)
    except AnalysisException:
        return None


def merge_messages(spark: SparkSession, incoming: DataFrame, table_path: str) -> None:
    """Upsert messages into the table: insert those whose id is not there yet.

    Messages are immutable (copies are identical), so insert-if-absent is a full
    upsert. Only new ids are appended; rerunning over the same or overlapping
    input appends nothing. The table is partitioned by topic and partition, and of each
    only the files that hold offsets within the incoming ones' range are read. Where offsets
    arrive in order, that is none.
    """
    new = distinct_messages(incoming.select(*COLUMNS))
    existing = read_message_table(spark, table_path)
    if existing is not None:
        # One row for each topic partition.
        spans = incoming.groupBy("topic", "kpartition").agg(F.min("koffset").alias("low"), F.max("koffset").alias("high")).collect()
        inside = [(F.col("topic").eqNullSafe(F.lit(s["topic"]))) & (F.col("kpartition") == s["kpartition"]) & F.col("koffset").between(s["low"], s["high"])
                  for s in spans]
        stored = existing.where(reduce(Column.__or__, inside, F.lit(False))).select(*MESSAGE_ID)
        new = new.join(stored, MESSAGE_ID, "left_anti")
    new.hint("rebalance", "topic", "kpartition").write.mode("append").partitionBy("topic", "kpartition").parquet(table_path)


def all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all seven feeds."""
    return reduce(DataFrame.unionByName, [read_feed(spark, root, name).select(*COLUMNS) for name in FEEDS])


def feed_offset_merge(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge all seven feeds into one message table keyed by message id."""
    path = table_path or fresh_path(spark, "messages")
    merge_messages(spark, all_feeds(spark, root), path)
    return read_message_table(spark, path).select(*COLUMNS)


def steps_between(messages: DataFrame, value: str, chunk: int) -> DataFrame:
    """Per topic partition: least and greatest ``value``, how many, ``jumps`` (steps of more
    than one from a value to the next) and the ``widest`` step.

    Steps are taken within chunks of the value range, then between chunks that follow each
    other, so a topic partition is spread over as many tasks as it has chunks.
    """
    part = ["topic", "kpartition"]
    rows = messages.select(*part, value, F.floor(F.col(value) / F.lit(chunk)).alias("chunk"))
    inside = F.col(value) - F.lag(value).over(Window.partitionBy(*part, "chunk").orderBy(value))
    chunks = rows.withColumn("step", inside).groupBy(*part, "chunk").agg(
        F.min(value).alias("least"), F.max(value).alias("greatest"), F.count("*").alias("n"),
        F.count_if(F.col("step") > 1).alias("jumps"), F.max("step").alias("widest"))
    across = F.col("least") - F.lag("greatest").over(Window.partitionBy(*part).orderBy("chunk"))
    return chunks.withColumn("across", across).groupBy(*part).agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.sum("n").alias("n"),
        (F.sum("jumps") + F.count_if(F.col("across") > 1)).alias("jumps"),
        F.max(F.greatest("widest", "across")).alias("widest"))


def topic_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offsets never delivered, the gaps they form, and the longest
    time without a message."""
    messages = distinct_messages(all_feeds(spark, root)).select(*MESSAGE_ID, F.unix_micros("arrival_ts").alias("arrival"))
    messages = materialize(messages, "message-ids")
    silence = steps_between(messages, "arrival", 3_600_000_000).select(
        "topic", "kpartition", F.floor(F.col("widest") / 1000).alias("longest_silence_ms"))
    return steps_between(messages, "koffset", 1_000_000).join(silence, ["topic", "kpartition"]).select(
        "topic", "kpartition", F.col("least").alias("first_offset"), F.col("greatest").alias("last_offset"),
        F.col("n").alias("messages"), (F.col("greatest") - F.col("least") + 1 - F.col("n")).alias("missing"),
        F.col("jumps").alias("gaps"), "longest_silence_ms")


# What the merged message table holds, as DuckDB SQL over views named after the tables.
FEED_OFFSET_MERGE_SQL = "SELECT DISTINCT topic, kpartition, koffset, msg_key, value, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts FROM (" + \
    " UNION ALL ".join(f"SELECT * FROM {f}" for f in FEEDS) + ")"

TOPIC_GAP_AUDIT_SQL = f"""WITH m AS (SELECT DISTINCT topic, kpartition, koffset, epoch_us(arrival_ts) AS t FROM ({FEED_OFFSET_MERGE_SQL})),
s AS (SELECT *, koffset - lag(koffset) OVER (PARTITION BY topic, kpartition ORDER BY koffset) AS step,
             t - lag(t) OVER (PARTITION BY topic, kpartition ORDER BY t) AS wait FROM m)
SELECT topic, kpartition, min(koffset) AS first_offset, max(koffset) AS last_offset, count(*) AS messages,
       max(koffset) - min(koffset) + 1 - count(*) AS missing, count(*) FILTER (WHERE step > 1) AS gaps,
       max(wait) // 1000 AS longest_silence_ms
FROM s GROUP BY ALL"""

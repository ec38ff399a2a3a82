"""Streaming sources: Kafka topics, folders of captured feed files, and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feeds import FEED_SCHEMA
from eventide.streaming.stateful import unseen_offsets


def kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a feed stream (topic, kpartition, koffset, msg_key, value, arrival_ts).

    Offsets are tracked in the query's checkpoint, so a restart resumes where the
    last committed batch ended; ``starting_offsets`` only applies to a new query.
    Credentials and other client settings go in ``options`` as ``kafka.*`` keys.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def feed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A folder of captured feed files (Parquet) as a stream, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a folder as a stream of lines (column ``line``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "line")


def drop_copies(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message from a stream of captured feed files.

    A message is known by (topic, kpartition, koffset) alone. Partitions of a topic
    advance at their own pace, so no message is ever taken as too late. The state keeps the
    offsets it has seen as ranges, which stay few where a topic has few gaps. A Kafka
    source reads each offset once and needs none of this.
    """
    return unseen_offsets(stream, ["topic", "kpartition"], "koffset")

"""Captured topic feeds.

A feed holds one row per delivered message: ``topic, kpartition, koffset,
msg_key, value, arrival_ts``. A message is identified by (topic, kpartition,
koffset); a redelivered copy repeats the whole row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_ID = ["topic", "kpartition", "koffset"]
ARRIVAL_ORDER = ["arrival_ts", "kpartition", "koffset"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, name: str, topic: str | None = None) -> DataFrame:
    """Read a feed table, optionally keeping one topic (the filter reaches the scan)."""
    df = read_table(spark, root, name)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message: redelivered copies of (topic, kpartition, koffset) collapse.

    Copies are identical rows, so keeping any one of them is exact. The shuffle
    is on the message id, which is spread evenly whatever the payload keys are.
    """
    return feed.dropDuplicates(MESSAGE_ID)

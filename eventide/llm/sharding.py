"""Sharding by jump consistent hash.

The shard follows from a row's key and the number of shards alone: no ring table is kept,
and appending a shard moves only the rows that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.running import with_running_total
from eventide.session import materialize

SHARDS = 40


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key.

    A key jumps from shard to shard as shards are added; its place is where it stands
    when the next jump would leave the range. A key takes about ln(shards) jumps.
    """
    state = keys.astype(np.uint64)
    at = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        leap = (at[moving] + 1) * (float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1))
        inside = leap < shards
        moving = moving[inside]
        at[moving] = leap[inside].astype(np.int64)
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by a stable hash of ``key``; rows with a null key share one."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def with_slots(df: DataFrame, shard: str = "shard", key: str = "doc_id", name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in hashed key order."""
    return with_running_total(df.withColumn("_one", F.lit(1).cast("long")), shard, [key], "_one", name, df.count()).drop("_one")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put every document into one of 40 shards, and say where it would go with 41."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = materialize(docs.select(
        "doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), SHARDS).alias("shard"), shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard")), "shards")
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

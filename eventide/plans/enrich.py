"""Enrichment replies: values of a key at any depth, and hourly outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json_values import json_find_values, json_has_value
from eventide.functions.times import utc_hour
from eventide.operators.as_of import with_newest
from eventide.plans.payments import FEED, valid_payments
from eventide.sources.feeds import read_feed, read_table

REPLIES = "reply_log"


def json_find_values_job(spark: SparkSession, root: str, key: str = "segment", sep: str = "@@") -> DataFrame:
    """Every value of ``key`` in each reply, joined with ``sep``; null when the reply
    is not one valid JSON document."""
    replies = read_table(spark, root, REPLIES).where(F.col("reply").isNotNull()).select("req_id", "reply")
    r = replies.withColumn("_r", json_find_values("reply", key, sep))
    return r.select("req_id", F.col("_r.bad_json").alias("bad_json"), F.col("_r.found").alias("found"))


def enrich_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of sending: requests by outcome (ok, HTTP error, no reply, bad JSON)."""
    log = read_table(spark, root, REPLIES).select("sent_ts", "http_status", "reply")
    status_ok = F.col("http_status") == 200
    # Only successful replies need parsing; the others are classified by status alone.
    parsed = json_find_values(F.when(status_ok, F.coalesce(F.col("reply"), F.lit(""))), "\u0000", "")
    r = log.withColumn("_bad", parsed["bad_json"])
    return r.groupBy(utc_hour("sent_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status_ok & ~F.col("_bad"), 1)).alias("ok"),
        F.count(F.when(F.col("http_status").isNotNull() & ~status_ok, 1)).alias("http_errors"),
        F.count(F.when(F.col("http_status").isNull(), 1)).alias("no_reply"),
        F.count(F.when(status_ok & F.col("_bad"), 1)).alias("bad_json"),
    )


def enrich_segment_coverage(spark: SparkSession, root: str, key: str = "segment") -> DataFrame:
    """Per UTC hour of arrival, the share of valid payments whose account ever got a good
    reply with a value of ``key``."""
    log = read_table(spark, root, REPLIES).where("http_status = 200 AND subject IS NOT NULL").select("subject", "reply")
    covered = log.where(json_has_value("reply", key)).select(F.col("subject").alias("id")).distinct()
    # Counting per account first keeps a busy account from being one large join key.
    counts = valid_payments(read_feed(spark, root, FEED)).groupBy("id", utc_hour("arrival_ts").alias("hour_start")).agg(F.count("*").alias("n"))
    marked = counts.join(covered.withColumn("found", F.lit(True)), "id", "left")
    hours = marked.groupBy("hour_start").agg(F.sum("n").alias("payments"), F.coalesce(F.sum(F.when(F.col("found"), F.col("n"))), F.lit(0)).alias("covered"))
    return hours.withColumn("share", F.col("covered") / F.col("payments"))


def payment_segments_as_of(spark: SparkSession, root: str, key: str = "segment", sep: str = "@@") -> DataFrame:
    """Each valid payment with the segment its account had in the newest usable reply of that time.

    A backfill thus repeats what was known when a payment arrived, and sends no requests. A usable reply has
    status 200 and is one valid JSON document. ``age_ms`` tells how old it was.
    """
    log = read_table(spark, root, REPLIES).where("http_status = 200 AND subject IS NOT NULL AND reply IS NOT NULL")
    found = log.select(F.col("subject").alias("id"), "req_id", "sent_ts", json_find_values("reply", key, sep).alias("_r"))
    usable = found.where("NOT _r.bad_json").select("id", "req_id", "sent_ts", F.col("_r.found").alias("segment"))
    p = valid_payments(read_feed(spark, root, FEED)).select("kpartition", "koffset", "id", "arrival_ts")
    p = with_newest(p, usable, "id", "arrival_ts", "sent_ts", ["req_id", "segment"], "reply")
    age = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("reply.sent_ts")) / 1000)
    return p.select("kpartition", "koffset", "id", "reply.req_id", "reply.segment", age.alias("age_ms"))

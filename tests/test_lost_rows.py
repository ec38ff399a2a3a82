"""Cases in which messages arrive late, repeat, or carry extreme values."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators.dwell import dwell_time
from eventide.operators.patterns import followed_by
from eventide.plans.payments import alert_counts_hourly, decoded_payments, write_typed_payments
from eventide.session import fresh_path
from eventide.sources.feeds import FEED_SCHEMA
from eventide.streaming import jobs
from eventide.streaming.run import run_available
from eventide.streaming.sources import feed_file_stream

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def message(partition, offset, seconds, value, topic="classify"):
    return (topic, partition, offset, None, value, START + timedelta(seconds=seconds))


def test_lagging_partition_loses_nothing(spark):
    # Made up: partition 1 runs ten seconds behind partition 0, and one message is delivered twice.
    base = fresh_path(spark, "lagging")
    first = [message(0, i, 20 + i, f"a{i},type1,1") for i in range(3)]
    second = [message(1, i, 10 + i, f"b{i},type1,1") for i in range(3)] + first[:1]
    for rows in (first, second):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        run_available(jobs.route_classify_stream(feed_file_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/checkpoint"))
    lines = [r[0] for r in spark.read.text(f"{base}/out/route=type1").collect()]
    assert len(lines) == len(set(lines)) == 6


def test_unfinished_stream_is_an_error(spark):
    base = fresh_path(spark, "unfinished")
    spark.createDataFrame([message(0, 0, 0, "a,type1,1")], FEED_SCHEMA).write.parquet(f"{base}/in")
    writer = jobs.ingest_messages(feed_file_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/checkpoint")
    with pytest.raises(TimeoutError):
        run_available(writer, timeout_s=0.001)


def test_typed_table_takes_late_rows_and_extreme_times(spark):
    path = fresh_path(spark, "typed")
    day = int(START.timestamp() * 1000)
    feeds = [[message(0, i, i, f"a{i},succeed,1,{day + i}") for i in range(5)] + [message(0, 9, 9, f"x,succeed,1,{2**63 - 1}")],
             [message(1, 0, 99, f"late,succeed,1,{day + 7}"), message(1, 1, 99, "bad")]]
    for rows in [*feeds, feeds[1]]:
        write_typed_payments(decoded_payments(spark.createDataFrame(rows, FEED_SCHEMA)), f"{path}/typed", f"{path}/quarantine")
    typed = spark.read.parquet(f"{path}/typed")
    assert typed.count() == 7 and typed.where("event_ts IS NULL").count() == 1
    assert spark.read.parquet(f"{path}/quarantine").count() == 1


@pytest.mark.parametrize("chunk", [10, 1000])
def test_row_that_starts_and_ends_comes_once(spark, chunk):
    rows = spark.createDataFrame([("k", 95, 5), ("k", 101, 5), ("k", 109, 5)], "k string, t long, v int")
    both = followed_by(rows, "k", ["t"], "t", F.col("v") > 1, F.col("v") < 9, 50, ["t"], chunk_ms=chunk)
    assert sorted((r["t"], r["end_t"]) for r in both.collect() if r["matched"]) == [(95, 101), (101, 109)]


def test_state_expires_to_the_microsecond(spark):
    rows = [(0, "u", 0, 100), (1, "u", 1000, 300_000_000 + 99), (2, "u", 2000, 600_000_000 + 99)]
    df = spark.createDataFrame(rows, "o int, u string, t long, us long").withColumn("c", F.lit(0))
    stays = dwell_time(df, ["u"], ["o"], "c", "t", 300_000, ttl_ms=300_000, arrival_us="us").orderBy("o").collect()
    assert [r["stay_ms"] for r in stays] == [0, 1000, 0]


def test_row_on_the_watermark_is_not_late(spark):
    # Made up: 5,000 ms behind the largest time seen is as far as a payment may lag.
    base = fresh_path(spark, "edge")
    day = int(START.timestamp() * 1000)
    parts = [[message(0, 0, 0, f"b,succeed,50,{day + 5000}", "payments")], [message(0, 1, 1, f"a,succeed,1,{day}", "payments")],
             [message(0, 2, 2, f"a,succeed,500,{day + 6000}", "payments")], [message(0, 3, 3, f"b,none,50,{day + 10**9}", "payments")]]
    for rows in parts:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        run_available(jobs.payment_alert_stream(feed_file_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/checkpoint"))
    assert [r["start_koffset"] for r in spark.read.parquet(f"{base}/out").collect()] == [1]


def test_alerts_of_extreme_times_are_counted(spark):
    path, late = fresh_path(spark, "extreme"), 2**63 - 1000
    rows = [message(0, 0, 0, f"a,succeed,1,{late}", "payments"), message(0, 1, 1, f"a,succeed,500,{late + 5}", "payments")]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{path}/pay_feed.parquet")
    assert [tuple(r) for r in alert_counts_hourly(spark, path).collect()] == [("a", None, 1, 1)]

"""Streaming jobs equal their batch forms across a stop and restart."""

import os
import time
from datetime import timedelta

from pyspark.sql import functions as F

from eventide.plans.areas import area_dwell_report
from eventide.plans.classify import type_route_files
from eventide.session import fresh_path
from eventide.sources.feeds import FEED_SCHEMA, read_feed
from eventide.streaming import jobs
from eventide.streaming.run import run_available
from eventide.streaming.sources import feed_file_stream
from tests.helpers import BASE, rows_of


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def deliver(spark, feed, source, lo, hi, stamp):
    """Write the feed rows arriving in [lo, hi) as one more file of the watched folder."""
    part = feed.where((F.col("arrival_ts") >= lo) & (F.col("arrival_ts") < hi)).coalesce(1)
    tmp = fresh_path(spark, "slice")
    part.write.parquet(tmp)
    for f in os.listdir(_local(tmp)):
        if f.startswith("part-"):
            target = os.path.join(_local(source), f"{stamp:04d}-{f}")
            os.makedirs(_local(source), exist_ok=True)
            with open(os.path.join(_local(tmp), f), "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            os.utime(target, (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def run_in_slices(spark, feed, build, cuts):
    base = fresh_path(spark, "stream")
    source, out, ckpt = f"{base}/source", f"{base}/out", f"{base}/ckpt"
    bounds = ["1970-01-01"] + cuts + ["2200-01-01"]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        deliver(spark, feed, source, lo, hi, i)
        run_available(build(source, out, ckpt))  # a fresh start from the checkpoint each time
    return out


def test_dwell_stream_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    feed = read_feed(spark, root, "area_feed")
    out = run_in_slices(spark, feed, lambda s, o, c: jobs.area_dwell_stream(feed_file_stream(spark, s), o, c),
                        ["2026-03-03", "2026-03-05 12:00", "2026-03-07"])
    cols = ["kpartition", "koffset", "pos", "user_id", "area", "stay_ms"]
    got = sorted(map(tuple, spark.read.parquet(out).select(*cols).collect()))
    assert got == sorted(map(tuple, area_dwell_report(spark, root).select(*cols).collect()))


def test_dwell_stream_decodes_once_and_keeps_odd_rows(spark, capsys):
    # Made-up sightings: a repeated message, missing parts, and one instant with and without a partition and offset.
    at = lambda s: BASE + timedelta(seconds=s)
    rows = [("areas", 0, 1, None, "u,A|B,2026-03-02 00:00:10", at(1)),
            ("areas", 0, 1, None, "u,A|B,2026-03-02 00:00:10", at(1)),
            ("areas", None, 2, None, "u,A,2026-03-02 00:00:40", at(2)),
            ("areas", 1, None, None, "u,A,2026-03-02 00:00:20", at(2)),
            ("areas", 1, 3, None, "u,A,2026-03-02 00:00:30", at(2)),
            ("areas", 1, 4, None, "u,|,2026-03-02 00:00:50", at(3)),
            ("areas", 1, 5, None, ",A,2026-03-02 00:00:50", at(3)),
            ("areas", 1, 6, None, "u,A,soon", at(3)),
            ("areas", 1, 7, None, None, at(3)),
            ("areas", 1, 8, None, "u,A,2026-03-02 00:05:40", None)]
    base = fresh_path(spark, "odd_sightings")
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/source")
    query = run_available(jobs.area_dwell_stream(feed_file_stream(spark, f"{base}/source"), f"{base}/out", f"{base}/checkpoint"))
    got = rows_of(spark.read.parquet(f"{base}/out").withColumn("s", F.unix_seconds("ts") - int(BASE.timestamp())), "s", "pos", "user_id", "area", "stay_ms")
    assert got == [(10, 0, "u", "A", 0), (10, 1, "u", "B", 0), (20, 0, "u", "A", 0), (30, 0, "u", "A", 20_000),
                   (40, 0, "u", "A", 30_000), (340, 0, "u", "A", 330_000)]
    capsys.readouterr()
    query.explain()
    assert capsys.readouterr().out.count("from_csv") == 1


def test_route_stream_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    feed = read_feed(spark, root, "typed_feed")
    out = run_in_slices(spark, feed, lambda s, o, c: jobs.route_classify_stream(feed_file_stream(spark, s), o, c),
                        ["2026-03-04", "2026-03-06"])
    got = sorted(map(tuple, spark.read.schema("value string, route string").text(out).select("route", "value").collect()))
    assert got == sorted(map(tuple, type_route_files(spark, root).select("route", "line").collect()))


def test_run_available_returns(spark):
    t0 = time.time()
    empty = fresh_path(spark, "empty")
    os.makedirs(_local(empty), exist_ok=True)
    run_available(jobs.ingest_lines(spark.readStream.text(empty), fresh_path(spark, "o"), fresh_path(spark, "c")), 60)
    assert time.time() - t0 < 60


def test_dwell_stream_with_expiry_equals_batch(spark, data_dir):
    from eventide.plans.areas import area_dwell_expiry

    root = f"{data_dir}/sf0.001"
    feed = read_feed(spark, root, "area_feed")
    out = run_in_slices(spark, feed,
                        lambda s, o, c: jobs.area_dwell_stream(feed_file_stream(spark, s), o, c, ttl_ms=300_000),
                        ["2026-03-04", "2026-03-06"])
    cols = ["kpartition", "koffset", "pos", "area", "stay_ms"]
    got = sorted(map(tuple, spark.read.parquet(out).select(*cols).collect()))
    assert got == sorted(map(tuple, area_dwell_expiry(spark, root).select(*cols).collect()))


def test_payment_pattern_stream_equals_batch(spark, data_dir):
    from datetime import datetime, timezone

    from eventide.plans.payments import small_then_large_alerts
    from eventide.sources.feeds import FEED_SCHEMA

    root = f"{data_dir}/sf0.001"
    # A made-up far-future message closes every open candidate at the end of the replay.
    flush_time = datetime(2100, 1, 1, tzinfo=timezone.utc)
    flush = spark.createDataFrame(
        [("payments", 0, 0, None, f"zz-flush,none,0,{int(flush_time.timestamp() * 1000)}", flush_time)], FEED_SCHEMA)
    feed = read_feed(spark, root, "pay_feed").unionByName(flush)
    out = run_in_slices(spark, feed, lambda s, o, c: jobs.payment_alert_stream(feed_file_stream(spark, s), o, c),
                        ["2026-03-04", "2026-03-06"])
    cols = ["start_kpartition", "start_koffset", "end_kpartition", "end_koffset", "alert"]
    got = sorted(map(tuple, spark.read.parquet(out).select(*cols).collect()))
    assert got == sorted(map(tuple, small_then_large_alerts(spark, root).select(*cols).collect()))


def test_late_rows_in_window_sums(spark):
    """Five micro-batches, 5 s watermark, 30 s windows: the row at 105 s arrives after
    its window closed and is dropped; the window holding 200 s is still open."""
    from datetime import datetime, timedelta, timezone

    from eventide.sources.feeds import FEED_SCHEMA

    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    batches = [[101, 110], [140], [141], [105, 125], [200]]
    rows, offset = [], 0
    for b, secs in enumerate(batches):
        for s in secs:
            event = (base + timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S.000")
            rows.append(("cells", 0, offset, None, f"k,1,{event}", base + timedelta(hours=b, seconds=offset)))
            offset += 1
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    cuts = [(base + timedelta(hours=b)).strftime("%Y-%m-%d %H:%M:%S") for b in range(1, len(batches))]
    out = run_in_slices(spark, feed, lambda s, o, c: jobs.lac_sums_stream(feed_file_stream(spark, s), o, c,
                                                                          delay="5 seconds"), cuts)
    got = sorted((int((r["window_start"] - base.replace(tzinfo=None)).total_seconds()), r["lac"])
                 for r in spark.read.parquet(out).collect())
    assert got == [(90, 2), (120, 3)]

"""Live jobs whose clock is arrival: results depend neither on batches nor on stops."""

import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from eventide.plans.spend import spike_then_drop_timeouts, spike_then_drop_topic_alerts
from eventide.plans.status import status_route_files
from eventide.session import fresh_path
from eventide.sources.feeds import FEED_SCHEMA, read_feed
from eventide.streaming import jobs
from eventide.streaming.run import run_available
from eventide.streaming.sources import drop_copies, feed_file_stream
from eventide.streaming.stateful import SHARED_STATES, merged_ranges

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
END = datetime(2100, 1, 1, tzinfo=timezone.utc)


def message(offset, ms, value, partition=0, topic="spend"):
    return (topic, partition, offset, None, value, START + timedelta(milliseconds=ms))


def restarted(spark, parts, build):
    """Run a job anew after each part of its input has been appended."""
    base = fresh_path(spark, "live")
    for part in parts:
        rows = part if hasattr(part, "write") else spark.createDataFrame(part, FEED_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{base}/in")
        run_available(build(feed_file_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/checkpoint"))
    return f"{base}/out"


def cut(feed, *times):
    """The feed in slices of arrival time."""
    bounds = ["1970-01-01", *times, "2200-01-01"]
    return [feed.where(f"arrival_ts >= '{a}' AND arrival_ts < '{b}'") for a, b in zip(bounds, bounds[1:])]


def test_a_row_that_is_start_and_end_closes_earlier_starts_only(spark):
    rows = [message(i, i * 1000, f"c,{50 + i},ok") for i in range(4)]
    out = restarted(spark, [rows[:2], rows[2:], [("spend", 0, 99, None, "x,,ok", END), ("spend", 0, 98, None, "x,7,ok", END)]],
                    lambda s, o, c: jobs.spend_alert_stream(s, o, c, spike=40, drop=60))
    got = {(r["start_koffset"], r["end_koffset"]) for r in spark.read.parquet(out).collect()}
    assert got == {(0, 1), (1, 2), (2, 3), (3, None)}


def test_live_spending_equals_the_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    flush = spark.createDataFrame([("spend", 0, 0, None, "x,50,ok", END)], FEED_SCHEMA)
    parts = cut(read_feed(spark, root, "spend_feed").unionByName(flush), "2026-03-03", "2026-03-05 12:00", "2026-03-07")
    got = spark.read.parquet(restarted(spark, parts, jobs.spend_alert_stream))
    alerts = ["id", "start_kpartition", "start_koffset", "start_amount", "end_kpartition", "end_koffset", "end_amount", "alert"]
    assert sorted(got.where("outcome = 'alert'").select(*alerts).collect()) == sorted(spike_then_drop_topic_alerts(spark, root).select(*alerts).collect())
    timeouts = [("id", "id"), ("kpartition", "start_kpartition"), ("koffset", "start_koffset"), ("timeout_ts", "decided_ts")]
    assert (sorted(map(tuple, got.where("outcome = 'timeout'").select(*(b for _, b in timeouts)).collect()))
            == sorted(map(tuple, spike_then_drop_timeouts(spark, root).select(*(a for a, _ in timeouts)).collect())))


def test_status_stream_equals_the_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = restarted(spark, cut(read_feed(spark, root, "status_feed"), "2026-03-05"), jobs.route_status_stream)
    got = sorted(map(tuple, spark.read.schema("value string, route string").option("lineSep", "\n").text(out).select("route", "value").collect()))
    assert got == sorted(map(tuple, status_route_files(spark, root).select("route", "line").collect()))


def test_ranges_of_offsets():
    rng = np.random.default_rng(2)
    ranges, seen = [], set()
    for _ in range(200):
        offsets = np.unique(rng.integers(0, 300, rng.integers(1, 9)))
        new, ranges = merged_ranges(ranges, offsets)
        assert new.tolist() == [o not in seen for o in offsets.tolist()]
        seen |= set(offsets.tolist())
        assert [o for a, b in zip(ranges[::2], ranges[1::2]) for o in range(a, b)] == sorted(seen)
    assert merged_ranges([0, 5], np.arange(5, 9))[1] == [0, 9]


def test_state_of_a_gapless_topic_stays_small(spark):
    keep = lambda s, o, c: drop_copies(s).writeStream.format("parquet").option("path", o).option("checkpointLocation", c)
    value = "v" * 20
    parts = [[message(i // 2, i, value, partition=i % 2) for i in range(a, a + 6000)] for a in (0, 4000, 8000)]
    out = restarted(spark, parts, keep)
    got = [(r["kpartition"], r["koffset"]) for r in spark.read.parquet(out).collect()]
    assert len(got) == len(set(got)) == 14_000
    state = os.path.dirname(out).removeprefix("file:") + "/checkpoint/state"
    size = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(state) for f in files)
    assert size < 100_000


def test_merge_reads_no_older_files(spark):
    from eventide.plans.feeds import merge_messages, read_message_table

    path = fresh_path(spark, "merged")
    part = lambda a, b: spark.createDataFrame([message(i, i, "v", partition=p) for i in range(a, b) for p in (0, 1)], FEED_SCHEMA)
    for a, b in ((0, 10), (10, 20), (5, 25), (0, 25)):
        merge_messages(spark, part(a, b), path)
    assert sorted((r["kpartition"], r["koffset"]) for r in read_message_table(spark, path).collect()) == [(p, i) for p in (0, 1) for i in range(25)]


@pytest.mark.parametrize("stops", [(), (3,), (1, 2, 3, 4, 5, 6)])
def test_each_departure_is_told_once(spark, stops):
    # Made-up visitor: back within the limit, then exactly at it; a redelivered copy; an event time far in the past.
    at = lambda s: (START + timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
    rows = [message(0, 0, f"u,A|A,{at(0)}"), message(1, 100_000, f"u,A|B,{at(100)}"), message(1, 100_000, f"u,A|B,{at(100)}"),
            message(2, 399_999, f"u,A,{at(90)}"), message(3, 699_999, f"u,A,{at(400)}"), message(4, 700_000, "u,A,2001-01-01 00:00:00"), message(5, 800_000, "u,,x")]
    bounds = [0, *stops, len(rows)]
    flush = [("areas", 0, 99, None, f"x,A,{at(0)}", END)]
    out = restarted(spark, [rows[a:b] for a, b in zip(bounds, bounds[1:])] + [flush], jobs.area_presence_stream)
    ms = lambda t: round((t - START.replace(tzinfo=None)).total_seconds() * 1000)
    got = sorted((r.area, ms(r.entered_ts), ms(r.last_seen_ts), ms(r.left_ts), r.sightings, r.max_stay_ms) for r in spark.read.parquet(f"{out}/departures").collect())
    assert got == [("A", 0, 399_999, 699_999, 4, 100_000), ("A", 699_999, 700_000, 1_000_000, 2, 0), ("B", 100_000, 100_000, 400_000, 1, 0)]


def test_live_dwell_times_equal_the_batch(spark, data_dir):
    from eventide.plans.areas import area_dwell_expiry

    root = f"{data_dir}/sf0.001"
    flush = spark.createDataFrame([("areas", 0, 0, None, "x,A,2026-03-02 00:00:00", END)], FEED_SCHEMA)
    out = restarted(spark, cut(read_feed(spark, root, "area_feed").unionByName(flush), "2026-03-04 05:06:07"), jobs.area_presence_stream)
    show = lambda df: sorted(map(tuple, df.select("kpartition", "koffset", "pos", "user_id", "area", "ts", "stay_ms").collect()))
    assert show(spark.read.parquet(f"{out}/dwell")) == show(area_dwell_expiry(spark, root))


@pytest.mark.parametrize("stops", [(), (2, 4, 5)])
def test_retries_count_once(spark, stops):
    pay = lambda offset, ms, key, value="a,succeed,1,5", partition=0: ("payments", partition, offset, key, value, START + timedelta(milliseconds=ms))
    # Made-up sends: a retry after 30 s, one of that retry from another partition, and the same payment after a longer pause.
    rows = [pay(0, 0, None), pay(1, 10, "k"), pay(2, 30_000, None), pay(2, 30_000, None), pay(7, 60_000, None, partition=1), pay(3, 60_010, "k", "a,succeed,1,6"),
            pay(4, 90_001, None), pay(5, 90_002, None, "broken")]
    bounds = [0, *stops, len(rows)]
    out = restarted(spark, [rows[a:b] for a, b in zip(bounds, bounds[1:])] + [[("payments", 0, 99, None, "x,y,0,0", END)]], jobs.first_sends_stream)
    assert sorted((r.kpartition, r.koffset) for r in spark.read.parquet(out).collect()) == [(0, 0), (0, 1), (0, 3), (0, 4)]


@pytest.mark.parametrize(("job", "value"), [
    (jobs.area_presence_stream, "u{},A,2026-03-02 00:00:00"),
    (jobs.payment_alert_stream, "u{},succeed,1,1772409600000"),
    (jobs.spend_alert_stream, "u{},99,ok"),
])
def test_quiet_keys_share_states(spark, job, value):
    base = fresh_path(spark, "quiet")
    spark.createDataFrame([message(i, i, value.format(i)) for i in range(600)], FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/in")
    query = run_available(job(feed_file_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/checkpoint"))
    assert 0 < query.recentProgress[0].stateOperators[0].numRowsTotal <= SHARED_STATES

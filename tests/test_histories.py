"""Runs of repeats, versions known at a time, and moves between areas, against direct models."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.as_of import with_newest
from eventide.operators.patterns import repeats_then
from eventide.plans.cells import area_flow
from eventide.plans.enrich import payment_segments_as_of


@pytest.mark.parametrize("times", [1, 3])
def test_repeats_then_matches_brute_force(spark, times):
    rnd = random.Random(times)
    rows = [(i, rnd.choice(["hot"] * 5 + ["x"]), rnd.randint(-60_000, 60_000), rnd.choice("ffffso")) for i in range(500)]
    # Times at both ends of a long must not overflow.
    rows += [(500, "x", 2**63 - 1, "f"), (501, "x", -(2**63), "f"), (502, "x", -(2**63), "s")]
    expected = set()
    for i, k, t, kind in rows:
        mine = sorted((r for r in rows if r[1] == k and (r[2], r[0]) >= (t, i)), key=lambda r: (r[2], r[0]))
        run = [r for r in mine if r[3] == "f"][:times]
        if kind == "f" and len(run) == times:
            end = next((r for r in mine if r[3] == "s" and (r[2], r[0]) > (run[-1][2], run[-1][0])), None)
            if end and end[2] - t < 5_000:
                expected.add((i, end[0]))
    df = spark.createDataFrame(rows, "n long, k string, t long, kind string")
    got = repeats_then(df, "k", ["t", "n"], "t", F.col("kind") == "f", times, F.col("kind") == "s", 5_000, ["n"]).select("n", "end_n").collect()
    assert len(got) == len(expected) > 20 and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("busy", [0, 100, 1_000_000])
def test_newest_version_matches_brute_force(spark, busy):
    rnd = random.Random(5)
    key = lambda: rnd.choice(["a"] * 6 + ["b", "c"])
    versions = [(key(), rnd.randint(0, 60), i, rnd.choice([None, "", "v"])) for i in range(150)]
    asked = [(i, key(), rnd.randint(-5, 70)) for i in range(200)] + [(200, "unknown", 50)]
    v = spark.createDataFrame(versions, "k string, s long, n long, text string").withColumn("since", F.timestamp_seconds(F.col("s") * 600))
    a = spark.createDataFrame(asked, "i long, k string, s long").withColumn("at", F.timestamp_seconds(F.col("s") * 600))
    got = {r.i: (r.v.n, r.v.text) if r.v else None for r in with_newest(a, v.drop("s"), "k", "at", "since", ["n", "text"], "v", busy_rows=busy).collect()}
    newest = lambda k, s: max((x for x in versions if x[0] == k and x[1] <= s), key=lambda x: x[1:3], default=None)
    assert got == {i: newest(k, s) and newest(k, s)[2:] for i, k, s in asked}


def test_payments_keep_the_reply_of_their_time(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = payment_segments_as_of(spark, root).collect()
    sent = {r.req_id: r for r in spark.read.parquet(f"{root}/reply_log.parquet").collect()}
    known = [r for r in rows if r.req_id is not None]
    assert known and len({(r.kpartition, r.koffset) for r in rows}) == len(rows)
    assert all(sent[r.req_id].subject == r.id and sent[r.req_id].http_status == 200 and r.age_ms >= 0 and r.segment is not None for r in known)
    assert all(r.segment is None and r.age_ms is None for r in rows if r.req_id is None)


@pytest.mark.parametrize("busy", [0, 1_000_000])
def test_moves_between_areas(spark, busy):
    day = 86_400_000_000
    # (subscriber, area, time): one goes back and forth, one returns on the next day, one stays, one has no area.
    rows = [("a", 1, 10), ("a", 2, 20), ("a", 1, 30), ("a", 1, 25), ("b", 1, day - 1), ("b", 2, day), ("c", 2, 5), ("c", 2, day + 5), ("d", None, 7), (None, 1, 8)]
    r = spark.createDataFrame([(*x, 0, i) for i, x in enumerate(rows)], "imsi string, lac int, event_us long, kpartition int, koffset long")
    got = {(str(x.day)[-2:], x.lac): (x.subscribers, x.arrivals, x.departures) for x in area_flow(r, busy, chunk_us=15).collect()}
    assert got == {("01", 1): (2, 1, 1), ("01", 2): (2, 1, 1), ("02", 2): (2, 1, 0), ("02", 1): (0, 0, 1)}

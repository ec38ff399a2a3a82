"""Running scans, two-stage patterns and dwell time against direct models."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.dwell import dwell_time
from eventide.operators.patterns import followed_by
from eventide.operators.scan import running_agg
from eventide.plans.areas import peak_occupancy
from eventide.plans.payments import alerts_from_payments, decode_payments, payment_pattern
from eventide.plans.spend import decode_spend, spike_alerts, spike_then_drop
from eventide.plans.status import decode_status, status_routes
from tests.helpers import feed, rows_of


def model_scan(rows, how, include_current, reverse):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(r)
    for k, rs in by_key.items():
        rs = sorted(rs, key=lambda r: r["o"], reverse=reverse)
        acc, seg = None, None
        for r in rs:
            if r["reset"]:
                acc = None
            cur = acc
            v = r["v"]
            if v is not None:
                if how == "max":
                    acc = v if acc is None else max(acc, v)
                elif how == "min":
                    acc = v if acc is None else min(acc, v)
                else:
                    acc = v if acc is None else acc + v
            out[r["id"]] = acc if include_current else cur
    return out


@pytest.mark.parametrize("how", ["max", "min", "sum"])
@pytest.mark.parametrize("with_reset", [False, True])
@pytest.mark.parametrize("reverse", [False, True])
def test_running_agg_matches_model(spark, how, with_reset, reverse):
    rnd = random.Random(hash((how, with_reset, reverse)) & 0xFFFF)
    rows = []
    for i in range(300):
        rows.append({"id": i, "k": rnd.choice("abc"), "o": rnd.randint(0, 120), "v": rnd.choice([None, *range(-20, 50)]),
                     "reset": with_reset and rnd.random() < 0.15})
    # Unique order within a key: break ties by id.
    for r in rows:
        r["o"] = r["o"] * 1000 + r["id"]
    df = spark.createDataFrame(rows, "id int, k string, o long, v long, reset boolean")
    df = df.withColumn("chunk", F.floor(F.col("o") / 7000))
    for inc in (False, True):
        got = running_agg(df, ["k"], ["o"], "chunk", "v", "out", how=how, include_current=inc,
                          reset="reset" if with_reset else None, reverse=reverse)
        got = {r["id"]: r["out"] for r in got.collect()}
        assert got == model_scan(rows, how, inc, reverse)


def test_small_then_large_fixture(spark):
    # Transactions of four accounts in arrival order; u4 arrives out of order.
    values = ["u1,succeed,1.0,1000", "u1,SUCCEED,2.5,2000", "u1,failed,500.0,3000", "u1,succeed,150.0,4000",
              "u1,succeed,200.0,5000", "u2,succeed,1.0,6000", "u3,succeed,3.0,7000", "u3,succeed,101.0,8000",
              "u4,succeed,300.0,12000", "u4,succeed,0.5,10000", "u2,succeed,100.0,13000", "u2,succeed,150.0,26000"]
    p = decode_payments(feed(spark, values)).where("valid")
    alerts = alerts_from_payments(p)
    assert sorted(r["alert"] for r in alerts.collect()) == [
        "u1 made a warning in 1000 -> 1.0 and 4000 -> 150.0",
        "u1 made a warning in 2000 -> 2.5 and 4000 -> 150.0",
        "u4 made a warning in 10000 -> 0.5 and 12000 -> 300.0",
    ]
    timeouts = payment_pattern(p).where(~F.col("matched"))
    assert rows_of(timeouts, "id", "ts") == [("u2", 6000)]


def test_spike_then_drop_fixture(spark):
    values = ["a,99,x", "a,50,x", "a,120,x", "b,1,x", "a,2,x", "a,1,x", "c,98,x", "c,1,x"]
    s = decode_spend(feed(spark, values)).where("valid")
    alerts = spike_alerts(spike_then_drop(s))
    assert sorted(r["alert"] for r in alerts.collect()) == ["a   120.0    2.0", "a   99.0    2.0"]


def brute_pairs(rows, within):
    out = {}
    for s in rows:
        if not s["start"]:
            continue
        later = [e for e in rows if e["k"] == s["k"] and e["end"] and (e["t"], e["id"]) > (s["t"], s["id"])]
        first = min(later, key=lambda e: (e["t"], e["id"]), default=None)
        out[s["id"]] = first["id"] if first is not None and first["t"] - s["t"] < within else None
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_followed_by_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        kind = rnd.random()
        rows.append({"id": i, "k": rnd.choice(["hot"] * 6 + ["x", "y"]), "t": rnd.randint(0, 200_000),
                     "start": kind < 0.3, "end": 0.3 <= kind < 0.6})
    df = spark.createDataFrame(rows, "id long, k string, t long, start boolean, end boolean")
    for chunk in (3_000, 50_000, 10_000_000):
        m = followed_by(df, "k", ["t", "id"], "t", F.col("start"), F.col("end"), 20_000, ["id"], chunk_ms=chunk)
        got = {r["id"]: (r["end_id"] if r["matched"] else None) for r in m.collect()}
        assert got == brute_pairs(rows, 20_000)


def test_status_routing_fixture(spark):
    values = ["1000,49,succeed", "2000,48.5,succeed", "3000,10,canceled", "4000,10,waiting", "5000,70,Succeed"]
    routed = status_routes(decode_status(feed(spark, values)).where("valid"))
    assert rows_of(routed, "route", "line") == sorted([
        ("over50", "1000, 50.0, succeed"), ("below50", "2000, 49.5, succeed"), ("canceled", "3000, 11.0, canceled"),
        ("waiting", "4000, 11.0, waiting"), ("main", "5000, 71.0, Succeed")])


def dwell_model(rows, gap, ttl=None):
    state, out = {}, {}
    for r in sorted(rows, key=lambda r: r["o"]):
        k = (r["u"], r["a"])
        s = state.get(k)
        if s is not None and ttl is not None and r["arr"] - s[2] >= ttl:
            s = None
        t = r["t"]
        if s is None or t - s[1] > gap:
            stay, s = 0, [t, t]
        elif t - s[1] >= 0:
            stay, s = t - s[0], [s[0], t]
        elif t >= s[0]:
            stay = 0
        else:
            stay, s = 0, [t, s[1]]
        state[k] = [s[0], s[1], r["arr"]]
        out[r["o"]] = stay
    return out


def test_dwell_fixture(spark):
    # One user: (areas, seconds) in arrival order, 300 s gap.
    sightings = [("A|B", 100), ("A", 160), ("A|B", 460), ("A", 200), ("A", 40), ("A||A", 470), ("A", 771)]
    rows = []
    for i, (areas, sec) in enumerate(sightings):
        for pos, a in enumerate([a for a in areas.split("|") if a]):
            rows.append((i, pos, "u", a, sec * 1000, i))
    df = spark.createDataFrame(rows, "o int, pos int, u string, a string, t long, chunk long")
    got = dwell_time(df, ["u", "a"], ["o", "pos"], "chunk", "t", 300_000)
    assert rows_of(got, "o", "pos", "a", "stay_ms") == [
        (0, 0, "A", 0), (0, 1, "B", 0), (1, 0, "A", 60000), (2, 0, "A", 360000), (2, 1, "B", 0), (3, 0, "A", 0),
        (4, 0, "A", 0), (5, 0, "A", 430000), (5, 1, "A", 430000), (6, 0, "A", 0)]


@pytest.mark.parametrize("ttl", [None, 40_000])
def test_dwell_matches_model(spark, ttl):
    rnd = random.Random(7)
    rows, arr = [], 0
    for i in range(500):
        arr += rnd.randint(0, 20_000)
        rows.append({"o": i, "u": rnd.choice(["u1"] * 5 + ["u2"]), "a": rnd.choice("AB"),
                     "t": arr + rnd.randint(-200_000, 50_000), "arr": arr})
    df = spark.createDataFrame(rows, "o long, u string, a string, t long, arr long")
    # Whole keys first, then every key in chunks, then the busiest one only.
    numbers = []
    for chunk, busy in ((5_000, 10_000), (5_000, 0), (1_000_000_000, 0), (60_000, 150)):
        d = dwell_time(df.withColumn("chunk", F.floor(F.col("arr") / chunk)).withColumn("us", F.col("arr") * 1000), ["u", "a"], ["arr", "o"], "chunk",
                       "t", 30_000, ttl_ms=ttl, arrival_us="us", busy_rows=busy).collect()
        assert {r["o"]: r["stay_ms"] for r in d} == dwell_model(rows, 30_000, ttl)
        numbers.append({r["o"]: (r["visit_no"], r["visit_first_ms"]) for r in d})
    assert all(n == numbers[0] for n in numbers) and min(n for n, _ in numbers[0].values()) == 1


@pytest.mark.parametrize("busy", [0, 1_000_000])
def test_peak_occupancy_matches_brute_force(spark, busy):
    rnd = random.Random(3)
    day, gap, start = 86_400_000, 300_000, 1_772_409_600_000
    rows = []
    for i in range(600):
        # Around two midnights, some sightings late by minutes and a few by more than a day.
        t = start + rnd.choice([1, 2]) * day + rnd.randint(-900_000, 900_000) - (rnd.randint(0, 30 * 3_600_000) if rnd.random() < 0.01 else 0)
        rows.append((rnd.choice("stuvw"), rnd.choice("AAB"), t, i))
    rows += [("x", "A", start + 2 * day - 1, 600), ("y", "A", start + 2 * day, 601)]
    tokens = (spark.createDataFrame(rows, "user_id string, area string, t_ms long, koffset long")
              .selectExpr("*", "0 AS kpartition", "0 AS pos", "timestamp_millis(koffset * 1000) AS arrival_ts"))
    visits = {}
    for user, area, t, _ in rows:
        known = visits.setdefault((user, area), [])
        if not known or t - known[-1][1] > gap:
            known.append([t, t])
        else:
            known[-1] = [min(known[-1][0], t), max(known[-1][1], t)]
    expected = set()
    for area, d in {(a, t // day * day) for _, a, t, _ in rows}:
        here = [(u, max(a, d), b) for (u, where), all_ in visits.items() if where == area for a, b in all_ if a < d + day and b >= d]
        peak, at = max((len({u for u, a, b in here if a <= m <= b}), -m) for _, m, _ in here)
        expected.add((area, d, len({u for u, _, _ in here}), peak, -at))
    got = peak_occupancy(tokens, busy_rows=busy).selectExpr("area", "unix_date(day) * 86400000L", "users", "peak_users", "unix_millis(peak_ts)").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected

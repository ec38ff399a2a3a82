"""Queries without a SQL statement, checked against exact answers or round trips."""

import math

import pytest
from pyspark.sql import functions as F

from eventide.functions.csv import split_csv
from eventide.functions.numbers import parse_int
from eventide.functions.times import utc_hour
from eventide.plans import cells, payments
from eventide.sources.feeds import read_feed


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_subscribers_estimate_within_5_percent(spark, root):
    est = {r["hour_start"]: r["subscribers"] for r in cells.subscribers_hourly_approx(spark, root).collect()}
    readings = cells.decode_readings(read_feed(spark, root, "cell_feed"))
    exact = {r["h"]: r["n"] for r in readings.groupBy(utc_hour("event_ts").alias("h"))
             .agg(F.countDistinct("imsi").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_volume_quantiles_have_the_right_rank(spark, root):
    q = {(r["hour_start"], r["type"]): r for r in payments.payment_volume_quantiles_approx(spark, root).collect()}
    p = payments.valid_payments(read_feed(spark, root, "pay_feed"))
    p = p.where(~F.isnan("volume") & (F.abs("volume") != float("inf")))
    groups = p.groupBy(utc_hour("event_ts").alias("h"), F.lower("type").alias("t")).agg(
        F.sort_array(F.collect_list("volume")).alias("v")).collect()
    assert len(groups) == len(q)
    for g in groups:
        r = q[(g["h"], g["t"])]
        vals = g["v"]
        n = len(vals)
        assert r["n"] == n
        for qq, got in ((0.5, r["p50"]), (0.99, r["p99"])):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_lag_quantiles_exact_parts(spark, root):
    q = payments.payment_lag_quantiles_approx(spark, root)
    p = payments.valid_payments(read_feed(spark, root, "pay_feed")).withColumn(
        "lag", F.unix_millis("arrival_ts") - F.col("ts"))
    exact = p.groupBy(utc_hour("arrival_ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"),
                                                                       F.max("lag").alias("max_lag_ms"))
    assert sorted(map(tuple, q.select("hour_start", "n", "max_lag_ms").collect())) == sorted(map(tuple, exact.collect()))


def test_csv_label_round_trip(spark, root):
    rt = cells.csv_label_round_trip(spark, root)
    src = cells.declared_case_labels(spark, root)
    fields = ["imsi", "lac", "name", "cell"]
    a = sorted(map(tuple, rt.select("kpartition", "koffset", *fields).collect()), key=str)
    b = sorted(map(tuple, src.select("kpartition", "koffset", *fields).collect()), key=str)
    assert a == b


def test_parse_quarantine_partitions_messages(spark, root):
    q = payments.payments_parse_quarantine(spark, root)
    valid = payments.valid_payments(read_feed(spark, root, "pay_feed"))
    assert q.where("valid").count() == valid.count()
    assert q.where("not valid and reason is null").count() == 0
    assert q.count() == read_feed(spark, root, "pay_feed").select("kpartition", "koffset").distinct().count()


def test_insert_into_checked(spark, root):
    out = cells.insert_into_checked(spark, root)
    bad = out.where(F.col("rejected") != (F.col("lac").isNotNull() & F.col("lac").try_cast("int").isNull()))
    assert bad.count() == 0
    back = out.where(~F.col("rejected")).withColumn("_p", split_csv("message", ["imsi", "lac"]))
    assert back.where(~F.col("_p.imsi").eqNullSafe(F.col("imsi"))
                      | ~parse_int(F.col("_p.lac")).cast("bigint").eqNullSafe(F.col("lac"))).count() == 0


def _walk(node, key, out):
    """Recursive reference walk (the library uses an explicit stack)."""
    if isinstance(node, dict):
        for k, v in node.items():
            if k == key:
                if isinstance(v, bool):
                    out.append("true" if v else "false")
                elif v is None:
                    out.append("null")
                elif isinstance(v, (dict, list)):
                    out.append("")
                elif isinstance(v, float):
                    from eventide.functions.json_values import java_double_text

                    out.append(java_double_text(v))
                else:
                    out.append(str(v))
            else:
                _walk(v, key, out)
    elif isinstance(node, list):
        for v in node:
            _walk(v, key, out)


def test_json_find_values_over_replies(spark, root):
    import json

    from eventide.plans.enrich import json_find_values_job
    from eventide.sources.feeds import read_table

    got = {r["req_id"]: (r["bad_json"], r["found"]) for r in json_find_values_job(spark, root).collect()}
    replies = read_table(spark, root, "reply_log").where("reply is not null").select("req_id", "reply").collect()
    assert len(got) == len(replies)
    for r in replies:
        try:
            doc = json.loads(r["reply"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            assert got[r["req_id"]] == (True, None)
            continue
        out = []
        _walk(doc, "segment", out)
        assert got[r["req_id"]] == (False, out[0] if len(out) == 1 else "".join(v + "@@" for v in out))

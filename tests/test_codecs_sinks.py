"""CSV decoding, window sums, declarations, sinks and the idempotent message merge."""

import math
import sys

from pyspark import cloudpickle

from eventide.functions.csv import decode_typed
from eventide.operators.enrich import http_enrich
from eventide.plans.cells import cell_window_lac_sums, decode_readings, lac_window_sums
from eventide.plans.feeds import merge_messages, read_message_table
from eventide.session import fresh_path
from eventide.sources.declared import declared_columns, load_declaration
from tests.helpers import feed, rows_of


def test_lenient_decode_table(spark):
    fields = [("a", "string"), ("b", "int"), ("c", "double")]
    cases = {"a,1,2": ("a", 1, 2.0, False), '"a,b",1,2': ("a,b", 1, 2.0, False), "a,x,2": ("a", None, 2.0, True),
             "a,1": ("a", 1, None, True), "a,1,2,3": ("a", 1, 2.0, True), "": (None, None, None, False),
             "a, 1,2": ("a", None, 2.0, True), "a,1,NaN": ("a", 1, math.nan, False)}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    cols, corrupt = decode_typed("v", fields)
    got = {r["v"]: (r["a"], r["b"], r["c"], r["corrupt"]) for r in df.select("v", *cols, corrupt.alias("corrupt")).collect()}
    for k, exp in cases.items():
        g = got[k]
        assert g[:2] == exp[:2] and g[3] == exp[3]
        assert (g[2] is None and exp[2] is None) or (math.isnan(exp[2]) and math.isnan(g[2])) or g[2] == exp[2]


def test_lac_window_sums_fixture(spark):
    values = ["a,1,2024-01-01 00:00:00.000", "a,2,2024-01-01 00:00:29.999", "a,4,2024-01-01 00:00:30.000",
              "b,8,2024-01-01 00:00:10.000", "c,1,2024-01-01T00:00:10.000"]
    sums = lac_window_sums(decode_readings(feed(spark, values, topic="cells")))
    assert rows_of(sums, "imsi", "lac") == [("a", 3), ("a", 4), ("b", 8)]


def test_declarations(spark):
    decls = spark.createDataFrame([
        ("d", 0, "schema.0.name", "imsi"), ("d", 1, "schema.0.type", "string"), ("d", 2, "schema.1.name", "proc"),
        ("d", 3, "schema.1.type", "SQL_TIMESTAMP"), ("d", 4, "schema.1.proctime", "TRUE"),
        ("d", 5, "format.field-delimiter", ","), ("d", 9, "format.field-delimiter", ";"),
        ("bad", 0, "schema.0.name", "x"), ("bad", 1, "schema.0.type", "VARCHAR2")],
        "decl_name string, prop_seq int, prop_key string, prop_value string")
    cols = {(r["decl_name"], r["col_index"]): (r["spark_type"], r["accepted"], r["proctime"])
            for r in declared_columns(decls).collect()}
    assert cols == {("d", 0): ("string", True, False), ("d", 1): ("timestamp", True, True),
                    ("bad", 0): (None, False, False)}
    d = load_declaration(decls, "d")
    assert d.delimiter == ";" and d.payload_columns == [("imsi", "string")] and d.proctime_column == "proc"
    try:
        load_declaration(decls, "bad")
        raise AssertionError("unknown type accepted")
    except ValueError:
        pass


def test_merge_messages_is_idempotent(spark):
    path = fresh_path(spark, "messages")
    first = feed(spark, ["a", "b", None, "c\r"])
    merge_messages(spark, first.unionByName(first), path)
    merge_messages(spark, first, path)
    overlap = feed(spark, ["c\r", "d"], first_offset=3)
    merge_messages(spark, overlap, path)
    got = rows_of(read_message_table(spark, path), "koffset", "value")
    assert got == [(0, "a"), (1, "b"), (2, None), (3, "c\r"), (4, "d")]


# Python workers do not import test modules; ship this one's classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeTransport:
    """Answers from a fixed table; made-up replies for the test."""

    calls = 0

    def post(self, url, body, headers, timeout):
        import json

        assert headers["Content-Language"] == "en-US" and "application/json" in headers["Content-Type"]
        subject = json.loads(body)["subject"]
        if subject == "slow":
            raise TimeoutError("timed out")
        replies = {"a": (200, '{"segment": "retail", "x": [{"segment": 7}]}'), "b": (503, ""), "c": (200, "{trunc"), "d": (200, '{"segment": "gold"}')}
        return replies.get(subject, (404, ""))


def test_http_enrich_one_call_per_row(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("slow",), ("z",), ("a",), ("d",)], "id string")
    out = http_enrich(df, "http://service.invalid/", "id", transport_factory=FakeTransport)
    got = sorted((r["id"], r["enriched"], r["error"] is not None) for r in out.collect())
    assert got == [("a", "retail@@7@@", False), ("a", "retail@@7@@", False), ("b", None, True), ("c", None, True), ("d", "gold", False),
                   ("slow", None, True), ("z", None, True)]


def test_scan_filters_reach_parquet(spark, data_dir):
    from eventide.sources.feeds import read_feed

    plan = read_feed(spark, f"{data_dir}/sf0.001", "metric_feed", topic="archive_in").select("value")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,archive_in)]" in plan
    assert "ReadSchema: struct<topic:string,value:string>" in plan


def test_typed_table_rerun_adds_nothing(spark, data_dir):
    from eventide.plans.payments import payments_typed_table

    path = fresh_path(spark, "typed")
    first = payments_typed_table(spark, f"{data_dir}/sf0.001", out_path=path).count()
    again = payments_typed_table(spark, f"{data_dir}/sf0.001", out_path=path)
    assert again.count() == first == again.select("kpartition", "koffset").distinct().count()
    assert spark.read.parquet(f"{path}/quarantine").count() > 0

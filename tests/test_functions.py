import math

import pytest
from pyspark.sql import functions as F

from eventide.functions.csv import encode_csv, split_csv
from eventide.functions.json_values import java_double_text, search
from eventide.functions.numbers import java_string, parse_double, parse_int, parse_long
from eventide.functions.text import split_fields, strip_one_cr
from eventide.functions.times import parse_utc_micros, utc_date, utc_hour


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("a,b,,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",a", ["", "a"]), ("a", ["a"]),
])
def test_split_drops_trailing_empty_fields(spark, text, expected):
    assert one(spark, split_fields("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.5", 1.5), ("-2", -2.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("Infinity", math.inf),
    ("1.5d", None), ("0x10", None), (" 1.5", None), ("abc", None), ("", None), ("12.5.1", None), ("-", None),
])
def test_parse_double_grammar(spark, text, expected):
    got = one(spark, parse_double("v"), text)
    assert got == expected


def test_parse_double_nan_and_trim(spark):
    assert math.isnan(one(spark, parse_double("v"), "NaN"))
    assert one(spark, parse_double("v", trim=True), " 50.01\r") == 50.01
    assert one(spark, parse_double("v"), "50.01\r") is None


@pytest.mark.parametrize("text,expected", [
    ("1772422238214", 1772422238214), ("+5", 5), ("-5", -5), ("1772422238214\r", None), (" 5", None),
    ("99999999999999999999", None), ("1.0", None),
])
def test_parse_long(spark, text, expected):
    assert one(spark, parse_long("v"), text) == expected


def test_parse_int_range(spark):
    assert one(spark, parse_int("v"), "2147483647") == 2147483647
    assert one(spark, parse_int("v"), "2147483648") is None


@pytest.mark.parametrize("text,expected_us", [
    ("2026-03-02 14:06:12.138", 1772460372138000),
    ("2026-03-02 14:06:12", 1772460372000000),
    ("2026-03-02 14:06:12.1234567", 1772460372123456),
    ("2026-02-30 00:00:00", None), ("2026-03-02T14:06:12.138", None), ("2026-03-02 24:00:00", None), ("", None),
])
def test_parse_utc_micros(spark, text, expected_us):
    assert one(spark, parse_utc_micros(F.col("v")), text) == expected_us


def test_utc_calendar_does_not_follow_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("select timestamp_micros(1772460372138000) as ts").select(
            F.unix_micros(utc_hour("ts")).alias("h"), utc_date("ts").cast("string").alias("d")).first()
        assert row["h"] == 1772460000000000 and row["d"] == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strip_one_cr(spark):
    assert one(spark, strip_one_cr("v"), "a\r\r") == "a\r"
    assert one(spark, strip_one_cr("v"), "a\rb") == "a\rb"


@pytest.mark.parametrize("x,text", [(1.0, "1.0"), (1e7, "1.0E7"), (99.0, "99.0"), (0.001, "0.001"),
                                    (1e-4, "1.0E-4"), (2491.48, "2491.48"), (9999999999.0, "9.999999999E9")])
def test_java_double_text_and_spark_cast_agree(spark, x, text):
    assert java_double_text(x) == text
    assert one(spark, java_string("v"), x, "v double") == text


def test_csv_encode_round_trip(spark):
    # Made-up field values chosen to need quoting.
    rows = [("1", None, '{"key1":"aaa"}', " x "), (None, "a,b", "6,7", 'q"q')]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    enc = df.select("*", encode_csv(["a", "b", "c", "d"]).alias("m"))
    dec = enc.select(split_csv("m", ["a", "b", "c", "d"]).alias("p")).select("p.*")
    assert sorted(map(tuple, dec.collect()), key=str) == sorted(rows, key=str)
    assert enc.where(F.col("a") == "1").first()["m"] == '1,,"{""key1"":""aaa""}", x '


@pytest.mark.parametrize("reply,found", [
    ('{"x":1}', ""), ('{"k":"a"}', "a"), ('{"r":[{"k":"a"},{"k":2}]}', "a@@2@@"),
    ('{"r":{"k":1},"k":2}', "1@@2@@"), ('{"k":{"k":"inner"}}', ""), ('{"k":null}', "null"),
    ('{"k":1.5e7}', "1.5E7"), ('{"k":true}', "true"), ('{"k":"\\u00ed"}', "í"),
])
def test_json_find_values(reply, found):
    assert search(reply, "k", "@@") == (False, found)
    assert search(reply, "k", "@@", after_one=True) == (False, found if found.endswith("@@") or reply == '{"x":1}' else found + "@@")


@pytest.mark.parametrize("reply", ["", '{"k":', "{'k': 1}", '{"k": NaN}', '{"k":1} x'])
def test_json_find_values_bad(reply):
    assert search(reply, "k", "@@") == (True, None)

"""Cell readings topic: subscriber lac sums per 30 s of event time, late rows,
hourly subscriber estimates, and the property-declared string table with its
CASE labels, CSV messages and checked inserts.

A cell message is ``imsi,lac,cell`` decoded as CSV (double-quote quoting) after
one trailing carriage return is removed; despite its name, ``cell`` holds the
event time as 'yyyy-MM-dd HH:mm:ss[.fraction]' in UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.csv import encode_csv, join_fields, split_csv
from eventide.functions.numbers import parse_int
from eventide.functions.text import strip_one_cr
from eventide.functions.times import floor_to, parse_utc_micros, utc_date, utc_hour
from eventide.operators.scan import BUSY_ROWS, running_agg, running_per_key
from eventide.session import fresh_path, materialize
from eventide.sinks import publish_to_topic
from eventide.sources.declared import Declaration, load_declaration
from eventide.sources.feeds import ARRIVAL_ORDER, distinct_messages, read_feed, read_table
from eventide.functions.duckdb_sql import csv_fields_sql, int_sql, strip_one_cr_sql, utc_micros_sql

FEED = "cell_feed"
WINDOW = "30 seconds"
WINDOW_US = 30_000_000
WATERMARK_DELAY_US = 30_000_000
LABEL_DECL = "cells_src"
SINK_DECL = "cell_sums_sink"
# The CASE rule of the labelling query: subscriber '1' gets a JSON label, every other row '6,7'.
LABEL_SQL = """SELECT kpartition, koffset, imsi, lac,
  CASE WHEN imsi = '1' THEN '{"key1":"aaa"}' ELSE '6,7' END AS name,
  cell, proc
FROM __view__"""


def decode_readings(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Readings with a parsable event time: imsi, lac (32-bit int or null), event_ts."""
    msgs = feed.where(F.col("value").isNotNull() & (F.col("value") != ""))
    parts = split_csv(strip_one_cr("value"), ["imsi", "lac", "cell"])
    df = msgs.withColumn("_p", parts).select(
        *feed.columns,
        F.when(F.col("_p.imsi") != "", F.col("_p.imsi")).alias("imsi"),
        parse_int(F.col("_p.lac")).alias("lac"),
        parse_utc_micros(F.col("_p.cell")).alias("event_us"),
    )
    df = distinct_messages(df) if dedupe else df
    return df.where(F.col("event_us").isNotNull()).withColumn("event_ts", F.timestamp_micros("event_us"))


def lac_window_sums(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Sum of lac per subscriber per tumbling window (null subscriber is its own group)."""
    return (
        readings.groupBy("imsi", F.window("event_ts", size).alias("w"))
        .agg(F.sum("lac").alias("lac"))
        .select("imsi", F.col("w.start").alias("window_start"), "lac")
    )


def cell_window_lac_sums(spark: SparkSession, root: str, sink_path: str | None = None) -> DataFrame:
    """Sum the lac per subscriber per 30 s tumbling window of event time, and publish the
    sums that fit the declared sink as CSV messages."""
    return insert_into_checked(spark, root, sink_path).select("imsi", "window_start", "lac")


def cell_late_rows(spark: SparkSession, root: str, delay_us: int = WATERMARK_DELAY_US,
                   chunk_us: int = 60_000_000) -> DataFrame:
    """Readings whose 30 s window had closed, by a watermark advanced in arrival order,
    before they arrived."""
    r = with_lateness(decode_readings(read_feed(spark, root, FEED)), delay_us, chunk_us)
    return r.where("late").select("kpartition", "koffset", "imsi", "event_ts", "window_start", "watermark_ts")


def with_lateness(readings: DataFrame, delay_us: int = WATERMARK_DELAY_US, chunk_us: int = 60_000_000) -> DataFrame:
    """Add each reading's ``window_start``, the ``watermark_ts`` it met on arrival, and ``late``: whether
    its window had closed by then."""
    r = readings.withColumn("_chunk", F.floor(F.unix_micros("arrival_ts") / F.lit(chunk_us)))
    scanned = running_agg(r, [], ARRIVAL_ORDER, "_chunk", "event_us", "_max_before", how="max",
                          materialize=True)
    wm = F.col("_max_before") - F.lit(delay_us)
    start = floor_to("event_us", WINDOW_US)
    return (scanned.withColumn("late", F.coalesce(start + F.lit(WINDOW_US) <= wm, F.lit(False)))
            .withColumn("window_start", F.timestamp_micros(start)).withColumn("watermark_ts", F.timestamp_micros(wm))
            .drop("_chunk", "_max_before"))


def cell_window_corrections(spark: SparkSession, root: str, sink_path: str | None = None) -> DataFrame:
    """Windows whose sum a live run got wrong or left out, because readings came after they had closed.

    The published and the right sum come from one aggregation. Only windows in which they differ
    are returned, and their right sums go to the declared sink as CSV messages.
    """
    on_time = F.when(~F.col("late"), F.col("lac"))
    sums = with_lateness(decode_readings(read_feed(spark, root, FEED))).groupBy("imsi", "window_start").agg(
        (F.count(F.when(~F.col("late"), 1)) > 0).alias("published"), F.sum(on_time).alias("published_lac"),
        F.sum("lac").alias("lac"), F.count(F.when(F.col("late"), 1)).alias("late_readings"))
    wrong = materialize(sums.where(~F.col("published") | ~F.col("published_lac").eqNullSafe(F.col("lac"))), "cell_sums_corrected")
    decl = load_declaration(read_table(spark, root, "table_decls"), SINK_DECL)
    message = encode_csv([n for n, _ in decl.payload_columns], sep=decl.delimiter, quote_chars=',"')
    publish_to_topic(wrong.select(F.col("imsi").alias("key"), message.alias("value")), topic=decl.topic or SINK_DECL,
                     path=sink_path or fresh_path(spark, "cell_sums_corrections"))
    return wrong.select("imsi", "window_start", "published", "published_lac", "lac", "late_readings")


def location_area_flow_daily(spark: SparkSession, root: str, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Per UTC day and location area: subscribers seen there, and moves into and out of it."""
    return area_flow(decode_readings(read_feed(spark, root, FEED)), busy_rows)


def area_flow(readings: DataFrame, busy_rows: int = BUSY_ROWS, chunk_us: int = 3_600_000_000) -> DataFrame:
    """A move is a reading in another area than the subscriber's reading before it, by event time, and counts on its own day."""
    order = ["event_us", "kpartition", "koffset"]
    r = (readings.where("imsi IS NOT NULL AND lac IS NOT NULL").select("imsi", "lac", *order)
         .withColumn("_chunk", F.floor(F.col("event_us") / F.lit(chunk_us))))
    # The greatest earlier reading, in the order of event time, is the one just before.
    r = running_per_key(r, ["imsi"], order, "_chunk", F.struct(*order, "lac"), "_before", busy_rows=busy_rows)
    left = F.col("_before.lac")
    moved = F.coalesce(left != F.col("lac"), F.lit(False))

    def step(lac, seen, arrived, departed):
        return F.struct(lac.alias("lac"), F.lit(seen).alias("seen"), arrived.cast("long").alias("arrived"), F.lit(departed).alias("departed"))

    here = step(F.col("lac"), 1, moved, 0)
    steps = r.select("imsi", utc_date(F.timestamp_micros("event_us")).alias("day"),
                     F.inline(F.when(moved, F.array(here, step(left, 0, F.lit(0), 1))).otherwise(F.array(here))))
    # Totals per subscriber come first: they make the distinct count a plain sum.
    each = steps.groupBy("day", "lac", "imsi").agg(F.max("seen").alias("seen"), F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    return each.groupBy("day", "lac").agg(F.sum("seen").cast("long").alias("subscribers"), F.sum("arrived").alias("arrivals"),
                                          F.sum("departed").alias("departures"))


def subscribers_hourly_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscribers per UTC hour of event time (HyperLogLog++,
    merged map-side, so a busy hour is never one task's distinct set)."""
    r = decode_readings(read_feed(spark, root, FEED))
    return r.groupBy(utc_hour("event_ts").alias("hour_start")).agg(
        F.approx_count_distinct("imsi", rsd).alias("subscribers")
    )


def decode_declared(msgs: DataFrame, decl: Declaration) -> DataFrame:
    """Decode messages (one per message id) with the declared payload columns and add
    the processing-time column from arrival time. Works on batches and streams."""
    names = [n for n, _ in decl.payload_columns]
    msgs = msgs.where(F.col("value").isNotNull() & (F.col("value") != ""))
    out = msgs.withColumn("_p", split_csv(strip_one_cr("value"), names, sep=decl.delimiter))
    for n, t in decl.payload_columns:
        text = F.when(F.col(f"_p.{n}") != "", F.col(f"_p.{n}"))
        out = out.withColumn(n, text if t == "string" else text.try_cast(t))
    if decl.proctime_column:
        out = out.withColumn(decl.proctime_column, F.col("arrival_ts"))
    return out.select("kpartition", "koffset", *[n for n, _, _ in decl.columns])


def declared_table(spark: SparkSession, root: str, decl: Declaration) -> DataFrame:
    """Scan the declared topic's captured messages as the declared table."""
    feed = read_table(spark, root, FEED)
    if decl.topic:
        feed = feed.where(F.col("topic") == F.lit(decl.topic))
    return decode_declared(feed, decl).dropDuplicates(["kpartition", "koffset"])


def declared_table_echo(spark: SparkSession, root: str) -> DataFrame:
    """The table declared by 'cells_src' with its processing time."""
    decl = load_declaration(read_table(spark, root, "table_decls"), LABEL_DECL)
    return declared_table(spark, root, decl)


def label_readings(readings: DataFrame) -> DataFrame:
    """Label declared readings with the SQL CASE rule (batch or stream)."""
    view = f"cells_src_{uuid.uuid4().hex[:8]}"
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(LABEL_SQL.replace("__view__", view))


def labelled_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the declared table labelled by the SQL CASE rule."""
    return label_readings(declared_table_echo(spark, root))


def declared_case_labels(spark: SparkSession, root: str, predicate=None, out_path: str | None = None) -> DataFrame:
    """Label readings by SQL, filter them by the caller's predicate (all rows by
    default) and send the 'case when', 'filter' and 'select' stages to their own outputs."""
    labelled = labelled_readings(spark, root)
    stages = label_stages(labelled, predicate)
    stages.select("stage", "payload").hint("rebalance", "stage").write.mode("overwrite").partitionBy("stage").text(out_path or fresh_path(spark, "label_stages"))
    return labelled.where(predicate if predicate is not None else F.lit(True)).select(
        "kpartition", "koffset", "imsi", "lac", "name", "cell"
    )


def label_stages(labelled: DataFrame, predicate=None) -> DataFrame:
    """The three stage outputs as (stage, kpartition, koffset, payload) rows."""
    fields = ["imsi", "lac", "name", "cell"]
    case_when = labelled.select(F.lit("case when").alias("stage"), "kpartition", "koffset",
                                join_fields(fields).alias("payload"))
    kept = labelled.where(predicate) if predicate is not None else labelled
    filtered = kept.select(F.lit("filter").alias("stage"), "kpartition", "koffset", join_fields(fields).alias("payload"))
    selected = kept.select(F.lit("select").alias("stage"), "kpartition", "koffset", join_fields(["name"]).alias("payload"))
    return case_when.unionByName(filtered).unionByName(selected)


def csv_label_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Labelled readings encoded as CSV messages and decoded back."""
    labelled = labelled_readings(spark, root)
    fields = ["imsi", "lac", "name", "cell"]
    enc = labelled.select("kpartition", "koffset", encode_csv(fields).alias("message"))
    dec = enc.withColumn("_p", split_csv("message", fields))
    return dec.select("kpartition", "koffset", "message", *[F.col(f"_p.{n}").alias(n) for n in fields])


def insert_into_checked(spark: SparkSession, root: str, sink_path: str | None = None) -> DataFrame:
    """Check the 30 s lac sums against the declared sink 'imsi string, lac int'; accepted
    rows go to the sink as CSV messages, rejected ones (lac outside 32-bit) to an error output."""
    decl = load_declaration(read_table(spark, root, "table_decls"), SINK_DECL)
    sums = lac_window_sums(decode_readings(read_feed(spark, root, FEED)))
    lac_type = dict(decl.payload_columns)["lac"]
    fits = F.col("lac").isNull() | F.col("lac").try_cast(lac_type).isNotNull()
    checked = sums.withColumn("rejected", ~fits).withColumn(
        "message", F.when(fits, encode_csv([n for n, _ in decl.payload_columns], sep=decl.delimiter, quote_chars=',"'))
    )
    # The sums feed the sink, the error output and the caller: compute them once.
    checked = materialize(checked, "cell_sums_checked")
    path = sink_path or fresh_path(spark, "cell_sums_sink")
    publish_to_topic(checked.where(~F.col("rejected")).select(F.col("imsi").alias("key"), F.col("message").alias("value")),
                     topic=decl.topic or SINK_DECL, path=path)
    checked.where("rejected").select("imsi", "window_start", "lac").write.mode("overwrite").parquet(f"{path}/rejected")
    return checked.select("imsi", "window_start", "lac", "rejected", "message")


# What the reading jobs return, as DuckDB SQL over views named after the tables.

_READINGS_CTE = f"""msgs AS (SELECT DISTINCT topic, kpartition, koffset, value, arrival_ts FROM cell_feed
         WHERE value IS NOT NULL AND value <> ''),
parts AS (SELECT *, {csv_fields_sql(strip_one_cr_sql('value'))} AS f FROM msgs),
readings AS (SELECT kpartition, koffset, arrival_ts, NULLIF(f[1], '') AS imsi, {int_sql('f[2]')} AS lac,
                    {utc_micros_sql('f[3]')} AS us FROM parts),
kept AS (SELECT * FROM readings WHERE us IS NOT NULL)"""

CELL_WINDOW_LAC_SUMS_SQL = f"""WITH {_READINGS_CTE}
SELECT imsi, make_timestamp((us // 30000000) * 30000000) AS window_start, sum(lac) AS lac
FROM kept GROUP BY ALL"""

LOCATION_AREA_FLOW_DAILY_SQL = f"""WITH {_READINGS_CTE},
o AS (SELECT imsi, lac, CAST(make_timestamp(us) AS DATE) AS day, lag(lac) OVER (PARTITION BY imsi ORDER BY us, kpartition, koffset) AS left_lac
      FROM kept WHERE imsi IS NOT NULL AND lac IS NOT NULL),
s AS (SELECT day, lac, imsi, CAST(left_lac <> lac AS INTEGER) AS came, 0 AS went FROM o
      UNION ALL SELECT day, left_lac, NULL, 0, 1 FROM o WHERE left_lac <> lac)
SELECT day, lac, count(DISTINCT imsi) AS subscribers, coalesce(sum(came), 0) AS arrivals, sum(went) AS departures FROM s GROUP BY day, lac"""

CELL_LATE_ROWS_SQL = f"""WITH {_READINGS_CTE},
w AS (SELECT *, max(us) OVER (ORDER BY arrival_ts, kpartition, koffset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000000 AS wm FROM kept)
SELECT kpartition, koffset, imsi, make_timestamp(us) AS event_ts, make_timestamp((us // 30000000) * 30000000) AS window_start,
       make_timestamp(wm) AS watermark_ts
FROM w WHERE (us // 30000000) * 30000000 + 30000000 <= wm"""

_DECLARED_CTE = f"""msgs AS (SELECT DISTINCT kpartition, koffset, value, arrival_ts FROM cell_feed
         WHERE topic = 'cells' AND value IS NOT NULL AND value <> ''),
parts AS (SELECT *, {csv_fields_sql(strip_one_cr_sql('value'))} AS f FROM msgs),
declared AS (SELECT kpartition, koffset, NULLIF(f[1], '') AS imsi, NULLIF(f[2], '') AS lac, NULLIF(f[3], '') AS cell,
                    arrival_ts AS proc FROM parts),
labelled AS (SELECT *, CASE WHEN imsi = '1' THEN '{{"key1":"aaa"}}' ELSE '6,7' END AS name FROM declared)"""

CELL_WINDOW_CORRECTIONS_SQL = f"""WITH {_READINGS_CTE},
w AS (SELECT *, coalesce((us // 30000000) * 30000000 + 30000000 <= max(us) OVER (
               ORDER BY arrival_ts, kpartition, koffset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000000, false) AS late FROM kept),
s AS (SELECT imsi, make_timestamp((us // 30000000) * 30000000) AS window_start, count(*) FILTER (NOT late) > 0 AS published,
             sum(lac) FILTER (NOT late) AS published_lac, sum(lac) AS lac, count(*) FILTER (late) AS late_readings FROM w GROUP BY 1, 2)
SELECT * FROM s WHERE NOT published OR published_lac IS DISTINCT FROM lac"""

DECLARED_TABLE_ECHO_SQL = f"""WITH {_DECLARED_CTE}
SELECT kpartition, koffset, imsi, lac, cell, make_timestamp(epoch_us(proc)) AS proc FROM declared"""

DECLARED_CASE_LABELS_SQL = f"""WITH {_DECLARED_CTE}
SELECT kpartition, koffset, imsi, lac, name, cell FROM labelled"""

FAN_OUT_STAGES_SQL = f"""WITH {_DECLARED_CTE},
j AS (SELECT kpartition, koffset, concat_ws(',', COALESCE(imsi, 'null'), COALESCE(lac, 'null'), name,
                                              COALESCE(cell, 'null')) AS payload, name FROM labelled)
SELECT 'case when' AS stage, kpartition, koffset, payload FROM j
UNION ALL SELECT 'filter', kpartition, koffset, payload FROM j
UNION ALL SELECT 'select', kpartition, koffset, name FROM j"""

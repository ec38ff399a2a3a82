"""Payments topic: decoding, quarantine, quality, daily activity and the
small-then-large alert pattern.

A payments message is ``id,type,volume,timestamp``. It is valid when splitting on
',' (trailing empty fields dropped) gives at least four fields, the id is
non-empty, the volume is a decimal/exponent/NaN/Infinity number and the
timestamp is an integer of epoch milliseconds. Redelivered copies of one
(kpartition, koffset) are one message.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import is_nan_safe_gt, is_nan_safe_lt, java_string, parse_double, parse_long
from eventide.functions.text import field, split_fields
from eventide.functions.times import epoch_millis, utc_date, utc_hour
from eventide.operators.patterns import followed_by, repeats_then
from eventide.operators.scan import running_agg
from eventide.session import materialize
from eventide.sources.feeds import ARRIVAL_ORDER, distinct_messages, read_feed
from eventide.functions.duckdb_sql import VALID_PAYMENTS_CTE, java_double_sql as _j

FEED = "pay_feed"
SMALL_LIMIT = 3.0
LARGE_LIMIT = 100.0
PATTERN_WITHIN_MS = 20_000
WATERMARK_DELAY_MS = 5_000
RETRY_S = 30
# Timestamps are microseconds in a long: this many milliseconds at most.
MOST_MS = 9_223_372_036_854_775


def event_time(ms: str) -> Column:
    """The timestamp of any whole number of epoch milliseconds; null if no timestamp can hold it."""
    return F.timestamp_millis(F.when(F.col(ms).between(-MOST_MS, MOST_MS), F.col(ms)))


def decode_payments(feed: DataFrame) -> DataFrame:
    """Add ``valid, reason, id, type, volume, ts, event_ts`` to each feed row.

    Parsed fields are null for invalid rows; ``reason`` names the first defect.
    Each step is its own column so the split and the parsers run once per row.
    """
    df = feed.withColumn("_f", split_fields("value"))
    df = df.withColumn("_id", field(F.col("_f"), 1)).withColumn(
        "_vol", parse_double(field(F.col("_f"), 3))).withColumn("_ts", parse_long(field(F.col("_f"), 4)))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.size("_f") < 4, F.lit("fewer than 4 fields"))
        .when(F.col("_id") == "", F.lit("empty id"))
        .when(F.col("_vol").isNull(), F.lit("volume is not a number"))
        .when(F.col("_ts").isNull(), F.lit("timestamp is not integer epoch ms"))
    )
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    def keep(c):
        return F.when(F.col("valid"), c)

    return (
        df.withColumn("id", keep(F.col("_id")))
        .withColumn("type", keep(field(F.col("_f"), 2)))
        .withColumn("volume", keep(F.col("_vol")))
        .withColumn("ts", keep(F.col("_ts")))
        .withColumn("event_ts", event_time("ts"))
        .drop("_f", "_id", "_vol", "_ts")
    )


def decoded_payments(feed: DataFrame) -> DataFrame:
    """Every distinct message, decoded.

    Decoding comes before copies collapse: the aggregation that drops copies then
    hands plain columns to later filters, so the parsers run once per row
    instead of being inlined again into each predicate.
    """
    return distinct_messages(decode_payments(feed))


def valid_payments(feed: DataFrame) -> DataFrame:
    """Distinct valid payment messages with their parsed fields."""
    return decoded_payments(feed).where(F.col("valid"))


def is_success(type_col: str = "type"):
    """Type equals 'succeed' ignoring case; spaces count."""
    return F.lower(F.col(type_col)) == F.lit("succeed")


def payment_pattern(
    payments: DataFrame,
    small: float = SMALL_LIMIT,
    large: float = LARGE_LIMIT,
    within_ms: int = PATTERN_WITHIN_MS,
    chunk_ms: int = 60_000,
) -> DataFrame:
    """Each small successful payment with the first later large successful one of its account."""
    success = is_success()
    return followed_by(
        payments,
        key="id",
        order=["ts", "kpartition", "koffset"],
        time_ms="ts",
        is_start=success & is_nan_safe_lt("volume", small),
        is_end=success & is_nan_safe_gt("volume", large),
        within_ms=within_ms,
        end_cols=["kpartition", "koffset", "ts", "volume"],
        chunk_ms=chunk_ms,
    )


def alert_text(id_col, start_ts, start_volume, end_ts, end_volume):
    return F.concat(
        F.col(id_col), F.lit(" made a warning in "), F.col(start_ts).cast("string"), F.lit(" -> "),
        java_string(start_volume), F.lit(" and "), F.col(end_ts).cast("string"), F.lit(" -> "),
        java_string(end_volume),
    )


def small_then_large_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per account, a successful payment under 3 followed within 20 s of event time
    by a successful payment over 100; one alert per paired start."""
    return alerts_from_payments(valid_payments(read_feed(spark, root, FEED)))


def alerts_from_payments(payments: DataFrame) -> DataFrame:
    matches = payment_pattern(payments).where("matched")
    return matches.select(
        "id",
        F.col("kpartition").alias("start_kpartition"),
        F.col("koffset").alias("start_koffset"),
        F.col("ts").alias("start_ts"),
        F.col("volume").alias("start_volume"),
        "end_kpartition",
        "end_koffset",
        "end_ts",
        "end_volume",
        alert_text("id", "ts", "volume", "end_ts", "end_volume").alias("alert"),
    )


def small_then_large_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """Small successful payments that no large successful payment followed within 20 s."""
    starts = payment_pattern(valid_payments(read_feed(spark, root, FEED))).where(~F.col("matched"))
    return starts.select(
        "id", "kpartition", "koffset", F.col("ts").alias("start_ts"), F.col("volume").alias("start_volume"),
        F.try_add("ts", F.lit(PATTERN_WITHIN_MS).cast("long")).alias("timeout_ts"),
    )


def alert_latency_hourly(spark: SparkSession, root: str, delay_ms: int = WATERMARK_DELAY_MS, chunk_ms: int = 60_000) -> DataFrame:
    """Per UTC hour of the end's arrival, how long each small-then-large alert waits for the watermark.

    An alert can go out at the first message that brings the watermark to its end's time. Messages that
    raise the watermark and ends that wait for it are put in one order of event time, and a
    scan from its far side tells each end which message comes first. Alerts with a late payment are missed.
    """
    p = valid_payments(read_feed(spark, root, FEED)).withColumn("_chunk", F.floor(epoch_millis("arrival_ts") / F.lit(chunk_ms)))
    p = materialize(running_agg(p, [], ARRIVAL_ORDER, "_chunk", "ts", "_max_before", how="max", materialize=True)
                    .withColumn("late", F.coalesce(F.col("ts") < F.try_subtract(F.col("_max_before"), F.lit(delay_ms)), F.lit(False)))
                    .withColumn("arrival", F.struct(*ARRIVAL_ORDER)), "payments-lateness")
    success = is_success()
    alerts = followed_by(p, "id", ["ts", "kpartition", "koffset"], "ts", success & is_nan_safe_lt("volume", SMALL_LIMIT),
                         success & is_nan_safe_gt("volume", LARGE_LIMIT), PATTERN_WITHIN_MS, ["ts", "arrival", "late"]).where("matched")
    raises = p.where(F.col("_max_before").isNull() | (F.col("ts") > F.col("_max_before")))
    steps = raises.select(F.try_subtract("ts", F.lit(delay_ms)).alias("at"), F.lit(1).alias("step"), F.col("arrival").alias("raised"))
    waiting = alerts.select(F.col("end_ts").alias("at"), F.lit(0).alias("step"), "arrival", "end_arrival", (F.col("late") | F.col("end_late")).alias("missed"))
    both = waiting.unionByName(steps, allowMissingColumns=True).withColumn("_chunk", F.floor(F.col("at") / F.lit(chunk_ms)))
    # Later steps also stand further on in arrival order, so the least arrival ahead is the first that suffices.
    found = running_agg(both, [], ["at", "step"], "_chunk", "raised", "_first", how="min", reverse=True, materialize=True).where("step = 0")
    ready = F.when(F.col("_first").isNotNull(), F.greatest("_first", "arrival", "end_arrival"))
    wait = F.floor((F.unix_micros(ready["arrival_ts"]) - F.unix_micros("end_arrival.arrival_ts")) / 1000).cast("long")
    rows = found.select(utc_hour("end_arrival.arrival_ts").alias("hour_start"), "missed", F.when(~F.col("missed"), wait).alias("wait"))
    rank = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY wait)").cast("long")
    return rows.groupBy("hour_start").agg(
        F.count("*").alias("alerts"), F.count(F.when(F.col("missed"), 1)).alias("missed"),
        F.count(F.when(~F.col("missed") & F.col("wait").isNull(), 1)).alias("pending"),
        rank(0.5).alias("p50_ms"), rank(0.99).alias("p99_ms"), F.max("wait").alias("max_ms"))


def alert_threshold_backtest(spark: SparkSession, root: str, lows: tuple[float, ...] = (1.0, 3.0, 10.0),
                             highs: tuple[float, ...] = (50.0, 100.0, 500.0), intervals_s: tuple[int, ...] = (10, 20, 60)) -> DataFrame:
    """How many small-then-large alerts, on how many accounts, each setting of limits and interval would raise.

    One pass over the payments serves all settings: per account and time bucket, every payment learns
    when the next one above each upper limit comes. The lower limit and the interval only filter that.
    """
    widest = 1000 * max(intervals_s)
    p = valid_payments(read_feed(spark, root, FEED)).where(is_success() & ~F.isnan("volume") & ((F.col("volume") < max(lows)) | (F.col("volume") > min(highs))))
    bucket = F.floor(F.col("ts") / F.lit(widest))
    # A payment above a limit also counts for the bucket before its own, where starts may wait for it.
    ends = F.col("volume") > min(highs)
    p = (p.select("id", "ts", "kpartition", "koffset", "volume", bucket.alias("_own"))
         .withColumn("_bucket", F.explode(F.when(ends, F.array("_own", F.col("_own") - 1)).otherwise(F.array("_own")))))
    later = (Window.partitionBy("id", "_bucket").orderBy(F.desc("ts"), F.desc("kpartition"), F.desc("koffset"))
             .rowsBetween(Window.unboundedPreceding, -1))
    for i, high in enumerate(highs):
        p = p.withColumn(f"_wait{i}", F.try_subtract(F.min(F.when(F.col("volume") > high, F.col("ts"))).over(later), F.col("ts")))
    starts = p.where((F.col("_bucket") == F.col("_own")) & (F.col("volume") < max(lows)))
    grid = [(low, i, high, s) for low in lows for i, high in enumerate(highs) for s in intervals_s]
    raised = [F.count(F.when((F.col("volume") < low) & (F.col(f"_wait{i}") < 1000 * s), 1)).alias(f"_n{k}") for k, (low, i, _, s) in enumerate(grid)]
    totals = starts.groupBy("id").agg(*raised).agg(*(x for k in range(len(grid)) for x in (F.sum(f"_n{k}").alias(f"_a{k}"), F.count(F.when(F.col(f"_n{k}") > 0, 1)).alias(f"_i{k}"))))
    rows = [F.struct(F.lit(float(low)).alias("low"), F.lit(float(high)).alias("high"), F.lit(s).alias("interval_s"),
                     F.coalesce(f"_a{k}", F.lit(0)).alias("alerts"), F.col(f"_i{k}").alias("accounts")) for k, (low, _, high, s) in enumerate(grid)]
    return totals.select(F.inline(F.array(*rows)))


def alert_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Small-then-large alerts per account per UTC hour of the start payment.

    Starts whose time no timestamp can hold share a null hour.
    """
    alerts = small_then_large_alerts(spark, root)
    return alerts.groupBy("id", utc_hour(event_time("start_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("end_kpartition", "end_koffset").alias("distinct_ends"),
    )


def repeated_failures_alerts(spark: SparkSession, root: str, failures: int = 3, within_ms: int = PATTERN_WITHIN_MS) -> DataFrame:
    """Per account, failed payments in a row of ``failures`` that a successful one follows within 20 s of event
    time, as when stolen details are tried out; one alert for each failure that starts such a run."""
    p = valid_payments(read_feed(spark, root, FEED)).select("id", "type", "kpartition", "koffset", "ts", "volume")
    runs = repeats_then(p, "id", ["ts", "kpartition", "koffset"], "ts", F.lower("type") == "failed", failures, is_success(),
                        within_ms, ["kpartition", "koffset", "ts", "volume"])
    return runs.select("id", F.col("kpartition").alias("start_kpartition"), F.col("koffset").alias("start_koffset"),
                       F.col("ts").alias("start_ts"), "end_kpartition", "end_koffset", "end_ts", "end_volume")


def first_sends(payments: DataFrame, within_s: int = RETRY_S) -> DataFrame:
    """Payments that are no retry: none with the same key and value arrived up to ``within_s`` before.

    Retries of retries form one session of arrivals, of which the first payment stays. Works on batches,
    and on streams with a watermark on ``arrival_ts``.
    """
    # A session ends just before its gap is over, and a payment exactly ``within_s`` later still belongs to it.
    session = F.session_window("arrival_ts", f"{within_s} seconds 1 microsecond")
    first = F.min(F.struct(*ARRIVAL_ORDER, "id", "type", "volume", "ts")).alias("first")
    return payments.groupBy("msg_key", "value", session).agg(first).select(
        *[f"first.{c}" for c in ("kpartition", "koffset", "id", "type", "volume", "ts")])


def account_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day of event time: valid payments, successes, successful
    volume (finite values only) and large successes."""
    p = valid_payments(read_feed(spark, root, FEED))
    success = is_success()
    finite = ~F.isnan("volume") & (F.abs("volume") != F.lit(float("inf")))
    return p.groupBy("id", utc_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(success, 1)).alias("successes"),
        F.coalesce(F.sum(F.when(success & finite, F.col("volume"))), F.lit(0.0)).alias("success_volume"),
        F.count(F.when(success & is_nan_safe_gt("volume", LARGE_LIMIT), 1)).alias("large"),
    )


def payment_late_rows(spark: SparkSession, root: str, delay_ms: int = WATERMARK_DELAY_MS,
                      chunk_ms: int = 60_000) -> DataFrame:
    """Valid payments that a bounded-disorder watermark, advanced in arrival order,
    marks as late: the largest earlier event time minus ``delay_ms`` exceeds theirs."""
    p = valid_payments(read_feed(spark, root, FEED))
    p = p.withColumn("_chunk", F.floor(epoch_millis("arrival_ts") / F.lit(chunk_ms)))
    scanned = running_agg(p, [], ARRIVAL_ORDER, "_chunk", "ts", "_max_before", how="max", materialize=True)
    wm = F.col("_max_before") - F.lit(delay_ms)
    return scanned.where(F.col("ts") < wm).select(
        "kpartition", "koffset", "id", "ts", wm.alias("watermark_ms"), F.try_subtract(wm, F.col("ts")).alias("lag_ms")
    )


def payments_parse_quarantine_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct payments message, decoded, with validity and the defect's name."""
    d = decoded_payments(read_feed(spark, root, FEED))
    return d.select("kpartition", "koffset", "valid", "id", "type", "volume", "ts", "event_ts", "reason")


def payments_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of arrival: rows, distinct messages, copies, invalid messages and
    messages repeating the payload of an earlier message anywhere in the feed."""
    feed = read_feed(spark, root, FEED)
    rows = feed.groupBy(utc_hour("arrival_ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("rows"))
    msgs = decoded_payments(feed)
    nonempty = F.col("value").isNotNull() & (F.col("value") != "")
    # A payload repeats when an earlier message (arrival order) carried the same
    # non-empty value: every message of a value but its first. Counting firsts per
    # hour needs only aggregations, which combine map-side however hot a value is.
    per_hour = msgs.groupBy(utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
        F.count(F.when(nonempty, 1)).alias("_nonempty"),
    )
    firsts = (
        msgs.where(nonempty)
        .groupBy("value")
        .agg(F.min("arrival_ts").alias("_first_arrival"))
        .groupBy(utc_hour("_first_arrival").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    per_hour = per_hour.join(firsts, "hour_start", "left").withColumn(
        "repeated_values", F.col("_nonempty") - F.coalesce(F.col("_firsts"), F.lit(0))
    )
    return rows.join(per_hour, "hour_start", "left").select(
        "hour_start", "rows", "messages", (F.col("rows") - F.col("messages")).alias("copies"),
        "invalid", "repeated_values",
    )


TYPED_COLUMNS = ["kpartition", "koffset", "id", "type", "volume", "ts", "event_ts", "event_date", "msg_key", "arrival_ts"]
TYPED_SCHEMA = ("kpartition int, koffset bigint, id string, type string, volume double, ts bigint, event_ts timestamp, "
                "event_date date, msg_key string, arrival_ts timestamp")


def add_absent(rows: DataFrame, path: str, day: str) -> None:
    """Append the rows whose (kpartition, koffset) the table lacks on the same ``day``,
    reading back only the days that ``rows`` touch."""
    try:
        there = rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException:
        there = None
    if there is not None:
        known = there.join(rows.select(day).distinct(), there[day].eqNullSafe(rows[day]), "left_semi").select(
            "kpartition", "koffset", F.col(day).alias("_day"))
        new = (rows["kpartition"] == known["kpartition"]) & (rows["koffset"] == known["koffset"]) & rows[day].eqNullSafe(known["_day"])
        rows = rows.join(known, new, "left_anti")
    rows.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(path)


def write_typed_payments(decoded: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Add valid messages to a table partitioned by event date and set-aside
    messages, with their raw value and reason, to a quarantine table.

    Only messages whose id the tables lack are added, so late rows join the days they
    belong to and rerunning over the same input leaves the tables unchanged.
    """
    valid = decoded.where("valid").withColumn("event_date", utc_date("event_ts"))
    add_absent(valid.select(*TYPED_COLUMNS), table_path, "event_date")
    bad = decoded.where(~F.col("valid")).withColumn("arrival_date", utc_date("arrival_ts"))
    add_absent(bad.select("kpartition", "koffset", "msg_key", "value", "reason", "arrival_ts", "arrival_date"),
               quarantine_path, "arrival_date")


def payments_typed_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Ingest the payments topic into a typed table partitioned by event date, with
    unparsable messages quarantined; returns the typed table as written."""
    from eventide.session import fresh_path

    path = out_path or fresh_path(spark, "payments_typed")
    decoded = decoded_payments(read_feed(spark, root, FEED))
    write_typed_payments(decoded, f"{path}/typed", f"{path}/quarantine")
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{path}/typed").select(*TYPED_COLUMNS)


def payments_parse_quarantine(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Decode every payments message; valid ones go to the typed table, set-aside
    ones with their reason to the quarantine. Returns both, read back, as one frame."""
    from eventide.session import fresh_path

    path = out_path or fresh_path(spark, "payments_parse")
    decoded = decoded_payments(read_feed(spark, root, FEED))
    write_typed_payments(decoded, f"{path}/typed", f"{path}/quarantine")
    typed = spark.read.schema(TYPED_SCHEMA).parquet(f"{path}/typed").select(
        "kpartition", "koffset", F.lit(True).alias("valid"), "id", "type", "volume", "ts", "event_ts",
        F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{path}/quarantine").select(
        "kpartition", "koffset", F.lit(False).alias("valid"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("double").alias("volume"),
        F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("timestamp").alias("event_ts"), "reason")
    return typed.unionByName(bad)


def payment_volume_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of finite volumes per UTC hour of event
    time and lower-cased type (mergeable sketches, combined map-side)."""
    p = valid_payments(read_feed(spark, root, FEED))
    finite = ~F.isnan("volume") & (F.abs("volume") != F.lit(float("inf")))
    p = p.where(finite)
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    return p.groupBy(utc_hour("event_ts").alias("hour_start"), F.lower("type").alias("type")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("hour_start", "type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def payment_lag_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """How far payments arrive behind their event time, per UTC hour of arrival:
    exact count and maximum, approximate median and 99th percentile."""
    p = valid_payments(read_feed(spark, root, FEED)).withColumn(
        "lag_ms", F.unix_millis("arrival_ts") - F.col("ts"))
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return p.groupBy(utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.max("lag_ms").alias("max_lag_ms"), q.alias("_q")
    ).select("hour_start", "n", "max_lag_ms", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p99_lag_ms"))


def top_accounts_hourly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per UTC hour of arrival, the ``k`` message keys with most messages (count
    descending, then key in binary order), to watch hot keys."""
    msgs = distinct_messages(read_feed(spark, root, FEED)).where(F.col("msg_key").isNotNull())
    counts = msgs.groupBy(utc_hour("arrival_ts").alias("hour_start"), "msg_key").agg(
        F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("hour_start").orderBy(F.col("messages").desc(), F.col("msg_key").cast("binary"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "hour_start", "rank", "msg_key", "messages")


# What the payment jobs return, as DuckDB SQL over views named after the tables.

_PATTERN_CTE = VALID_PAYMENTS_CTE + """,
st AS (SELECT * FROM payments WHERE lower(type) = 'succeed' AND NOT isnan(volume) AND volume < 3),
en AS (SELECT * FROM payments WHERE lower(type) = 'succeed' AND NOT isnan(volume) AND volume > 100),
nx AS (
  SELECT st.id, st.kpartition, st.koffset, st.ts, st.volume,
         min((en.ts, en.kpartition, en.koffset, en.volume)) AS e
  FROM st JOIN en ON en.id = st.id AND (en.ts, en.kpartition, en.koffset) > (st.ts, st.kpartition, st.koffset)
  GROUP BY ALL),
alerts AS (SELECT * FROM nx WHERE e[1] - ts < 20000)"""

ALERT_LATENCY_HOURLY_SQL = f"""WITH {_PATTERN_CTE},
o AS (SELECT *, row_number() OVER w AS n, max(ts) OVER w - 5000 AS wm,
             coalesce(ts < max(ts) OVER (ORDER BY arrival_ts, kpartition, koffset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000, false) AS late
      FROM payments WINDOW w AS (ORDER BY arrival_ts, kpartition, koffset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT e.ts, e.arrival_ts, greatest(s.n, e.n) AS least_n, s.late OR e.late AS missed
      FROM alerts JOIN o s ON s.kpartition = alerts.kpartition AND s.koffset = alerts.koffset
      JOIN o e ON e.kpartition = alerts.e[2] AND e.koffset = alerts.e[3]),
r AS (SELECT a.*, (SELECT min(o.n) FROM o WHERE o.wm >= a.ts) AS first_n FROM a),
l AS (SELECT r.*, CASE WHEN NOT missed THEN (epoch_us(o.arrival_ts) - epoch_us(r.arrival_ts)) // 1000 END AS wait
      FROM r LEFT JOIN o ON o.n = greatest(first_n, least_n) AND first_n IS NOT NULL)
SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start, count(*) AS alerts, count(*) FILTER (missed) AS missed,
       count(*) FILTER (NOT missed AND wait IS NULL) AS pending, quantile_disc(wait, 0.5) AS p50_ms, quantile_disc(wait, 0.99) AS p99_ms, max(wait) AS max_ms
FROM l GROUP BY 1"""

ALERT_THRESHOLD_BACKTEST_SQL = f"""WITH {VALID_PAYMENTS_CTE},
n AS (SELECT id, ts, volume, min(CASE WHEN volume > 50 THEN ts END) OVER w AS n50, min(CASE WHEN volume > 100 THEN ts END) OVER w AS n100,
             min(CASE WHEN volume > 500 THEN ts END) OVER w AS n500
      FROM payments WHERE lower(type) = 'succeed' AND NOT isnan(volume)
      WINDOW w AS (PARTITION BY id ORDER BY ts, kpartition, koffset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
grid AS (SELECT CAST(l AS DOUBLE) AS low, CAST(h AS DOUBLE) AS high, s AS interval_s
         FROM unnest([1, 3, 10]) a(l), unnest([50, 100, 500]) b(h), unnest([10, 20, 60]) c(s))
SELECT low, high, interval_s, count(n.id) AS alerts, count(DISTINCT n.id) AS accounts
FROM grid LEFT JOIN n ON volume < low
  AND CAST(CASE high WHEN 50 THEN n50 WHEN 100 THEN n100 ELSE n500 END AS HUGEINT) - ts < interval_s * 1000
GROUP BY ALL"""

SMALL_THEN_LARGE_ALERTS_SQL = f"""WITH {_PATTERN_CTE}
SELECT id, kpartition AS start_kpartition, koffset AS start_koffset, ts AS start_ts, volume AS start_volume,
       e[2] AS end_kpartition, e[3] AS end_koffset, e[1] AS end_ts, e[4] AS end_volume,
       id || ' made a warning in ' || CAST(ts AS VARCHAR) || ' -> ' || {_j('volume')} || ' and '
          || CAST(e[1] AS VARCHAR) || ' -> ' || {_j('e[4]')} AS alert
FROM alerts"""

SMALL_THEN_LARGE_TIMEOUTS_SQL = f"""WITH {_PATTERN_CTE}
SELECT st.id, st.kpartition, st.koffset, st.ts AS start_ts, st.volume AS start_volume, st.ts + 20000 AS timeout_ts
FROM st LEFT JOIN alerts a ON a.kpartition = st.kpartition AND a.koffset = st.koffset
WHERE a.koffset IS NULL"""

ALERT_COUNTS_HOURLY_SQL = f"""WITH {_PATTERN_CTE}
SELECT id, make_timestamp((ts // 3600000) * 3600000000) AS hour_start, count(*) AS alerts,
       count(DISTINCT (e[2], e[3])) AS distinct_ends
FROM alerts GROUP BY ALL"""

PAYMENTS_WITHOUT_RETRIES_SQL = f"""WITH {VALID_PAYMENTS_CTE},
sent AS (SELECT p.*, lag(p.arrival_ts) OVER (PARTITION BY p.msg_key, m.value ORDER BY p.arrival_ts, kpartition, koffset) AS before
         FROM payments p JOIN pay_msgs m USING (kpartition, koffset))
SELECT kpartition, koffset, id, type, volume, ts FROM sent WHERE before IS NULL OR epoch_us(arrival_ts) - epoch_us(before) > {RETRY_S * 1_000_000}"""

REPEATED_FAILURES_ALERTS_SQL = f"""WITH {VALID_PAYMENTS_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, kpartition, koffset) AS rn, lower(type) = 'failed' AS failed FROM payments),
f AS (SELECT *, lead(rn, 2) OVER (PARTITION BY id ORDER BY rn) AS last_rn FROM p WHERE failed),
e AS (SELECT f.id, f.rn, min(p.rn) AS end_rn FROM f JOIN p ON p.id = f.id AND p.rn > f.last_rn AND lower(p.type) = 'succeed' GROUP BY ALL)
SELECT f.id, f.kpartition AS start_kpartition, f.koffset AS start_koffset, f.ts AS start_ts, p.kpartition AS end_kpartition,
       p.koffset AS end_koffset, p.ts AS end_ts, p.volume AS end_volume
FROM e JOIN f ON f.id = e.id AND f.rn = e.rn JOIN p ON p.id = e.id AND p.rn = e.end_rn WHERE p.ts::HUGEINT - f.ts < {PATTERN_WITHIN_MS}"""

ACCOUNT_ACTIVITY_DAILY_SQL = f"""WITH {VALID_PAYMENTS_CTE}
SELECT id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS payments,
       count(*) FILTER (WHERE lower(type) = 'succeed') AS successes,
       COALESCE(sum(volume) FILTER (WHERE lower(type) = 'succeed' AND NOT isnan(volume) AND NOT isinf(volume)), 0.0)
         AS success_volume,
       count(*) FILTER (WHERE lower(type) = 'succeed' AND NOT isnan(volume) AND volume > 100) AS large
FROM payments GROUP BY ALL"""

PAYMENT_LATE_ROWS_SQL = f"""WITH {VALID_PAYMENTS_CTE},
w AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, kpartition, koffset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM payments)
SELECT kpartition, koffset, id, ts, wm AS watermark_ms, wm - ts AS lag_ms FROM w WHERE ts < wm"""

PAYMENTS_QUALITY_HOURLY_SQL = f"""WITH {VALID_PAYMENTS_CTE},
r AS (SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start, count(*) AS rows
      FROM pay_feed GROUP BY 1),
m AS (SELECT pm.arrival_ts, pm.value, p.koffset IS NOT NULL AS valid,
             row_number() OVER (PARTITION BY pm.value ORDER BY pm.arrival_ts, pm.kpartition, pm.koffset) AS rn
      FROM pay_msgs pm LEFT JOIN payments p ON p.kpartition = pm.kpartition AND p.koffset = pm.koffset),
h AS (SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start, count(*) AS messages,
             count(*) FILTER (WHERE NOT valid) AS invalid,
             count(*) FILTER (WHERE value IS NOT NULL AND value <> '' AND rn > 1) AS repeated_values
      FROM m GROUP BY 1)
SELECT r.hour_start, r.rows, h.messages, r.rows - h.messages AS copies, h.invalid, h.repeated_values
FROM r JOIN h USING (hour_start)"""

TOP_ACCOUNTS_HOURLY_SQL = """WITH m AS (SELECT DISTINCT topic, kpartition, koffset, msg_key, arrival_ts FROM pay_feed
                                       WHERE msg_key IS NOT NULL),
c AS (SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start, msg_key,
             count(*) AS messages FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY messages DESC, msg_key) AS rank FROM c)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, msg_key, messages FROM r WHERE rank <= 10"""

PAYMENTS_TYPED_TABLE_SQL = f"""WITH {VALID_PAYMENTS_CTE}
SELECT kpartition, koffset, id, type, volume, ts, make_timestamp(ts * 1000) AS event_ts,
       CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, msg_key, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts
FROM payments"""

# A resumed ingest holds every distinct message once.
FEED_INGEST_RESUME_SQL = """SELECT DISTINCT kpartition, koffset, msg_key, value, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts
FROM pay_feed"""

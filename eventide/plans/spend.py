"""Spend topic: the spike-then-drop pattern in arrival order.

A spend message is ``id,amount,status``. The pattern: a spend over 98 followed,
within 20 s of arrival, by a spend under 3 on the same card. Order is arrival
order (arrival_ts, kpartition, koffset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import is_nan_safe_gt, is_nan_safe_lt, java_string, parse_double, parse_int
from eventide.functions.text import field, split_fields
from eventide.operators.patterns import followed_by
from eventide.session import fresh_path, materialize
from eventide.sinks import publish_to_topic, write_text
from eventide.sources.feeds import distinct_messages, read_feed
from eventide.functions.duckdb_sql import INTEGER_RE, is_double_sql, java_double_sql, split_fields_sql, trimmed_sql

FEED = "spend_feed"
SPIKE = 98.0
DROP = 3.0
WITHIN_US = 20_000_000


def decode_spend(feed: DataFrame, whole_numbers: bool = False) -> DataFrame:
    """Add ``valid, id, amount``. With ``whole_numbers`` the amount must be a 32-bit
    integer written with digits only (as a line-based reader expects)."""
    fields = split_fields("value")
    raw = field(fields, 2)
    amount = parse_int(raw).cast("double") if whole_numbers else parse_double(raw, trim=True)
    valid = F.col("value").isNotNull() & (F.col("value") != "") & (F.size(fields) >= 3) & amount.isNotNull()
    return (
        feed.withColumn("valid", valid)
        .withColumn("id", F.when(valid, field(fields, 1)))
        .withColumn("amount", F.when(valid, amount))
        .withColumn("arrival_us", F.unix_micros("arrival_ts"))
    )


def spike_then_drop(spend: DataFrame, spike: float = SPIKE, drop: float = DROP,
                    within_us: int = WITHIN_US, chunk_us: int = 60_000_000) -> DataFrame:
    """Each spike with the first later drop of its card (``matched`` when in time)."""
    return followed_by(
        spend,
        key="id",
        order=["arrival_ts", "kpartition", "koffset"],
        time_ms="arrival_us",
        is_start=is_nan_safe_gt("amount", spike),
        is_end=is_nan_safe_lt("amount", drop),
        within_ms=within_us,
        end_cols=["kpartition", "koffset", "amount"],
        chunk_ms=chunk_us,
    )


def alert_text(id_col: str, start_amount: str, end_amount: str) -> Column:
    return F.concat(F.col(id_col), F.lit("   "), java_string(start_amount), F.lit("    "), java_string(end_amount))


def spike_alerts(matches: DataFrame) -> DataFrame:
    return matches.where("matched").select(
        "id", F.col("kpartition").alias("start_kpartition"), F.col("koffset").alias("start_koffset"),
        F.col("amount").alias("start_amount"), "end_kpartition", "end_koffset", "end_amount",
        alert_text("id", "amount", "end_amount").alias("alert"),
    )


def spend_messages(spark: SparkSession, root: str, whole_numbers: bool = False) -> DataFrame:
    return distinct_messages(decode_spend(read_feed(spark, root, FEED), whole_numbers)).where("valid")


def spike_then_drop_topic_alerts(spark: SparkSession, root: str, topic_path: str | None = None) -> DataFrame:
    """Spike-then-drop alerts; each alert text is published as one message to a topic."""
    # Alerts are few next to the feed: keep one copy for the topic and the caller.
    alerts = materialize(spike_alerts(spike_then_drop(spend_messages(spark, root))), "spend_alerts")
    publish_to_topic(alerts.select(F.col("id").alias("key"), F.col("alert").alias("value")),
                     topic="spend_alerts", path=topic_path or fresh_path(spark, "spend_alerts_topic"))
    return alerts


def spike_then_drop_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """Spikes that no drop followed within 20 s of arrival; timeout at arrival + 20 s."""
    starts = spike_then_drop(spend_messages(spark, root)).where(~F.col("matched"))
    return starts.select(
        "id", "kpartition", "koffset", F.col("amount").alias("start_amount"),
        F.timestamp_micros(F.col("arrival_us") + F.lit(WITHIN_US)).alias("timeout_ts"),
    )


def spike_then_drop_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per card and UTC hour of the spike's arrival: spikes that a drop followed in
    time (alerts) and spikes that timed out, from one pass of the pattern."""
    from eventide.functions.times import utc_hour

    m = spike_then_drop(spend_messages(spark, root))
    return m.groupBy("id", utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count(F.when(F.col("matched"), 1)).alias("alerts"),
        F.count(F.when(~F.col("matched"), 1)).alias("timeouts"),
    )


def spike_then_drop_file_alerts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Whole-number spend lines in arrival order; alerts overwrite one text file."""
    alerts = materialize(spike_alerts(spike_then_drop(spend_messages(spark, root, whole_numbers=True))), "spend_alerts")
    # One file means one writer; the pattern itself stays spread over many tasks.
    write_text(alerts, out_path or fresh_path(spark, "spend_alert_file"), line_col="alert", files=1)
    return alerts


# What the spend jobs return, as DuckDB SQL over views named after the tables.


def _spend_sql(whole_numbers: bool) -> str:
    amount_ok = (f"regexp_full_match(f[2], '{INTEGER_RE}') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL"
                 if whole_numbers else is_double_sql(trimmed_sql("f[2]")))
    amount = "CAST(TRY_CAST(f[2] AS INTEGER) AS DOUBLE)" if whole_numbers else f"TRY_CAST({trimmed_sql('f[2]')} AS DOUBLE)"
    return f"""msgs AS (SELECT DISTINCT topic, kpartition, koffset, value, arrival_ts FROM spend_feed),
parts AS (SELECT *, {split_fields_sql('value')} AS f FROM msgs WHERE value IS NOT NULL AND value <> ''),
v AS (SELECT kpartition, koffset, arrival_ts, f[1] AS id, {amount} AS amount FROM parts WHERE len(f) >= 3 AND {amount_ok}),
st AS (SELECT * FROM v WHERE NOT isnan(amount) AND amount > 98),
en AS (SELECT * FROM v WHERE NOT isnan(amount) AND amount < 3),
nx AS (SELECT st.id, st.kpartition, st.koffset, st.arrival_ts, st.amount,
              min((en.arrival_ts, en.kpartition, en.koffset, en.amount)) AS e
       FROM st JOIN en ON en.id = st.id
        AND (en.arrival_ts, en.kpartition, en.koffset) > (st.arrival_ts, st.kpartition, st.koffset)
       GROUP BY ALL),
alerts AS (SELECT * FROM nx WHERE epoch_us(e[1]) - epoch_us(arrival_ts) < 20000000)"""


_ALERT_SELECT = f"""SELECT id, kpartition AS start_kpartition, koffset AS start_koffset, amount AS start_amount,
       e[2] AS end_kpartition, e[3] AS end_koffset, e[4] AS end_amount,
       id || '   ' || {java_double_sql('amount')} || '    ' || {java_double_sql('e[4]')} AS alert
FROM alerts"""

SPIKE_THEN_DROP_TOPIC_ALERTS_SQL = f"WITH {_spend_sql(False)}\n{_ALERT_SELECT}"
SPIKE_THEN_DROP_FILE_ALERTS_SQL = f"WITH {_spend_sql(True)}\n{_ALERT_SELECT}"
SPIKE_THEN_DROP_TIMEOUTS_SQL = f"""WITH {_spend_sql(False)}
SELECT st.id, st.kpartition, st.koffset, st.amount AS start_amount,
       make_timestamp(epoch_us(st.arrival_ts) + 20000000) AS timeout_ts
FROM st LEFT JOIN alerts a ON a.kpartition = st.kpartition AND a.koffset = st.koffset WHERE a.koffset IS NULL"""

SPIKE_THEN_DROP_COUNTS_HOURLY_SQL = f"""WITH {_spend_sql(False)}
SELECT st.id, make_timestamp((epoch_us(st.arrival_ts) // 3600000000) * 3600000000) AS hour_start,
       count(a.koffset) AS alerts, count(*) - count(a.koffset) AS timeouts
FROM st LEFT JOIN alerts a ON a.kpartition = st.kpartition AND a.koffset = st.koffset GROUP BY ALL"""

"""Streaming job recipes: each takes a feed stream and returns a configured
``DataStreamWriter`` (start it with :func:`eventide.streaming.run.run_available`
or ``.start()``). Sinks are exactly-once: file sinks commit with the checkpoint,
and ``foreachBatch`` writes are idempotent per batch id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.plans.areas import GAP_MS, TTL_MS, decode_sightings, explode_areas
from eventide.plans.cells import decode_readings
from eventide.plans.classify import decode_classify, type_line, type_routes
from eventide.plans.feeds import merge_messages
from eventide.plans import spend
from eventide.plans.metrics import (ARCHIVE_FIELDS, ARCHIVE_RECORDS_PER_FILE, ARCHIVE_ZONE, BUCKET_FORMAT, SUMS_FIELDS, WINDOW,
                                    decode_lenient, field_sums)
from eventide.plans.status import decode_status, status_routes
from eventide.sinks import publish_batch
from eventide.plans.payments import (LARGE_LIMIT, PATTERN_WITHIN_MS, SMALL_LIMIT, WATERMARK_DELAY_MS,
                                     RETRY_S, alert_text, decode_payments, first_sends, is_success)
from eventide.functions.csv import join_fields
from eventide.functions.numbers import is_nan_safe_gt, is_nan_safe_lt
from eventide.functions.times import local_bucket
from eventide.streaming.sources import drop_copies
from eventide.streaming.stateful import dwell_stream, first_end_stream, followed_by_stream, presence_stream

ARCHIVE_CHECKPOINT_INTERVAL = "600 seconds"


def ingest_messages(stream: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Upsert each micro-batch into the message table on (topic, kpartition, koffset).

    The upsert inserts only absent ids, so a batch replayed after a failure adds
    nothing; together with the checkpointed offsets nothing is lost or repeated.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_messages(batch.sparkSession, batch, table_path)

    return stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)


def ingest_lines(lines: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Append a line stream to a Parquet folder (exactly once through the sink's log)."""
    return (lines.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def route_classify_stream(stream: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Classify routing as a stream: one appended text folder per route."""
    msgs = decode_classify(drop_copies(stream)).where("valid")
    return append_routes(type_routes(msgs).withColumn("line", type_line(F.col("type"), F.col("volume"), F.col("id"))), out_path, checkpoint)


def route_status_stream(stream: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Status routing as a stream: one appended text folder per route, that of the main route included."""
    return append_routes(status_routes(decode_status(drop_copies(stream)).where("valid")), out_path, checkpoint)


def append_routes(routed: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    return (routed.select("route", "line").writeStream.format("text").partitionBy("route")
            .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))


def archive_stream(stream: DataFrame, out_path: str, checkpoint: str,
                   records_per_file: int = ARCHIVE_RECORDS_PER_FILE) -> DataStreamWriter:
    """Hourly archive as a stream: lines appended under ``bucket=<yyyy-MM-dd--HH>``.

    Files are committed with the checkpoint, so readers of the folder (which
    follow the sink's log) never see files of an uncommitted batch. Run it with a
    ``processingTime`` trigger of :data:`ARCHIVE_CHECKPOINT_INTERVAL` to roll and
    checkpoint every 600 s; ``records_per_file`` caps file size.
    """
    msgs = drop_copies(stream).where((F.col("topic") == "archive_in") & (F.col("value") != ""))
    d = decode_lenient(msgs, ARCHIVE_FIELDS, empty_string_null=True, dedupe=False)
    lines = d.select(local_bucket("arrival_ts", ARCHIVE_ZONE, BUCKET_FORMAT).alias("bucket"),
                     join_fields([n for n, _ in ARCHIVE_FIELDS]).alias("line"))
    return (lines.writeStream.format("text").partitionBy("bucket").option("path", out_path)
            .option("maxRecordsPerFile", records_per_file)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def lac_sums_stream(stream: DataFrame, out_path: str, checkpoint: str, delay: str = "30 seconds",
                    size: str = "30 seconds") -> DataStreamWriter:
    """Subscriber lac sums per tumbling window of event time, each window emitted
    once when the watermark closes it.

    Copies are removed by a first aggregation per (subscriber, window, message
    id), chained into the sum: a message counts once, and a row is late exactly
    when its window has closed, as for the sum itself.
    """
    readings = decode_readings(stream, dedupe=False).withWatermark("event_ts", delay)
    per_msg = readings.groupBy("imsi", F.window("event_ts", size).alias("w"), "topic", "kpartition", "koffset").agg(
        F.first("lac").alias("lac"))
    sums = (per_msg.groupBy("imsi", F.window(F.window_time("w"), size).alias("w")).agg(F.sum("lac").alias("lac"))
            .select("imsi", F.col("w.start").alias("window_start"), "lac"))
    return (sums.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def arrival_sums_stream(stream: DataFrame, out_path: str, checkpoint: str, lag: str = "1 millisecond",
                        size: str = WINDOW) -> DataStreamWriter:
    """Sums of the five-type topic per key and window of arrival time, each emitted once when its window closes.

    Arrival is the clock, so no message is late while partitions run at most ``lag`` apart. Copies
    collapse in a first aggregation per window and message, so only open windows hold state.
    """
    msgs = stream.where((F.col("topic") == "sums_in") & (F.col("value") != ""))
    rows = decode_lenient(msgs, SUMS_FIELDS, empty_string_null=True, dedupe=False).withWatermark("arrival_ts", lag)
    fields = [name for name, _ in SUMS_FIELDS]
    once = (rows.groupBy(F.window("arrival_ts", size).alias("w"), "kpartition", "koffset")
            .agg(F.first(F.struct(*fields)).alias("row")).select("w", "row.*"))
    return (field_sums(once, F.window(F.window_time("w"), size)).writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


SPEND_SCHEMA = ("id string, start_arrival_us bigint, start_kpartition int, start_koffset bigint, start_amount double, "
                "end_arrival_us bigint, end_kpartition int, end_koffset bigint, end_amount double")
SPEND_ALERTS_TOPIC = "spend_alerts"


def spend_alert_stream(stream: DataFrame, out_path: str, checkpoint: str, lag: str = "1 millisecond",
                       spike: float = spend.SPIKE, drop: float = spend.DROP, within_us: int = spend.WITHIN_US,
                       bootstrap_servers: str | None = None) -> DataStreamWriter:
    """The spike-then-drop pattern as a stream: each alert goes to a topic, and each spike is reported once.

    Spikes that a drop follows in time stand under ``<out>/outcome=alert``, the others under
    ``outcome=timeout``, with the time that decided them. Alert texts go to the topic ``spend_alerts`` of
    the brokers, or of the folder ``<out>_topic`` without any. A retried batch replaces its own output.
    Partitions may arrive up to ``lag`` apart.
    """
    rows = spend.decode_spend(stream).where("valid").withWatermark("arrival_ts", lag)
    rows = (rows.withColumn("_start", is_nan_safe_gt("amount", spike)).withColumn("_end", is_nan_safe_lt("amount", drop))
            # Naming the time column keeps this filter above the watermark, so all rows advance the clock.
            .where(F.col("_start") | F.col("_end") | F.col("arrival_ts").isNull()))
    decided = first_end_stream(rows, "id", ["arrival_us", "kpartition", "koffset"], "_start", "_end", within_us, ["amount"], SPEND_SCHEMA)
    found = F.col("end_arrival_us").isNotNull()
    reports = decided.select(
        "start_kpartition", "start_koffset", "id", "start_amount", F.when(found, "alert").otherwise("timeout").alias("outcome"),
        "end_kpartition", "end_koffset", "end_amount",
        F.timestamp_micros(F.coalesce("end_arrival_us", F.col("start_arrival_us") + within_us)).alias("decided_ts"),
        spend.alert_text("id", "start_amount", "end_amount").alias("alert"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish_batch(batch.where("outcome = 'alert'").select(F.col("id").alias("key"), F.col("alert").alias("value")),
                          SPEND_ALERTS_TOPIC, batch_id, bootstrap_servers, f"{out_path}_topic")
            for outcome in ("alert", "timeout"):
                batch.where(F.col("outcome") == outcome).drop("outcome").write.mode("overwrite").parquet(f"{out_path}/outcome={outcome}/batch={batch_id}")
        finally:
            batch.unpersist()

    return reports.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)


ALERT_SCHEMA = ("id string, start_ts bigint, start_kpartition int, start_koffset bigint, start_volume double, "
                "end_ts bigint, end_kpartition int, end_koffset bigint, end_volume double")


def payment_alert_stream(stream: DataFrame, out_path: str, checkpoint: str,
                         delay_ms: int = WATERMARK_DELAY_MS, within_ms: int = PATTERN_WITHIN_MS) -> DataStreamWriter:
    """Small-then-large payment alerts as a stream, with event time from ``ts`` and a
    bounded-disorder watermark; open candidates live in the checkpointed state.
    Redelivered copies (same kpartition and koffset) are skipped by the state."""
    p = decode_payments(stream).where("valid")
    success = is_success()
    p = (p.withColumn("_start", success & is_nan_safe_lt("volume", SMALL_LIMIT))
         .withColumn("_end", success & is_nan_safe_gt("volume", LARGE_LIMIT))
         # A stream drops rows that stand exactly on its watermark, though these are not late yet.
         .withWatermark("event_ts", f"{delay_ms + 1} milliseconds")
         # Naming the time column keeps this filter above the watermark, so rows that
         # meet neither predicate still advance event time.
         .where(F.col("_start") | F.col("_end") | F.col("event_ts").isNull()))
    m = followed_by_stream(p, "id", "ts", ["kpartition", "koffset"], "_start", "_end", within_ms,
                           ["volume"], ALERT_SCHEMA)
    alerts = m.select("id", "start_kpartition", "start_koffset", "start_ts", "start_volume", "end_kpartition",
                      "end_koffset", "end_ts", "end_volume",
                      alert_text("id", "start_ts", "start_volume", "end_ts", "end_volume").alias("alert"))
    return (alerts.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def area_dwell_stream(stream: DataFrame, out_path: str, checkpoint: str, gap_ms: int = 300_000,
                      ttl_ms: int | None = None, lag: str = "1 hour") -> DataStreamWriter:
    """Dwell time per sighting and area as a stream, state kept in the checkpoint.

    With ``ttl_ms``, states go once arrival time has passed them by; a partition of the
    topic may lag behind the others by up to ``lag`` without losing messages.
    """
    # A stream can have one state in Python, and that is the dwell state: so Spark keeps the ids seen here. Copies
    # go between decoding and its checks, or the optimizer would decode a message anew in each of these.
    tokens = explode_areas(decode_sightings(stream))
    if ttl_ms is not None:
        tokens = tokens.withWatermark("arrival_ts", lag)
    out = dwell_stream(tokens, gap_ms, ttl_ms)
    return (out.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def area_presence_stream(stream: DataFrame, out_path: str, checkpoint: str, gap_ms: int = GAP_MS, ttl_ms: int = TTL_MS,
                         lag: str = "1 millisecond") -> DataStreamWriter:
    """Who has left which area, told once ``ttl_ms`` have passed without a sighting, and every sighting's dwell time.

    Departures stand under ``<out>/departures``, dwell times under ``<out>/dwell``, each in a folder per
    batch that a retry replaces. Partitions of the topic may arrive up to ``lag`` apart.
    """
    tokens = explode_areas(decode_sightings(stream, dedupe=False)).withWatermark("arrival_ts", lag)
    ended = F.col("koffset").isNull()
    seen = F.col("last_seen_us")
    outputs = {
        "departures": (ended, ["user_id", "area", F.timestamp_micros("entered_us").alias("entered_ts"), F.timestamp_micros(seen).alias("last_seen_ts"),
                               F.timestamp_micros(seen + 1000 * ttl_ms).alias("left_ts"), "sightings", "max_stay_ms"]),
        "dwell": (~ended, ["kpartition", "koffset", "pos", "user_id", "area", F.timestamp_micros("ts_us").alias("ts"), "stay_ms"]),
    }

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, (rows, columns) in outputs.items():
                batch.where(rows).select(*columns).write.mode("overwrite").parquet(f"{out_path}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return presence_stream(tokens, gap_ms, ttl_ms).writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)


def first_sends_stream(stream: DataFrame, out_path: str, checkpoint: str, within_s: int = RETRY_S,
                       lag: str = "1 millisecond") -> DataStreamWriter:
    """Payments without the retries of their producers, as a live stream.

    A payment comes out once its last possible retry is over; then its payload is forgotten. Copies of
    a message are retries too. Partitions of the topic may arrive up to ``lag`` apart.
    """
    payments = decode_payments(stream).where("valid").withWatermark("arrival_ts", lag)
    return (first_sends(payments, within_s).writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def fan_out(stream: DataFrame, stages: Callable[[DataFrame], dict[str, DataFrame]], out_path: str,
            checkpoint: str) -> DataStreamWriter:
    """Read the input once per micro-batch and write each stage to its own sink.

    The batch is cached so the stages share one read; each stage's output for
    batch N goes to ``<out>/stage=<name>/batch=<N>`` with overwrite, so a retried
    batch replaces its own output instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, frame in stages(batch).items():
                frame.write.mode("overwrite").parquet(f"{out_path}/stage={name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


"""Classify topic: route transactions by case-insensitive type and a volume threshold.

A classify message is ``id,type,volume``; it is valid when the value is
non-empty, splits into at least three fields and the volume is a number
(surrounding whitespace allowed). Routes: type1, type2, type3 (volume >= 50),
type4 (other type3), and main for everything else, type4 included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import is_nan_safe_ge, java_string, parse_double
from eventide.functions.text import field, split_fields
from eventide.operators.routing import route, write_routes
from eventide.session import fresh_path
from eventide.sources.feeds import MESSAGE_ID, distinct_messages, read_feed
from eventide.functions.duckdb_sql import is_double_sql, java_double_sql, split_fields_sql, trimmed_sql

FEED = "typed_feed"
THRESHOLD = 50.0
WINDOW = "30 seconds"


def decode_classify(feed: DataFrame) -> DataFrame:
    """Add ``valid, id, type, volume`` (parsed fields null when invalid)."""
    fields = split_fields("value")
    volume = parse_double(field(fields, 3), trim=True)
    valid = F.col("value").isNotNull() & (F.col("value") != "") & (F.size(fields) >= 3) & volume.isNotNull()
    return (
        feed.withColumn("valid", valid)
        .withColumn("id", F.when(valid, field(fields, 1)))
        .withColumn("type", F.when(valid, field(fields, 2)))
        .withColumn("volume", F.when(valid, volume))
    )


def type_routes(df: DataFrame, type_col: str = "type", volume_col: str = "volume",
                threshold: float = THRESHOLD) -> DataFrame:
    """Add ``route`` by lower-cased type and the volume threshold."""
    t = F.lower(F.col(type_col))
    return route(
        df,
        [
            ("type1", t == "type1"),
            ("type2", t == "type2"),
            ("type3", (t == "type3") & is_nan_safe_ge(volume_col, threshold)),
            ("type4", t == "type3"),
        ],
    )


def type_line(type_col: Column, volume_col: Column, id_col: Column) -> Column:
    """'type=<type>, volume=<volume>, id=<id>' with nulls shown as 'null'."""
    def show(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat(F.lit("type="), show(type_col), F.lit(", volume="), show(java_string(volume_col)),
                    F.lit(", id="), show(id_col.cast("string")))


def routed_classify(spark: SparkSession, root: str) -> DataFrame:
    msgs = distinct_messages(decode_classify(read_feed(spark, root, FEED))).where("valid")
    routed = type_routes(msgs)
    return routed.withColumn("line", type_line(F.col("type"), F.col("volume"), F.col("id")))


def type_route_files(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Route classify messages to five text outputs (overwritten); returns the routed lines."""
    routed = routed_classify(spark, root).select("kpartition", "koffset", "route", "line")
    write_routes(routed, out_path or fresh_path(spark, "type_routes"))
    return routed


def route_counts_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Messages and volume per route per 30 s tumbling window of arrival time."""
    routed = routed_classify(spark, root)
    return (
        routed.groupBy(F.window("arrival_ts", WINDOW).alias("w"), "route")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("volume").alias("volume_sum"))
        .select(F.col("w.start").alias("window_start"), "route", "messages", "volume_sum")
    )


def type_route_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows read = messages per route + set-aside messages + redelivered copies."""
    feed = read_feed(spark, root, FEED)
    per_msg = feed.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("_n"), F.first("value").alias("value"))
    routed = type_routes(decode_classify(per_msg))
    outcome = F.when(F.col("valid"), F.col("route")).otherwise(F.lit("invalid"))
    msgs = routed.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    copies = per_msg.agg(F.sum(F.col("_n") - 1).alias("rows")).select(F.lit("copy").alias("outcome"), "rows")
    return msgs.unionByName(copies).where(F.col("rows") > 0)


# What the classify jobs return, as DuckDB SQL over views named after the tables.

_ROUTED_CTE = f"""msgs AS (SELECT topic, kpartition, koffset, count(*) AS n, any_value(value) AS value, any_value(arrival_ts) AS arrival_ts
         FROM typed_feed GROUP BY topic, kpartition, koffset),
parts AS (SELECT *, {split_fields_sql('value')} AS f FROM msgs),
decoded AS (SELECT *, value IS NOT NULL AND value <> '' AND len(f) >= 3 AND {is_double_sql(trimmed_sql('f[3]'))} AS valid
            FROM parts),
routed AS (
  SELECT *, f[1] AS id, f[2] AS type, TRY_CAST({trimmed_sql('f[3]')} AS DOUBLE) AS volume,
         CASE WHEN lower(f[2]) = 'type1' THEN 'type1' WHEN lower(f[2]) = 'type2' THEN 'type2'
              WHEN lower(f[2]) = 'type3' AND NOT isnan(TRY_CAST({trimmed_sql('f[3]')} AS DOUBLE))
                   AND TRY_CAST({trimmed_sql('f[3]')} AS DOUBLE) >= 50 THEN 'type3'
              WHEN lower(f[2]) = 'type3' THEN 'type4' ELSE 'main' END AS route
  FROM decoded WHERE valid)"""

TYPE_ROUTE_FILES_SQL = f"""WITH {_ROUTED_CTE}
SELECT kpartition, koffset, route, 'type=' || type || ', volume=' || {java_double_sql('volume')} || ', id=' || id AS line
FROM routed"""

ROUTE_COUNTS_PER_WINDOW_SQL = f"""WITH {_ROUTED_CTE}
SELECT make_timestamp((epoch_us(arrival_ts) // 30000000) * 30000000) AS window_start, route,
       count(*) AS messages, sum(volume) AS volume_sum
FROM routed GROUP BY ALL"""

TYPE_ROUTE_RECONCILE_SQL = f"""WITH {_ROUTED_CTE}
SELECT outcome, sum(rows)::BIGINT AS rows FROM (
  SELECT route AS outcome, count(*) AS rows FROM routed GROUP BY 1
  UNION ALL SELECT 'invalid', count(*) FROM decoded WHERE NOT valid
  UNION ALL SELECT 'copy', sum(n - 1) FROM msgs) GROUP BY 1 HAVING sum(rows) > 0"""

"""Status topic: add one to the amount, then route by exact status and amount.

A status message is ``id,amount,status`` where the id is the event time as an
integer of epoch milliseconds. Routes: canceled, waiting, over50 (succeed with
amount + 1 >= 50), below50 (other succeed) and main. Status compares exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import is_nan_safe_ge, java_string, parse_double, parse_long
from eventide.functions.text import field, split_fields
from eventide.operators.routing import route, write_routes
from eventide.session import fresh_path
from eventide.sources.feeds import distinct_messages, read_feed
from eventide.functions.duckdb_sql import (is_double_sql, is_long_sql, java_double_sql, split_fields_sql,
                                           trimmed_sql)

FEED = "status_feed"
THRESHOLD = 50.0
SIDE_ROUTES = ["canceled", "waiting", "over50", "below50"]


def decode_status(feed: DataFrame) -> DataFrame:
    """Add ``valid, id, amount, status`` (parsed fields null when invalid)."""
    fields = split_fields("value")
    id_ = parse_long(field(fields, 1))
    amount = parse_double(field(fields, 2), trim=True)
    valid = (F.col("value").isNotNull() & (F.col("value") != "") & (F.size(fields) >= 3)
             & id_.isNotNull() & amount.isNotNull())
    return (
        feed.withColumn("valid", valid)
        .withColumn("id", F.when(valid, id_))
        .withColumn("amount", F.when(valid, amount))
        .withColumn("status", F.when(valid, field(fields, 3)))
    )


def status_routes(df: DataFrame, id_col: str = "id", amount_col: str = "amount",
                  status_col: str = "status", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``amount1`` (amount + 1), ``route`` and ``line`` ('<id>, <amount1>, <status>')."""
    df = df.withColumn("amount1", F.col(amount_col) + F.lit(1.0))
    s = F.col(status_col)
    routed = route(
        df,
        [
            ("canceled", s == "canceled"),
            ("waiting", s == "waiting"),
            ("over50", (s == "succeed") & is_nan_safe_ge("amount1", threshold)),
            ("below50", s == "succeed"),
        ],
    )
    return routed.withColumn("line", status_line(F.col(id_col), F.col("amount1"), s))


def status_line(id_col: Column, amount: Column, status: Column) -> Column:
    def show(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat(show(id_col.cast("string")), F.lit(", "), show(java_string(amount)), F.lit(", "), show(status))


def status_route_files(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Route every valid status message (however late its event time); side routes are
    written to their own text folders, and all routed rows are returned."""
    msgs = distinct_messages(decode_status(read_feed(spark, root, FEED))).where("valid")
    routed = status_routes(msgs).select("kpartition", "koffset", "route", "line")
    write_routes(routed, out_path or fresh_path(spark, "status_routes"), routes=SIDE_ROUTES)
    return routed


# What the status job returns, as DuckDB SQL over views named after the tables.

STATUS_ROUTE_FILES_SQL = f"""WITH msgs AS (SELECT DISTINCT topic, kpartition, koffset, value FROM status_feed),
parts AS (SELECT *, {split_fields_sql('value')} AS f FROM msgs WHERE value IS NOT NULL AND value <> ''),
v AS (SELECT kpartition, koffset, TRY_CAST(f[1] AS BIGINT) AS id,
             TRY_CAST({trimmed_sql('f[2]')} AS DOUBLE) + 1 AS amount1, f[3] AS status
      FROM parts WHERE len(f) >= 3 AND {is_long_sql('f[1]')} AND {is_double_sql(trimmed_sql('f[2]'))})
SELECT kpartition, koffset,
       CASE WHEN status = 'canceled' THEN 'canceled' WHEN status = 'waiting' THEN 'waiting'
            WHEN status = 'succeed' AND NOT isnan(amount1) AND amount1 >= 50 THEN 'over50'
            WHEN status = 'succeed' THEN 'below50' ELSE 'main' END AS route,
       CAST(id AS VARCHAR) || ', ' || {java_double_sql('amount1')} || ', ' || status AS line
FROM v"""

"""Table declarations as typed column lists."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.csv import split_csv, typed_field
from eventide.functions.text import strip_one_cr
from eventide.plans.feeds import all_feeds
from eventide.sources.declared import declared_columns, latest_properties
from eventide.sources.feeds import distinct_messages, read_table

CONFORMANCE = "decl_name string, col_index int, col_name string, messages bigint, missing bigint, bad bigint"


def declared_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Ordered typed columns of every declaration; unknown type names are not accepted."""
    return declared_columns(read_table(spark, root, "table_decls"))


def declared_topic_conformance(spark: SparkSession, root: str) -> DataFrame:
    """How often each declared column is missing from its topic's messages, or does not fit its type."""
    return conformance(read_table(spark, root, "table_decls"), all_feeds(spark, root))


def conformance(decls: DataFrame, feed: DataFrame) -> DataFrame:
    """Count, per payload column of every CSV declaration, its topic's messages, absent or empty fields, and misfits.

    Declarations are a handful of metadata rows, which become one aggregation: all of them are checked in a
    single pass over the messages. Declarations with an unknown type are left out.
    """
    columns = declared_columns(decls).orderBy("decl_name", "col_index").collect()
    properties = {(r.decl_name, r.prop_key): r.prop_value for r in latest_properties(decls).collect()}
    messages = distinct_messages(feed).withColumn("_text", strip_one_cr("value")).where("_text <> ''")
    counts, rows, topics = [], [], set()
    for name, group in groupby(columns, key=lambda r: r.decl_name):
        group = list(group)
        if not all(r.accepted for r in group) or properties.get((name, "format.type")) != "csv":
            continue
        payload, parts = [r for r in group if not r.proctime], f"_parts{len(topics)}_{len(rows)}"
        topic = properties.get((name, "connector.topic"))
        topics.add(topic)
        mine = F.col("topic") == F.lit(topic)
        fields = split_csv("_text", [f"f{i}" for i in range(len(payload))], sep=properties.get((name, "format.field-delimiter")) or ",")
        messages = messages.withColumn(parts, F.when(mine, fields)) if payload else messages
        for i, column in enumerate(payload):
            text, n = F.col(f"{parts}.f{i}"), len(rows)
            filled = F.coalesce(text != "", F.lit(False))
            counts += [F.count(F.when(mine, 1)).alias(f"_n{n}"), F.count(F.when(mine & ~filled, 1)).alias(f"_missing{n}"),
                       F.count(F.when(mine & filled & typed_field(text, column.spark_type).isNull(), 1)).alias(f"_bad{n}")]
            rows.append(F.struct(F.lit(name).alias("decl_name"), F.lit(column.col_index).alias("col_index"), F.lit(column.col_name).alias("col_name"),
                                 F.col(f"_n{n}").alias("messages"), F.col(f"_missing{n}").alias("missing"), F.col(f"_bad{n}").alias("bad")))
    if not rows:
        return decls.sparkSession.createDataFrame([], CONFORMANCE)
    return messages.where(F.col("topic").isin(*(topics - {None}))).agg(*counts).select(F.inline(F.array(*rows)))


# The declared column lists, as DuckDB SQL over a view named table_decls.
DECLARED_SCHEMAS_SQL = r"""WITH latest AS (SELECT decl_name, prop_key, arg_max(prop_value, prop_seq) AS v FROM table_decls GROUP BY ALL),
s AS (SELECT decl_name, CAST(regexp_extract(prop_key, '^schema\.(\d+)\.', 1) AS INTEGER) AS col_index,
             regexp_extract(prop_key, '^schema\.\d+\.(name|type|proctime)$', 1) AS attr, v
      FROM latest WHERE regexp_full_match(prop_key, 'schema\.\d+\.(name|type|proctime)')),
w AS (SELECT decl_name, col_index, max(v) FILTER (WHERE attr = 'name') AS col_name,
             max(v) FILTER (WHERE attr = 'type') AS type_name, max(v) FILTER (WHERE attr = 'proctime') AS pt
      FROM s GROUP BY ALL)
SELECT decl_name, col_index, col_name, type_name,
       CASE upper(type_name) WHEN 'STRING' THEN 'string' WHEN 'INT' THEN 'int' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'FLOAT' THEN 'float' WHEN 'DOUBLE' THEN 'double'
            WHEN 'SQL_TIMESTAMP' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean' END
         AS spark_type,
       upper(type_name) IN ('STRING', 'INT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'SQL_TIMESTAMP', 'TIMESTAMP', 'BOOLEAN')
         AS accepted,
       COALESCE(lower(pt) = 'true', false) AS proctime
FROM w WHERE col_name IS NOT NULL"""

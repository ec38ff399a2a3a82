"""Merging the small files of an hourly archive into few large ones.

A live archive rolls its files often, and a year of it is millions of small files that are slow to list and
read. Compaction writes the lines of each hour anew, in files of about 128 MiB::

    <out>/lines/run=<id>/bucket=<hour>/part=<n>/   the lines
    <out>/hours/                                   which run holds an hour, with its size

An hour is replaced by naming its new run in ``hours``, which Spark commits as a whole after all lines
are written. Readers follow that table. A run that stops halfway is never named, so it neither loses nor
repeats a line, and the next run does its work again. Nothing is deleted: old runs stay until the
archive's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize

FILE_BYTES = 128 * 1024 * 1024
HOURS = "bucket string, run string, lines bigint, bytes bigint, made_at timestamp"


def read_lines(spark: SparkSession, path: str, folders: str) -> DataFrame:
    """Archived lines with the columns of their ``folders``; a carriage return is part of its line."""
    return spark.read.schema(f"value string, {folders}").option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def current_hours(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest run of each hour, with its lines and bytes."""
    try:
        hours = spark.read.schema(HOURS).parquet(f"{out_path}/hours")
    except AnalysisException:
        hours = spark.createDataFrame([], HOURS)
    return hours.groupBy("bucket").agg(F.max_by(F.struct("run", "lines", "bytes"), "made_at").alias("_h")).select("bucket", "_h.*")


def read_compacted(spark: SparkSession, out_path: str) -> DataFrame:
    """The lines of a compacted archive (bucket, line, file); only the folders of current runs are read."""
    lines = read_lines(spark, f"{out_path}/lines", "run string, bucket string, part int").select("*", F.input_file_name().alias("file"))
    return lines.join(current_hours(spark, out_path).select("run", "bucket"), ["run", "bucket"], "left_semi").select("bucket", "line", "file")


def compact_archive(spark: SparkSession, path: str, out_path: str, file_bytes: int = FILE_BYTES) -> None:
    """Bring the compacted copy ``out_path`` up to date with the archive at ``path`` (``bucket=<hour>`` folders).

    An archive only grows, so hours whose lines and bytes are unchanged are left as they are.
    """
    lines = read_lines(spark, path, "bucket string")
    size = F.octet_length("line") + 1
    sizes = lines.groupBy("bucket").agg(F.count(F.lit(1)).alias("lines"), F.sum(size).cast("long").alias("bytes"))
    due = materialize(sizes.join(current_hours(spark, out_path), ["bucket", "lines", "bytes"], "left_anti"), "hours_due")
    if due.isEmpty():
        return
    run = uuid.uuid4().hex
    parts = F.ceil(F.col("bytes") / F.lit(file_bytes))
    # Each reader deals its lines out in turn, so the parts of an hour are of like size.
    rows = (lines.withColumn("_turn", F.monotonically_increasing_id()).join(due.select("bucket", parts.alias("_parts")), "bucket")
            .select("bucket", (F.col("_turn") % F.col("_parts")).cast("int").alias("part"), "line"))
    rows.repartition("bucket", "part").write.partitionBy("bucket", "part").option("lineSep", "\n").text(f"{out_path}/lines/run={run}")
    named = due.select("bucket", F.lit(run).alias("run"), "lines", "bytes", F.current_timestamp().alias("made_at"))
    named.coalesce(1).write.mode("append").parquet(f"{out_path}/hours")


def compaction_report(spark: SparkSession, out_path: str) -> DataFrame:
    """Lines, bytes and files of each hour of a compacted archive, counted from its files."""
    return read_compacted(spark, out_path).groupBy("bucket", "file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes")).groupBy("bucket").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").cast("long").alias("bytes"), F.count(F.lit(1)).alias("files"))

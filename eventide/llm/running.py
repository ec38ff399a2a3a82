"""Running totals along a hashed order, spread over tasks however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_EACH = 100_000


def with_running_total(df: DataFrame, group: str, order: list[str], value: str, name: str, rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    Rows are ordered by the hash of ``order``, then by ``order`` itself. The hash range is
    cut into chunks of about 100,000 rows (``rows``: how many rows ``df`` has); each chunk
    is summed on its own and starts from the total of the chunks before it, so that no
    task holds a whole group. Rows equal in all of ``order`` follow each other in any order.
    """
    chunks = max(1, -(-rows // ROWS_EACH))
    df = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_chunk", F.pmod(F.shiftright("_hash", 20), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum"))
              .select(F.col(group).alias("_group"), F.col("_chunk").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(group, "_chunk").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_at")))
            .withColumn(name, F.col(name) + F.col("_offset"))
            .drop("_hash", "_chunk", "_group", "_at", "_offset"))

"""The version of a record that was known at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import BUSY_ROWS, running_per_key


def with_newest(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, values: Sequence[str], name: str,
                chunk_us: int = 3_600_000_000, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Add to each row, as a struct ``name``, its key's newest version from ``since`` at or before the row's time ``at``.

    The struct holds ``since`` and ``values``, whose first columns settle ties (the largest wins); it is null
    where no version was there yet. Later versions never change a row. Rows and versions are put in one order
    of time and scanned once, so no row is paired with every version of its key. Keys must not be null.
    """
    known = versions.select(F.col(key), F.unix_micros(since).alias("_at"), F.lit(0).alias("_asks"), F.struct(since, *values).alias("_version"))
    asking = rows.withColumn("_at", F.unix_micros(at)).withColumn("_asks", F.lit(1))
    both = asking.unionByName(known, allowMissingColumns=True).withColumn("_chunk", F.floor(F.col("_at") / F.lit(chunk_us)))
    found = running_per_key(both, [key], ["_at", "_asks"], "_chunk", "_version", name, busy_rows=busy_rows)
    return found.where("_asks = 1").drop("_at", "_asks", "_version", "_chunk")

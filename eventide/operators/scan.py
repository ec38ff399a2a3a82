"""Running aggregates along an ordered key, split into chunks so no key is one task.

Several operators need, for each row, an aggregate over the rows before it in
the key's order: the largest event time seen so far (watermarks, visit gaps),
the smallest time since a visit began, or the next row meeting a predicate. A
window partitioned by the key alone would send a hot key, which may hold a
large share of all rows, to a single task. Here the key's sequence is cut into
chunks (for example by minute of arrival); each chunk is scanned in its own
task, a small summary per chunk is scanned per key, and the carried value is
joined back. Max, min and sum are associative, so the result is exact.

Most keys are small, though, and chunks would only cost them a summary and a join.
:func:`split_busy` sets the few keys apart that are worth it; a plain window per key does for
the rest. :func:`running_per_key` puts the two together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize as write_and_read

# A key with more rows than this is scanned in chunks; one task sorts this many with ease.
BUSY_ROWS = 1_000_000


def _add(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


_AGG = {"max": (F.max, F.greatest), "min": (F.min, F.least), "sum": (F.sum, _add)}


def running_agg(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    value: str | Column,
    out: str,
    how: str = "max",
    include_current: bool = False,
    reset: str | None = None,
    reverse: bool = False,
    materialize: bool = False,
) -> DataFrame:
    """Add ``out``: ``how`` of ``value`` over the earlier rows of each key.

    ``order`` sorts a key's rows; ``chunk`` must not decrease along that order
    (a time bucket of the first order column works). With ``reverse`` the scan
    runs from the end, so "earlier" means later in ``order``. With ``reset``, a
    row where that boolean column is true starts a new segment and the
    aggregate covers only its own segment. Keys must not be null. Nulls in
    ``value`` are ignored; ``out`` is null when nothing qualifies.

    The rows feed both the per-chunk summary and the final join. With
    ``materialize`` they are written once as a table in the session's shared
    folder and read back, so the two branches read that copy instead of
    recomputing the input, and a lost executor does not replay the lineage.
    """
    agg_fn, combine = _AGG[how]
    keys = list(keys)
    part = keys + [chunk]
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    chunk_sort = F.col(chunk).desc() if reverse else F.col(chunk).asc()
    unbounded = Window.unboundedPreceding
    v = F.col(value) if isinstance(value, str) else value

    rows = df.withColumn("_scan_v", v)
    if materialize:
        rows = write_and_read(rows, "scan_input")
    w_chunk = Window.partitionBy(*part).orderBy(*sort)
    if reset:
        rows = rows.withColumn(
            "_scan_seg", F.sum(F.col(reset).cast("int")).over(w_chunk.rowsBetween(unbounded, 0))
        )
        seg_part = part + ["_scan_seg"]
    else:
        rows = rows.withColumn("_scan_seg", F.lit(0))
        seg_part = part
    frame_end = 0 if include_current else -1
    w_seg = Window.partitionBy(*seg_part).orderBy(*sort).rowsBetween(unbounded, frame_end)
    rows = rows.withColumn("_scan_in", agg_fn("_scan_v").over(w_seg))

    # One summary row per (key, chunk): whether it restarts, and the aggregate of
    # its last segment (all of it when it does not restart).
    if reset:
        rows = rows.withColumn("_scan_last", F.max("_scan_seg").over(Window.partitionBy(*part)))
        summary = rows.groupBy(*part).agg(
            F.max(F.col(reset).cast("int")).alias("_scan_has_reset"),
            agg_fn(F.when(F.col("_scan_seg") == F.col("_scan_last"), F.col("_scan_v"))).alias("_scan_tail"),
        )
        w_keys = Window.partitionBy(*keys).orderBy(chunk_sort)
        summary = summary.withColumn(
            "_scan_cseg", F.sum("_scan_has_reset").over(w_keys.rowsBetween(unbounded, 0))
        )
        w_cseg = Window.partitionBy(*keys, "_scan_cseg").orderBy(chunk_sort).rowsBetween(unbounded, 0)
        summary = summary.withColumn("_scan_out", agg_fn("_scan_tail").over(w_cseg))
        summary = summary.withColumn("_scan_carry", F.lag("_scan_out").over(w_keys))
    else:
        summary = rows.groupBy(*part).agg(agg_fn("_scan_v").alias("_scan_tail"))
        w_keys = Window.partitionBy(*keys).orderBy(chunk_sort)
        summary = summary.withColumn("_scan_carry", agg_fn("_scan_tail").over(w_keys.rowsBetween(unbounded, -1)))
    summary = summary.select(*part, "_scan_carry")

    joined = rows.join(summary, on=part, how="left")
    result = F.when(F.col("_scan_seg") == 0, combine(F.col("_scan_in"), F.col("_scan_carry"))).otherwise(
        F.col("_scan_in")
    )
    return joined.withColumn(out, result).drop(
        "_scan_v", "_scan_seg", "_scan_in", "_scan_carry", "_scan_last"
    )


def split_busy(df: DataFrame, keys: Sequence[str], busy_rows: int = BUSY_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of keys with up to ``busy_rows`` rows, and those of busier keys (None without any).

    The rows are written once in the shared folder, and both parts read that table. There are at most
    ``rows / busy_rows`` busy keys, so the list of them stays small. Keys must not be null.
    """
    rows = write_and_read(df, "rows_by_key")
    busy = write_and_read(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_rows).select(*keys), "busy_keys")
    if busy.isEmpty():
        return rows, None
    return rows.join(busy, list(keys), "left_anti"), rows.join(busy, list(keys), "left_semi")


def running_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str, value: str | Column, out: str,
                    how: str = "max", include_current: bool = False, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """:func:`running_agg` for many keys of unlike sizes: one shuffle for most, chunks for the busy ones."""
    few, many = split_busy(df.withColumn("_run_v", F.col(value) if isinstance(value, str) else value), keys, busy_rows)
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    result = few.withColumn(out, _AGG[how][0]("_run_v").over(frame))
    if many is not None:
        result = result.unionByName(running_agg(many, keys, order, chunk, "_run_v", out, how, include_current, materialize=True))
    return result.drop("_run_v")

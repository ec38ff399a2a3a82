"""Two-stage sequence patterns: "a row meeting A, then a row meeting B within T".

Semantics ("skip till next match"): every start row opens its own candidate;
it pairs with the *first* later row of its key that meets the end predicate;
one end row completes every open candidate; a row never pairs with itself; the
bound is strict, ``end_time - start_time < within``. Starts whose first later
end is too late (or missing) time out at ``start_time + within``.

Batch plan: keep only rows meeting either predicate, then find for each row the
earliest later end row with a reverse running ``min`` over a struct that sorts
by the key's order; no pairs are ever enumerated. Two layouts keep a busy key
from landing in one task:

* interval no longer than ``chunk_ms``: rows go to time buckets as wide as the
  interval, and each end row is also copied into the previous bucket. Every end
  a start can pair with is then in the start's bucket, so one window per
  (key, bucket) finishes the job in a single shuffle;
* longer intervals: a chunked scan (:mod:`eventide.operators.scan`) carries the
  next end across chunks, which costs a summary and a join but no copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import running_agg


def followed_by(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    time_ms: str,
    is_start: Column,
    is_end: Column,
    within_ms: int,
    end_cols: Sequence[str],
    chunk_ms: int = 60_000,
    prefix: str = "end_",
) -> DataFrame:
    """One row per start row, with ``matched`` and the first later end's columns.

    ``order`` lists the columns that sort a key's rows (its first column must
    rise with ``time_ms``, an epoch-millisecond column). The end's ``end_cols``
    come back as ``<prefix><name>`` and are null when unmatched; ``matched`` is
    true when that end comes within ``within_ms`` of the start.
    """
    cand = (
        df.withColumn("_pat_start", F.coalesce(is_start, F.lit(False)))
        .withColumn("_pat_end", F.coalesce(is_end, F.lit(False)))
        .where(F.col("_pat_start") | F.col("_pat_end"))
        .withColumn("_pat_chunk", F.floor(F.col(time_ms) / F.lit(chunk_ms)))
    )
    end_struct = F.when(
        F.col("_pat_end"),
        F.struct(
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
            F.col(time_ms).alias("_t"),
            *[F.col(c).alias(c) for c in end_cols],
        ),
    )
    if within_ms <= chunk_ms:
        bucket = F.floor(F.col(time_ms) / F.lit(within_ms))
        cand = cand.withColumn(
            "_pat_bucket", F.explode(F.when(F.col("_pat_end"), F.array(bucket, bucket - 1)).otherwise(F.array(bucket)))
        )
        # A row that is both start and end opens its candidate in its own bucket only.
        cand = cand.withColumn("_pat_start", F.col("_pat_start") & (F.col("_pat_bucket") == bucket))
        w = (Window.partitionBy(key, "_pat_bucket").orderBy(*[F.col(c).desc() for c in order])
             .rowsBetween(Window.unboundedPreceding, -1))
        scanned = cand.withColumn("_pat_next", F.min(end_struct).over(w)).drop("_pat_bucket")
    else:
        scanned = running_agg(
            cand, [key], list(order), "_pat_chunk", end_struct, "_pat_next", how="min", reverse=True,
            materialize=True,
        )
    starts = scanned.where(F.col("_pat_start"))
    matched = F.col("_pat_next").isNotNull() & (F.try_subtract(F.col("_pat_next._t"), F.col(time_ms)) < F.lit(within_ms))
    matched = F.coalesce(matched, F.lit(False))  # times too far apart for a long
    out = starts.withColumn("matched", matched)
    for c in end_cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("matched"), F.col(f"_pat_next.{c}")))
    return out.drop("_pat_start", "_pat_end", "_pat_chunk", "_pat_next")


def repeats_then(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    time_ms: str,
    is_repeat: Column,
    times: int,
    is_end: Column,
    within_ms: int,
    end_cols: Sequence[str],
    prefix: str = "end_",
) -> DataFrame:
    """Runs of ``times`` repeats of a key that an end follows, all within ``within_ms``; one row per run.

    Each row meeting ``is_repeat`` starts a run with the next ``times - 1`` such rows; other rows may lie
    between. Its end is the first row after the run that meets ``is_end``. Runs may overlap and share an
    end. Only runs whose end comes less than ``within_ms`` after the start are returned, with the end's
    ``end_cols`` as ``<prefix><name>``.

    Every row goes to its time bucket, as wide as the interval, and to the one before, so a start finds
    all rows it can need in its own bucket. A busy key is spread over its buckets, in a single shuffle.
    """
    if times < 1 or within_ms < 1:
        raise ValueError("a run takes one repeat or more, and an interval of 1 ms or more")
    rows = (df.withColumn("_rep", F.coalesce(is_repeat, F.lit(False))).withColumn("_end", F.coalesce(is_end, F.lit(False)))
            .where(F.col("_rep") | F.col("_end")))
    # Whole-number division, as times may be any long.
    rows = rows.withColumn("_own", F.expr(f"`{time_ms}` div {within_ms} - IF(`{time_ms}` % {within_ms} < 0, 1, 0)"))
    rows = rows.withColumn("_bucket", F.explode(F.array("_own", F.col("_own") - 1)))
    end = F.when(F.col("_end"), F.struct(*order, F.col(time_ms).alias("_t"), F.struct(*end_cols).alias("_cols")))
    backwards = Window.partitionBy(key, "_bucket").orderBy(*[F.desc(c) for c in order])
    rows = rows.withColumn("_next", F.min(end).over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
    repeats = Window.partitionBy(key, "_bucket", "_rep").orderBy(*order)
    rows = rows.withColumn("_close", F.lead("_next", times - 1).over(repeats))
    soon = F.try_subtract(F.col("_close._t"), F.col(time_ms)) < within_ms
    found = rows.where(F.col("_rep") & (F.col("_bucket") == F.col("_own")) & soon)
    return found.select(*df.columns, *[F.col(f"_close._cols.{c}").alias(f"{prefix}{c}") for c in end_cols])

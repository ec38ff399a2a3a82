"""Dwell time: how long a user has been in an area during the current visit.

State per (user, area) is ``(first, last)``; rows are handled in a given order
(arrival order in the feeds), and ``t`` is the row's time:

* no state, or ``t - last > gap``: stay 0, a new visit ``(t, t)``;
* ``0 <= t - last <= gap``: stay ``t - first``, ``last = t``;
* ``first <= t < last``: stay 0, unchanged;
* ``t < first``: stay 0, ``first = t``.

Optionally, state untouched for ``ttl`` of arrival time is forgotten first.

``last`` is always the largest time seen in the state's life and ``first`` the
smallest time since the visit began, so the whole state machine reduces to
three running aggregates: the previous arrival (for expiry), the largest
earlier time within the unexpired segment, and the running minimum since the
visit began. The rows are written once and shuffled once by key, and windows
over the key's order give all three. Only keys too busy for one task take the
chunked scans of :mod:`eventide.operators.scan`, one for each aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import BUSY_ROWS, running_agg, split_busy


def dwell_time(
    tokens: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    t_ms: str,
    gap_ms: int,
    ttl_ms: int | None = None,
    arrival_us: str | None = None,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Add ``stay_ms`` (long), ``visit_start`` (bool), ``visit_first_ms`` and ``visit_no`` (int, from 1) to each row.

    ``keys`` identify the state (user and area, not null); ``order`` is the
    handling order and ``chunk`` a column that never decreases along it. With
    ``ttl_ms``, ``arrival_us`` (microseconds, rising along ``order``) drives expiry: a row
    ``ttl_ms`` or more after the previous row of its key finds no state. Keys with more than
    ``busy_rows`` rows are spread over a task per chunk.
    """
    if ttl_ms is not None and arrival_us is None:
        raise ValueError("expiry needs an arrival time column")
    few, many = split_busy(tokens, keys, busy_rows)
    df = _states_by_window(few, keys, order, t_ms, gap_ms, ttl_ms, arrival_us)
    if many is not None:
        df = df.unionByName(_states_by_chunk(many, keys, order, chunk, t_ms, gap_ms, ttl_ms, arrival_us))
    stay = F.when(~F.col("visit_start") & (F.col(t_ms) >= F.col("_dw_prev_t")),
                  F.col(t_ms) - F.col("visit_first_ms")).otherwise(F.lit(0))
    return df.withColumn("stay_ms", stay.cast("long")).withColumn("visit_no", F.col("visit_no").cast("int")).drop("_dw_prev_t")


def _starts_visit(t_ms: str, gap_ms: int):
    return F.col("_dw_prev_t").isNull() | ((F.col(t_ms) - F.col("_dw_prev_t")) > gap_ms)


def _expired(arrival_us: str, before, ttl_ms: int):
    return F.coalesce(F.col(arrival_us) - before >= ttl_ms * 1000, F.lit(False))


def _states_by_window(df: DataFrame, keys, order, t_ms, gap_ms, ttl_ms, arrival_us) -> DataFrame:
    """The running aggregates of whole keys. Each window extends the same keys, so they share one shuffle."""
    rows = Window.partitionBy(*keys).orderBy(*order)
    so_far, earlier = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    life = []
    if ttl_ms is not None:
        df = df.withColumn("_dw_expired", _expired(arrival_us, F.lag(arrival_us).over(rows), ttl_ms).cast("int"))
        df = df.withColumn("_dw_life", F.sum("_dw_expired").over(rows.rowsBetween(*so_far)))
        life = ["_dw_life"]
    in_life = Window.partitionBy(*keys, *life).orderBy(*order)
    df = df.withColumn("_dw_prev_t", F.max(t_ms).over(in_life.rowsBetween(*earlier))).withColumn("visit_start", _starts_visit(t_ms, gap_ms))
    df = df.withColumn("visit_no", F.sum(F.col("visit_start").cast("long")).over(rows.rowsBetween(*so_far)))
    visit = Window.partitionBy(*keys, "visit_no").orderBy(*order)
    return df.withColumn("visit_first_ms", F.min(t_ms).over(visit.rowsBetween(*so_far))).drop("_dw_expired", "_dw_life")


def _states_by_chunk(df: DataFrame, keys, order, chunk, t_ms, gap_ms, ttl_ms, arrival_us) -> DataFrame:
    """The same for busy keys, each spread over its chunks."""
    reset = None
    if ttl_ms is not None:
        df = running_agg(df, keys, order, chunk, arrival_us, "_dw_prev_arrival", how="max", materialize=True)
        df = df.withColumn("_dw_expired", _expired(arrival_us, F.col("_dw_prev_arrival"), ttl_ms))
        reset = "_dw_expired"
    df = running_agg(df, keys, order, chunk, t_ms, "_dw_prev_t", how="max", reset=reset, materialize=True)
    df = df.withColumn("visit_start", _starts_visit(t_ms, gap_ms))
    df = running_agg(df, keys, order, chunk, t_ms, "visit_first_ms", how="min", include_current=True,
                     reset="visit_start", materialize=True)
    df = running_agg(df, keys, order, chunk, F.col("visit_start").cast("long"), "visit_no", how="sum", include_current=True, materialize=True)
    return df.drop("_dw_prev_arrival", "_dw_expired")

"""Stateful streaming operators built on ``applyInPandasWithState``.

Both keep their state in the query's checkpoint, so a restarted query resumes
with it; outputs are emitted once, in append mode.

* :func:`followed_by_stream` holds, per key, the open starts and the ends that
  could still complete them. A start is decided once the event-time watermark
  passes ``start + within``: by then every on-time row that could be its first
  later end has arrived. Rows behind the watermark may be missed, as in any
  live run.
* :func:`first_end_stream` decides every start by the arrival clock: matched, or timed out.
* :func:`unseen_offsets` passes each message on once and keeps ranges of the offsets seen.
* :func:`presence_stream` keeps little per user and area, and reports a presence once it has ended.
* :func:`dwell_stream` holds ``(first, last, touched)`` per area for each user
  and handles rows in arrival order; with a TTL, an arrival-time timer drops
  areas untouched for that long.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import eventide.streaming.stateful as _this

cloudpickle.register_pickle_by_value(_this)

#: So many states are shared by all keys of a stream.
SHARED_STATES = 256


def by_shared_state(df: DataFrame, key: Sequence[str], columns: Sequence[str], step: Callable, output_schema: str, time_col: str) -> DataFrame:
    """Run ``step`` for every key with new rows or something kept; keys share ``SHARED_STATES`` states by hash.

    A call for a state costs far more than a row does, so quiet keys are handled many at a time.

    ``step(key, rows, kept, watermark)`` gets the new rows of a key as tuples of ``columns``, what it kept (None at
    first) and the watermark of ``time_col`` in milliseconds. It returns the output rows, what to keep as JSON can
    write it (None for nothing), and the watermark at which it has to be called again.
    """
    names = [field.split()[0] for field in output_schema.split(", ")]

    def call(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = {tuple(k): value for k, value in json.loads(state.get[0])} if state.exists else {}
        new = {}
        if not state.hasTimedOut:
            for pdf in batches:
                for k, row in zip(zip(*(pdf[c].tolist() for c in key)), zip(*(pdf[c].tolist() for c in columns))):
                    new.setdefault(k, []).append(row)
        watermark = state.getCurrentWatermarkMs()
        out, keeps, due = [], [], []
        for k in kept | new:
            rows, keep, wait = step(k, new.get(k, []), kept.get(k), watermark)
            out += rows
            if keep is not None:
                keeps.append((k, keep))
                due.append(wait)
        if keeps:
            state.update((json.dumps(keeps),))
            state.setTimeoutTimestamp(max(min(due), watermark + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=names, dtype=object)

    shared = F.pmod(F.hash(*key), F.lit(SHARED_STATES)).alias("_state")
    return df.select(*key, *columns, time_col, shared).groupBy("_state").applyInPandasWithState(
        call, output_schema, "kept string", "append", GroupStateTimeout.EventTimeTimeout)


def followed_by_stream(
    df: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: Sequence[str],
    start_col: str,
    end_col: str,
    within_ms: int,
    payload: Sequence[str],
    output_schema: str,
    watermark_col: str = "event_ts",
) -> DataFrame:
    """Streaming form of :func:`eventide.operators.patterns.followed_by` (matches only).

    ``df`` must carry an event-time watermark on ``watermark_col`` and boolean columns ``start_col``
    and ``end_col``. Output rows hold the key, then ``start_<c>`` and ``end_<c>``
    for each of ``time_ms``, ``tiebreak`` and ``payload``, in that order, as
    ``output_schema`` declares.
    """
    cols = [time_ms, *tiebreak, *payload]
    n_order = 1 + len(tiebreak)

    def step(key_value, rows, kept, wm):
        starts, ends = kept or ([], [])
        # A redelivered copy repeats the order columns (time and tiebreak); skip it.
        seen = {tuple(r[:n_order]) for r in starts} | {tuple(r[:n_order]) for r in ends}
        for *rec, is_start, is_end in rows:
            if tuple(rec[:n_order]) in seen:
                continue
            seen.add(tuple(rec[:n_order]))
            if is_start:
                starts.append(rec)
            if is_end:
                ends.append(rec)
        ends.sort(key=lambda r: r[:n_order])
        places = [r[:n_order] for r in ends]
        out, keep = [], []
        for s in starts:
            if s[0] + within_ms <= wm:
                nxt = bisect_right(places, s[:n_order])
                if nxt < len(ends) and ends[nxt][0] - s[0] < within_ms:
                    out.append([*key_value, *s, *ends[nxt]])
            else:
                keep.append(s)
        floor = min([s[0] for s in keep], default=wm)
        ends = [e for e in ends if e[0] >= min(floor, wm)]
        if not keep and not ends:
            return out, None, None
        due = min(s[0] for s in keep) if keep else max(e[0] for e in ends)
        return out, (keep, ends), due + within_ms

    return by_shared_state(df, [key], [*cols, start_col, end_col], step, output_schema, watermark_col)


def first_end_stream(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    start_col: str,
    end_col: str,
    within_us: int,
    payload: Sequence[str],
    output_schema: str,
    arrival_col: str = "arrival_ts",
) -> DataFrame:
    """Pair each start with its key's first later end, by the clock of arrival; every start comes out once.

    ``order`` begins with the arrival in microseconds, and ``df`` carries a watermark on
    ``arrival_col``. Rows wait in the state until the watermark has passed them, then take
    their turn in order, so results depend neither on batches nor on stops. A redelivered
    copy arrives with its message and is skipped while that waits, or is late afterwards.
    A row that is both start and end closes earlier starts only.

    Output rows hold the key, then ``start_<c>`` and ``end_<c>`` for each of ``order`` and ``payload``. The
    end is null for a start that no end followed within ``within_us``. The state of a key holds
    its waiting rows and the starts of the last ``within_us``.
    """
    cols = [*order, *payload]
    nothing = [None] * len(cols)

    def step(key_value, rows, kept, watermark):
        waiting, starts = kept or ([], [])
        known = {tuple(row[0][: len(order)]) for row in waiting}
        for *row, is_start, is_end in rows:
            if tuple(row[: len(order)]) not in known:
                known.add(tuple(row[: len(order)]))
                waiting.append([row, is_start, is_end])
        passed = watermark * 1000
        waiting.sort(key=lambda row: row[0][: len(order)])
        turn = next((i for i, row in enumerate(waiting) if row[0][0] > passed), len(waiting))
        out = []
        for row, is_start, is_end in waiting[:turn]:
            if is_end:
                out += [[*key_value, *s, *(row if row[0] - s[0] < within_us else nothing)] for s in starts]
                starts = []
            if is_start:
                starts.append(row)
        waiting = waiting[turn:]
        out += [[*key_value, *s, *nothing] for s in starts if s[0] + within_us <= passed]
        starts = [s for s in starts if s[0] + within_us > passed]
        if not waiting and not starts:
            return out, None, None
        due = min([row[0][0] for row in waiting[:1]] + [s[0] + within_us for s in starts[:1]])
        return out, (waiting, starts), due // 1000 + 1

    return by_shared_state(df, [key], [*cols, start_col, end_col], step, output_schema, arrival_col)


#: Offsets of a partition are kept in blocks of this many, each with a state of its own.
OFFSETS_PER_STATE = 1 << 20


def merged_ranges(ranges: list[int], offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Which ascending distinct offsets are new, and the ranges with them added.

    Ranges are ascending borders: the first offset of each and the one after its last.
    """
    new = np.searchsorted(ranges, offsets, "right") % 2 == 0
    borders, steps = np.unique(np.concatenate([ranges, offsets[new], offsets[new] + 1]).astype(np.int64), return_counts=True)
    # Where one range ends and the next begins, the border stands twice and goes.
    return new, borders[steps == 1].tolist()


def unseen_offsets(df: DataFrame, partition: Sequence[str], offset: str) -> DataFrame:
    """Each row of a new (partition, offset) once, in a stream that may bring rows again at any time.

    A state holds the seen offsets of one block of a partition as ranges. A block without gaps
    takes two numbers, however many messages it has.
    """

    columns = df.columns

    def step(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = json.loads(state.get[0]) if state.exists else []
        before = ranges
        for pdf in batches:
            offsets, first = np.unique(pdf[offset].to_numpy(np.int64), return_index=True)
            new, ranges = merged_ranges(ranges, offsets)
            if new.any():
                yield pdf.iloc[np.sort(first[new])][columns]
        if ranges != before:
            state.update((json.dumps(ranges),))

    blocks = df.withColumn("_block", F.floor(F.col(offset) / F.lit(OFFSETS_PER_STATE)))
    return blocks.groupBy(*partition, "_block").applyInPandasWithState(step, df.schema, "ranges string", "append", GroupStateTimeout.NoTimeout)


PRESENCE_SCHEMA = ("user_id string, area string, kpartition int, koffset bigint, pos int, ts_us bigint, stay_ms bigint, "
                   "entered_us bigint, last_seen_us bigint, sightings bigint, max_stay_ms bigint")


def presence_stream(tokens: DataFrame, gap_ms: int, ttl_ms: int, arrival_col: str = "arrival_ts") -> DataFrame:
    """Dwell time by the clock of arrival, and each user's presence in an area once it has ended.

    Two kinds of rows come out: one per token, with ``koffset`` and its stay, and one per state, without
    ``koffset``, when no token has come for ``ttl_ms``. ``tokens`` needs ``user_id, area, kpartition, koffset,
    pos, ts, t_ms`` and a watermark on ``arrival_col``. Tokens wait in the state until the watermark has passed
    them and then take their turn in order of arrival, so results depend neither on batches nor on stops.
    A redelivered copy arrives with its message: it is skipped while that waits, or is late afterwards.

    What is kept of a user and area goes once the presence has ended.
    """
    ttl_us = 1000 * ttl_ms

    def step(key, rows, kept, watermark):
        waiting, live = kept or ([], None)
        if rows:
            waiting = sorted({*map(tuple, waiting), *rows})
        passed = watermark * 1000
        out = []

        def end():
            out.append([*key, None, None, None, None, None, live["entered"], live["seen"], live["n"], live["longest"]])

        turn = next((i for i, row in enumerate(waiting) if row[0] > passed), len(waiting))
        for us, kpartition, koffset, pos, t, ts_us in waiting[:turn]:
            if live and us - live["seen"] >= ttl_us:
                end()
                live = None
            live = live or {"entered": us, "n": 0, "longest": 0, "first": t, "last": t}
            stay = 0
            if t - live["last"] > gap_ms:
                live["first"] = live["last"] = t
            elif t >= live["last"]:
                stay, live["last"] = t - live["first"], t
            else:
                live["first"] = min(live["first"], t)
            live.update(seen=us, n=live["n"] + 1, longest=max(live["longest"], stay))
            out.append([*key, kpartition, koffset, pos, ts_us, stay, None, None, None, None])
        waiting = waiting[turn:]
        if live and live["seen"] + ttl_us <= passed:
            end()
            live = None
        if not waiting and not live:
            return out, None, None
        due = min([row[0] for row in waiting[:1]] + ([live["seen"] + ttl_us] if live else []))
        return out, (waiting, live), due // 1000 + 1

    timed = tokens.withColumn("_us", F.unix_micros(arrival_col)).withColumn("_ts_us", F.unix_micros("ts"))
    return by_shared_state(timed, ["user_id", "area"], ["_us", "kpartition", "koffset", "pos", "t_ms", "_ts_us"], step, PRESENCE_SCHEMA, arrival_col)


DWELL_STATE = "areas string"
DWELL_SCHEMA = ("kpartition int, koffset bigint, pos int, user_id string, area string, ts_us bigint, t_ms bigint, "
                "arrival_us bigint, stay_ms bigint")


def dwell_stream(tokens: DataFrame, gap_ms: int, ttl_ms: int | None = None) -> DataFrame:
    """Streaming dwell time per token, in arrival order.

    State is kept per user as a map area -> (first, last, touched), so one call
    handles all of a user's areas in a micro-batch. ``tokens`` needs
    ``kpartition, koffset, pos, user_id, area, ts, t_ms, arrival_ts`` and an
    arrival-time watermark, which drives the TTL timer: when it passes the
    oldest ``touched + ttl``, expired areas are dropped.

    Times enter and leave Python as whole microseconds: Spark converts the columns of
    every user on their own, and a timestamp takes far longer than a number.
    """
    # The watermark belongs to this column, so a timer needs it.
    clock = ["arrival_ts"] if ttl_ms is not None else []

    def step(key_tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        areas = json.loads(state.get[0]) if state.exists else {}
        wm = state.getCurrentWatermarkMs() if ttl_ms is not None else 0
        if state.hasTimedOut:
            areas = {a: v for a, v in areas.items() if v[2] / 1000 + ttl_ms > wm}
        else:
            parts = list(batches)
            pdf = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
            order = np.lexsort([pdf[c] for c in ("pos", "koffset", "kpartition", "arrival_us")])  # nulls come last
            names, times = pdf["area"].tolist(), pdf["t_ms"].tolist()
            arrivals = pdf["arrival_us"].to_numpy(np.int64, na_value=np.iinfo(np.int64).min).tolist()
            stays = np.zeros(len(pdf), np.int64)
            for row in order.tolist():
                area, t, arr = names[row], times[row], arrivals[row]
                first, last, touched = areas.get(area, (None, None, None))
                if ttl_ms is not None and touched is not None and arr - touched >= ttl_ms * 1000:
                    first = last = None
                if first is None or t - last > gap_ms:
                    first = last = t
                elif t - last >= 0:
                    stays[row], last = t - first, t
                elif t < first:
                    first = t
                areas[area] = (first, last, arr)
            if len(pdf):
                pdf["stay_ms"] = stays
                yield pdf.drop(columns=clock) if clock else pdf
        if not areas:
            state.remove()
            return
        state.update((json.dumps(areas),))
        if ttl_ms is not None:
            state.setTimeoutTimestamp(max(min(v[2] for v in areas.values()) // 1000 + 1 + ttl_ms, wm + 1))

    slim = tokens.select("kpartition", "koffset", "pos", "user_id", "area", F.unix_micros("ts").alias("ts_us"), "t_ms",
                         F.unix_micros("arrival_ts").alias("arrival_us"), *clock)
    timeout = GroupStateTimeout.EventTimeTimeout if ttl_ms is not None else GroupStateTimeout.NoTimeout
    stays = slim.groupBy("user_id").applyInPandasWithState(step, DWELL_SCHEMA, DWELL_STATE, "append", timeout)
    return stays.select("kpartition", "koffset", "pos", "user_id", "area", F.timestamp_micros("ts_us").alias("ts"), "stay_ms")

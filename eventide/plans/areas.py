"""Area sightings topic: packed area lists, dwell time per sighting and area,
visit summaries and daily maxima.

An area message is ``user_id,area,timestamp`` decoded as CSV after one trailing
carriage return is removed. ``area`` is a '|'-separated list whose empty tokens
are dropped (repeats, case and the name 'null' are kept); ``timestamp`` is
'yyyy-MM-dd HH:mm:ss[.fraction]' in UTC. Messages lacking a user or a valid
time are skipped. Rows are handled in arrival order, tokens left to right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.csv import split_csv
from eventide.functions.text import strip_one_cr
from eventide.functions.times import MICROS_PER_DAY, floor_to, micros_to_millis, parse_utc_micros, utc_date
from eventide.operators.dwell import dwell_time
from eventide.operators.scan import BUSY_ROWS, running_agg, running_per_key
from eventide.session import materialize
from eventide.sources.feeds import distinct_messages, read_feed
from eventide.functions.duckdb_sql import csv_fields_sql, strip_one_cr_sql, utc_micros_sql

FEED = "area_feed"
GAP_MS = 300_000
TTL_MS = 300_000
ORDER = ["arrival_ts", "kpartition", "koffset", "pos"]


def decode_sightings(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct messages with user_id, area list text and ``t_ms``/``ts``.
    Streams drop copies upstream and pass ``dedupe=False``."""
    msgs = feed.where(F.col("value").isNotNull())
    parts = split_csv(strip_one_cr("value"), ["user_id", "area", "timestamp"])
    df = msgs.withColumn("_p", parts)
    micros = parse_utc_micros(F.col("_p.timestamp"))
    df = df.select("topic", "kpartition", "koffset", "arrival_ts", F.col("_p.user_id").alias("user_id"),
                   F.col("_p.area").alias("areas"), micros.alias("_us"))
    df = distinct_messages(df) if dedupe else df
    return (
        df.drop("topic")
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("_us").isNotNull())
        .withColumn("ts", F.timestamp_micros("_us"))
        .withColumn("t_ms", micros_to_millis("_us"))
        .drop("_us")
    )


def explode_areas(sightings: DataFrame, list_col: str = "areas") -> DataFrame:
    """One row per kept token: ``pos`` is the index among non-empty tokens."""
    tokens = F.filter(F.split(F.col(list_col), r"\|", -1), lambda x: x != "")
    return sightings.select("*", F.posexplode(tokens).alias("pos", "area")).drop(list_col)


def sighting_tokens(spark: SparkSession, root: str) -> DataFrame:
    return explode_areas(decode_sightings(read_feed(spark, root, FEED)))


def explode_area_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each sighting's packed area list, one row per kept area."""
    return sighting_tokens(spark, root).select("kpartition", "koffset", "pos", "user_id", "area", "ts")


def area_dwell(tokens: DataFrame, gap_ms: int = GAP_MS, ttl_ms: int | None = None,
               chunk_ms: int = 60_000, busy_rows: int = BUSY_ROWS) -> DataFrame:
    t = tokens.withColumn("_arrival_us", F.unix_micros("arrival_ts")).withColumn(
        "_chunk", F.floor(F.col("_arrival_us") / F.lit(chunk_ms * 1000))
    )
    return dwell_time(t, ["user_id", "area"], ORDER, "_chunk", "t_ms", gap_ms, ttl_ms=ttl_ms,
                      arrival_us="_arrival_us" if ttl_ms is not None else None, busy_rows=busy_rows)


def area_dwell_report(spark: SparkSession, root: str) -> DataFrame:
    """Dwell time per sighting and listed area with 300 s gaps."""
    d = area_dwell(sighting_tokens(spark, root))
    return d.select("kpartition", "koffset", "pos", "user_id", "area", "ts", "stay_ms")


def area_dwell_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Dwell time where an area state untouched for 300 s of arrival time is forgotten."""
    d = area_dwell(sighting_tokens(spark, root), ttl_ms=TTL_MS)
    return d.select("kpartition", "koffset", "pos", "user_id", "area", "ts", "stay_ms")


def area_visits(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit of a user to an area: number, first and last time,
    sightings and longest stay."""
    return visits(area_dwell(sighting_tokens(spark, root)))


def visits(dwell: DataFrame) -> DataFrame:
    return dwell.groupBy("user_id", "area", "visit_no").agg(
        F.timestamp_millis(F.min("t_ms")).alias("first_ts"),
        F.timestamp_millis(F.max("t_ms")).alias("last_ts"),
        F.count(F.lit(1)).alias("sightings"),
        F.max("stay_ms").alias("max_stay_ms"),
    )


def area_daily_max_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Per user, area and UTC day of sighting: sightings and the longest dwell."""
    d = area_dwell(sighting_tokens(spark, root))
    return d.groupBy("user_id", "area", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sightings"), F.max("stay_ms").alias("max_stay_ms")
    )


def area_peak_occupancy_daily(spark: SparkSession, root: str, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Per area and UTC day with a sighting there: the users present at any time, the most at one time, and when first."""
    return peak_occupancy(sighting_tokens(spark, root), busy_rows=busy_rows)


def peak_occupancy(tokens: DataFrame, chunk_ms: int = 3_600_000, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Daily users and peaks of each area, from one sweep over the moments at which someone comes or goes.

    A user is present from the first to the last sighting of a visit, both included; overlapping visits
    count once. Presence becomes a ledger of plus and minus ones per area, whose running sum is the number
    of users there. Nobody is repeated for each day they stay, and a busy area is spread over its hours.
    """
    key, day_ms = ["user_id", "area"], MICROS_PER_DAY // 1000
    dwell = materialize(area_dwell(tokens, busy_rows=busy_rows).select(*key, "visit_no", "t_ms"), "area_presence")
    stays = dwell.groupBy(*key, "visit_no").agg(F.min("t_ms").alias("first"), F.max("t_ms").alias("last"))
    # A late sighting may stretch a visit back over earlier ones: a stay begins only where none is under way.
    stays = stays.withColumn("_chunk", F.floor(F.col("first") / F.lit(chunk_ms)))
    stays = materialize(running_per_key(stays, key, ["first", "visit_no"], "_chunk", "last", "before", busy_rows=busy_rows), "area_stays")
    begins = stays.where(F.col("before").isNull() | (F.col("first") > F.col("before")))
    # Who left earlier on the same day is no new user of that day.
    returns = F.coalesce(floor_to("before", day_ms) == floor_to("first", day_ms), F.lit(False))

    def moments(df, at, came, new, left, day=0):
        return df.select("area", at.alias("at"), F.lit(came).alias("came"), new.cast("int").alias("new"), F.lit(left).alias("left"), F.lit(day).alias("day"))

    none = F.lit(0)
    ledger = (moments(begins, F.col("first"), 1, ~returns, 0)
              .unionByName(moments(begins.where("before IS NOT NULL"), F.col("before") + 1, 0, none, 1))
              .unionByName(moments(stays.groupBy(*key).agg(F.max("last").alias("last")), F.col("last") + 1, 0, none, 1))
              .unionByName(moments(dwell.select("area", floor_to("t_ms", day_ms).alias("first")).distinct(), F.col("first"), 0, none, 0, 1)))
    sums = ledger.groupBy("area", "at").agg(*[F.sum(c).alias(c) for c in ("came", "new", "left", "day")])
    sums = sums.withColumn("_chunk", F.floor(F.col("at") / F.lit(chunk_ms)))
    sweep = running_per_key(sums, ["area"], ["at"], "_chunk", F.col("came") - F.col("left"), "present", how="sum",
                            include_current=True, busy_rows=busy_rows)
    days = sweep.groupBy("area", floor_to("at", day_ms).alias("day_ms")).agg(
        # Those there as the day began, and those who came first during it.
        F.sum(F.when(F.col("day") > 0, F.col("present") - F.col("came"))).alias("stayed"), F.sum("new").alias("new"),
        F.max(F.struct("present", (-F.col("at")).alias("soonest"))).alias("peak"))
    return days.where("stayed IS NOT NULL").select(
        "area", utc_date(F.timestamp_millis("day_ms")).alias("day"), (F.col("stayed") + F.col("new")).alias("users"),
        F.col("peak.present").alias("peak_users"), F.timestamp_millis(-F.col("peak.soonest")).alias("peak_ts"))


def dwell_state_size_daily(spark: SparkSession, root: str, ttl_ms: int = TTL_MS, chunk_us: int = 60_000_000) -> DataFrame:
    """Per UTC day of arrival, how many (user, area) states the dwell job with expiry opens, drops and holds.

    States become a ledger: plus one where a state opens, minus one where it expires. Its running
    balance is the number of live states, carried over from day to day.
    """
    key, ttl_us = ["user_id", "area"], 1000 * ttl_ms
    touches = sighting_tokens(spark, root).withColumn("us", F.unix_micros("arrival_ts")).withColumn("_chunk", F.floor(F.col("us") / F.lit(chunk_us)))
    touches = materialize(running_per_key(touches, key, ORDER, "_chunk", "us", "_before").select(*key, "us", "_before"), "dwell-touches")
    opens = F.col("_before").isNull() | (F.col("us") - F.col("_before") >= ttl_us)
    # A state's expiry is known once the next one opens; that of the last follows from its last touch.
    # Touches in between change nothing, but show that a state is live on their day.
    rows = lambda df, us, opened, expired: df.select(us.alias("us"), F.lit(opened).alias("opened"), F.lit(expired).alias("expired"))
    ledger = (rows(touches.where(opens), F.col("us"), 1, 0)
              .unionByName(rows(touches.where(opens & F.col("_before").isNotNull()), F.col("_before") + ttl_us, 0, 1))
              .unionByName(rows(touches.groupBy(*key).agg(F.max("us").alias("us")), F.col("us") + ttl_us, 0, 1))
              .unionByName(rows(touches.groupBy(floor_to("us", MICROS_PER_DAY)).agg(F.min("us").alias("us")), F.col("us"), 0, 0)))
    moments = (ledger.groupBy("us").agg(F.sum("opened").alias("opened"), F.sum("expired").alias("expired"))
               .withColumn("change", F.col("opened") - F.col("expired")).withColumn("_chunk", F.floor(F.col("us") / F.lit(chunk_us))))
    balance = running_agg(moments, [], ["us"], "_chunk", "change", "live", how="sum", include_current=True, materialize=True)
    # What was live just before a moment was so on the same day, unless the moment begins it.
    before = F.when(F.col("us") > floor_to("us", MICROS_PER_DAY), F.col("live") - F.col("change"))
    return balance.groupBy(utc_date(F.timestamp_micros("us")).alias("day")).agg(
        F.sum("opened").alias("opened"), F.sum("expired").alias("expired"), F.max_by("live", "us").alias("live"),
        F.max(F.greatest("live", before)).alias("peak_live"))


# What the exploded sightings are, as DuckDB SQL over a view named area_feed.

EXPLODE_AREA_LISTS_SQL = f"""WITH msgs AS (SELECT DISTINCT topic, kpartition, koffset, value FROM area_feed WHERE value IS NOT NULL),
parts AS (SELECT *, {csv_fields_sql(strip_one_cr_sql('value'))} AS f FROM msgs),
s AS (SELECT kpartition, koffset, f[1] AS user_id, list_filter(string_split(f[2], '|'), lambda x: x <> '') AS tokens,
             {utc_micros_sql('f[3]')} AS us FROM parts),
k AS (SELECT * FROM s WHERE user_id IS NOT NULL AND user_id <> '' AND us IS NOT NULL AND len(tokens) > 0)
SELECT kpartition, koffset, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, user_id,
       unnest(tokens) AS area, make_timestamp(us) AS ts
FROM k"""


def dwell_sql(tokens_cte: str, order: str, gap_ms: int, ttl_ms: int | None) -> str:
    """The dwell state machine as a recursive walk over each (user_id, area) sequence.

    ``tokens_cte`` defines ``tokens(kpartition, koffset, pos, user_id, area, us, t, arr)``
    (event microseconds, event milliseconds, arrival milliseconds); ``order``
    sorts a key's tokens.
    """
    reset = f"(s.arr - r.arr >= {ttl_ms * 1000})" if ttl_ms is not None else "false"
    new = f"({reset} OR s.t - r.last > {gap_ms})"
    return f"""{tokens_cte},
seq AS (SELECT *, row_number() OVER (PARTITION BY user_id, area ORDER BY {order}) AS rn FROM tokens),
r AS (
  SELECT user_id, area, rn, kpartition, koffset, pos, us, t, arr, t AS first, t AS last, 0 AS stay, 1 AS visit
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.user_id, s.area, s.rn, s.kpartition, s.koffset, s.pos, s.us, s.t, s.arr,
         CASE WHEN {new} THEN s.t WHEN s.t - r.last >= 0 THEN r.first WHEN s.t >= r.first THEN r.first ELSE s.t END,
         CASE WHEN {new} OR s.t - r.last >= 0 THEN s.t ELSE r.last END,
         CASE WHEN {new} THEN 0 WHEN s.t - r.last >= 0 THEN s.t - r.first ELSE 0 END,
         r.visit + CASE WHEN {new} THEN 1 ELSE 0 END
  FROM r JOIN seq s ON s.user_id = r.user_id AND s.area = r.area AND s.rn = r.rn + 1)"""


_TOKENS_CTE = f"""WITH RECURSIVE msgs AS (SELECT DISTINCT topic, kpartition, koffset, value, arrival_ts FROM area_feed
                              WHERE value IS NOT NULL),
parts AS (SELECT *, {csv_fields_sql(strip_one_cr_sql('value'))} AS f FROM msgs),
s0 AS (SELECT kpartition, koffset, arrival_ts, f[1] AS user_id,
              list_filter(string_split(f[2], '|'), lambda x: x <> '') AS toks, {utc_micros_sql('f[3]')} AS us
       FROM parts),
k0 AS (SELECT * FROM s0 WHERE user_id IS NOT NULL AND user_id <> '' AND us IS NOT NULL AND len(toks) > 0),
tokens AS (SELECT kpartition, koffset, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, user_id,
                  unnest(toks) AS area, us, us // 1000 AS t, epoch_us(arrival_ts) AS arr, arrival_ts FROM k0)"""
_ORDER = "arrival_ts, kpartition, koffset, pos"

DWELL_STATE_SIZE_DAILY_SQL = _TOKENS_CTE + f""",
touched AS (SELECT user_id, area, arr, lag(arr) OVER w AS before, lead(arr) OVER w AS after FROM tokens
            WINDOW w AS (PARTITION BY user_id, area ORDER BY {_ORDER})),
moves AS (SELECT arr AS us, 1 AS opened, 0 AS expired FROM touched WHERE before IS NULL OR arr - before >= {TTL_MS * 1000}
          UNION ALL SELECT arr + {TTL_MS * 1000}, 0, 1 FROM touched WHERE after IS NULL OR after - arr >= {TTL_MS * 1000}
          UNION ALL SELECT arr, 0, 0 FROM touched
          UNION ALL SELECT DISTINCT (arr // 86400000000) * 86400000000 + k, 0, 0 FROM touched, unnest([0, 86400000000]) d(k)),
live AS (SELECT us, sum(opened) AS opened, sum(expired) AS expired, sum(sum(opened) - sum(expired)) OVER (ORDER BY us) AS live FROM moves GROUP BY us)
SELECT CAST(make_timestamp(us) AS DATE) AS day, sum(opened) AS opened, sum(expired) AS expired, arg_max(live, us) AS live, max(live) AS peak_live
FROM live GROUP BY day HAVING sum(opened) + sum(expired) + max(live) > 0"""

AREA_PEAK_OCCUPANCY_DAILY_SQL = dwell_sql(_TOKENS_CTE, _ORDER, GAP_MS, None) + """,
v AS (SELECT user_id, area, min(t) AS a, max(t) AS b FROM r GROUP BY user_id, area, visit),
days AS (SELECT DISTINCT area, (t // 86400000) * 86400000 AS d FROM tokens),
here AS (SELECT days.area, d, user_id, greatest(a, d) AS a, b FROM days JOIN v ON v.area = days.area AND a < d + 86400000 AND b >= d),
peaks AS (SELECT m.area, m.d, m.a AS moment, count(DISTINCT h.user_id) AS n FROM (SELECT DISTINCT area, d, a FROM here) m
          JOIN here h ON h.area = m.area AND h.d = m.d AND h.a <= m.a AND h.b >= m.a GROUP BY ALL),
users AS (SELECT area, d, count(DISTINCT user_id) AS users FROM here GROUP BY ALL)
SELECT area, CAST(make_timestamp(d * 1000) AS DATE) AS day, any_value(users) AS users, max(n) AS peak_users,
       make_timestamp(-(max({'n': n, 'soonest': -moment}).soonest) * 1000) AS peak_ts
FROM peaks JOIN users USING (area, d) GROUP BY area, d"""

AREA_DWELL_REPORT_SQL = dwell_sql(_TOKENS_CTE, _ORDER, GAP_MS, None) + """
SELECT kpartition, koffset, pos, user_id, area, make_timestamp(us) AS ts, stay AS stay_ms FROM r"""

AREA_DWELL_EXPIRY_SQL = dwell_sql(_TOKENS_CTE, _ORDER, GAP_MS, TTL_MS) + """
SELECT kpartition, koffset, pos, user_id, area, make_timestamp(us) AS ts, stay AS stay_ms FROM r"""

AREA_DWELL_LIVE_SQL = dwell_sql(_TOKENS_CTE, _ORDER, GAP_MS, TTL_MS) + f""",
o AS (SELECT *, coalesce(arr - lag(arr) OVER (PARTITION BY user_id, area ORDER BY rn) >= {TTL_MS * 1000}, true) AS opens FROM r),
n AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id, area ORDER BY rn) AS life FROM o)
SELECT user_id, area, make_timestamp(min(arr)) AS entered_ts, make_timestamp(max(arr)) AS last_seen_ts,
       make_timestamp(max(arr) + {TTL_MS * 1000}) AS left_ts, count(*) AS sightings, max(stay) AS max_stay_ms
FROM n GROUP BY user_id, area, life"""

AREA_VISITS_SQL = dwell_sql(_TOKENS_CTE, _ORDER, GAP_MS, None) + """
SELECT user_id, area, CAST(visit AS INTEGER) AS visit_no, make_timestamp(min(t) * 1000) AS first_ts,
       make_timestamp(max(t) * 1000) AS last_ts, count(*) AS sightings, max(stay) AS max_stay_ms
FROM r GROUP BY user_id, area, visit"""

AREA_DAILY_MAX_DWELL_SQL = dwell_sql(_TOKENS_CTE, _ORDER, GAP_MS, None) + """
SELECT user_id, area, CAST(make_timestamp((us // 86400000000) * 86400000000) AS DATE) AS day, count(*) AS sightings,
       max(stay) AS max_stay_ms
FROM r GROUP BY ALL"""

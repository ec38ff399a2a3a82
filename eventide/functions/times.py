"""Time parsing and UTC calendar arithmetic that does not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import col

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of any length.
DATETIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.(\d+))?\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_utc_micros(c: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss[.fraction]' read as UTC, to epoch microseconds.

    Null unless the text has exactly that shape and names a real calendar date.
    Digits beyond the microsecond are truncated.
    """
    t = col(c)
    day_text = F.substring(t, 1, 10)
    valid = t.rlike(DATETIME_TEXT) & F.try_to_timestamp(day_text, F.lit("yyyy-MM-dd")).isNotNull()
    days = F.datediff(F.to_date(day_text, "yyyy-MM-dd"), F.lit("1970-01-01").cast("date")).cast("long")
    secs = (
        days * 86400
        + F.regexp_extract(t, DATETIME_TEXT, 4).cast("long") * 3600
        + F.regexp_extract(t, DATETIME_TEXT, 5).cast("long") * 60
        + F.regexp_extract(t, DATETIME_TEXT, 6).cast("long")
    )
    frac = F.rpad(F.substring(F.regexp_extract(t, DATETIME_TEXT, 8), 1, 6), 6, "0").cast("long")
    return F.when(valid, secs * 1_000_000 + frac)


def micros_to_millis(c: str | Column) -> Column:
    """Epoch microseconds to epoch milliseconds, rounding toward the past."""
    x = col(c)
    return F.floor(x / F.lit(1000)).cast("long")


def floor_to(c: str | Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step`` (exact for negative values too)."""
    x = col(c)
    return x - F.pmod(x, F.lit(step))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(floor_to(F.unix_micros(col(ts)), MICROS_PER_HOUR))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date((floor_to(F.unix_micros(col(ts)), MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(col(ts))


def local_bucket(ts: str | Column, zone: str, fmt: str = "yyyy-MM-dd--HH") -> Column:
    """Format the wall-clock time of an instant in ``zone``.

    The instant is first shown in the session zone and converted from there, so
    the result is the same whatever the session zone is.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def with_processing_time(df, name: str = "proctime", arrival_col: str | None = "arrival_ts"):
    """Add a processing-time column: the recorded arrival time when the input has
    one (exact on replays), else the micro-batch's current time."""
    from pyspark.sql import functions as F

    value = F.col(arrival_col) if arrival_col and arrival_col in df.columns else F.current_timestamp()
    return df.withColumn(name, value)

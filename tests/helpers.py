"""Small builders shared by the tests."""

from datetime import datetime, timedelta, timezone

from eventide.sources.feeds import FEED_SCHEMA

BASE = datetime(2026, 3, 2, tzinfo=timezone.utc)


def feed(spark, values, topic="t", start=BASE, step_ms=1000, partition=0, first_offset=0, key=None):
    """A feed frame: one message per value, arriving ``step_ms`` apart in offset order."""
    rows = [(topic, partition, first_offset + i, key, v, start + timedelta(milliseconds=i * step_ms))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())

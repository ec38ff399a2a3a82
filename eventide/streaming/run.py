"""Running streaming queries to completion and reading their sinks back."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop.

    With ``timeout_s``, a query that has not finished by then is stopped and a
    ``TimeoutError`` raised: its sink holds only part of the result, and another run
    from the same checkpoint continues it.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"the stream had not finished after {timeout_s:g} s")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query

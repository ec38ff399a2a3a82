"""Event-stream analytics on Spark.

Decode delimited and CSV messages captured from topics, detect per-key two-stage
patterns, track dwell time per area, aggregate over tumbling windows, route rows
to several outputs, enrich rows from an HTTP service and write the results to
topics or time-bucketed folders. Every operator is a DataFrame-to-DataFrame
function built on Spark's own operators, so the same code serves batch replays of
captured feeds and, where noted, Structured Streaming.
"""

__version__ = "0.1.0"

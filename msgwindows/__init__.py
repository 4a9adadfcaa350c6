"""Windowed analytics over message-broker captures, written as Spark DataFrame jobs.

The package reads timestamped messages (an *envelope* of message id, payload bytes and
publish time), checks JSON payloads strictly against a declared Avro schema, counts or
batches messages over event-time tumbling windows, and writes per-window CSV files or
formatted log lines. Every transformation is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so the same code serves Structured
Streaming jobs and batch backfills.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]

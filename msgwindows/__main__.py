"""Command-line entry points: ``python -m msgwindows <job> [flags]``.

``windowed_counts`` (job A) reads captured event messages of one subscription, counts
non-null isActive per 60-second window and eyeColor, and writes CSV per window.
``message_log`` (job B) batches text messages per window and shard and writes one log
line per message. ``log_search`` finds the text messages that hold a text and shows what the same
device logged around them, as JSON lines. Captures are parquet folders of the broker envelope; ``--stream``
reads them as a stream (new files are picked up as they land) with a checkpoint;
``--available_now`` processes what has landed and stops, for scheduled incremental runs.
Of other flags, ``--conf key=value`` and ``--conf=key=value`` become Spark settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


# Streaming state (deduplication within the watermark, open windows) kept in RocksDB on
# local disk with changelog checkpoints, so it can outgrow executor memory.
STREAMING_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _session(extra: list[str]) -> SparkSession:
    builder = SparkSession.builder.appName("msgwindows")
    for key, value in STREAMING_DEFAULTS.items():
        builder = builder.config(key, value)
    joined = [f"--conf={value}" if flag == "--conf" else value for flag, value in zip(["", *extra], extra)]
    for item in joined:
        if item.startswith("--conf=") and "=" in item[7:]:
            key, value = item[7:].split("=", 1)
            builder = builder.config(key, value)
    return builder.getOrCreate()


def _source(spark: SparkSession, path: str, subscription: str, stream: bool):
    """The subscription's rows; in a stream a replay's end-of-input heartbeat passes too.

    A streaming job drops the heartbeat itself, right after its watermark has seen it.
    """
    from .sources.envelope import read_capture_stream
    from .streaming.replay import is_heartbeat

    if not stream:
        return spark.read.parquet(path).filter(F.col("subscription") == F.lit(subscription))
    df = read_capture_stream(spark, path, max_files_per_trigger=None)
    return df.filter((F.col("subscription") == F.lit(subscription)) | F.coalesce(is_heartbeat(), F.lit(False)))


def main(argv: list[str] | None = None) -> int:
    from .functions.windows import window_seconds_from_minutes
    from .operators.search import search_log
    from .plans import jobs

    parser = argparse.ArgumentParser(prog="msgwindows")
    sub = parser.add_subparsers(dest="job", required=True)
    a = sub.add_parser("windowed_counts")
    a.add_argument("--origin", required=True, help="subscription whose messages are counted")
    a.add_argument("--avro_schema_file", required=True, help="Avro schema of the JSON payloads")
    a.add_argument("--csv_output_location", required=True, help="folder of per-window CSV files")
    a.add_argument("--tap_output_location", help="folder of the sampled rows' log; default: the CSV location with '_tap'")
    b = sub.add_parser("message_log")
    b.add_argument("--input_subscription", required=True, help="subscription whose messages are logged")
    b.add_argument("--window_size", type=float, default=1.0, help="window size in minutes")
    b.add_argument("--num_shards", type=int, default=5, help="batches that each window is split into")
    b.add_argument("--template", default=jobs.DEFAULT_TEMPLATE, help="printf template of each line")
    b.add_argument("--log_output_location", required=True, help="folder of the durable log")
    c = sub.add_parser("log_search")
    c.add_argument("--input_subscription", required=True, help="subscription whose messages are searched")
    c.add_argument("--text", required=True, help="text to look for, in any letter case")
    c.add_argument("--context", type=int, default=3, help="messages of the same device to show before and after a hit")
    c.add_argument("--output_location", required=True, help="new folder for the messages found")
    for p in (a, b, c):
        p.add_argument("--source_path", required=True, help="parquet folder of captured messages")
    for p in (a, b):
        p.add_argument("--checkpoint_location", help="checkpoint folder; required with --stream")
        p.add_argument("--quarantine_location", help="folder for rejected messages")
        p.add_argument("--stream", action="store_true", help="process as a continuous stream")
        p.add_argument("--available_now", action="store_true",
                       help="with --stream: process the files that have landed, then stop (resume next run)")
    args, extra = parser.parse_known_args(argv)
    spark = _session(extra)
    if args.job == "log_search":
        texts = _source(spark, args.source_path, args.input_subscription, stream=False)
        search_log(texts, args.text, args.context).write.json(args.output_location)
        return 0
    trigger = None
    if args.stream:
        trigger = {"availableNow": True} if args.available_now else {"processingTime": "1 minute"}

    if args.job == "windowed_counts":
        with open(args.avro_schema_file, encoding="utf-8") as fh:
            schema_text = fh.read()
        outputs = jobs.Outputs(result=args.csv_output_location, checkpoint=args.checkpoint_location,
                               quarantine=args.quarantine_location,
                               tap=args.tap_output_location or f"{args.csv_output_location.rstrip('/')}_tap")
        started = jobs.run_windowed_counts(spark, _source(spark, args.source_path, args.origin, args.stream),
                                           schema_text, outputs, trigger=trigger)
    else:
        spec = jobs.LogSpec(window_seconds=window_seconds_from_minutes(args.window_size),
                            num_shards=args.num_shards, template=args.template)
        outputs = jobs.Outputs(result=args.log_output_location, checkpoint=args.checkpoint_location,
                               quarantine=args.quarantine_location)
        started = jobs.run_message_log(spark, _source(spark, args.source_path, args.input_subscription, args.stream),
                                       outputs, spec, trigger=trigger)
    jobs.await_all(started)
    return 0


if __name__ == "__main__":
    sys.exit(main())

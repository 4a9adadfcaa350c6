"""Job A (windowed counts) and job B (message log), for batch backfills and streams.

Job A: messages -> JSON payloads parsed strictly under a declared Avro schema ->
tap of sampled rows -> tumbling windows of publish time -> non-null count per key ->
CSV per window. Invalid payloads and messages without a publish time are quarantined.

Job B: messages -> tumbling windows -> publish time stamped as text -> repeatable
shard -> batch per window and shard -> one formatted line per message -> log sink.
Payloads that are not well-formed UTF-8 are quarantined.

The frame-building functions take a batch or a streaming frame. Streams get a
watermark on publish time (default: eight hours, so deliveries up to seven hours late
still count), drop the replay heartbeat and deduplicate within the watermark; windows
are emitted once, after they close.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.avro import column_of
from ..functions.text import printf
from ..operators.batching import accepted_messages, grouped_lines, rejected
from ..operators.counts import windowed_count
from ..operators.dedup import one_per_message
from ..operators.sampling import render_rows, sample_tap
from ..sinks import csv as csv_sink
from ..sinks import log as log_sink
from ..sinks.batches import start_batches, write_quarantine
from ..sinks.latest import update_latest
from ..sources.envelope import envelope
from ..sources.json_feed import PUSH_REQUEST, feed_capture
from ..sources.typed import TypedSource, as_struct, checked, typed_source
from ..streaming.replay import drop_heartbeat
from ..workspace import stored

DEFAULT_WATERMARK = "8 hours"
DEFAULT_TEMPLATE = "%s"


@dataclass
class CountSpec:
    """What job A counts: ``value`` per window of ``window_seconds`` and ``key``."""

    key: str = "eyeColor"
    value: str = "isActive"
    window_seconds: int = 60
    only_true: bool = False
    drop_null_key: bool = False
    by: tuple[str, ...] = ("subscription",)
    output: str | None = None


@dataclass
class LogSpec:
    """How job B batches and formats: window length, shard count and printf template.

    ``gather`` makes a batch run collect each window and shard before formatting, as a stream does.
    """

    window_seconds: int = 60
    num_shards: int = 5
    template: str = DEFAULT_TEMPLATE
    by: tuple[str, ...] = ("subscription",)
    gather: bool = False


@dataclass
class Outputs:
    """Locations a job run writes to."""

    result: str
    checkpoint: str | None = None
    quarantine: str | None = None
    tap: str | None = None
    extra: dict = field(default_factory=dict)


def _prepared(source: DataFrame, watermark: str) -> DataFrame:
    if source.isStreaming:
        return drop_heartbeat(source.withWatermark("publish_time", watermark))
    return source


def typed_events(source: DataFrame, schema: str | StructType, by: tuple[str, ...] = ("subscription",)) -> TypedSource:
    """Typed rows (``by``, message id, publish time, fields) and quarantine of a capture."""
    return typed_source(envelope(source, keep=by), schema, keep=(*by, "message_id", "publish_time"),
                        quarantine_keep=(*by, "message_id"))


def _key_and_value(struct: StructType, spec: CountSpec) -> list[F.Column]:
    return [F.col(column_of(struct, name)).alias(name) for name in dict.fromkeys((spec.key, spec.value))]


def rows_to_count(source: DataFrame, schema: str | StructType, spec: CountSpec = CountSpec()) -> DataFrame:
    """The valid messages (copies kept) with no more than job A counts: ``by``, message id, publish time, key and value."""
    typed = typed_events(source, schema, spec.by)
    return typed.rows.select(*spec.by, "message_id", "publish_time", *_key_and_value(typed.schema, spec))


def windowed_counts_frame(source: DataFrame, schema: str | StructType, spec: CountSpec = CountSpec(),
                          watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Job A's counts: ``by``, window_start, window_end, key and count."""
    return counts_of(rows_to_count(_prepared(source, watermark), schema, spec), spec)


def counts_of(rows: DataFrame, spec: CountSpec = CountSpec()) -> DataFrame:
    """Job A's counts of the messages that :func:`rows_to_count` gives."""
    return windowed_count(rows, key=spec.key, value=spec.value, window_seconds=spec.window_seconds, by=spec.by,
                          only_true=spec.only_true, drop_null_key=spec.drop_null_key, output=spec.output)


def tap_lines(rows: DataFrame, struct: StructType, by: tuple[str, ...] = ("subscription",),
              threshold: float = 0.1, fresh: bool = False) -> DataFrame:
    """Log lines of the sampled typed rows (one per message)."""
    tapped = sample_tap(rows, threshold, fresh).tapped
    return tapped.select(*by, "message_id", render_rows(struct).alias("line"))


def side_outputs(source: DataFrame, schema: str | StructType, by: tuple[str, ...] = ("subscription",),
                 watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Checked rows with their quarantine reason (invalid or no publish time).

    A stream yields one row per message. A batch keeps copies: each output drops its own
    after filtering, so payloads are shuffled for the few rejected messages only.
    """
    rows = _prepared(source, watermark).select(*by, "message_id", "publish_time", "payload")
    if rows.isStreaming:
        rows = one_per_message(rows, keys=(*by, "message_id"))
    return judged_events(rows, schema, by)


def judged_events(rows: DataFrame, schema: str | StructType, by: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """Typed rows with ``payload``, ``_valid`` and ``_reason``; a message without a publish time is not valid."""
    out = checked(rows, schema, keep=(*by, "message_id", "publish_time", "payload"))
    reason = F.when(F.col("publish_time").isNull(), F.lit("null_publish_time")).otherwise(F.col("_reason"))
    return out.withColumn("_reason", reason).withColumn("_valid", F.col("_valid") & F.col("publish_time").isNotNull())


def _judged_once(source: DataFrame, struct: StructType, spec: CountSpec) -> tuple[DataFrame, DataFrame]:
    """The rows to count of a stored capture, and its rejected messages with their reason.

    Checking payloads is most of the work of a backfill. So it is done once, and what both outputs
    need is stored: a few short columns, and payloads of rejected messages only.
    """
    keep = [*spec.by, "message_id", "publish_time"]
    judged = side_outputs(source, struct, spec.by)
    judged = stored(judged.select(*keep, "_valid", F.when(~F.col("_valid"), F.struct("payload", F.col("_reason").alias("reason"))).alias("_rejected"),
                                  F.struct(*_key_and_value(struct, spec)).alias("_counted")), "judged")
    return judged.where("_valid").select(*keep, "_counted.*"), judged.where("NOT _valid").select(*keep, "_rejected.*")


def _write_side(batch: DataFrame, struct: StructType, by: tuple[str, ...], outputs: Outputs,
                batch_id: int | None, threshold: float) -> None:
    """Write the quarantine and the tap of one micro-batch (cached) or of a whole backfill.

    A micro-batch keeps payloads of rejected messages only, since the tap needs just the typed fields. A backfill
    is not cached: each output re-reads its input rather than holding a copy of the whole capture on the executors.
    """
    cache = batch_id is not None
    if cache:
        batch = batch.withColumn("payload", F.when(~F.col("_valid"), F.col("payload"))).persist()
    try:
        if outputs.quarantine:
            bad = batch.filter(~F.col("_valid")).select(*by, "message_id", "publish_time", "payload", F.col("_reason").alias("reason"))
            write_quarantine(bad if cache else bad.dropDuplicates(), outputs.quarantine, batch_id)
        if outputs.tap:
            lines = tap_lines(batch.filter(F.col("_valid")), struct, by, threshold)
            if cache:
                log_sink.log_batch(lines, outputs.tap, batch_id, cached=True)
            else:
                log_sink.log_batch(lines.dropDuplicates(), f"{outputs.tap.rstrip('/')}/run={uuid.uuid4().hex}")
    finally:
        if cache:
            batch.unpersist()


def run_windowed_counts(spark: SparkSession, source: DataFrame, schema: str | StructType, outputs: Outputs,
                        spec: CountSpec = CountSpec(), per_key: bool = False, watermark: str = DEFAULT_WATERMARK,
                        tap_threshold: float = 0.1, trigger: dict | None = None) -> list[StreamingQuery]:
    """Run job A: CSV counts per window, plus quarantine and tap side outputs.

    A batch source is processed at once. A
    streaming source starts two checkpointed queries: one writes the windows that have closed, and a
    side query's micro-batches write the quarantine and the
    tap log. The started queries are returned. Both ways replace the windows they write.
    """
    struct = as_struct(schema)
    value = spec.output or ("active" if spec.only_true else spec.value)
    if not source.isStreaming:
        if outputs.quarantine:
            rows, bad = _judged_once(source, struct, spec)
            write_quarantine(bad.dropDuplicates(), outputs.quarantine)
        else:
            rows = rows_to_count(source, struct, spec)
        csv_sink.write_window_csv(counts_of(rows, spec), outputs.result, spec.key, value, per_key, spec.by)
        if outputs.tap:
            _write_side(side_outputs(source, struct, spec.by), struct, spec.by, replace(outputs, quarantine=None), None, tap_threshold)
        return []
    counts = windowed_counts_frame(source, struct, spec, watermark)
    if not outputs.checkpoint:
        raise ValueError("a streaming run needs a checkpoint location")
    trig = trigger or {"availableNow": True}
    started = [start_batches(counts, lambda batch, i, name: csv_sink.write_window_csv(batch, outputs.result, spec.key, value, per_key, spec.by),
                             f"{outputs.checkpoint}/counts", trig)]
    if outputs.quarantine or outputs.tap:
        side = side_outputs(source, struct, spec.by, watermark)

        def write_side(batch: DataFrame, batch_id: int, name: str) -> None:
            own = replace(outputs, quarantine=outputs.quarantine and f"{outputs.quarantine.rstrip('/')}/{name}",
                          tap=outputs.tap and f"{outputs.tap.rstrip('/')}/{name}")
            _write_side(batch, struct, spec.by, own, batch_id, tap_threshold)

        started.append(start_batches(side, write_side, f"{outputs.checkpoint}/side", trig))
    return started


def message_log_frame(source: DataFrame, spec: LogSpec = LogSpec(), watermark: str = DEFAULT_WATERMARK,
                      shard: F.Column | None = None) -> DataFrame:
    """Job B's lines: ``by``, message_id, window_start, shard, line."""
    messages = accepted_messages(_prepared(source, watermark), spec.window_seconds, spec.num_shards, spec.by,
                                 shard=shard)
    lines = grouped_lines(messages, spec.by, spec.gather)
    if spec.template != DEFAULT_TEMPLATE:
        lines = lines.withColumn("line", printf(spec.template, F.col("line")))
    return lines


def check_log_spec(spark: SparkSession, spec: LogSpec) -> None:
    """Refuse a shard count below 1 and a template that cannot format a text, before any message is read."""
    if spec.num_shards < 1:
        raise ValueError(f"the shard count must be at least 1, not {spec.num_shards}")
    try:
        spark.range(1).select(printf(spec.template, F.concat(F.lit("line "), F.col("id").cast("string")))).first()
    except Exception as err:
        raise ValueError(f"the template cannot format a text: {spec.template!r}") from err


def run_message_log(spark: SparkSession, source: DataFrame, outputs: Outputs, spec: LogSpec = LogSpec(),
                    watermark: str = DEFAULT_WATERMARK, trigger: dict | None = None) -> list[StreamingQuery]:
    """Run job B into the log sink (INFO records plus the durable log).

    Undecodable payloads and messages without a publish time go to the quarantine. A stream writes each micro-batch under
    its batch id, so a batch replayed after a restart replaces its own output.
    """
    check_log_spec(spark, spec)
    lines = message_log_frame(source, spec, watermark)
    if not source.isStreaming:
        log_sink.log_batch(lines, outputs.result)
        if outputs.quarantine:
            write_quarantine(rejected(source, keep=(*spec.by, "message_id")).dropDuplicates(), outputs.quarantine)
        return []
    if not outputs.checkpoint:
        raise ValueError("a streaming run needs a checkpoint location")
    trig = trigger or {"availableNow": True}
    started = [start_batches(lines, lambda batch, i, name: log_sink.log_batch(batch, f"{outputs.result.rstrip('/')}/{name}", i),
                              f"{outputs.checkpoint}/lines", trig)]
    if outputs.quarantine:
        rows = _prepared(source, watermark).select(*spec.by, "message_id", "publish_time", "payload")
        bad = rejected(one_per_message(rows, keys=(*spec.by, "message_id")), keep=(*spec.by, "message_id"))
        started.append(start_batches(bad, lambda batch, i, name: write_quarantine(batch, f"{outputs.quarantine.rstrip('/')}/{name}", i),
                                     f"{outputs.checkpoint}/quarantine", trig))
    return started


def run_latest_records(source: DataFrame, schema: str | StructType, outputs: Outputs, keys: tuple[str, ...] = ("subscription", "id"),
                       merge_every: int = 50, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the newest valid record of each key in a stored table (:mod:`msgwindows.sinks.latest`), from a stream.

    Rejected messages go to the quarantine. The stream needs no watermark and no state: a message
    counts however late it comes.
    """
    struct = as_struct(schema)

    def write(batch: DataFrame, batch_id: int, name: str) -> None:
        batch = batch.persist()
        try:
            valid = batch.where("_valid").select("subscription", "message_id", "publish_time", *struct.fieldNames())
            update_latest(valid, outputs.result, keys, batch_id, name, merge_every)
            if outputs.quarantine:
                bad = batch.where("NOT _valid").select("subscription", "message_id", "publish_time", "payload", F.col("_reason").alias("reason"))
                write_quarantine(bad.distinct(), f"{outputs.quarantine.rstrip('/')}/{name}", batch_id)
        finally:
            batch.unpersist()

    return [start_batches(judged_events(source, struct), write, outputs.checkpoint, trigger or {"availableNow": True})]


def latest_schema(struct: StructType) -> StructType:
    """The columns of a table that :func:`run_latest_records` keeps."""
    columns = StructType().add("subscription", "string").add("message_id", "string").add("publish_time", "timestamp")
    return StructType([*columns.fields, *struct.fields])


LOG_RECORD_SCHEMA = "subscription string, message_id string, window_start timestamp, shard int, line string"


def read_message_log(spark: SparkSession, path: str, schema: str = LOG_RECORD_SCHEMA) -> DataFrame:
    """Read job B's durable log back, one row per line."""
    return log_sink.read_durable_log(spark, path, schema)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for started queries (e.g. ``availableNow`` runs) and surface their errors."""
    for q in queries:
        q.awaitTermination()


def run_feed_log(spark: SparkSession, requests: DataFrame, outputs: Outputs, spec: LogSpec = LogSpec(), fields: dict[str, str] = PUSH_REQUEST,
                 watermark: str = DEFAULT_WATERMARK, trigger: dict | None = None) -> list[StreamingQuery]:
    """Run job B on a stream of JSON requests, whose ``fields`` say where each column is.

    Requests that cannot be mapped go to the quarantine as they are, beside the messages that job B rejects.
    """
    capture, trig = feed_capture(requests, fields), trigger or {"availableNow": True}
    started = run_message_log(spark, capture.where("request IS NULL").drop("request"), outputs, spec, watermark, trig)
    if outputs.quarantine:
        unread = capture.where("request IS NOT NULL").select("subscription", "message_id", F.encode("request", "UTF-8").alias("payload"), F.lit("unmapped").alias("reason"))
        started.append(start_batches(unread, lambda batch, i, name: write_quarantine(batch, f"{outputs.quarantine.rstrip('/')}/{name}", i),
                                     f"{outputs.checkpoint}/unmapped", trig))
    return started

"""Named queries over stored captures, each a function of ``(spark, base_dir)``.

``base_dir`` holds the captures (``event_messages``, ``text_messages``) and registries
(``subscriptions``, ``avro_schemas``, ``job_launches``) as ``<name>.parquet``. Queries
that write (CSV, typed tables, logs, streams) do so in a new folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import workspace
from ..functions import avro as avro_fn
from ..functions.keys import fresh_salt, salted_hash32, shard_of
from ..functions.text import lenient_text, utc_date
from ..functions.windows import window_seconds_from_minutes, window_start_for
from ..operators import batching, lateness
from ..operators.batching import accepted_messages, line_of, rejected
from ..operators.counts import daily_counts_by, distinct_people, windowed_count
from ..operators.dedup import delivery_summary, one_per_message
from ..operators.people import people_at_day_end, status_periods
from ..operators.sampling import sample_tap, tap_rates
from ..operators.search import search_log
from ..operators.sessions import read_device_sessions, start_device_sessions
from ..sinks import csv as csv_sink
from ..sinks import log as log_sink
from ..sinks.latest import read_latest
from ..sinks.tables import add_typed_rows, read_typed_table, start_typed_ingest, write_typed_table
from ..sources.by_schema import schema_fit
from ..sources.envelope import CAPTURE_SCHEMA, envelope, null_time_quarantine, read_capture_stream
from ..sources.tables import read_table, registered_schema_text
from ..sources.schema_draft import drafted_fields, drafted_schemas
from ..sources.registry import schema_checks, schema_fields, typed_by_registered_schema
from ..sources.typed import checked, failfast_outcome, typed_source
from ..streaming.replay import files_per_slice, stage_replay, state_sized_for
from . import jobs, launches, repairs

EVENT_SCHEMA_ID = 101
NULLABLE_EVENT_SCHEMA_ID = 102
EVENT_SUBJECT = "people-events-value"
EVENTS = "event_messages"
TEXTS = "text_messages"
# Replays deliver the capture in two-day slices of receipt time, one micro-batch each.
REPLAY_SLICE_SECONDS = 2 * 86_400


def _schema(spark: SparkSession, base_dir: str, schema_id: int = EVENT_SCHEMA_ID) -> StructType:
    return avro_fn.avro_to_struct(registered_schema_text(read_table(spark, base_dir, "avro_schemas"), schema_id))


def _captures(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {EVENTS: read_table(spark, base_dir, EVENTS), TEXTS: read_table(spark, base_dir, TEXTS)}


def _capture_columns(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in CAPTURE_SCHEMA.fields])


def _valid_events(spark: SparkSession, base_dir: str, schema_id: int = EVENT_SCHEMA_ID) -> DataFrame:
    """Valid typed event rows with subscription, message id and publish time (copies kept)."""
    return jobs.typed_events(read_table(spark, base_dir, EVENTS), _schema(spark, base_dir, schema_id)).rows


# ---------------------------------------------------------------- job A and its variants

def windowed_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A as a stream over the event capture replayed in arrival order.

    Counts non-null isActive per subscription, 60-second window and exact eyeColor text,
    writes CSV per window (exactly once, checkpointed), quarantines invalid payloads and
    logs the tap; returns the CSV read back.
    """
    return _windowed_counts_stream(spark, base_dir, "windowed_counts_job", restart=False)


def windowed_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A as a stream that is stopped halfway and restarted from its checkpoint."""
    return _windowed_counts_stream(spark, base_dir, "windowed_counts_stream", restart=True)


def watermark_dropping_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A as a stream with a one-minute watermark delay: late deliveries are dropped.

    Spark drops a row when the watermark of the previous micro-batch (latest publish
    time seen before it, minus one minute) has passed the end of its window, so a
    delivery is dropped once it arrives more than one micro-batch after its window
    closed. The replay runs in three-hour slices of receipt time, so deliveries that are
    more than about three hours late are dropped.
    """
    return _windowed_counts_stream(spark, base_dir, "watermark_dropping_counts", restart=False,
                                   watermark="1 minute", side=False, slice_seconds=3 * 3600)


def _windowed_counts_stream(spark: SparkSession, base_dir: str, label: str, restart: bool,
                            watermark: str = jobs.DEFAULT_WATERMARK, side: bool = True,
                            slice_seconds: int = REPLAY_SLICE_SECONDS) -> DataFrame:
    run = workspace.run_dir(spark, label)
    capture = _capture_columns(read_table(spark, base_dir, EVENTS))
    struct = _schema(spark, base_dir)
    outputs = jobs.Outputs(result=f"{run}/counts", checkpoint=f"{run}/checkpoint",
                           quarantine=f"{run}/quarantine" if side else None, tap=f"{run}/tap" if side else None)
    stage = f"{run}/stage"

    def run_once():
        with state_sized_for(capture, per_core=slice_seconds >= 86_400):
            started = jobs.run_windowed_counts(spark, read_capture_stream(spark, stage, files_per_slice(capture)), struct, outputs,
                                               watermark=watermark)
        jobs.await_all(started)

    if restart:
        total = stage_replay(capture, stage, slice_seconds, heartbeat=False, last_slice=0)
        half = max(total // 2, 0)
        stage_replay(capture, stage, slice_seconds, first_slice=1, last_slice=half, heartbeat=False)
        run_once()
        stage_replay(capture, stage, slice_seconds, first_slice=half + 1)
    else:
        stage_replay(capture, stage, slice_seconds)
    run_once()
    return csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive", window_seconds=60)


def windowed_counts_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A as a batch backfill over the whole capture: the same rows as the stream."""
    run = workspace.run_dir(spark, "windowed_counts_backfill")
    outputs = jobs.Outputs(result=f"{run}/counts", quarantine=f"{run}/quarantine")
    jobs.run_windowed_counts(spark, read_table(spark, base_dir, EVENTS), _schema(spark, base_dir), outputs)
    return csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive", window_seconds=60)


def daily_counts_csv_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A as a batch backfill with one-day windows, CSV in one folder per day."""
    run = workspace.run_dir(spark, "daily_counts_csv_backfill")
    spec = jobs.CountSpec(window_seconds=86_400)
    outputs = jobs.Outputs(result=f"{run}/counts", quarantine=f"{run}/quarantine")
    jobs.run_windowed_counts(spark, read_table(spark, base_dir, EVENTS), _schema(spark, base_dir), outputs, spec)
    return csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive", window_seconds=86_400)


def windowed_counts_nullable_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A under the nullable schema 102; null eyeColor forms no group."""
    run = workspace.run_dir(spark, "windowed_counts_nullable_schema")
    spec = jobs.CountSpec(drop_null_key=True)
    outputs = jobs.Outputs(result=f"{run}/counts", quarantine=f"{run}/quarantine")
    jobs.run_windowed_counts(spark, read_table(spark, base_dir, EVENTS),
                             _schema(spark, base_dir, NULLABLE_EVENT_SCHEMA_ID), outputs, spec)
    return csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive", window_seconds=60)


def windowed_counts_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A keyed by gender; CSV header gender,isActive, one folder per window."""
    run = workspace.run_dir(spark, "windowed_counts_by_gender")
    spec = jobs.CountSpec(key="gender")
    outputs = jobs.Outputs(result=f"{run}/counts", quarantine=f"{run}/quarantine")
    jobs.run_windowed_counts(spark, read_table(spark, base_dir, EVENTS), _schema(spark, base_dir), outputs, spec)
    return csv_sink.read_window_csv(spark, outputs.result, "gender", "isActive", window_seconds=60)


def windowed_csv_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A's counts in one folder per subscription, window and eyeColor, read back."""
    run = workspace.run_dir(spark, "windowed_csv_per_key")
    outputs = jobs.Outputs(result=f"{run}/counts")
    jobs.run_windowed_counts(spark, read_table(spark, base_dir, EVENTS), _schema(spark, base_dir), outputs,
                             per_key=True)
    return csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive", per_key=True)


def windowed_active_true_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active (isActive true) messages per subscription, 60-second window and eyeColor."""
    counts = windowed_count(_valid_events(spark, base_dir), only_true=True)
    return counts.select("subscription", "window_start", "eyeColor", "active")


def daily_active_counts_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """All and active messages per subscription, UTC day and gender."""
    return daily_counts_by(_valid_events(spark, base_dir), key="gender")


def distinct_active_people_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct active people (ids) per subscription, hour and eyeColor."""
    return distinct_people(_valid_events(spark, base_dir), window_seconds=3600)


def approx_distinct_active_people_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct active people per subscription, UTC day and eyeColor."""
    out = distinct_people(_valid_events(spark, base_dir), window_seconds=86_400, approx_rsd=0.01)
    return out.select("subscription", utc_date(F.col("window_start")).alias("day"), "eyeColor", "people")


def active_people_at_day_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """People known and active per eye colour at each day's end, those who were silent that day included."""
    return people_at_day_end(_valid_events(spark, base_dir))


def sample_tap_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job A's tap: about nine in ten valid messages logged as JSON lines, read back."""
    run = workspace.run_dir(spark, "sample_tap_log")
    struct = _schema(spark, base_dir)
    rows = one_per_message(_valid_events(spark, base_dir))
    log_sink.log_batch(jobs.tap_lines(rows, struct), f"{run}/tap")
    return log_sink.read_durable_log(spark, f"{run}/tap", "subscription string, message_id string, line string")


def tap_rate_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of valid event messages the tap logs, per subscription and publish day."""
    rows = one_per_message(_valid_events(spark, base_dir).select("subscription", "message_id", "publish_time"))
    return tap_rates(rows)


def random_sample_tap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tap with fresh draws per run: each valid message logged with probability 0.9."""
    return sample_tap(_valid_events(spark, base_dir).select("subscription", "message_id").distinct(), fresh=True).tapped


def late_window_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups that a stream without allowed delay counted too low, with both counts; their windows are rewritten.

    The stream's counts are those of messages with a delivery that was on time.
    """
    path = f"{workspace.run_dir(spark, 'late_window_repair')}/counts"
    events, struct = read_table(spark, base_dir, EVENTS), _schema(spark, base_dir)
    on_time = lateness.late_arrivals(events).where("NOT late").select("subscription", "message_id").distinct()
    rows = workspace.stored(jobs.rows_to_count(events, struct), "late_window_repair/rows")  # both counts need the checked payloads
    published = jobs.counts_of(rows.join(on_time, ["subscription", "message_id"], "left_semi"))
    csv_sink.write_window_csv(published, path, "eyeColor", "isActive")
    return repairs.repair_short_windows(spark, path, jobs.counts_of(rows))


def quarantine_replay_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of job A corrected by quarantined messages that fit the nullable schema."""
    run = workspace.run_dir(spark, "quarantine_replay_counts")
    outputs = jobs.Outputs(result=f"{run}/counts", quarantine=f"{run}/quarantine")
    jobs.run_windowed_counts(spark, read_table(spark, base_dir, EVENTS), _schema(spark, base_dir), outputs)
    return repairs.replay_quarantine(spark, outputs.result, outputs.quarantine, _schema(spark, base_dir, NULLABLE_EVENT_SCHEMA_ID))


def quarantine_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected event messages that could be mended without loss, with their values; the typed table holds them too."""
    run, struct = workspace.run_dir(spark, "quarantine_repair"), _schema(spark, base_dir)
    events = read_table(spark, base_dir, EVENTS)
    add_typed_rows(one_per_message(jobs.typed_events(events, struct).rows), f"{run}/table", "capture")
    judged = jobs.judged_events(events, struct).where("NOT _valid")
    jobs.write_quarantine(judged.select("subscription", "message_id", "publish_time", "payload", F.col("_reason").alias("reason")).distinct(), f"{run}/quarantine")
    return repairs.repair_quarantine(spark, f"{run}/table", f"{run}/quarantine", struct)


def person_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each period in which a person's active flag and eye colour stayed the same."""
    return status_periods(_valid_events(spark, base_dir))


def schema_fit_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each subscription's messages are valid under each registered schema."""
    return schema_fit(read_table(spark, base_dir, EVENTS), read_table(spark, base_dir, "avro_schemas"))


def avro_schema_from_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields that each subscription's messages have, with their types; the Avro schemas made of them are stored."""
    fields = workspace.stored(drafted_fields(read_table(spark, base_dir, EVENTS)), "avro_schema_from_messages/fields")
    workspace.stored(drafted_schemas(fields), "avro_schema_from_messages/schemas")
    return fields


# ------------------------------------------------------------- typed source and tables

def latest_people_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's newest record, kept by a stream that is stopped halfway and restarted."""
    run = workspace.run_dir(spark, "latest_people_table")
    struct, stage = _schema(spark, base_dir), f"{run}/stage"
    capture = _capture_columns(read_table(spark, base_dir, EVENTS))
    outputs = jobs.Outputs(result=f"{run}/people", checkpoint=f"{run}/checkpoint", quarantine=f"{run}/quarantine")
    half = stage_replay(capture, stage, REPLAY_SLICE_SECONDS, heartbeat=False, last_slice=0) // 2
    for part in ({"first_slice": 1, "last_slice": half}, {"first_slice": half + 1}):
        stage_replay(capture, stage, REPLAY_SLICE_SECONDS, heartbeat=False, **part)
        jobs.await_all(jobs.run_latest_records(read_capture_stream(spark, stage, files_per_slice(capture)), struct, outputs, merge_every=5))
    people = read_latest(spark, outputs.result, jobs.latest_schema(struct), ("subscription", "id"))
    return people.select("subscription", "id", "message_id", "publish_time", *(c for c in struct.fieldNames() if c != "id"))


def message_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event messages projected to the envelope; null publish times are quarantined."""
    run = workspace.run_dir(spark, "message_envelope")
    raw = read_table(spark, base_dir, EVENTS)
    null_time_quarantine(raw).write.parquet(f"{run}/quarantine")
    return envelope(raw)


def typed_event_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope rows beside the 22 fields parsed under schema 101 (copies kept)."""
    run = workspace.run_dir(spark, "typed_event_source")
    src = typed_source(envelope(read_table(spark, base_dir, EVENTS)), _schema(spark, base_dir))
    src.quarantine.write.parquet(f"{run}/quarantine")
    return src.rows


def typed_event_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid event messages, once each, written as a table partitioned by publish date."""
    run = workspace.run_dir(spark, "typed_event_table")
    struct = _schema(spark, base_dir)
    src = jobs.typed_events(read_table(spark, base_dir, EVENTS), struct)
    write_typed_table(one_per_message(src.rows), f"{run}/table")
    src.quarantine.write.parquet(f"{run}/quarantine")
    return read_typed_table(spark, f"{run}/table", struct)


def typed_event_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous ingest into the typed table, stopped and restarted halfway."""
    run = workspace.run_dir(spark, "typed_event_ingest_stream")
    struct = _schema(spark, base_dir)
    capture = _capture_columns(read_table(spark, base_dir, EVENTS))
    stage = f"{run}/stage"
    total = stage_replay(capture, stage, REPLAY_SLICE_SECONDS, heartbeat=False, last_slice=0)
    stage_replay(capture, stage, REPLAY_SLICE_SECONDS, first_slice=1, last_slice=total // 2, heartbeat=False)
    for first in (None, total // 2 + 1):
        if first is not None:
            stage_replay(capture, stage, REPLAY_SLICE_SECONDS, first_slice=first)
        with state_sized_for(capture):
            started = start_typed_ingest(read_capture_stream(spark, stage, files_per_slice(capture)), struct, f"{run}/table",
                                         f"{run}/checkpoint", f"{run}/quarantine")
        jobs.await_all(started)
    return read_typed_table(spark, f"{run}/table", struct)


def strict_parse_failfast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict parsing that stops the whole job at a payload not matching schema 101.

    Runs the fail-fast parse over the capture and reports its outcome as one row:
    whether the job stopped, the rows it parsed when it did not, and the error naming
    the offending message when it did.
    """
    return failfast_outcome(envelope(read_table(spark, base_dir, EVENTS)), _schema(spark, base_dir))


def typed_rows_by_registered_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscription's messages parsed with its own registered schema."""
    return typed_by_registered_schema(read_table(spark, base_dir, EVENTS),
                                      read_table(spark, base_dir, "subscriptions"),
                                      read_table(spark, base_dir, "avro_schemas"),
                                      fields=("id", "isActive", "eyeColor", "age"))


def avro_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each registered schema text, whether it converts to a supported row type."""
    return schema_checks(read_table(spark, base_dir, "avro_schemas"))


def avro_schema_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level fields of each accepted schema with their Spark types."""
    return schema_fields(read_table(spark, base_dir, "avro_schemas"))


def payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict validity of each event message payload under schema 101, with a reason code."""
    rows = checked(read_table(spark, base_dir, EVENTS), _schema(spark, base_dir),
                   keep=("subscription", "message_id", "payload"))
    per_message = rows.select("subscription", "message_id", "_valid", "_reason").dropDuplicates()
    return per_message.select("subscription", "message_id", F.col("_valid").alias("valid"),
                              F.col("_reason").alias("reason"))


# ------------------------------------------------------------------ job B and its parts

def message_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B as a stream over the text capture in arrival order, into the log sink."""
    return _message_log_stream(spark, base_dir, "message_log_job", restart=False)


def message_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B as a stream that is stopped halfway and restarted from its checkpoint."""
    return _message_log_stream(spark, base_dir, "message_log_stream", restart=True)


def _message_log_stream(spark: SparkSession, base_dir: str, label: str, restart: bool) -> DataFrame:
    run = workspace.run_dir(spark, label)
    capture = _capture_columns(read_table(spark, base_dir, TEXTS))
    outputs = jobs.Outputs(result=f"{run}/log", checkpoint=f"{run}/checkpoint", quarantine=f"{run}/quarantine")
    stage = f"{run}/stage"

    def run_once():
        with state_sized_for(capture):
            started = jobs.run_message_log(spark, read_capture_stream(spark, stage, files_per_slice(capture)), outputs)
        jobs.await_all(started)

    if restart:
        total = stage_replay(capture, stage, REPLAY_SLICE_SECONDS, heartbeat=False, last_slice=0)
        stage_replay(capture, stage, REPLAY_SLICE_SECONDS, first_slice=1, last_slice=total // 2, heartbeat=False)
        run_once()
        stage_replay(capture, stage, REPLAY_SLICE_SECONDS, first_slice=total // 2 + 1)
    else:
        stage_replay(capture, stage, REPLAY_SLICE_SECONDS)
    run_once()
    return jobs.read_message_log(spark, outputs.result)


def log_text_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B's lines through the log sink (INFO records and durable log), read back."""
    run = workspace.run_dir(spark, "log_text_sink")
    outputs = jobs.Outputs(result=f"{run}/log")
    jobs.run_message_log(spark, read_table(spark, base_dir, TEXTS), outputs)
    return jobs.read_message_log(spark, outputs.result).select("line")


def payload_text_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text message payload decoded as UTF-8 with U+FFFD for malformed bytes."""
    return read_table(spark, base_dir, TEXTS).select("message_id", lenient_text(F.col("payload")).alias("body"))


def publish_time_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly decoded bodies beside their publish time as UTC text; rejected messages go to a quarantine."""
    texts = read_table(spark, base_dir, TEXTS)
    jobs.write_quarantine(rejected(texts).dropDuplicates(), f"{workspace.run_dir(spark, 'publish_time_stamp')}/quarantine")
    return accepted_messages(texts).select("subscription", "message_id", "body", "publish_time_text")


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable shard 0..4 per text message, from its id alone."""
    rows = read_table(spark, base_dir, TEXTS).select("subscription", "message_id") \
        .dropDuplicates(["subscription", "message_id"])
    return rows.select("subscription", "message_id", shard_of(F.col("message_id"), 5).alias("shard"))


def tumbling_window_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each text message's fixed window for a size of 0.125 minutes (7 seconds)."""
    seconds = window_seconds_from_minutes(0.125)
    rows = read_table(spark, base_dir, TEXTS).filter(F.col("publish_time").isNotNull()) \
        .select("subscription", "message_id", "publish_time").dropDuplicates(["subscription", "message_id"])
    w = F.window("publish_time", f"{seconds} seconds")
    return rows.select("subscription", "message_id", w.start.alias("window_start"), w.end.alias("window_end"))


def window_shard_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B's batches: bodies and times collected per subscription, window and shard."""
    batches = batching.window_shard_batches(accepted_messages(read_table(spark, base_dir, TEXTS)))
    return batches.select("subscription", "window_start", "shard", "messages", "batch")


def printf_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B's lines through the template ``%.200s`` (first 200 UTF-16 code units)."""
    spec = jobs.LogSpec(template="%.200s")
    lines = jobs.message_log_frame(read_table(spark, base_dir, TEXTS), spec)
    return lines.select("subscription", "message_id", F.col("line").alias("formatted"))


def message_log_custom_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B with ten-minute windows, 64 shards and a template with a literal percent sign."""
    run = workspace.run_dir(spark, "message_log_custom_settings")
    spec = jobs.LogSpec(window_seconds=600, num_shards=64, template="job-b 100%% | %s", gather=True)
    jobs.run_message_log(spark, read_table(spark, base_dir, TEXTS), jobs.Outputs(f"{run}/log", quarantine=f"{run}/quarantine"), spec)
    return jobs.read_message_log(spark, f"{run}/log")


def message_log_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text messages that mention an error, with the three that the same device logged before and after."""
    found = search_log(read_table(spark, base_dir, TEXTS), "error", context=3)
    return found.select("subscription", "message_id", "device", "publish_time", "hit", "line")


def device_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which each device kept logging, from a stream that is stopped halfway and restarted."""
    run = workspace.run_dir(spark, "device_sessions_stream")
    capture, stage = _capture_columns(read_table(spark, base_dir, TEXTS)), f"{run}/stage"
    half = stage_replay(capture, stage, REPLAY_SLICE_SECONDS, heartbeat=False, last_slice=0) // 2
    stage_replay(capture, stage, REPLAY_SLICE_SECONDS, first_slice=1, last_slice=half, heartbeat=False)
    for rest in (False, True):
        if rest:
            stage_replay(capture, stage, REPLAY_SLICE_SECONDS, first_slice=half + 1)
        with state_sized_for(capture):
            started = start_device_sessions(read_capture_stream(spark, stage, files_per_slice(capture)), f"{run}/sessions", f"{run}/checkpoint")
        started.awaitTermination()
    return read_device_sessions(spark, f"{run}/sessions")


def random_shard_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B's sharding with fresh uniform draws per run (stable within the run)."""
    salt = fresh_salt()
    msgs = accepted_messages(read_table(spark, base_dir, TEXTS),
                             shard=(salted_hash32(salt, F.col("message_id")) % 5).cast("int"))
    return msgs.select("subscription", "message_id", "window_start", "shard")


# ------------------------------------------------------------------- monitoring reports

def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries behind their subscription's publish-time watermark (60-second windows)."""
    return lateness.late_arrivals(read_table(spark, base_dir, EVENTS))


def watermark_delay_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that a stream would lose under watermark delays from zero to seven hours."""
    return lateness.losses_by_delay(read_table(spark, base_dir, EVENTS), (0, 60, 600, 3_600, 10_800, 25_200))


def dedup_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event message with first receipt, deliveries and stored copies."""
    return delivery_summary(read_table(spark, base_dir, EVENTS))

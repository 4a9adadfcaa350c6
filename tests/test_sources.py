from collections import Counter

from msgwindows.plans import jobs
from msgwindows.operators.dedup import one_per_message
from msgwindows.sinks.tables import read_typed_table, write_typed_table
from msgwindows.sources.envelope import CAPTURE_SCHEMA, as_capture, envelope, null_time_quarantine, read_capture_stream
from msgwindows.sources.tables import read_table, registered_schema_text
from msgwindows.functions.avro import avro_to_struct
from msgwindows.streaming.replay import stage_replay


def test_envelope_stream_equals_batch(spark, odd, scratch):
    raw = read_table(spark, odd, "event_messages").select(*[f.name for f in CAPTURE_SCHEMA.fields])
    stage_replay(raw, f"{scratch}/stage", 86_400, heartbeat=False)
    collected = []
    query = (envelope(read_capture_stream(spark, f"{scratch}/stage")).writeStream
             .foreachBatch(lambda b, _: collected.extend(b.collect()))
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    batch = envelope(raw).collect()
    assert Counter(collected) == Counter(batch)
    assert len(batch) + null_time_quarantine(raw).count() == raw.count()
    assert any(len(r.payload) == 0 for r in batch)


def test_typed_table_rerun_replaces(spark, odd, scratch):
    struct = avro_to_struct(registered_schema_text(read_table(spark, odd, "avro_schemas"), 101))
    rows = one_per_message(jobs.typed_events(read_table(spark, odd, "event_messages"), struct).rows)
    write_typed_table(rows, f"{scratch}/table")
    once = read_typed_table(spark, f"{scratch}/table", struct).count()
    write_typed_table(rows, f"{scratch}/table")
    table = read_typed_table(spark, f"{scratch}/table", struct)
    assert table.count() == once == table.dropDuplicates(["subscription", "message_id"]).count() > 0


def test_backfill_rerun_replaces_counts_and_keeps_quarantine_per_run(spark, odd, scratch):
    from msgwindows.sinks import csv as csv_sink

    struct = avro_to_struct(registered_schema_text(read_table(spark, odd, "avro_schemas"), 101))
    msgs = read_table(spark, odd, "event_messages")
    outputs = jobs.Outputs(result=f"{scratch}/counts", quarantine=f"{scratch}/quarantine")
    for _ in range(2):
        jobs.run_windowed_counts(spark, msgs, struct, outputs, jobs.CountSpec(window_seconds=86_400))
    back = csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive", window_seconds=86_400)
    expected = jobs.windowed_counts_frame(msgs, struct, jobs.CountSpec(window_seconds=86_400))
    assert Counter(back.collect()) == Counter(expected.collect())
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(outputs.quarantine)
    assert rejected.count() == 2 * rejected.distinct().count() > 0


def test_columns_of_another_source_fit_the_jobs(spark, odd):
    texts = read_table(spark, odd, "text_messages")
    other = texts.selectExpr("subscription AS topic", "message_id AS key", "payload AS value", "publish_time AS timestamp")
    lines = jobs.message_log_frame(as_capture(other, message_id="key"))
    assert Counter(lines.collect()) == Counter(jobs.message_log_frame(texts).collect())

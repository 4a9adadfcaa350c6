import datetime as dt
import json
from collections import Counter


from msgwindows.plans import jobs
from msgwindows.sinks import csv as csv_sink
from msgwindows.sinks import log as log_sink
from msgwindows.sinks.tables import read_typed_table, start_typed_ingest, write_typed_table
from msgwindows.sources.envelope import CAPTURE_SCHEMA, read_capture_stream
from msgwindows.sources.tables import read_table, registered_schema_text
from msgwindows.functions.avro import avro_to_struct
from msgwindows.operators.dedup import one_per_message
from msgwindows.streaming.replay import files_per_slice, stage_replay, state_sized_for

UTC = dt.timezone.utc
DAY = 86_400
SMALL_SCHEMA = json.dumps({"type": "record", "name": "E", "fields": [
    {"name": "eyeColor", "type": "string"}, {"name": "isActive", "type": "boolean"}]})


def hashable(rows):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


def capture(spark, base, table):
    return read_table(spark, base, table).select(*[f.name for f in CAPTURE_SCHEMA.fields])


def replay_in_two_runs(df, stage, run):
    total = stage_replay(df, stage, DAY, heartbeat=False, last_slice=0)
    stage_replay(df, stage, DAY, first_slice=1, last_slice=total // 2, heartbeat=False)
    run()
    stage_replay(df, stage, DAY, first_slice=total // 2 + 1)
    run()


def test_windowed_counts_stream_equals_batch_after_restart(spark, odd, scratch):
    struct = avro_to_struct(registered_schema_text(read_table(spark, odd, "avro_schemas"), 101))
    msgs = capture(spark, odd, "event_messages")
    outputs = jobs.Outputs(result=f"{scratch}/counts", checkpoint=f"{scratch}/ckpt",
                           quarantine=f"{scratch}/quarantine", tap=f"{scratch}/tap")
    stage = f"{scratch}/stage"
    replay_in_two_runs(msgs, stage, lambda: jobs.await_all(
        jobs.run_windowed_counts(spark, read_capture_stream(spark, stage), struct, outputs)))
    streamed = csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive", window_seconds=60)
    batch = jobs.windowed_counts_frame(msgs, struct)
    assert Counter(streamed.collect()) == Counter(batch.collect())
    tapped = spark.read.schema("subscription string, message_id string, line string") \
        .option("recursiveFileLookup", "true").json(outputs.tap)
    assert tapped.count() == tapped.dropDuplicates(["subscription", "message_id"]).count() > 0
    assert spark.read.option("recursiveFileLookup", "true").parquet(outputs.quarantine).count() > 0


def test_message_log_stream_equals_batch_after_restart(spark, odd, scratch):
    texts = capture(spark, odd, "text_messages")
    outputs = jobs.Outputs(result=f"{scratch}/log", checkpoint=f"{scratch}/ckpt")
    stage = f"{scratch}/stage"
    replay_in_two_runs(texts, stage, lambda: jobs.await_all(
        jobs.run_message_log(spark, read_capture_stream(spark, stage), outputs)))
    streamed = jobs.read_message_log(spark, outputs.result)
    batch = jobs.message_log_frame(texts)
    assert Counter(streamed.collect()) == Counter(batch.select(*streamed.columns).collect())


def test_typed_ingest_stream_equals_batch_table(spark, odd, scratch):
    struct = avro_to_struct(registered_schema_text(read_table(spark, odd, "avro_schemas"), 101))
    msgs = capture(spark, odd, "event_messages")
    stage = f"{scratch}/stage"
    replay_in_two_runs(msgs, stage, lambda: jobs.await_all(
        start_typed_ingest(read_capture_stream(spark, stage), struct, f"{scratch}/table", f"{scratch}/ckpt")))
    streamed = read_typed_table(spark, f"{scratch}/table", struct)
    write_typed_table(one_per_message(jobs.typed_events(msgs, struct).rows), f"{scratch}/batch")
    batch = read_typed_table(spark, f"{scratch}/batch", struct)
    assert streamed.count() == streamed.dropDuplicates(["subscription", "message_id"]).count()
    assert hashable(streamed.collect()) == hashable(batch.collect())


def test_typed_ingest_reads_messages_once_for_table_and_quarantine(spark, scratch):
    base, good = dt.datetime(2024, 1, 1, tzinfo=UTC), json.dumps({"eyeColor": "blue", "isActive": True}).encode()
    # Made-up messages: valid, delivered again, without an id, without a publish time, and two with a wrong payload.
    messages = [("a", base, good), ("a", base, good), (None, base, good), ("n", None, good), ("x", base, b"\xff"), ("y", base, b"{}"), ("y", base, b"{}")]
    rows = [(name, "s", at, base + dt.timedelta(seconds=i), 1, None, payload) for i, (name, at, payload) in enumerate(messages)]
    spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/stage")
    struct = avro_to_struct(SMALL_SCHEMA)
    started = start_typed_ingest(read_capture_stream(spark, f"{scratch}/stage"), struct, f"{scratch}/table", f"{scratch}/ckpt", f"{scratch}/quarantine")
    jobs.await_all(started)
    assert sum(progress.numInputRows for query in started for progress in query.recentProgress) == len(messages)
    table = read_typed_table(spark, f"{scratch}/table", struct).select("message_id", "eyeColor", "isActive").collect()
    assert Counter(map(tuple, table)) == {("a", "blue", True): 1, (None, "blue", True): 1}
    kept = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/quarantine")
    assert kept.columns == ["subscription", "message_id", "payload", "reason"]
    assert Counter(map(tuple, kept.collect())) == {("s", "x", b"\xff", "not_utf8"): 1, ("s", "y", b"{}", "missing:eyeColor"): 1}


def test_late_rows_drop_one_batch_behind_the_watermark(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    batches = [[10, 20], [70], [30, 130], [40, 125], [600]]
    stage = f"{scratch}/stage"
    for i, seconds in enumerate(batches):
        # Made-up messages: one per second offset, all with the same valid payload.
        rows = [(f"m{s}", "s", base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=100 * i), 1, None,
                 json.dumps({"eyeColor": "blue", "isActive": True}).encode()) for s in seconds]
        spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(1).write.mode("append").parquet(stage)
    outputs = jobs.Outputs(result=f"{scratch}/counts", checkpoint=f"{scratch}/ckpt")
    jobs.await_all(jobs.run_windowed_counts(spark, read_capture_stream(spark, stage), SMALL_SCHEMA, outputs,
                                            watermark="0 seconds"))
    got = {r.window_start.second + 60 * r.window_start.minute: r.isActive for r in
           csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive").collect()}
    assert got == {0: 3, 60: 1, 120: 2}


def staged(spark, stage, batches):
    """One file for each batch of made-up messages, given as (id, publish second), all with the same valid payload."""
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for i, messages in enumerate(batches):
        rows = [(name, "s" * 300, base + dt.timedelta(seconds=s), base + dt.timedelta(days=i), 1, None,
                 json.dumps({"eyeColor": "blue", "isActive": True}).encode()) for name, s in messages]
        spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(1).write.mode("append").parquet(stage)


def test_messages_count_until_their_window_has_closed(spark, scratch):
    staged(spark, f"{scratch}/stage", [[("a", 600), ("b", 3000)], [("c", 3500)], [("d", 30)], [("e", 3590), ("a", 600)], [("f", 20_000)], [("g", 40_000)]])
    outputs = jobs.Outputs(result=f"{scratch}/counts", checkpoint=f"{scratch}/ckpt")
    jobs.await_all(jobs.run_windowed_counts(spark, read_capture_stream(spark, f"{scratch}/stage"), SMALL_SCHEMA, outputs,
                                            jobs.CountSpec(window_seconds=3600), watermark="0 seconds"))
    found = csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive").collect()
    assert {r.window_start.hour: r.isActive for r in found} == {0: 5, 5: 1}
    assert {r.subscription for r in found} == {"s" * 300}


def test_a_stream_logs_its_tap_without_reading_it_back(spark, scratch, monkeypatch):
    staged(spark, f"{scratch}/stage", [[(f"m{i}", i) for i in range(30)] + [(None, 40)]])
    bad = [("x", "s", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC), 1, None, b"\xff"),  # made up: not UTF-8, no publish time
           ("n", "s", None, dt.datetime(2024, 1, 1, tzinfo=UTC), 1, None, b"{}")]
    spark.createDataFrame(bad, CAPTURE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/stage")
    files, logged = [], []
    monkeypatch.setattr(log_sink, "emit_info_records", lambda df, column, name: (files.extend(df.inputFiles()), logged.extend(r[column] for r in df.collect())))
    outputs = jobs.Outputs(f"{scratch}/counts", f"{scratch}/ckpt", f"{scratch}/quarantine", f"{scratch}/tap")
    jobs.await_all(jobs.run_windowed_counts(spark, read_capture_stream(spark, f"{scratch}/stage"), SMALL_SCHEMA, outputs))
    kept = spark.read.schema("line string").option("recursiveFileLookup", "true").json(outputs.tap).collect()
    assert files == [] and Counter(logged) == Counter(r.line for r in kept) and len(kept) > 15
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(outputs.quarantine).select("message_id", "payload", "reason")
    assert Counter(map(tuple, rejected.collect())) == {("x", b"\xff", "not_utf8"): 1, ("n", b"{}", "null_publish_time"): 1}


def test_a_micro_batch_keeps_payloads_of_rejected_messages_only(spark, scratch, monkeypatch):
    staged(spark, f"{scratch}/stage", [[("a", 10), ("b", 70)]])
    seen, lines = [], jobs.tap_lines
    monkeypatch.setattr(jobs, "tap_lines", lambda rows, *rest: (seen.extend(rows.select("message_id", "payload").collect()), lines(rows, *rest))[1])
    outputs = jobs.Outputs(f"{scratch}/counts", f"{scratch}/ckpt", tap=f"{scratch}/tap")
    jobs.await_all(jobs.run_windowed_counts(spark, read_capture_stream(spark, f"{scratch}/stage"), SMALL_SCHEMA, outputs))
    assert sorted(map(tuple, seen)) == [("a", None), ("b", None)]


def test_a_new_checkpoint_on_old_folders_loses_and_repeats_nothing(spark, scratch):
    struct = avro_to_struct(SMALL_SCHEMA)
    staged(spark, f"{scratch}/stage", [[("a", 10), ("b", 70)], [("c", 50_000)], [("d", 100_000)]])
    bad = [("x", "s", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 9, tzinfo=UTC), n, None, b"\xff") for n in (1, 2)]  # made up: not UTF-8, delivered twice
    spark.createDataFrame(bad, CAPTURE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/texts")
    for checkpoint in ("first", "second"):
        outputs = jobs.Outputs(result=f"{scratch}/counts", checkpoint=f"{scratch}/{checkpoint}/counts")
        jobs.await_all(jobs.run_windowed_counts(spark, read_capture_stream(spark, f"{scratch}/stage"), SMALL_SCHEMA, outputs))
        jobs.await_all(start_typed_ingest(read_capture_stream(spark, f"{scratch}/stage"), struct, f"{scratch}/table", f"{scratch}/{checkpoint}/table"))
        logged = jobs.Outputs(result=f"{scratch}/log", checkpoint=f"{scratch}/{checkpoint}/log", quarantine=f"{scratch}/quarantine")
        jobs.await_all(jobs.run_message_log(spark, read_capture_stream(spark, f"{scratch}/texts"), logged))
        assert csv_sink.read_window_csv(spark, outputs.result, "eyeColor", "isActive").count() == 3
        assert sorted(r.message_id for r in read_typed_table(spark, f"{scratch}/table", struct).collect()) == ["a", "b", "c", "d"]
        kept = spark.read.option("recursiveFileLookup", "true").parquet(logged.quarantine)
        assert kept.count() == {"first": 1, "second": 2}[checkpoint]  # one record for each stream
        staged(spark, f"{scratch}/stage", [[]])


def test_state_parts_follow_the_data_not_the_shuffle_setting(spark):
    key = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(key), spark.sparkContext.defaultParallelism
    try:
        spark.conf.set(key, "500")
        for parts, expected in ((1, cores), (cores + 3, cores + 3)):
            with state_sized_for(spark.range(0, 100, 1, parts)):
                assert spark.conf.get(key) == str(expected)
            assert spark.conf.get(key) == "500"
    finally:
        spark.conf.set(key, before)


def test_many_slices_are_staged_in_one_pass_and_arrive_in_order(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    hours = [h for h in range(40) if h not in (7, 8)]  # made-up messages, none in two of the hours
    rows = [(f"m{h}-{n}", "s", base, base + dt.timedelta(hours=h, seconds=n), 1, None, b"{}") for h in reversed(hours) for n in range(20)]
    df, stage = spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(2), f"{scratch}/stage"
    spark.sparkContext.setJobGroup("staging", "staging")
    try:
        assert stage_replay(df, stage, 3600, last_slice=19) == stage_replay(df, stage, 3600, first_slice=20) == 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("staging")) < 20
    seen = []
    (read_capture_stream(spark, stage, files_per_slice(df)).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/ckpt")
     .foreachBatch(lambda batch, i: seen.append({r.received_at for r in batch.select("received_at").collect()})).start().awaitTermination())
    assert [len(times) for times in seen] == [20 if h in hours else 0 for h in range(40)] + [1]
    last = [max(times) for times in seen if times]
    assert last == sorted(last)


def test_short_micro_batches_keep_small_state_in_few_parts(spark):
    with state_sized_for(spark.range(0, 100, 1, 2), per_core=False):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"

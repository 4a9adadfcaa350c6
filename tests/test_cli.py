from collections import Counter

from pyspark.sql import functions as F

from msgwindows.__main__ import STREAMING_DEFAULTS, main
from msgwindows.plans import jobs
from msgwindows.sinks import csv as csv_sink
from msgwindows.sources.tables import read_table, registered_schema_text

SUBSCRIPTION = "projects/pinecrest-lab-4471/subscriptions/people-events-main"


def test_windowed_counts_command_line(spark, odd, scratch, tmp_path):
    schema = registered_schema_text(read_table(spark, odd, "avro_schemas"), 101)
    schema_file = tmp_path / "event.avsc"
    schema_file.write_text(schema, encoding="utf-8")
    before = {k: spark.conf.get(k, None) for k in STREAMING_DEFAULTS}
    try:
        assert main(["windowed_counts", "--origin", SUBSCRIPTION, "--avro_schema_file", str(schema_file),
                     "--csv_output_location", f"{scratch}/csv", "--quarantine_location", f"{scratch}/q",
                     "--source_path", f"{odd}/event_messages.parquet", "--conf=spark.sql.shuffle.partitions=8"]) == 0
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    back = csv_sink.read_window_csv(spark, f"{scratch}/csv", "eyeColor", "isActive", window_seconds=60)
    msgs = read_table(spark, odd, "event_messages").filter(F.col("subscription") == SUBSCRIPTION)
    expected = jobs.windowed_counts_frame(msgs, schema)
    assert Counter(back.collect()) == Counter(expected.collect())
    assert back.count() > 0


def test_message_log_command_line_incremental_stream(spark, odd, scratch):
    from msgwindows.sources.envelope import CAPTURE_SCHEMA
    from msgwindows.streaming.replay import stage_replay

    texts = read_table(spark, odd, "text_messages").select(*[f.name for f in CAPTURE_SCHEMA.fields])
    sub = "projects/pinecrest-lab-4471/subscriptions/app-log-lines"
    stage = f"{scratch}/stage"
    total = stage_replay(texts, stage, 86_400, heartbeat=False, last_slice=0)
    argv = ["message_log", "--input_subscription", sub, "--log_output_location", f"{scratch}/log",
            "--source_path", stage, "--checkpoint_location", f"{scratch}/ckpt", "--stream", "--available_now"]
    before = {k: spark.conf.get(k, None) for k in STREAMING_DEFAULTS}
    try:
        assert main(argv) == 0
        stage_replay(texts, stage, 86_400, first_slice=1, last_slice=total)
        assert main(argv) == 0
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    got = jobs.read_message_log(spark, f"{scratch}/log")
    expected = jobs.message_log_frame(texts.filter(F.col("subscription") == sub)).select(*got.columns)
    assert Counter(got.collect()) == Counter(expected.collect())

import pytest
from pyspark.sql import functions as F

from msgwindows.operators.batching import accepted_messages, rejected
from msgwindows.sources.tables import read_table
from msgwindows.sources.typed import failfast_outcome
from msgwindows.streaming.replay import files_per_slice, stage_replay


def test_every_text_message_is_accepted_or_quarantined(spark, odd):
    texts = read_table(spark, odd, "text_messages")
    key = ["subscription", "message_id"]
    kept, bad = accepted_messages(texts).select(key), rejected(texts).select(key).distinct()
    assert bad.count() and kept.intersect(bad).isEmpty()
    assert kept.union(bad).count() == texts.select(key).distinct().count()


def test_other_errors_are_not_taken_for_bad_payloads(spark):
    broken = spark.range(1).select(F.col("id").cast("string").alias("message_id"), F.current_timestamp().alias("publish_time"),
                                   F.raise_error(F.lit("disk is full")).cast("binary").alias("payload"))
    schema = '{"type": "record", "name": "R", "fields": [{"name": "a", "type": "long"}]}'
    with pytest.raises(Exception, match="disk is full"):
        failfast_outcome(broken, schema)


def test_a_slice_is_staged_by_many_tasks(spark, sf001, scratch):
    texts = read_table(spark, sf001, "text_messages").repartition(4)
    assert files_per_slice(texts) == 4
    slices = stage_replay(texts, f"{scratch}/stage", 7 * 86_400, heartbeat=False)
    staged = spark.read.parquet(f"{scratch}/stage")
    assert len(staged.inputFiles()) > slices and staged.count() == texts.count()

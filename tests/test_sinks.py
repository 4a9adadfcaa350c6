import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from msgwindows.sinks import csv as csv_sink
from msgwindows.sinks import log as log_sink

UTC = dt.timezone.utc
# Keys chosen to break naive CSV or folder handling.
ODD_KEYS = ["brown", "Brown", " green", "hazel ", "", "marrón", "​", 'a,"b"', "x\ny", "ü/=%", "null"]


def counts(spark):
    rows = [("projects/p/subscriptions/s-1", dt.datetime(2024, 1, 1, 0, i % 2, tzinfo=UTC), k, i)
            for i, k in enumerate(ODD_KEYS)]
    return spark.createDataFrame(rows, "subscription string, window_start timestamp, eyeColor string, isActive bigint")


def test_csv_round_trip_per_window_and_per_key(spark, scratch):
    df = counts(spark)
    for per_key in (False, True):
        path = f"{scratch}/csv-{per_key}"
        csv_sink.write_window_csv(df, path, "eyeColor", "isActive", per_key=per_key)
        back = csv_sink.read_window_csv(spark, path, "eyeColor", "isActive", per_key=per_key)
        assert sorted(back.collect()) == sorted(df.collect())


def test_csv_rerun_replaces(spark, scratch):
    df = counts(spark)
    path = f"{scratch}/rerun"
    csv_sink.write_window_csv(df, path, "eyeColor", "isActive")
    csv_sink.write_window_csv(df, path, "eyeColor", "isActive")
    assert csv_sink.read_window_csv(spark, path, "eyeColor", "isActive").count() == len(ODD_KEYS)


def test_csv_header(spark, scratch):
    path = f"{scratch}/header"
    csv_sink.write_window_csv(counts(spark), path, "eyeColor", "isActive")
    first_lines = spark.read.text(path).filter(F.col("value").startswith('"eyeColor"')).count()
    assert first_lines >= 1


def test_durable_log_reads_back_whole(spark, scratch):
    # Made-up log lines with characters that break line-oriented logs.
    lines = ["plain", "two\nlines", "cr\r\n", "tab\t", '"quoted"', "100% %d %s", "ñ 😀 ﬁ", "", " pad "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    path = f"{scratch}/log"
    log_sink.log_batch(df, path, batch_id=0)
    log_sink.log_batch(df, path, batch_id=0)
    log_sink.log_batch(df.filter(F.col("line") == "plain"), path, batch_id=1)
    back = [r.line for r in log_sink.read_durable_log(spark, path, "line string").collect()]
    assert sorted(back) == sorted(lines + ["plain"])


def test_a_log_is_completed_after_a_stopped_write(spark, scratch):
    df = spark.createDataFrame([("one",), ("two",)], "line string")
    path = f"{scratch}/stopped"
    # What a stopped write leaves behind, made up for the test: some lines, and no mark that the folder is complete.
    df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").json(f"{path}/run=stopped")
    assert log_sink.read_durable_log(spark, path, "line string").isEmpty()
    log_sink.log_batch(df, path)
    with pytest.raises(FileExistsError):
        log_sink.log_batch(df, path)
    assert sorted(r.line for r in log_sink.read_durable_log(spark, path, "line string").collect()) == ["one", "two"]


def test_a_local_window_is_one_file_like_those_of_sparks_writer(spark, tmp_path):
    df = counts(spark).unionByName(counts(spark).limit(1).withColumn("subscription", F.lit(None).cast("string")))
    for per_key in (False, True):
        path, plain = f"{tmp_path}/{per_key}", f"{tmp_path}/plain-{per_key}"
        laid = csv_sink.clustered_layout(df, "eyeColor", "isActive", per_key)
        laid.write.options(**csv_sink.WRITE_OPTIONS).partitionBy(*csv_sink.partition_columns(("subscription",), per_key)).csv(plain)
        csv_sink.write_window_csv(df, path, "eyeColor", "isActive", per_key)
        folders = {str(f.parent.relative_to(plain)): sorted(f.read_bytes().splitlines()) for f in Path(plain).rglob("*.csv")}
        assert {str(f.parent.relative_to(path)): sorted(f.read_bytes().splitlines()) for f in Path(path).rglob("counts.csv")} == folders
        assert sum(f.is_file() for f in Path(path).rglob("*")) == len(folders)


def test_windows_of_sparks_writer_are_replaced_not_joined(spark, tmp_path):
    df, path = counts(spark), f"{tmp_path}/counts"
    laid = csv_sink.clustered_layout(df, "eyeColor", "isActive")
    laid.write.options(**csv_sink.WRITE_OPTIONS).partitionBy(*csv_sink.partition_columns(("subscription",), False)).csv(path)
    csv_sink.write_window_csv(df.withColumn("isActive", F.lit(7).cast("long")), path, "eyeColor", "isActive")
    back = csv_sink.read_window_csv(spark, path, "eyeColor", "isActive")
    assert back.count() == df.count() and {r.isActive for r in back.collect()} == {7}


def test_windows_are_listed_from_one_path(spark, scratch):
    rows = [("sub = a/b", dt.datetime(2024, 1, 1, 0, minute, tzinfo=UTC), "blue", minute) for minute in range(3)]
    df = spark.createDataFrame(rows, "subscription string, window_start timestamp, eyeColor string, isActive bigint")
    path = f"{scratch}/run=1/window_start_s=x/counts"  # folders above the windows may look like theirs
    csv_sink.write_window_csv(df, path, "eyeColor", "isActive")
    back = csv_sink.read_window_csv(spark, path, "eyeColor", "isActive")
    assert sorted(back.collect()) == sorted(df.collect())
    assert "InMemoryFileIndex(1 paths)" in back._jdf.queryExecution().toString()

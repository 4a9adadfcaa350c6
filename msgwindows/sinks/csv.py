"""Per-window CSV output that reads back as the same rows.

Files carry a header of the key and count columns; the layout holds the subscription
and the window start (epoch seconds), one folder per window, optionally also one per
key. Text in folder names (the subscription, a key) is written as the hex of its UTF-8
bytes: every exact text gets its own folder and names need no escaping on any file
system. A long text is named by its hash, and itself kept in a small table beside the data.

Every write replaces whole windows, in batch runs and in a stream's micro-batches alike. So a
rerun, a replayed micro-batch and a new stream over old messages all leave the same rows. A new
stream must read its windows from their start: what it counts takes the place of what was there.

Fields are always quoted with doubled quotes, white space is never trimmed and the
empty string is written as ``""``, so keys with spaces, commas, quotes, newlines or
zero-width characters survive the round trip, and an empty key stays empty, not null.
"""

from __future__ import annotations

import glob
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import epoch_seconds
from ..shipping import ship_with_tasks
from .folders import keep_long_texts, local_path, matching, text_folder, with_texts

ship_with_tasks(__name__)

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
# Spark reads a quoted empty field as null when the null marker is the empty string;
# this marker is a text no written field equals, so "" reads back as an empty string.
READ_NULL_MARKER = "\u0000null\u0000"
READ_OPTIONS = {
    "header": "true",
    "nullValue": READ_NULL_MARKER,
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
WINDOW_FOLDER = "window_start_s"
KEY_FOLDER = "key_hex"
HEX_SUFFIX = "_hex"
WINDOW_FILE = "counts.csv"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null


def csv_layout(counts: DataFrame, key: str, value: str, per_key: bool = False,
               by: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """Columns in file order (key, value) followed by the folder columns.

    Every exact key text (including the empty string) gets its own per-key folder while the key itself stays in the file.
    """
    folders = [text_folder(F.col(b)).alias(b + HEX_SUFFIX) for b in by]
    folders.append(epoch_seconds(F.col("window_start")).alias(WINDOW_FOLDER))
    if per_key:
        folders.append(text_folder(F.col(key)).alias(KEY_FOLDER))
    return counts.select(key, value, *folders)


def partition_columns(by: tuple[str, ...], per_key: bool) -> list[str]:
    return [b + HEX_SUFFIX for b in by] + [WINDOW_FOLDER] + ([KEY_FOLDER] if per_key else [])


def clustered_layout(counts: DataFrame, key: str, value: str, per_key: bool = False,
                     by: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """File layout with each folder's rows in one task, so each folder gets one file per write.

    The aggregated rows are small; the task count is given explicitly because letting
    adaptive execution merge them into one task would create every folder serially.
    """
    spark = counts.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return csv_layout(counts, key, value, per_key, by).repartition(tasks, *partition_columns(by, per_key))


def write_window_csv(counts: DataFrame, path: str, key: str, value: str, per_key: bool = False,
                     by: tuple[str, ...] = ("subscription",)) -> None:
    """Write whole windows in place of those with the same start; other windows stay untouched.

    On a local or mounted file system the tasks write the files themselves. Spark's writer starts several
    processes there for each file and folder, to set permissions, which takes far longer than writing a small window.
    """
    counts, folders = counts.persist(), partition_columns(by, per_key)
    try:
        keep_long_texts(counts, path, by)
        laid = clustered_layout(counts, key, value, per_key, by)
        local = local_path(counts.sparkSession, path)
        if local and _writable_by_tasks(local, folders):
            _write_files(laid, local, folders)
        else:
            (laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .options(**WRITE_OPTIONS).partitionBy(*folders).csv(path))
    finally:
        counts.unpersist()


def _writable_by_tasks(local: str, folders: list[str]) -> bool:
    """Whether folder names need no escaping and the windows at ``local``, if any, are not files of Spark's writer."""
    found = next(glob.iglob(glob.escape(local) + "/*=*" * len(folders) + "/*.csv"), None)
    return all(re.fullmatch(r"\w+", c, re.ASCII) for c in folders) and (found is None or os.path.basename(found) == WINDOW_FILE)


def _write_files(laid: DataFrame, local: str, folders: list[str]) -> None:
    """Write each folder's rows, which one task holds, to one file that replaces the folder's earlier one at once."""
    columns = [c for c in laid.columns if c not in folders]
    header = ",".join('"' + c.replace('"', '""') + '"' for c in columns).encode()
    names = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE))) for c in folders]
    line = F.to_csv(F.struct(*(F.col(f"`{c}`") for c in columns)), WRITE_OPTIONS)

    def write(rows: Iterator) -> None:
        for name, lines in groupby(rows, lambda row: row[0]):
            folder = f"{local}/{name}"
            os.makedirs(folder, exist_ok=True)
            new = f"{folder}/.{uuid.uuid4().hex}"  # readers skip hidden files
            with open(new, "wb") as file:
                file.write(header + b"\n")
                file.writelines(bytes(text) + b"\n" for _, text in lines)
            os.replace(new, f"{folder}/{WINDOW_FILE}")

    laid.select(F.concat_ws("/", *names).alias("folder"), line.cast("binary")).sortWithinPartitions("folder").foreachPartition(write)


@contextmanager
def listing_parallelism(spark: SparkSession):
    """List many folders with at most two listing tasks per core.

    Spark lists more than a few dozen folders with a parallel job of up to 10,000 tasks
    (one per folder); on a small cluster the task overhead then exceeds the listing
    itself. The cap equals or exceeds the default on large clusters.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_window_csv(spark: SparkSession, path: str, key: str, value: str, per_key: bool = False,
                    by: tuple[str, ...] = ("subscription",), window_seconds: int | None = None) -> DataFrame:
    """Read the files back with subscription and window start taken from the layout.

    Only the files' own columns are declared; the others come from each file's path. Spark then lists the
    many window folders in a parallel job and need not keep a partition for each of them, which takes
    several times as long. A folder without any window gives no rows.
    """
    folders = partition_columns(by, False)
    schema = f"`{key}` string, `{value}` bigint"
    if not matching(spark, path, (f"/{folders[0]}=*",)):
        df = spark.createDataFrame([], f"{schema}, {', '.join(f'{c} string' for c in folders)}")
    else:
        with listing_parallelism(spark):
            df = spark.read.schema(schema).options(**READ_OPTIONS).option("recursiveFileLookup", "true").csv(path)
        levels = ".*" + "/[^/]*=([^/=]*)" * len(by) + f"/{WINDOW_FOLDER}=([^/]*)/"
        df = df.select("*", *(F.regexp_extract("_metadata.file_path", levels, i).alias(c) for i, c in enumerate(folders, 1)))
    df = with_texts(df, path, {b: b + HEX_SUFFIX for b in by})
    start = F.timestamp_seconds(F.col(WINDOW_FOLDER).try_cast("long"))
    cols = [*by, start.alias("window_start")]
    if window_seconds:
        cols.append(F.timestamp_seconds(F.col(WINDOW_FOLDER).try_cast("long") + F.lit(window_seconds)).alias("window_end"))
    return df.select(*cols, key, value)

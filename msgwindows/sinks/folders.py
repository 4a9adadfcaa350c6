"""Which output folders are complete, and folder names for texts of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT_BYTES = 100
LONG_TEXTS = "_long_texts"  # readers of the data skip folders that start with an underscore


def matching(spark: SparkSession, path: str, patterns: tuple[str, ...]) -> list[str]:
    """The files and folders below ``path`` that fit one of the ``patterns``."""
    jvm = spark._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}{pattern}") for pattern in patterns]
    system = paths[0].getFileSystem(spark._jsc.hadoopConfiguration())
    return [str(found.getPath()) for one in paths for found in system.globStatus(one) or []]


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it is in another kind of storage."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(place).toUri().getPath() if system.getUri().getScheme() == "file" else None


def complete_folders(spark: SparkSession, path: str, levels: int = 2) -> list[str]:
    """The folders at ``path`` and up to ``levels`` levels below it whose write has finished."""
    return [mark.rsplit("/", 1)[0] for mark in matching(spark, path, tuple("/*" * n + "/_SUCCESS" for n in range(levels + 1)))]


def text_folder(c: Column) -> Column:
    """Folder value for a text: ``k`` and the hex of its UTF-8 bytes, or ``h`` and their SHA-256 if it is long."""
    data = F.encode(c, "UTF-8")
    return F.when(F.length(data) <= LONG_TEXT_BYTES, F.concat(F.lit("k"), F.hex(data))).otherwise(F.concat(F.lit("h"), F.sha2(data, 256)))


def _long_texts(spark: SparkSession, path: str) -> DataFrame | None:
    complete = complete_folders(spark, f"{path.rstrip('/')}/{LONG_TEXTS}", 0)
    return spark.read.schema("folder string, text string").parquet(complete[0]).distinct() if complete else None


def keep_long_texts(df: DataFrame, path: str, columns: tuple[str, ...]) -> None:
    """Store the long texts in ``columns`` beside the data, so that their folders can be read back.

    Texts that are stored already are not added again.
    """
    if not columns:
        return
    texts = df.select(F.explode(F.array(*columns)).alias("text")).where(F.octet_length("text") > LONG_TEXT_BYTES)
    if texts.isEmpty():  # the usual case needs no shuffle
        return
    texts, known = texts.distinct(), _long_texts(df.sparkSession, path)
    new = texts if known is None else texts.join(known, "text", "left_anti")
    if not new.isEmpty():
        new.select(text_folder(F.col("text")).alias("folder"), "text").write.mode("append").parquet(f"{path.rstrip('/')}/{LONG_TEXTS}")


def with_texts(df: DataFrame, path: str, folders: dict[str, str]) -> DataFrame:
    """``df`` with the text behind each folder column; ``folders`` maps the new columns to them."""
    long = _long_texts(df.sparkSession, path)
    for column, folder in folders.items():
        short = F.when(F.col(folder).startswith("k"), F.decode(F.unhex(F.substring(folder, 2, 1 << 30)), "UTF-8"))
        if long is None:
            df = df.withColumn(column, short)
        else:
            named = long.select(F.col("folder").alias(folder), F.col("text").alias("_text"))
            df = df.join(named, folder, "left").withColumn(column, F.coalesce(short, "_text")).drop("_text")
    return df

"""Token totals that are kept up to date by signed changes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import on_worker, share_file
from .word_bpe import WordBpe

KEYS = ("source", "lang", "tokenizer")
COMMIT_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def token_changes(changes: DataFrame, vocabulary_path: str, tokenizer: str) -> DataFrame:
    """``changes`` (``text``, ``source``, ``lang``, ``sign``) with ``n_tokens`` and the tokenizer's version name.

    ``sign`` is 1 for a text that was added and -1 for one that was removed; a revised document
    is both, its old text and its new one. A null text has no tokens but counts as a document.
    """
    vocabulary = share_file(changes.sparkSession, vocabulary_path)

    @F.arrow_udf("long")
    def tokens(texts):
        import numpy as np
        import pyarrow as pa

        encoder, counts = on_worker(vocabulary, WordBpe), [np.empty(0, np.int64)]
        for at in range(0, len(texts), 4_000):
            counts.append(np.diff(encoder.encode(texts.slice(at, 4_000))[1], prepend=0))
        return pa.array(np.concatenate(counts), pa.int64())

    return changes.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "sign", tokens("text").alias("n_tokens"))


class TokenRollup:
    """Additive totals by source, language and tokenizer version, in a folder of committed batches.

    A batch's changes are summed before they are written, so a commit holds one row per key at
    most, however many texts it covers. A batch is committed under its own name: its folder
    counts once Spark has marked it complete, a repeated commit of the name changes nothing, and
    one that an aborted run left half-written is replaced. One writer per batch name at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, batch: str):
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
            raise ValueError(f"a batch name has letters, digits, '_', '.' and '-' only: {batch!r}")
        return f"{self.path}/batch={batch}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        where = jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(where)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds the signed ``changes`` (``KEYS``, ``sign``, ``n_tokens``); false if ``batch`` was committed before.

        Null keys form groups of their own. Deletes may come before their inserts.
        """
        folder = self._folder(batch)
        if self._exists(f"{folder}/_SUCCESS"):
            return False
        sums = changes.groupBy(*KEYS).agg(F.sum(F.col("sign").cast("long")).alias("documents"),
                                          F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
        sums.write.mode("overwrite").parquet(folder)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per key over all committed batches; keys whose documents are all gone are left out."""
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        system = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [str(f.getPath()) for f in system.listStatus(root)] if system.exists(root) else []
        done = [path for path in found if self._exists(f"{path}/_SUCCESS")]
        rows = (self.spark.read.schema(COMMIT_SCHEMA).parquet(*done) if done
                else self.spark.createDataFrame([], COMMIT_SCHEMA))
        return (rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))

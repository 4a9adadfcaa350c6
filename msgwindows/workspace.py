"""Where runs write their outputs, checkpoints and staged inputs.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the context's checkpoint directory). Only a local-mode session without one gets a
fresh folder of its own; a cluster session without a shared folder is an error.
Every run takes a new sub-folder, so nothing is ever overwritten or removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set locally when missing)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="msgwindows-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of ``label``."""
    return f"{shared_root(spark)}/msgwindows/{label}/{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read again, so that later changes to its sources do not reach it."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Writing a stream's micro-batches so that replays and new checkpoints neither repeat nor lose any."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int, str], None], checkpoint: str,
                  trigger: dict) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write`` with its id and the stream's folder name.

    Batch ids restart at 0 with a new checkpoint. The folder is named for the query's id, which
    lives in the checkpoint, so a restarted stream replaces its own batches and a new one none.
    """
    name: Future[str] = Future()
    started = (stream.writeStream.outputMode("append")
               .foreachBatch(lambda batch, i: write(batch, i, name.result()))
               .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    name.set_result(f"stream={started.id}")
    return started


def write_quarantine(rejected: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Keep rejected messages with their reason, as an audit record of each run.

    A stream's micro-batch writes its own ``batch=<id>`` folder, which a replay of that
    batch replaces; a batch run writes a new ``run=<id>`` folder, so reruns add a record
    and nothing earlier is removed. Read all of them with ``recursiveFileLookup``.
    """
    if batch_id is None:
        rejected.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/run={uuid.uuid4().hex}")
    else:
        rejected.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={int(batch_id)}")

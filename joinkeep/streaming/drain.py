"""Draining a stream of pending changes: process what is there, then stop."""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame

from joinkeep import fs
from joinkeep.session import new_run_dir


def drain(stream: DataFrame, fn: Callable[[DataFrame, int], None],
          checkpoint: str | None) -> dict:
    """Run ``fn(batch_df, batch_id)`` on every pending micro-batch, then stop.

    With a checkpoint, a later drain starts after the last batch committed;
    a batch that failed before its commit is replayed with the same content.
    Returns the number of micro-batches run in this drain.
    """
    runs = {"batches": 0}

    def counted(df: DataFrame, batch_id: int) -> None:
        fn(df, batch_id)
        runs["batches"] += 1

    w = stream.writeStream.foreachBatch(counted).trigger(availableNow=True)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    q = w.start()
    q.awaitTermination()
    return runs


def deliver(stream: DataFrame, path: str) -> DataFrame:
    """Drain a stream into files under ``path`` and return the rows it delivered.

    A batch that is run again overwrites its own files.
    """
    spark = stream.sparkSession

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/rows/_batch={batch_id}")

    drain(stream, keep, f"{path}/_checkpoint")
    if not fs.exists(spark, f"{path}/rows"):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(f"{path}/rows").select(*stream.columns)


def preview(stream: DataFrame, name: str | None = None) -> DataFrame:
    """Drain a stream with no kept position into a temporary view and read it by name.

    Every call replays the stream from its start: its progress and rows go to a new
    folder under the shared storage root that no later run reads.  The rows stay in files
    there, so a preview may be of any size.
    """
    name = name or f"preview_{uuid.uuid4().hex[:12]}"
    deliver(stream, new_run_dir(stream.sparkSession, "preview")).createOrReplaceTempView(name)
    return stream.sparkSession.table(name)

"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from joinkeep.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame once under the shared storage root and read it back.

    What follows starts from the written files: nothing upstream runs twice, and
    a lost executor costs only the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""A copy of a keyed table kept current by folding its change stream into it.

Every stored row carries ``_version``, the commit that last set it, and a
deleted key stays as a tombstone (``_deleted``).  A micro-batch's latest
change per key is applied only where it is at least as new as the stored
version, so an older change arriving in a later micro-batch never overwrites
a newer one and the result does not depend on how the stream is cut.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep import fs
from joinkeep.functions.buckets import BUCKET
from joinkeep.functions.changes import DELETE
from joinkeep.operators.changes import latest_changes
from joinkeep.streaming.drain import drain
from joinkeep.tables import KeyedTable, _made, _remove_own


class FoldedCopy:
    """A stored copy of a table plus per-key versions, fed by a change stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = KeyedTable(spark, f"{self.root}/stored")
        self.columns = [c for c in self.store.schema.fieldNames() if c not in ("_version", "_deleted")]

    @classmethod
    def create(cls, spark: SparkSession, root: str, base: DataFrame, key: str,
               base_version: int = 1, width: int | None = None) -> "FoldedCopy":
        rows = base.select("*", F.lit(int(base_version)).cast("long").alias("_version"),
                           F.lit(False).alias("_deleted"))
        KeyedTable.create(spark, f"{root.rstrip('/')}/stored", rows, key, check_keys=True,
                          width=width, history=False)
        return cls(spark, root)

    def read(self) -> DataFrame:
        """The copy's current rows, without versions and tombstones."""
        return self.store.read().where(~F.col("_deleted")).select(*self.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch into the copy; the same batch may come again.

        Every attempt has a stage of its own.  One that was complete before a crash is
        published first, so it neither gets lost nor stands in for another stream's batch.
        """
        self._finish_batches()
        key = self.store.key
        stage = _made(f"{self.root}/_stage/{batch_id}-{uuid.uuid4().hex[:12]}")
        latest = latest_changes(batch.select(*self.columns, "_change_type", "_commit_version",
                                             "_commit_timestamp"), key)
        latest.write.parquet(f"{stage}/latest")
        latest = self.spark.read.parquet(f"{stage}/latest")
        touched = self.store.touched_buckets(latest.select(key))
        current = self.store.read_buckets(touched).drop(BUCKET)
        seen = current.select(key, F.col("_version").alias("_seen"))
        fresh = (latest.join(seen, key, "left")
                 .where(F.col("_seen").isNull() | (F.col("_seen") <= F.col("_commit_version")))
                 .select(*self.columns, F.col("_commit_version").alias("_version"),
                         (F.col("_change_type") == DELETE).alias("_deleted")))
        new_rows = current.join(fresh.select(key), key, "left_anti").unionByName(fresh)
        self.store.stage_rows(new_rows, f"{stage}/rows")
        fs.write_json(self.spark, f"{stage}/_STAGED", {"touched": touched})
        self._publish(stage)

    def _finish_batches(self) -> None:
        for stage in fs.unpublished(self.spark, f"{self.root}/_stage"):
            self._publish(stage)

    def _publish(self, stage: str) -> None:
        self.store.overwrite_from_stage(f"{stage}/rows", fs.read_json(self.spark, f"{stage}/_STAGED")["touched"])
        fs.write_text(self.spark, f"{stage}/_PUBLISHED", "")
        _remove_own(self.spark, stage)

    def follow(self, stream: DataFrame, checkpoint: str | None = None) -> dict:
        """Fold every pending micro-batch of ``stream`` into the copy, then stop."""
        return drain(stream, self.apply, checkpoint or f"{self.root}/_checkpoint")

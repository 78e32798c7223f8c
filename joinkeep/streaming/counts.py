"""Joined rows counted by columns of both sides, kept current when both sides change at once.

Beside the counts, the columns of every joined key are stored as they were last counted.  One
refresh collects the keys that changed on either side, takes their old combination out and
adds the new one: signed counts, summed per combination.  A key that changed on both sides is
therefore counted once, under its newest values, and running the same keys again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep import fs
from joinkeep.functions.buckets import BUCKET
from joinkeep.streaming.drain import drain
from joinkeep.tables import KeyedTable, _made, _remove_own

_PART, _PARTS = "_part", 16


class JoinCounts:
    """Counts of the inner join of two tables keyed by the join key."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.meta = fs.read_json(spark, f"{self.root}/_counts.json")
        self.sides = [KeyedTable(spark, side) for side in self.meta["sides"]]
        self.tags, self.on = self.meta["tags"], self.sides[0].key
        self.counted = KeyedTable(spark, f"{self.root}/counted")
        self.counts = KeyedTable(spark, f"{self.root}/counts")

    @classmethod
    def create(cls, spark: SparkSession, root: str, left: KeyedTable, right: KeyedTable,
               tags: list[str]) -> "JoinCounts":
        """Count the join of the current tables by ``tags``, columns of either side."""
        for k, table in enumerate((left, right)):
            drain(table.change_stream(), lambda batch, batch_id: None, f"{root}/_checkpoint{k}")
        rows = left.read().join(right.read(), left.key).select(left.key, *tags)
        counted = KeyedTable.create(spark, f"{root}/counted", rows, left.key, width=left.width, history=False)
        counts = cls._summed(counted.read().select(*tags, F.lit(1).cast("long").alias("joined_rows")), tags)
        KeyedTable.create(spark, f"{root}/counts", counts, _PART, check_keys=False, width=1, history=False)
        fs.write_json(spark, f"{root}/_counts.json", {"sides": [left.root, right.root], "tags": tags, "applied": [-1, -1]})
        return cls(spark, root)

    @staticmethod
    def _summed(rows: DataFrame, tags: list[str]) -> DataFrame:
        return (rows.groupBy(*tags).agg(F.sum("joined_rows").alias("joined_rows")).where("joined_rows <> 0")
                .withColumn(_PART, F.pmod(F.xxhash64(*tags), F.lit(_PARTS).cast("long"))))

    def read(self) -> DataFrame:
        """One row per combination that occurs: its values and ``joined_rows``."""
        return self.counts.read().drop(_PART)

    def refresh(self) -> dict:
        """Take in the pending changes of both sides at once.

        Each side has a checkpoint of its own and its change rows are read once.  The changed
        keys are kept in files until they are counted, so a stop in between loses none.
        Returns the change rows read per side.
        """
        for stage in fs.unpublished(self.spark, f"{self.root}/_stage"):
            self._publish(stage)
        read = [0, 0]
        for k, table in enumerate(self.sides):
            def collect(batch: DataFrame, batch_id: int) -> None:
                path = f"{self.root}/changed/side{k}-{batch_id:09d}"
                batch.groupBy(self.on).agg(F.count("*").alias("rows")).write.mode("overwrite").parquet(path)
                read[k] += self.spark.read.parquet(path).agg(F.sum("rows")).first()[0] or 0
            drain(table.change_stream(), collect, f"{self.root}/_checkpoint{k}")
        waiting = [(int(name[4]), int(name[6:])) for name in fs.child_dirs(self.spark, f"{self.root}/changed")]
        waiting = [(k, batch) for k, batch in waiting if batch > self.meta["applied"][k]]
        if waiting:
            self._count([f"{self.root}/changed/side{k}-{batch:09d}" for k, batch in waiting],
                        [max([batch for side, batch in waiting if side == k], default=self.meta["applied"][k]) for k in (0, 1)])
        return {"rows": read}

    def _count(self, changed: list[str], applied: list[int]) -> None:
        stage = _made(f"{self.root}/_stage/{uuid.uuid4().hex[:12]}")
        keys = self.spark.read.parquet(*changed).select(self.on).distinct()
        touched = self.counted.touched_buckets(keys)
        old = self.counted.read_buckets(touched).drop(BUCKET)
        left, right = (side.read_buckets(side.touched_buckets(keys)).drop(BUCKET) for side in self.sides)
        now = left.join(keys, self.on, "left_semi").join(right, self.on).select(self.on, *self.tags)
        self.counted.stage_rows(old.join(keys, self.on, "left_anti").unionByName(now), f"{stage}/counted")
        staged = self.spark.read.schema(self.counted.schema).parquet(f"{stage}/counted")
        signed = [rows.join(keys, self.on, "left_semi").select(*self.tags, F.lit(sign).cast("long").alias("joined_rows"))
                  for rows, sign in ((old, -1), (staged, 1))]
        self._summed(signed[0].unionByName(signed[1]), self.tags).write.parquet(f"{stage}/signed")
        signed = self.spark.read.schema(self.counts.schema).parquet(f"{stage}/signed")
        parts = self.counts.touched_buckets(signed)
        self.counts.stage_rows(self._summed(
            self.counts.read_buckets(parts).select(*signed.columns).unionByName(signed), self.tags), f"{stage}/counts")
        fs.write_json(self.spark, f"{stage}/_STAGED", {"touched": touched, "parts": parts, "applied": applied})
        self._publish(stage)

    def _publish(self, stage: str) -> None:
        info = fs.read_json(self.spark, f"{stage}/_STAGED")
        self.counted.overwrite_from_stage(f"{stage}/counted", info["touched"])
        self.counts.overwrite_from_stage(f"{stage}/counts", info["parts"], self.tags)
        self.meta["applied"] = info["applied"]
        fs.write_json(self.spark, f"{self.root}/_counts.json", self.meta)
        fs.write_text(self.spark, f"{stage}/_PUBLISHED", "")
        _remove_own(self.spark, stage)

"""An index from join key to the buckets of a table that hold rows with it.

A table with many rows per join key is bucketed by its own row key, so the partners of a
changed key can lie anywhere in it.  The index names their buckets, and a join that starts
from a few changed keys reads only those.

It lies beside the table in two small tables: by join key, for lookups, and by bucket, which
says what the index holds for a bucket.  When changes arrive, only the buckets that they
touched are counted again, and only entries whose count differs are rewritten.  The
feed's rows say where to look, not what to add: repeated, late and missing ones do no harm.

The index can name finer buckets than the table's folders, which a large table would have too
many of otherwise.  Partners are then read from the folders that hold named buckets, by key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep import fs
from joinkeep.functions.buckets import BUCKET, bucket_of
from joinkeep.streaming.drain import drain
from joinkeep.tables import KeyedTable, _made, _remove_own


class PartnerIndex:
    """Rows per join key and bucket of one table, kept current from its change feed."""

    def __init__(self, table: KeyedTable, on: str):
        self.table, self.on = table, on
        self.root = f"{table.root}/partners-{on}"
        self.width = int(fs.read_json(table.spark, f"{self.root}/_READY")["width"])
        self.by_key = KeyedTable(table.spark, f"{self.root}/by_key")
        self.by_bucket = KeyedTable(table.spark, f"{self.root}/by_bucket")

    @classmethod
    def exists(cls, table: KeyedTable, on: str) -> bool:
        return fs.exists(table.spark, f"{table.root}/partners-{on}/_READY")

    @classmethod
    def of(cls, table: KeyedTable, on: str, width: int | None = None) -> "PartnerIndex":
        """The table's index on ``on``; built from its current rows if there is none.

        A new index names buckets of ``width`` row keys, by default the table's own.  The
        table's bucket width must be a multiple of it.
        """
        root = f"{table.root}/partners-{on}"
        if not cls.exists(table, on):
            width = width or table.width
            if table.width % width:
                raise ValueError(f"{table.root}: bucket width {table.width} is no multiple of {width}")
            drain(table.change_stream(), lambda batch, batch_id: None, f"{root}/_checkpoint")
            KeyedTable.create(table.spark, f"{root}/by_key", cls._counted(table.read(), on, table.key, width), on,
                              check_keys=False, history=False, replace=True)
            entries = KeyedTable(table.spark, f"{root}/by_key").read()
            KeyedTable.create(table.spark, f"{root}/by_bucket", entries, "bucket", check_keys=False, width=table.width // width,
                              history=False, replace=True)
            fs.write_json(table.spark, f"{root}/_READY", {"width": width})
        return cls(table, on)

    @staticmethod
    def _counted(rows: DataFrame, on: str, key: str, width: int) -> DataFrame:
        return (rows.where(F.col(on).isNotNull()).groupBy(on, bucket_of(key, width).alias("bucket"))
                .agg(F.count(F.lit(1)).alias("partner_rows")))

    def read(self) -> DataFrame:
        """(join key, bucket, partner_rows): one row per join key and bucket that has rows with it."""
        return self.by_key.read()

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Buckets of the table that hold a partner of any of the join keys."""
        entries = self.by_key.read_buckets(self.by_key.touched_buckets(keys, self.on))
        return [r[0] for r in entries.join(keys, self.on, "left_semi").select("bucket").distinct().collect()]

    def partners_of(self, keys: DataFrame) -> DataFrame:
        """The table's rows in the buckets that hold a partner of any of the join keys."""
        named, key = self.buckets_of(keys), self.table.key
        if self.width == self.table.width or not named:
            return self.table.read_buckets(named).drop(BUCKET)
        rows = self.table.read_buckets(sorted({b * self.width // self.table.width for b in named})).drop(BUCKET)
        # Files are sorted by key, so the bounds skip parts of them.
        return rows.where(F.col(key).between(min(named) * self.width, (max(named) + 1) * self.width - 1)
                          & bucket_of(key, self.width).isin(named))

    def refresh(self) -> dict:
        """Take in the changes that the table's feed has gained since the last call."""
        self._finish()
        return drain(self.table.change_stream(), self._apply, f"{self.root}/_checkpoint")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark, entry = self.table.spark, [self.on, "bucket"]
        stage = _made(f"{self.root}/_stage/{batch_id}-{uuid.uuid4().hex[:12]}")
        touched = self.table.touched_buckets(batch)
        self.by_bucket.stage_rows(self._counted(
            self.table.read_buckets(touched), self.on, self.table.key, self.width), f"{stage}/by_bucket")
        now = self._staged(f"{stage}/by_bucket")
        was = self.by_bucket.read_buckets(touched).select(*entry, F.col("partner_rows").alias("_was"))
        (now.join(was, entry, "full_outer").where(~F.col("partner_rows").eqNullSafe(F.col("_was")))
         .select(*entry, "partner_rows").write.parquet(f"{stage}/changed"))
        changed = spark.read.schema(self.by_key.schema).parquet(f"{stage}/changed")
        keys = self.by_key.touched_buckets(changed)
        kept = self.by_key.read_buckets(keys).drop(BUCKET).join(changed, entry, "left_anti")
        self.by_key.stage_rows(kept.unionByName(changed.where("partner_rows IS NOT NULL")), f"{stage}/by_key")
        fs.write_json(spark, f"{stage}/_STAGED", {"by_bucket": touched, "by_key": keys})
        self._publish(stage)

    def _staged(self, path: str) -> DataFrame:
        return self.table.spark.read.schema(self.by_bucket.schema).parquet(path)

    def _finish(self) -> None:
        for stage in fs.unpublished(self.table.spark, f"{self.root}/_stage"):
            self._publish(stage)

    def _publish(self, stage: str) -> None:
        info = fs.read_json(self.table.spark, f"{stage}/_STAGED")
        self.by_key.overwrite_from_stage(f"{stage}/by_key", info["by_key"], ["bucket"])
        self.by_bucket.overwrite_from_stage(f"{stage}/by_bucket", info["by_bucket"], [self.on])
        fs.write_text(self.table.spark, f"{stage}/_PUBLISHED", "")
        _remove_own(self.table.spark, stage)

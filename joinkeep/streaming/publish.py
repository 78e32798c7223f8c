"""What refreshes changed in a stored join, for jobs that build on it.

A :class:`ViewFeed` records the net row changes of each round of refreshes as one
version of a change feed.  A :class:`ViewSummary` follows that feed and keeps
aggregates per join key current.  Both work on touched buckets only.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinkeep import fs
from joinkeep.functions.buckets import BUCKET
from joinkeep.functions.changes import DELETE, INSERT, UPDATE_POSTIMAGE, UPDATE_PREIMAGE
from joinkeep.operators.changes import latest_changes
from joinkeep.operators.reports import commit_history
from joinkeep.streaming.drain import drain
from joinkeep.streaming.refresh import JoinView
from joinkeep.tables import KeyedTable, _made, _remove_own


def row_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Change rows that turn ``old`` into ``new``: their columns and ``_change_type``.

    Rows are matched by ``keys``.  A row that differs in any column gives its old and
    its new values; nulls are equal to each other.
    """
    def change(row: Column, kind: str) -> Column:
        return F.struct(row.alias("row"), F.lit(kind).alias("_change_type"))

    both = old.select(*keys, F.struct(*old.columns).alias("_old")).join(
        new.select(*keys, F.struct(*old.columns).alias("_new")), keys, "full_outer")
    was, now = F.col("_old"), F.col("_new")
    found = (F.when(was.isNull(), F.array(change(now, INSERT)))
             .when(now.isNull(), F.array(change(was, DELETE)))
             .when(~was.eqNullSafe(now), F.array(change(was, UPDATE_PREIMAGE), change(now, UPDATE_POSTIMAGE))))
    return both.select(F.inline(found)).select("row.*", "_change_type")


class ViewFeed:
    """The change feed of a stored join, kept beside a copy of its last published state.

    ``table`` is that copy; its change log is the feed.
    """

    def __init__(self, view: JoinView, root: str):
        self.view = view
        self.table = KeyedTable(view.spark, root)

    @classmethod
    def create(cls, view: JoinView, root: str) -> "ViewFeed":
        """Start publishing from the view as it stands, which is version 0."""
        KeyedTable.create(view.spark, root, view.read(), view.on, capture=True, check_keys=False,
                          width=view.data.width, version=0, history=False)
        feed = cls(view, root)
        feed.table.note(read_to=feed._position(), generation=view.meta["generation"])
        return feed

    def _log(self) -> DataFrame:
        return self.view.refresh_log().where(F.col("generation") == self.view.meta["generation"])

    def _position(self) -> dict[str, int]:
        """The last micro-batch of each side that the view has applied."""
        return {str(r["side"]): r["last"] for r in
                self._log().groupBy("side").agg(F.max("batch_id").alias("last")).collect()}

    def _rewritten(self) -> list[int]:
        """Buckets that refreshes rewrote since the last version; all after a rebuild."""
        if self.table.meta["generation"] != self.view.meta["generation"]:
            names = {name for t in (self.table, self.view.data) for name in fs.child_dirs(self.view.spark, t.data_path)}
            return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{BUCKET}="))
        unread = F.lit(False)
        for side in range(1, len(self.view.sides) + 1):
            last = self.table.meta["read_to"].get(str(side), -1)
            unread |= (F.col("side") == side) & (F.col("batch_id") > last)
        return sorted(r[0] for r in self._log().where(unread).select(F.explode("buckets")).distinct().collect())

    def publish(self, version: int) -> None:
        """Record what changed in the view since the last call as one version.

        Only the net change counts.  After a crash the same call can be repeated: what
        was staged in full is finished first, and the comparison then finds no more.
        """
        self.table.finish_commits()
        self.table.add_columns(self.view.data.schema)
        touched, position = self._rewritten(), self._position()
        keys = [s.row_key for s in self.view.sides if s.row_key != self.view.on] or [self.view.on]
        old, new = (t.read_buckets(touched).drop(BUCKET) for t in (self.table, self.view.data))
        stage, changes = self.table.stage_changes("publish", row_changes(old, new, keys).select(
            "*", F.lit(int(version)).cast("long").alias("_commit_version"),
            F.lit(datetime.now(timezone.utc)).alias("_commit_timestamp")))
        history = commit_history(changes).select(
            "version", "commit_time", F.lit("REFRESH").alias("operation"),
            (F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_deleted")).alias("rows_source"),
            "rows_updated", "rows_inserted", "rows_deleted", F.lit("view changes").alias("detail"))
        self.table.commit(stage, [int(version)], touched, new, history)
        self.table.note(read_to=position, generation=self.view.meta["generation"])


class ViewSummary:
    """Aggregates per join key of a stored join, kept current from its change feed."""

    def __init__(self, feed: ViewFeed, root: str, aggregates: list[Column]):
        self.feed, self.root, self.aggregates = feed, root, aggregates
        self.table = KeyedTable(feed.view.spark, f"{root}/stored")

    @classmethod
    def create(cls, feed: ViewFeed, root: str, aggregates: list[Column]) -> "ViewSummary":
        """Summarise the feed's last published state."""
        rows = feed.table.read().groupBy(feed.view.on).agg(*aggregates)
        KeyedTable.create(feed.view.spark, f"{root}/stored", rows, feed.view.on, width=feed.table.width)
        return cls(feed, root, aggregates)

    def refresh(self) -> dict:
        """Summarise anew the keys that changed rows have or had, then stop.

        Their rows are read again from the published state: when a highest value goes
        away, the changes don't name the next one.  So repeated changes do no harm.
        """
        return drain(self.feed.table.change_stream(), self._apply, f"{self.root}/_checkpoint")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        on, spark = self.feed.view.on, self.table.spark
        stage = _made(f"{self.root}/_stage/{batch_id}-{uuid.uuid4().hex[:12]}")
        changes.select(on).distinct().write.parquet(f"{stage}/keys")
        keys = spark.read.parquet(f"{stage}/keys")
        touched = self.table.touched_buckets(keys)
        fresh = (self.feed.table.read_buckets(touched).join(keys, on, "left_semi")
                 .groupBy(on).agg(*self.aggregates))
        kept = self.table.read_buckets(touched).drop(BUCKET).join(keys, on, "left_anti")
        self.table.stage_rows(kept.unionByName(fresh), f"{stage}/rows")
        self.table.overwrite_from_stage(f"{stage}/rows", touched)
        _remove_own(spark, stage)


class TopRows:
    """The best rows per join key of a stored join, kept current from its change feed.

    More rows than asked for are kept per key.  As long as enough of them are left, a change
    is applied to these alone; a key's rows are read again only when deletes have used up its
    reserve.  ``best`` are columns whose highest values come first.
    """

    def __init__(self, feed: ViewFeed, root: str, n: int, row_key: str, best: list[Column], reserve: int = 4):
        self.feed, self.root, self.n, self.row_key = feed, root, n, row_key
        self.best, self.most = F.struct(*best), n * reserve

    @classmethod
    def create(cls, feed: ViewFeed, root: str, n: int, row_key: str, best: list[Column], reserve: int = 4) -> "TopRows":
        """Choose from the feed's last published state."""
        top = cls(feed, root, n, row_key, best, reserve)
        rows = top._chosen(feed.table.read().withColumn("_cut", F.lit(False)))
        KeyedTable.create(feed.view.spark, f"{root}/stored", rows, feed.view.on, width=feed.table.width,
                          check_keys=False, history=False)
        return top

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.feed.view.spark, f"{self.root}/stored")

    def read(self) -> DataFrame:
        """The best ``n`` rows per key; ``place`` is 1 for the first."""
        return self._ranked(self.table.read(), self.n).drop("_cut")

    def _ranked(self, rows: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy(self.feed.view.on).orderBy(self.best.desc())
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)

    def _chosen(self, rows: DataFrame) -> DataFrame:
        """The rows to keep; ``_cut`` says that the key has more than these."""
        key = Window.partitionBy(self.feed.view.on)
        return (self._ranked(rows, self.most + 1)
                .withColumn("_cut", F.max(F.col("_cut") | (F.col("place") > self.most)).over(key))
                .where(F.col("place") <= self.most).drop("place"))

    def refresh(self) -> dict:
        """Apply what the feed has published since the last call."""
        return drain(self.feed.table.change_stream(), self._apply, f"{self.root}/_checkpoint")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        on, spark, source = self.feed.view.on, self.table.spark, self.feed.table
        stage = _made(f"{self.root}/_stage/{batch_id}-{uuid.uuid4().hex[:12]}")
        changes.write.parquet(f"{stage}/changes")
        changes = spark.read.schema(source.feed_schema).parquet(f"{stage}/changes")
        keys = changes.select(on).distinct()
        touched = self.table.touched_buckets(keys)
        stored = self.table.read_buckets(touched).drop(BUCKET)
        old = stored.join(keys, on, "left_semi")
        # Below the last row of a cut list there may be others, so new rows don't count there.
        last = old.where("_cut").groupBy(on).agg(F.min(self.best).alias("_last"))
        added = latest_changes(changes, self.row_key).where(F.col("_change_type") != DELETE).select(*source.schema.names)
        pool = (old.join(changes, self.row_key, "left_anti").drop("_cut").unionByName(added).join(last, on, "left")
                .where(F.col("_last").isNull() | (self.best >= F.col("_last"))))
        left = pool.groupBy(on).agg(F.count("*").alias("_left"))
        used_up = last.join(left, on, "left").where(F.coalesce("_left", F.lit(0)) < self.n).select(on)
        used_up.write.parquet(f"{stage}/used_up")
        used_up = spark.read.schema(used_up.schema).parquet(f"{stage}/used_up")
        again = source.touched_buckets(used_up)
        fresh = pool.join(used_up, on, "left_anti").withColumn("_cut", F.col("_last").isNotNull()).drop("_last")
        if again:
            fresh = fresh.unionByName(source.read_buckets(again).drop(BUCKET).join(used_up, on, "left_semi")
                                      .withColumn("_cut", F.lit(False)))
        self.table.stage_rows(stored.join(keys, on, "left_anti").unionByName(self._chosen(fresh)), f"{stage}/rows")
        self.table.overwrite_from_stage(f"{stage}/rows", touched, [self.row_key])
        _remove_own(spark, stage)

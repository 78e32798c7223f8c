"""A stored join kept current from its sides' change feeds.

The view joins two or more keyed sides on one join key.  Each side has a row
key: the join key itself for a one-row-per-key side, or its own key (such as
``row_id``) for a side with many rows per join key.  The view keeps every
side's row key, so a change is applied by retracting the view rows that hold
the changed side row and adding that row as it stands now, joined to the other
sides' current tables:

    changed = row keys in the micro-batch
    view'   = view.join(changed, row_key, "left_anti")
                  .unionByName(side.join(changed, row_key, "left_semi").join(other sides, join_key))

The feed only says which rows changed; their values come from the side's table.
So late, repeated and replayed changes are harmless, however the feed is cut
into micro-batches.

A row of a many-row side can have moved several times, and a refresh from
another side may have placed it at any join key it had on the way.  It is
retracted from the buckets of all join keys in its pending changes, of the one
it was placed at last and of the one it has now.

A left outer view also keeps the first side's rows without a partner.  A change on
another side then starts from the first side's rows with the changed keys, whether
or not the changed rows still exist.

The other sides are read only where they can hold a partner: a side keyed by the join
key from the buckets of the changed keys, a many-row side from those that its
:class:`~joinkeep.streaming.partners.PartnerIndex` names.

What the view remembers about a many-row side, the join key of each of its rows, can be
compacted between refreshes (:meth:`JoinView.compact_keys`).

The join runs inside ``foreachBatch`` against fresh reads of the other sides,
because a join before the sink would lose the keys that no longer have a
partner, which are the ones to retract.  View rows are bucketed by the join
key and only the touched buckets are rewritten.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinkeep import fs
from joinkeep.functions.buckets import BUCKET, bucket_of
from joinkeep.functions.changes import DELETE, UPDATE_PREIMAGE, change_rank
from joinkeep.operators.joins import check_payloads, join_sides
from joinkeep.streaming.drain import drain
from joinkeep.streaming.partners import PartnerIndex
from joinkeep.tables import PACKED, KeyedTable, _made, _remove_own


class BadSide(ValueError):
    """A refresh names a side the view does not have."""


@dataclass
class Side:
    table: KeyedTable
    row_key: str


class JoinView:
    """A stored join of keyed tables, refreshed from their change feeds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.meta = fs.read_json(spark, f"{self.root}/_view.json")
        self.on = self.meta["on"]
        self.how = self.meta.get("how", "inner")
        self.sides = [Side(KeyedTable(spark, s["root"]), s["row_key"]) for s in self.meta["sides"]]
        self.data = KeyedTable(spark, f"{self.root}/stored")

    # Creation -------------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, sides: list[Side], on: str = "id",
               rows_per_file: int | None = None, how: str = "inner") -> "JoinView":
        """Join the sides' current tables and store the result at ``root``.

        With ``how="left"`` rows of the first side stay without a partner; every
        side must then be keyed by the join key.  Fails if the location already
        holds data, or if two sides share a payload column name.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"how must be inner or left, got {how!r}")
        if how == "left" and any(s.row_key != on for s in sides):
            raise BadSide(f"in a left outer view every side must be keyed by {on}")
        root = root.rstrip("/")
        frames = [s.table.read() for s in sides]
        check_payloads(frames, on, [s.row_key for s in sides if s.row_key != on])
        joined = join_sides(frames, on, [s.row_key for s in sides], how)
        width = sides[0].table.width
        kwargs = {"rows_per_file": rows_per_file} if rows_per_file else {}
        KeyedTable.create(spark, f"{root}/stored", joined, on, capture=False,
                          check_keys=False, width=width, history=False, **kwargs)
        for i, s in enumerate(sides):
            cls._new_places(spark, f"{root}/keys/side{i + 1}", s, on)
        fs.write_json(spark, f"{root}/_view.json", {
            "on": on, "how": how, "generation": 0,
            "sides": [{"root": s.table.root, "row_key": s.row_key} for s in sides]})
        return cls(spark, root)

    @staticmethod
    def _new_places(spark: SparkSession, root: str, side: Side, on: str) -> None:
        """For a side with many rows per join key: the join key of each row (``_on``).

        A later change finds the view rows to retract by a lookup in this
        table's touched buckets rather than a scan of the view.
        """
        if side.row_key != on:
            rows = side.table.read().select(side.row_key, F.col(on).alias("_on"))
            KeyedTable.create(spark, root, rows, side.row_key, check_keys=False,
                              width=side.table.width, history=False)

    def rebuild(self) -> None:
        """Recompute the view from the sides' current tables and start new feed positions.

        Used after a side is reloaded in full.  Each side's next refresh starts
        with the change files that are committed after this call.
        """
        self._finish_refreshes()
        self._take_new_columns()
        self.meta["generation"] = gen = int(self.meta.get("generation", 0)) + 1
        self.meta.pop("compacted", None)
        for k, s in enumerate(self.sides, start=1):
            drain(s.table.change_stream(), lambda batch, batch_id: None, self.checkpoint(k))
        frames = [s.table.read() for s in self.sides]
        joined = join_sides(frames, self.on, [s.row_key for s in self.sides], self.how)
        stage = _made(f"{self.root}/_stage/rebuild-{uuid.uuid4().hex[:12]}")
        self.data.stage_rows(joined, stage)
        self.data.replace_all(stage, [s.row_key for s in self.sides])
        _remove_own(self.spark, stage)
        for k, s in enumerate(self.sides, start=1):
            self._new_places(self.spark, f"{self.root}/keys/gen{gen}-side{k}", s, self.on)
        fs.write_json(self.spark, f"{self.root}/_view.json", self.meta)

    # Reading --------------------------------------------------------------
    def read(self) -> DataFrame:
        return self.data.read()

    def _places(self, k: int) -> KeyedTable:
        gen = int(self.meta.get("generation", 0))
        name = f"side{k}" if gen == 0 else f"gen{gen}-side{k}"
        name = self.meta.get("compacted", {}).get(str(k), name)
        return KeyedTable(self.spark, f"{self.root}/keys/{name}")

    def compact_keys(self) -> dict[int, dict[str, int]]:
        """Forget the join keys of rows that no pending change touches.

        A row stays remembered while the side's change log holds changes of it beyond what
        the view has read.  Of the others only this much is kept: which buckets of the view
        hold rows of which bucket of the side.  When such a row changes again, its old place
        is the one that its change names, or else is looked up in those buckets by two columns.
        Returns the number of remembered rows before and after, per side.
        """
        self._finish_refreshes()
        counts = {}
        for k, side in enumerate(self.sides, start=1):
            if side.row_key == self.on:
                continue
            places, rk = self._places(k), side.row_key
            last = self.refresh_log().where((F.col("side") == k) & (
                F.col("generation") == self.meta["generation"])).agg(F.max("last_version")).first()[0]
            pending = side.table.changes((last or side.table.base_version) + 1).select(rk)
            settled = places.read().join(pending, rk, "left_anti").where("_on IS NOT NULL").select(
                bucket_of(rk, side.table.width).alias("own"), bucket_of("_on", self.data.width).alias("place"))
            # Two folders take turns, so that old states do not pile up.
            turn = 1 - int(self.meta.get("compacted", {}).get(str(k), "-1")[-1])
            name = f"gen{self.meta['generation']}-side{k}-turn{turn}"
            settled.unionByName(self._settled(k)).distinct().write.mode("overwrite").parquet(
                f"{self.root}/settled/{name}")
            state = KeyedTable.create(self.spark, f"{self.root}/keys/{name}", places.read().join(pending, rk, "left_semi"),
                                      rk, check_keys=False, width=side.table.width, history=False, replace=True)
            counts[k] = {"before": places.read().count(), "after": state.read().count()}
            self.meta["compacted"] = self.meta.get("compacted", {}) | {str(k): name}
        self.meta["key_counts"] = {str(k): c for k, c in counts.items()}
        fs.write_json(self.spark, f"{self.root}/_view.json", self.meta)
        return counts

    def _settled(self, k: int) -> DataFrame:
        """(own, place): buckets of the view that hold forgotten rows of a bucket of side ``k``."""
        name = self.meta.get("compacted", {}).get(str(k))
        if not name:
            return self.spark.createDataFrame([], "own long, place long")
        return self.spark.read.schema("own long, place long").parquet(f"{self.root}/settled/{name}")

    def _forgotten_places(self, k: int, changed: DataFrame, placed: DataFrame) -> set[int]:
        """View buckets with forgotten rows of side ``k`` whose changes don't name their old place."""
        if str(k) not in self.meta.get("compacted", {}):
            return set()
        side = self.sides[k - 1]
        lost = (changed.groupBy(side.row_key).agg(F.min("_first").alias("_first")).where("NOT _first.named")
                .join(placed, side.row_key, "left_anti"))
        own = side.table.touched_buckets(lost, side.row_key)
        where = [r[0] for r in self._settled(k).where(F.col("own").isin(own)).select("place").distinct().collect()]
        rows = self.data.read_buckets(where).select(side.row_key, self.on).join(lost, side.row_key, "left_semi")
        return set(self.data.touched_buckets(rows))

    def checkpoint(self, k: int) -> str:
        return f"{self.root}/_checkpoints/gen{int(self.meta.get('generation', 0))}-side{k}"

    # Refresh --------------------------------------------------------------
    def side_number(self, side: int) -> int:
        if not isinstance(side, int) or side < 1 or side > len(self.sides):
            raise BadSide(f"side must be 1..{len(self.sides)}, got {side!r}")
        return side

    def changes_joined(self, side: int, changes: DataFrame,
                       partners: dict[int, DataFrame] | None = None,
                       keys: DataFrame | None = None) -> DataFrame:
        """Changed rows of one side joined to the other sides' current tables.

        A left outer view takes ``keys``, the changed join keys, to find the first
        side's rows that must stay although the changed side has no row for them.
        ``partners[i]`` are the rows of side i that can be partners; without them the
        whole side is read.
        """
        k = self.side_number(side)
        frames = []
        for i, s in enumerate(self.sides, start=1):
            if i == k:
                frames.append(changes.select(*s.table.schema.fieldNames()))
            elif partners and i in partners:
                frames.append(partners[i])
            else:
                frames.append(s.table.read())
        if self.how == "left" and k > 1:
            frames[0] = frames[0].join(keys, self.on, "left_semi")
        return join_sides(frames, self.on, [s.row_key for s in self.sides], self.how)

    def refresh(self, side: int, from_version: int | None = None,
                on_written: Callable[[int], None] | None = None,
                max_files: int | None = None) -> dict:
        """Apply one side's pending changes to the view and stop when drained.

        Reads the side's change feed as a stream from ``from_version`` (by
        default the first commit after the side's latest full load), with one
        checkpoint per side.  ``on_written(batch_id)`` runs after a
        micro-batch's writes and before its checkpoint commit.
        Returns the micro-batches run and the change rows they read.
        """
        k = self.side_number(side)
        self._finish_refreshes()
        self._take_new_columns()
        table = self.sides[k - 1].table
        start = from_version if from_version is not None else table.base_version + 1
        stats = {"rows": 0}

        def apply(batch: DataFrame, batch_id: int) -> None:
            stats["rows"] += self._apply_batch(k, batch, batch_id)
            if on_written:
                on_written(batch_id)

        runs = drain(table.change_stream(start, max_files), apply, self.checkpoint(k))
        return {"batches": runs["batches"], "rows": stats["rows"]}

    def _apply_batch(self, k: int, batch: DataFrame, batch_id: int) -> int:
        spark, on = self.spark, self.on
        table, rk = self.sides[k - 1].table, self.sides[k - 1].row_key
        stage = _made(f"{self.root}/_stage/side{k}-{batch_id}-{uuid.uuid4().hex[:12]}")
        # The changed row keys with every view bucket their changes name.
        (batch.groupBy(rk, bucket_of(on, self.data.width).alias("_place"))
         .agg(F.count(F.lit(1)).alias("_n"), F.max("_commit_version").alias("_last"), F.min(F.struct(
             "_commit_version", change_rank(), F.col("_change_type").isin(UPDATE_PREIMAGE, DELETE).alias("named")))
              .alias("_first")).write.parquet(f"{stage}/changed"))
        changed = spark.read.parquet(f"{stage}/changed")
        # Only bucket numbers and a count reach the driver.
        one_per_key = {i: s.table for i, s in enumerate(self.sides, start=1) if i != k and s.row_key == on}
        partners = [F.collect_set(bucket_of(on, t.width)).alias(f"side{i}") for i, t in one_per_key.items()]
        found = changed.agg(F.sum("_n").alias("rows"), F.max("_last").alias("last"), F.collect_set("_place").alias("view"),
                            F.collect_set(bucket_of(rk, table.width)).alias("own"),
                            *(partners if rk == on else [])).first()
        rows_read, last_version = int(found["rows"] or 0), found["last"]
        touched, own = set(found["view"]), sorted(found["own"])
        current = table.read_buckets(own).drop(BUCKET).join(changed, rk, "left_semi")
        if rk != on:
            # Rows also sit where they were placed last, and go where they are now.
            places = self._places(k)
            placed = places.read_buckets(own).drop(BUCKET)
            last = placed.join(changed, rk, "left_semi").select(F.col("_on").alias(on))
            found = current.select(on).unionByName(last).agg(
                F.collect_set(bucket_of(on, self.data.width)).alias("view"), *partners).first()
            touched |= set(found["view"]) | self._forgotten_places(k, changed, placed)
            placed = placed.join(changed, rk, "left_anti").unionByName(
                current.select(rk, F.col(on).alias("_on")))
            places.stage_rows(placed, f"{stage}/places")
        touched = sorted(touched)
        near = {i: t.read_buckets(found[f"side{i}"]).drop(BUCKET) for i, t in one_per_key.items()}
        added = self.changes_joined(k, current, near | self._indexed_partners(k, current), changed)
        kept = self.data.read_buckets(touched).drop(BUCKET).join(changed, rk, "left_anti")
        self.data.stage_rows(kept.unionByName(added), f"{stage}/view")
        fs.write_json(spark, f"{stage}/_STAGED", {
            "side": k, "batch_id": int(batch_id), "touched": touched, "own": own,
            "rows": rows_read, "last": last_version})
        return self._publish(stage)

    def _indexed_partners(self, k: int, current: DataFrame) -> dict[int, DataFrame]:
        """Per many-row side other than ``k``, the rows in buckets with partners of the changed rows.

        A side with a single bucket has nothing to skip and needs no index, but uses one that it has.
        """
        found = {}
        for i, side in enumerate(self.sides, start=1):
            if i != k and side.row_key != self.on and (
                    PartnerIndex.exists(side.table, self.on) or len(side.table.stored_buckets()) > 1):
                index = PartnerIndex.of(side.table, self.on)
                index.refresh()
                found[i] = index.partners_of(current.select(self.on))
        return found

    def _finish_refreshes(self) -> None:
        """Publish what a refresh staged in full before a crash.

        This comes before any other change to the view, which the old stage would undo.
        """
        for stage in fs.unpublished(self.spark, f"{self.root}/_stage"):
            self._publish(stage)

    def _take_new_columns(self) -> None:
        """Extend the view by columns that its sides got; rows joined before have null there, as in the side."""
        for s in self.sides:
            s.table.see_new_columns()
        known = set(self.data.schema.fieldNames())
        if any(c not in known for s in self.sides for c in s.table.schema.fieldNames()):
            frames, keys = [s.table.read() for s in self.sides], [s.row_key for s in self.sides]
            check_payloads(frames, self.on, [k for k in keys if k != self.on])
            self.data.add_columns(join_sides(frames, self.on, keys, self.how).schema)

    def _publish(self, stage: str) -> int:
        info = fs.read_json(self.spark, f"{stage}/_STAGED")
        k, gen = info["side"], int(self.meta.get("generation", 0))
        self.data.overwrite_from_stage(f"{stage}/view", info["touched"], [s.row_key for s in self.sides])
        if self.sides[k - 1].row_key != self.on:
            self._places(k).overwrite_from_stage(f"{stage}/places", info["own"])
        fs.write_text(self.spark, f"{self.root}/refresh_log/gen{gen}-side{k}-{info['batch_id']:09d}.json",
                      json.dumps({"generation": gen, "side": k, "batch_id": info["batch_id"],
                                  "rows_read": info["rows"], "last_version": info["last"], "buckets_rewritten": len(info["touched"]),
                                  "buckets": info["touched"]}) + "\n")
        fs.write_text(self.spark, f"{stage}/_PUBLISHED", "")
        _remove_own(self.spark, stage)
        return info["rows"]

    def refresh_log(self) -> DataFrame:
        """One row per applied micro-batch: side, batch id, change rows read and the
        view buckets rewritten (a replayed batch overwrites its own record)."""
        schema = T.StructType([
            T.StructField("generation", T.LongType()), T.StructField("side", T.LongType()),
            T.StructField("batch_id", T.LongType()), T.StructField("rows_read", T.LongType()),
            T.StructField("last_version", T.LongType()),
            T.StructField("buckets_rewritten", T.LongType()),
            T.StructField("buckets", T.ArrayType(T.LongType()))])
        path = f"{self.root}/refresh_log"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(path)


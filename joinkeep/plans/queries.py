"""The query set: each function takes a session and a folder of input tables.

Every function reads the input tables (``side1_full``, ``side1_batches``,
``side2_full``, ``side2_feed``, ``side3_full``, ``side3_feed``) from the
folder, runs its job under a fresh run folder below the session's storage
root, and returns a DataFrame.  Stored results are returned as read back from
storage.  Parameters default to values derived from the data: a version in
the middle of a feed, the top 2 % of a key range, the middle batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinkeep import fs
from joinkeep.operators import batches as ob
from joinkeep.operators import changes as oc
from joinkeep.operators import layout as ol
from joinkeep.operators import merge as om
from joinkeep.operators import reports as orep
from joinkeep.operators.joins import join_on_key
from joinkeep.plans.jobs import Inputs, Pipeline, middle_batch, middle_version, tail, tail_bound
from joinkeep.schemas import SIDE1
from joinkeep.session import new_run_dir
from joinkeep.sources import catalog
from joinkeep.sources.inputs import distinct_rows, read_input, stream_input
from joinkeep.streaming.drain import deliver, drain, preview
from joinkeep.streaming.fold import FoldedCopy
from joinkeep.streaming.refresh import JoinView, Side


def _pipeline(spark: SparkSession, sf_dir: str, label: str, db: str | None = None) -> Pipeline:
    return Pipeline(spark, new_run_dir(spark, label), Inputs(spark, sf_dir), db=db)


# Declarative results ---------------------------------------------------------

def side1_final(inputs: Inputs, up_to: int | None = None) -> DataFrame:
    """Side 1 after every accepted batch (up to ``up_to``), computed in one pass."""
    batches = inputs.side1_batches
    if up_to is not None:
        batches = batches.where(F.col("batch_no") <= F.lit(int(up_to)))
    report = ob.validation_report(batches, SIDE1)
    rows = ob.accepted_rows(batches, report, SIDE1)
    return om.replay_batches(inputs.side1, rows, "id", "batch_no")


def side2_current(inputs: Inputs, up_to: int | None = None,
                  from_version: int | None = None) -> DataFrame:
    """side2_full with the feed applied, latest change per id deciding."""
    feed = oc.from_version(oc.up_to_version(inputs.side2_feed, up_to), from_version)
    return oc.fold_changes(inputs.side2_full, feed, "id")


def side3_current(inputs: Inputs) -> DataFrame:
    return oc.fold_changes(inputs.side3_full, inputs.side3_feed, "row_id")


def full_recompute_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The join of both sides' final tables, recomputed from scratch."""
    inputs = Inputs(spark, sf_dir)
    return join_on_key(side1_final(inputs), side2_current(inputs))


def apply_side2_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side 2's current table: its full load with every feed change applied by version."""
    return side2_current(Inputs(spark, sf_dir))


def side2_as_of_version(spark: SparkSession, sf_dir: str, v: int | None = None) -> DataFrame:
    """Side 2 right after commit ``v`` (default: the feed's middle version)."""
    inputs = Inputs(spark, sf_dir)
    v = middle_version(inputs.side2_feed) if v is None else v
    return side2_current(inputs, up_to=v)


def apply_side3_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side 3's current table, join keys moved or set to null by its feed."""
    return side3_current(Inputs(spark, sf_dir))


def side1_as_of_batch(spark: SparkSession, sf_dir: str, b: int | None = None) -> DataFrame:
    """Side 1 as it stood after batch ``b`` (default: the middle batch number)."""
    inputs = Inputs(spark, sf_dir)
    b = middle_batch(inputs.side1_batches) if b is None else b
    return side1_final(inputs, up_to=b)


def latest_change_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per id of side2_feed, its change at the highest version (after-image over before-image)."""
    feed = Inputs(spark, sf_dir).side2_feed
    return oc.latest_changes(distinct_rows(feed), "id", include_preimages=True)


def feed_from_version(spark: SparkSession, sf_dir: str, v: int | None = None) -> DataFrame:
    """side2_feed from version ``v`` on (default: the middle version), repeats once."""
    feed = Inputs(spark, sf_dir).side2_feed
    v = middle_version(feed) if v is None else v
    return oc.from_version(distinct_rows(feed), v)


def feed_after_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """side2_feed from version 2 without before-images and change columns."""
    feed = Inputs(spark, sf_dir).side2_feed
    return oc.after_images(oc.from_version(distinct_rows(feed), 2))


def conform_batch_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """side1_batches with tags converted to side 1's int columns and an ``ok`` flag."""
    return ob.conform(Inputs(spark, sf_dir).side1_batches, SIDE1)


def batch_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: row, null-key, repeated-key and bad-tag counts, and its status."""
    return ob.validation_report(Inputs(spark, sf_dir).side1_batches, SIDE1)


def quarantined_batch_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of rejected batches with their reasons, written to their own table."""
    batches = Inputs(spark, sf_dir).side1_batches
    report = ob.validation_report(batches, SIDE1)
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    rows = ob.quarantined_rows(batches, report)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_no").parquet(path))
    out = spark.read.schema(rows.schema).parquet(path)
    return out.select("batch_no", "id", "table1", "batch1", "random1", "note1", "reasons")


def full_load_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids delivered more than once in side1_full, with copies and whether they agree."""
    return orep.repeated_keys(Inputs(spark, sf_dir).side1_full, "id")


def feed_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """side2_feed rows delivered more than once and whether their copies disagree."""
    feed = Inputs(spark, sf_dir).side2_feed
    return orep.repeated_changes(feed, ["id", "_commit_version", "_change_type"])


def feed_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Breaks of side2_feed against its own history."""
    inputs = Inputs(spark, sf_dir)
    return orep.feed_breaks(inputs.side2_full, inputs.side2_feed, "id")


def top_changed_keys(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k ids of side2_feed changed at the most versions."""
    return orep.top_changed_keys(Inputs(spark, sf_dir).side2_feed, k)


def side2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per commit of side2_feed with its time and change counts."""
    return orep.commit_history(Inputs(spark, sf_dir).side2_feed)


def side3_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per commit of side3_feed with its time and change counts."""
    return orep.commit_history(Inputs(spark, sf_dir).side3_feed)


def join_key_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side 3 rows inserted, deleted or moved to another join key by its feed."""
    inputs = Inputs(spark, sf_dir)
    return orep.key_moves(inputs.side3_full, side3_current(inputs), "row_id", "id")


def orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids on only one side after all changes, with the side that has them."""
    inputs = Inputs(spark, sf_dir)
    return orep.one_sided_keys(side1_final(inputs), side2_current(inputs), "id")


def side2_change_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """side1_full joined to side2_feed's after-images (deletes pass) from version 2."""
    inputs = Inputs(spark, sf_dir)
    images = oc.after_images(oc.from_version(distinct_rows(inputs.side2_feed), 2))
    return join_on_key(inputs.side1, images)


def scan_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """side2_full read from its path with the declared schema, checked against the files."""
    return read_input(spark, sf_dir, "side2_full", strict=True)


# Stored tables -------------------------------------------------------------

def full_load_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and name both sides, clustered by id, and their join; start change capture."""
    p = _pipeline(spark, sf_dir, "full-load", db=f"joinkeep_{uuid.uuid4().hex[:10]}")
    return p.full_load().read()


def save_path_no_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full-load join to a new path; a second write there fails and changes nothing."""
    inputs = Inputs(spark, sf_dir)
    path = f"{new_run_dir(spark, 'save-path')}/joined"
    joined = join_on_key(inputs.side1, inputs.side2_full)
    joined.write.mode("errorifexists").parquet(path)
    try:
        joined.write.mode("errorifexists").parquet(path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"second write to {path} did not fail")
    return spark.read.schema(joined.schema).parquet(path)


def save_table_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write side2_full as a named table in overwrite mode twice, then read it by name."""
    side2 = Inputs(spark, sf_dir).side2_full
    root = new_run_dir(spark, "save-table")
    name = f"side2_copy_{uuid.uuid4().hex[:10]}"
    for _ in range(2):
        side2.write.mode("overwrite").format("parquet").option("path", f"{root}/{name}") \
            .saveAsTable(name)
    return spark.table(name)


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """side1_full registered under a name where it lies, read by that name."""
    db = f"scan_{uuid.uuid4().hex[:10]}"
    catalog.register_schema(spark, db, new_run_dir(spark, "scan-table"))
    catalog.register_table(spark, db, "side1_full", f"{sf_dir.rstrip('/')}/side1_full.parquet", partitioned=False)
    return catalog.scan_table(spark, f"{db}.side1_full", SIDE1.fieldNames())


def register_tables(spark: SparkSession, sf_dir: str, db: str | None = None) -> DataFrame:
    """Create the schema and name table1, table2 and joined, twice; count rows by name."""
    db = db or f"joinkeep_{uuid.uuid4().hex[:10]}"
    p = _pipeline(spark, sf_dir, "register", db=db)
    p.full_load()
    p.register()
    frames = [spark.table(f"{db}.{t}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(db).alias("database"), F.lit(t).alias("table_name"), "rows")
              for t in ("table1", "table2", "joined")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cluster_by_key(spark: SparkSession, sf_dir: str, files: int | None = None) -> DataFrame:
    """side1_full rewritten into files that each cover one id range."""
    path = f"{new_run_dir(spark, 'cluster')}/side1"
    ol.cluster_by_key(Inputs(spark, sf_dir).side1_full, "id", files).write.parquet(path)
    return spark.read.schema(SIDE1).parquet(path)


def zorder_two_columns(spark: SparkSession, sf_dir: str, files: int | None = None) -> DataFrame:
    """side3_full rewritten in Z-order of (id, row_id)."""
    side3 = Inputs(spark, sf_dir).side3_full
    path = f"{new_run_dir(spark, 'zorder')}/side3"
    ol.zorder(side3, "id", "row_id", files).write.parquet(path)
    return spark.read.schema(side3.schema).parquet(path)


# Upserts with change capture ---------------------------------------------------

def _side1_upserted(spark: SparkSession, sf_dir: str, label: str,
                    only: list[int] | None = None) -> Pipeline:
    p = _pipeline(spark, sf_dir, label)
    p.load_side1()
    p.upsert_side1(only=only)
    return p


def apply_change_batch(spark: SparkSession, sf_dir: str, b: int = 2) -> DataFrame:
    """Side 1 after upserting batch ``b`` of side1_batches (rejected batches change nothing)."""
    return _side1_upserted(spark, sf_dir, "apply-batch", only=[b]).t1.read()


def upsert_side1_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side 1 after every batch of side1_batches in batch order, bad batches rejected."""
    return _side1_upserted(spark, sf_dir, "upsert-batches").t1.read()


def capture_side1_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side 1's recorded change feed after upserting side1_batches."""
    return _side1_upserted(spark, sf_dir, "capture").t1.changes()


def side1_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side 1's merge commits after upserting side1_batches, with row counts."""
    t1 = _side1_upserted(spark, sf_dir, "history").t1
    return (t1.history().where(F.col("operation") == "MERGE")
            .select("version", "operation", "rows_source", "rows_updated", "rows_inserted",
                    "commit_time"))


def enable_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch 2 applied before change capture is switched on, batch 3 after: only 3 is recorded."""
    p = _pipeline(spark, sf_dir, "enable-feed")
    from joinkeep.tables import KeyedTable
    p.t1 = KeyedTable.create(spark, f"{p.root}/table1", p.inputs.side1, "id", capture=False)
    p.upsert_side1(only=[2])
    p.t1.enable_capture()
    p.upsert_side1(only=[3])
    return p.t1.changes()


def side1_tail_after_upsert(spark: SparkSession, sf_dir: str, lower_id: int | None = None,
                            b: int = 2) -> DataFrame:
    """Side 1's rows with id at or above a bound after upserting batch ``b``, by path."""
    p = _side1_upserted(spark, sf_dir, "side1-tail", only=[b])
    lower = tail_bound(p.inputs.side1_full) if lower_id is None else lower_id
    return tail(p.t1.read(), lower)


def sql_key_slice(spark: SparkSession, sf_dir: str, lower_id=None, b: int = 2) -> DataFrame:
    """The same slice through parameterized SQL over the named side 1 table."""
    p = _side1_upserted(spark, sf_dir, "sql-slice", only=[b])
    db = f"joinkeep_{uuid.uuid4().hex[:10]}"
    catalog.register_schema(spark, db, p.root)
    catalog.register_table(spark, db, "table1", p.t1.data_path)
    lower = tail_bound(p.inputs.side1_full) if lower_id is None else lower_id
    return catalog.key_slice(spark, f"{db}.table1", "id", lower).select(*SIDE1.fieldNames())


def side1_change_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side 1's recorded after-images joined to side2_full: what a refresh from side 1 upserts."""
    p = _side1_upserted(spark, sf_dir, "side1-change-join")
    return join_on_key(oc.after_images(p.t1.changes()), p.inputs.side2_full)


def side1_feed_preview(spark: SparkSession, sf_dir: str, lower_id: int | None = None,
                       v: int = 2) -> DataFrame:
    """Side 1's recorded changes with id at or above a bound, drained into a named view."""
    p = _side1_upserted(spark, sf_dir, "side1-preview")
    lower = tail_bound(p.inputs.side1_full) if lower_id is None else lower_id
    stream = p.t1.change_stream(v).where(F.col("id") >= F.lit(int(lower)))
    return preview(stream)


def side1_join_changes_preview(spark: SparkSession, sf_dir: str, lower_id: int | None = None,
                               v: int = 2) -> DataFrame:
    """Side 1's after-images joined to side2_full, id at or above a bound, previewed."""
    p = _side1_upserted(spark, sf_dir, "side1-join-preview")
    lower = tail_bound(p.inputs.side1_full) if lower_id is None else lower_id
    stream = oc.after_images(p.t1.change_stream(v)).where(F.col("id") >= F.lit(int(lower)))
    return preview(join_on_key(stream, p.inputs.side2_full))


# Refreshes of the stored join -------------------------------------------------

def _refreshed_from_side1(spark: SparkSession, sf_dir: str, label: str) -> Pipeline:
    p = _pipeline(spark, sf_dir, label)
    p.full_load()
    p.upsert_side1()
    p.view.refresh(1, from_version=2)
    return p


def _refreshed_from_side2(spark: SparkSession, sf_dir: str, label: str) -> Pipeline:
    p = _pipeline(spark, sf_dir, label)
    p.full_load()
    p.land_side2()
    p.view.refresh(2, from_version=2)
    return p


def refresh_join_from_side1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored join after upserting side1_batches and refreshing from side 1's feed."""
    return _refreshed_from_side1(spark, sf_dir, "refresh-side1").view.read()


def refresh_join_from_side2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored join after side2_feed arrives and a refresh from side 2's feed."""
    return _refreshed_from_side2(spark, sf_dir, "refresh-side2").view.read()


def joined_tail(spark: SparkSession, sf_dir: str, lower_id: int | None = None) -> DataFrame:
    """Stored join rows at or above an id bound after the full load, by id."""
    p = _pipeline(spark, sf_dir, "joined-tail")
    p.full_load()
    lower = tail_bound(p.inputs.side1_full) if lower_id is None else lower_id
    return tail(p.view.read(), lower)


def joined_tail_after_refresh(spark: SparkSession, sf_dir: str,
                              lower_id: int | None = None) -> DataFrame:
    """Stored join rows at or above an id bound after refreshing from side 2, by id."""
    p = _refreshed_from_side2(spark, sf_dir, "tail-after-side2")
    lower = tail_bound(p.inputs.side1_full) if lower_id is None else lower_id
    return tail(p.view.read(), lower)


def joined_tail_after_side1_refresh(spark: SparkSession, sf_dir: str,
                                    lower_id: int | None = None) -> DataFrame:
    """Stored join rows at or above an id bound after refreshing from side 1, by id."""
    p = _refreshed_from_side1(spark, sf_dir, "tail-after-side1")
    lower = tail_bound(p.inputs.side1_full) if lower_id is None else lower_id
    return tail(p.view.read(), lower)


def alternating_refresh(spark: SparkSession, sf_dir: str, m: int | None = None) -> DataFrame:
    """The nine-step job: full load, then two rounds of side 1 upserts and refreshes
    from each side, each refresh resuming from its own checkpoint."""
    return _alternating(spark, sf_dir, "alternating", m).view.read()


def _alternating(spark: SparkSession, sf_dir: str, label: str, m: int | None = None) -> Pipeline:
    p = _pipeline(spark, sf_dir, label)
    m = middle_version(p.inputs.side2_feed) if m is None else m
    p.full_load()
    p.upsert_side1(up_to=31)
    p.view.refresh(1, from_version=2)
    p.land_side2(up_to=m)
    p.view.refresh(2, from_version=2)
    p.upsert_side1()
    p.view.refresh(1, from_version=2)
    p.land_side2()
    p.view.refresh(2, from_version=2)
    return p


def verify_join_against_recompute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiset comparison of the alternating job's stored join with a full recompute."""
    view = alternating_refresh(spark, sf_dir)
    return orep.multiset_difference_counts(view, full_recompute_join(spark, sf_dir))


def refresh_side2_then_side1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both sides change before either refresh; side 2 is refreshed first, then side 1."""
    p = _pipeline(spark, sf_dir, "side2-then-side1")
    p.full_load()
    p.upsert_side1()
    p.land_side2()
    p.view.refresh(2, from_version=2)
    p.view.refresh(1, from_version=2)
    return p.view.read()


def resume_refresh_after_stop(spark: SparkSession, sf_dir: str, m: int | None = None) -> DataFrame:
    """Refresh from side 2 in two runs: commits up to ``m``, then the rest from the checkpoint."""
    p = _pipeline(spark, sf_dir, "resume")
    m = middle_version(p.inputs.side2_feed) if m is None else m
    p.full_load()
    p.land_side2(up_to=m)
    p.view.refresh(2, from_version=2)
    p.land_side2()
    p.view.refresh(2, from_version=2)
    return p.view.read()


class InjectedFailure(RuntimeError):
    """Raised on purpose between a micro-batch's write and its checkpoint commit."""


def refresh_replay_idempotent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A refresh fails after writing the join but before its checkpoint; the rerun
    replays the same micro-batch and leaves the same table."""
    p = _pipeline(spark, sf_dir, "replay")
    p.full_load()
    p.land_side2()
    failed = {"done": False}

    def fail_once(batch_id: int) -> None:
        if not failed["done"]:
            failed["done"] = True
            raise InjectedFailure(f"failure after writing micro-batch {batch_id}")

    try:
        p.view.refresh(2, from_version=2, on_written=fail_once)
    except (StreamingQueryException, InjectedFailure):
        pass
    p.view.refresh(2, from_version=2)
    return p.view.read()


def refresh_idle_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A second refresh from side 2 with no new commits reads nothing and changes nothing."""
    p = _refreshed_from_side2(spark, sf_dir, "idle")
    stats = p.view.refresh(2, from_version=2)
    joined = p.view.read().agg(F.count(F.lit(1)).alias("joined_rows"))
    return joined.select(F.lit(stats["rows"]).cast("long").alias("rows_processed"),
                         F.lit(stats["batches"]).cast("long").alias("batches_run"),
                         F.col("joined_rows").cast("long"))


def refresh_from_version(spark: SparkSession, sf_dir: str, v: int = 2) -> DataFrame:
    """The stored join refreshed from side 2's changes at version ``v`` and later."""
    p = _pipeline(spark, sf_dir, "from-version")
    p.full_load()
    p.land_side2()
    p.view.refresh(2, from_version=v)
    return p.view.read()


def full_reload_side2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After the alternating job, reload side 2 in full, rebuild the join with new
    feed positions, and refresh from each side with nothing new pending."""
    p = _alternating(spark, sf_dir, "reload")
    p.t2.reload(p.inputs.side2_full)
    p.view = JoinView(spark, p.view.root)
    p.view.rebuild()
    p.view.refresh(1)
    p.view.refresh(2)
    return p.view.read()


def retracted_join_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids in the full-load join that a refresh from side 2 removed, with the deleting version."""
    p = _refreshed_from_side2(spark, sf_dir, "retracted")
    before = join_on_key(p.inputs.side1, p.inputs.side2_full).select("id")
    after = p.view.read().select("id")
    gone = before.join(after, "id", "left_anti")
    latest = oc.latest_changes(p.inputs.side2_feed, "id").select(
        "id", F.col("_commit_version").alias("deleted_version"))
    return gone.join(latest, "id", "left")


def refresh_merge_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the refresh from side 2 updated, inserted and removed in the stored join."""
    p = _refreshed_from_side2(spark, sf_dir, "merge-counts")
    before = join_on_key(p.inputs.side1, p.inputs.side2_full).select("id", F.lit(1).alias("_b"))
    after = p.view.read().select("id", F.lit(1).alias("_a"))
    fed = oc.from_version(p.inputs.side2_feed, 2).select("id").distinct() \
        .withColumn("_f", F.lit(1))
    j = before.join(after, "id", "full_outer").join(fed, "id", "left")
    return j.agg(
        F.count(F.when(F.col("_b").isNotNull() & F.col("_a").isNotNull() & F.col("_f").isNotNull(),
                       1)).cast("long").alias("rows_updated"),
        F.count(F.when(F.col("_b").isNull(), 1)).cast("long").alias("rows_inserted"),
        F.count(F.when(F.col("_a").isNull(), 1)).cast("long").alias("rows_deleted"))


# Streams ------------------------------------------------------------------------

def _side2_stream(spark: SparkSession, sf_dir: str, v: int) -> DataFrame:
    """side2_feed as a stream of its own files, from version ``v`` on."""
    return oc.from_version(stream_input(spark, sf_dir, "side2_feed"), v)


def change_feed_stream(spark: SparkSession, sf_dir: str, v: int = 2) -> DataFrame:
    """Every row side 2's change stream delivers from version ``v``, once drained."""
    return deliver(_side2_stream(spark, sf_dir, v), new_run_dir(spark, "feed-stream"))


def foreach_batch_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A caller's batch function run on each micro-batch of side 2's change stream.

    The function here writes each batch's change counts under its batch id;
    a replayed batch overwrites its own output, so at-least-once runs agree.
    """
    out = new_run_dir(spark, "foreach-batch")

    def count_changes(df: DataFrame, batch_id: int) -> None:
        (df.groupBy("_change_type").agg(F.count(F.lit(1)).alias("rows"))
         .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}"))

    drain(_side2_stream(spark, sf_dir, 2), count_changes, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/counts").select("batch_id", "_change_type", "rows")


def feed_preview(spark: SparkSession, sf_dir: str, lower_id: int | None = None,
                 v: int = 2) -> DataFrame:
    """Side 2's change rows at or above an id bound from version ``v``, drained to a named view."""
    lower = tail_bound(Inputs(spark, sf_dir).side2_feed) if lower_id is None else lower_id
    return preview(_side2_stream(spark, sf_dir, v).where(F.col("id") >= F.lit(int(lower))))


def join_changes_preview(spark: SparkSession, sf_dir: str, lower_id: int | None = None,
                         v: int = 2) -> DataFrame:
    """Side 2's after-images joined to side1_full, id at or above a bound, previewed."""
    inputs = Inputs(spark, sf_dir)
    lower = tail_bound(inputs.side2_feed) if lower_id is None else lower_id
    stream = oc.after_images(_side2_stream(spark, sf_dir, v)).where(F.col("id") >= F.lit(int(lower)))
    return preview(join_on_key(inputs.side1, stream))


def stream_upsert_side2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A copy of side 2 kept current by folding each micro-batch of its change stream."""
    copy = FoldedCopy.create(spark, f"{new_run_dir(spark, 'stream-upsert')}/side2_copy",
                             Inputs(spark, sf_dir).side2_full, "id")
    copy.follow(_side2_stream(spark, sf_dir, 2))
    return copy.read()


# Many-to-one and three-way views -----------------------------------------------

def _side3_view(spark: SparkSession, sf_dir: str, label: str, with_side2: bool) -> Pipeline:
    p = _pipeline(spark, sf_dir, label)
    p.load_side1()
    sides = [Side(p.t1, "id")]
    if with_side2:
        p.load_side2()
        sides.append(Side(p.t2, "id"))
    p.load_side3()
    sides.append(Side(p.t3, "row_id"))
    p.view = JoinView.create(spark, f"{p.root}/joined", sides, "id")
    return p


def one_to_many_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The side 1 to side 3 view kept current from both sides' changes."""
    p = _side3_view(spark, sf_dir, "one-to-many", with_side2=False)
    p.upsert_side1()
    p.land_side3()
    p.view.refresh(1)
    p.view.refresh(2)
    return p.view.read()


def fanout_refresh_from_side1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The side 1 to side 3 view refreshed from side 1's changes only."""
    p = _side3_view(spark, sf_dir, "fanout", with_side2=False)
    p.upsert_side1()
    p.view.refresh(1)
    return p.view.read()


def three_way_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The join of all three sides kept current from all three change streams."""
    p = _side3_view(spark, sf_dir, "three-way", with_side2=True)
    p.upsert_side1()
    p.land_side2()
    p.land_side3()
    for k in (1, 2, 3):
        p.view.refresh(k)
    return p.view.read()


# Cost ----------------------------------------------------------------------------

def incremental_cost_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wall time, files written and change rows read per step, against a full recompute.

    ``change_rows_read`` is null for steps that read no change feed of a view.
    """
    p = _pipeline(spark, sf_dir, "cost")
    steps = []

    def files_of() -> set[str]:
        out = set()
        for t in (p.t1, p.t2):
            if t is not None:
                out |= set(fs.data_files(spark, t.data_path))
        if p.view is not None:
            out |= set(fs.data_files(spark, p.view.data.data_path))
        return out

    def step(name: str, run) -> None:
        before = files_of()
        t0 = time.perf_counter()
        res = run() or {}
        secs = time.perf_counter() - t0
        after = files_of() | set(res.get("files", []))
        steps.append((name, round(secs, 3), len(after - before), len(after), res.get("rows")))

    step("full load", lambda: p.full_load() and None)
    step("upsert side 1 batch 2", lambda: p.upsert_side1(only=[2]) and None)
    step("refresh from side 1", lambda: p.view.refresh(1, from_version=2))
    step("land side 2 feed", lambda: p.land_side2() and None)
    step("refresh from side 2", lambda: p.view.refresh(2, from_version=2))
    step("idle refresh from side 2", lambda: p.view.refresh(2, from_version=2))

    def recompute():
        inputs = p.inputs
        path = f"{p.root}/recompute"
        join_on_key(side1_final(inputs, up_to=2), side2_current(inputs)).write.parquet(path)
        return {"files": fs.data_files(spark, path)}

    step("full recompute", recompute)
    schema = T.StructType([
        T.StructField("step", T.StringType()), T.StructField("seconds", T.DoubleType()),
        T.StructField("files_written", T.LongType()), T.StructField("files_total", T.LongType()),
        T.StructField("change_rows_read", T.LongType())])
    return spark.createDataFrame(steps, schema)

"""Jobs around a stored join's life: reloads, repairs, outer joins, downstream feeds, sizing.

Like :mod:`joinkeep.plans.queries`, every function takes a session and a folder of
input tables and stores what it builds under a fresh run folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep.functions.changes import DELETE
from joinkeep.operators import batches as ob
from joinkeep.operators import reports as orep
from joinkeep.operators.changes import latest_changes
from joinkeep.plans.erasure import without_keys
from joinkeep.plans.feeds import land_changes
from joinkeep.plans.jobs import Inputs, Pipeline, middle_version
from joinkeep.plans.queries import side2_current
from joinkeep.plans.restores import restore_version
from joinkeep.plans.upserts import apply_batches, quarantine, upsert_rows
from joinkeep.schemas import SIDE1
from joinkeep.session import new_run_dir
from joinkeep.streaming.counts import JoinCounts
from joinkeep.streaming.partners import PartnerIndex
from joinkeep.streaming.publish import TopRows, ViewFeed, ViewSummary
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable, _made, _remove_own


def _pipeline(spark: SparkSession, folder: str, label: str) -> Pipeline:
    return Pipeline(spark, new_run_dir(spark, label), Inputs(spark, folder))


def refresh_after_reload(spark: SparkSession, folder: str, m: int | None = None,
                         r: int | None = None) -> DataFrame:
    """The stored join after side 2 was reloaded in full between its commits.

    Commits up to ``m`` arrive one by one; the reload holds all up to ``r``.  Later
    ones follow, those with odd versions only after the even ones were refreshed.
    By default ``m`` is the feed's middle version and ``r`` lies between it and the last.
    """
    p = _pipeline(spark, folder, "reload-and-go-on")
    feed, version = p.inputs.side2_feed, F.col("_commit_version")
    m = middle_version(feed) if m is None else m
    r = max(m, middle_version(feed.where(version >= m))) if r is None else r
    p.full_load()
    p.land_side2(up_to=m)
    p.view.refresh(2)
    p.t2.reload(side2_current(p.inputs, up_to=r), version=r)
    p.view = JoinView(spark, p.view.root)
    p.view.rebuild()
    for odd in (0, 1):
        land_changes(p.t2, feed.where((version > m) & (F.pmod(version, F.lit(2)) == odd)))
        p.view.refresh(2)
    return p.view.read()


def replay_repaired_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Side 1 after its rejected batches came back without their bad rows.

    Each counts at its own number, so rows of later batches stand.
    """
    p = _pipeline(spark, folder, "replay-repaired")
    p.load_side1()
    p.upsert_side1()
    repaired = ob.sound_rows(quarantine(p.t1), SIDE1).select(*p.inputs.side1_batches.columns)
    apply_batches(p.t1, repaired)
    return p.t1.read()


def left_join_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Side 1's left outer join with side 2, kept current from both sides' changes."""
    p = _pipeline(spark, folder, "left-join")
    p.view = JoinView.create(spark, f"{p.root}/joined", [Side(p.load_side1(), "id"), Side(p.load_side2(), "id")],
                             how="left")
    p.upsert_side1()
    p.land_side2()
    p.view.refresh(1)
    p.view.refresh(2)
    return p.view.read()


def join_after_upsert(left: DataFrame, right: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Store the join of two tables, upsert ``rows`` into the right one and refresh from its feed.

    ``key`` may have any type; ``rows`` are an ordinary table without batch number or version.
    """
    spark = left.sparkSession
    root = new_run_dir(spark, "upsert-and-refresh")
    tables = [KeyedTable.create(spark, f"{root}/{name}", t, key, capture=True)
              for name, t in (("left", left), ("right", right))]
    view = JoinView.create(spark, f"{root}/joined", [Side(t, key) for t in tables], key)
    upsert_rows(tables[1], rows)
    view.refresh(2)
    return view.read()


def join_with_new_columns(left: DataFrame, right: DataFrame, deliveries: list[DataFrame]) -> DataFrame:
    """Store the join of two tables on ``id``, then upsert batches into the left one and refresh, by delivery.

    A delivery may bring columns that came in none before; table, feed and join go on with them.
    """
    spark = left.sparkSession
    root = new_run_dir(spark, "new-columns")
    tables = [KeyedTable.create(spark, f"{root}/{name}", t, "id", capture=True)
              for name, t in (("left", left), ("right", right))]
    view = JoinView.create(spark, f"{root}/joined", [Side(t, "id") for t in tables])
    for batches in deliveries:
        apply_batches(tables[0], batches, new_columns=True)
        view.refresh(1)
    return view.read()


def restore_side3_version(spark: SparkSession, folder: str, v: int = 15000) -> DataFrame:
    """The change rows that set side 3 back to version ``v``; its join with side 1 follows from them alone."""
    p = _pipeline(spark, folder, "restore-version")
    p.view = JoinView.create(spark, f"{p.root}/joined", [Side(p.load_side1(), "id"), Side(p.load_side3(), "row_id")])
    p.land_side3()
    p.view.refresh(2)
    last = p.t3.version
    restore_version(p.t3, max(v, p.t3.base_version), p.inputs.side3_full)
    p.view.refresh(2)
    return p.t3.changes(last + 1)


def erase_deleted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rows erased and kept per store after every id deleted on side 2 was forgotten everywhere.

    Tables, change logs and the join of sides 1 and 3 are written anew without these ids;
    then the folder with the old ones, which this run made, is deleted.
    """
    old = _pipeline(spark, folder, "before-erasure")
    _made(old.root)
    tables = [old.load_side1(), old.load_side2(), old.load_side3()]
    old.land_side2()
    old.land_side3()
    old.view = JoinView.create(spark, f"{old.root}/joined", [Side(old.t1, "id"), Side(old.t3, "row_id")])
    deleted = latest_changes(old.t2.changes(), "id").where(F.col("_change_type") == DELETE)
    deleted.select("id").write.parquet(f"{old.root}/deleted")
    deleted = spark.read.parquet(f"{old.root}/deleted")
    root = new_run_dir(spark, "after-erasure")
    t1, t2, t3 = (without_keys(t, deleted, f"{root}/table{k}") for k, t in enumerate(tables, start=1))
    view = JoinView.create(spark, f"{root}/joined", [Side(t1, "id"), Side(t3, "row_id")])
    stores = {"side1": (old.t1.read(), t1.read()), "side3": (old.t3.read(), t3.read()),
              "joined": (old.view.read(), view.read()), "side2_feed": (old.t2.changes(), t2.changes()),
              "side3_feed": (old.t3.changes(), t3.changes())}
    counts = [(name, before.count(), after.count()) for name, (before, after) in stores.items()]
    _remove_own(spark, old.root)
    return spark.createDataFrame([(name, before - after, after) for name, before, after in counts],
                                 "store string, erased_rows long, kept_rows long")


def refresh_cost_by_bucket(spark: SparkSession, folder: str, width: int = 1000) -> DataFrame:
    """For every batch of ``side1_runs``, the buckets of the stored join that its refresh rewrites.

    ``width`` is the number of ids in a bucket: compare widths to choose one for a change pattern.
    """
    inputs = Inputs(spark, folder)
    runs = inputs.side1_runs
    accepted = ob.accepted_rows(runs, ob.validation_report(runs, SIDE1), SIDE1)
    return orep.refresh_cost(inputs.side1, accepted, side2_current(inputs), width)


def side1_history_with_switch(spark: SparkSession, folder: str, b: int = 1) -> DataFrame:
    """Side 1's commit log when change capture starts after batch ``b`` (1: after the full load)."""
    p = _pipeline(spark, folder, "history-with-switch")
    p.t1 = KeyedTable.create(spark, f"{p.root}/table1", p.inputs.side1, "id")
    p.upsert_side1(up_to=b)
    p.t1.enable_capture()
    p.upsert_side1()
    return orep.commit_log(p.t1.history())


def _published_rounds(spark: SparkSession, folder: str, label: str, b: int, m: int,
                      start: Callable[[ViewFeed], Callable[[], object]] | None = None) -> ViewFeed:
    """Refresh the side 1 to side 3 view in two rounds, publishing each round's changes.

    Round 1 brings batches up to ``b`` and side 3's commits up to ``m``, round 2 the rest.
    What ``start`` returns runs after each round.
    """
    p = _pipeline(spark, folder, label)
    p.view = JoinView.create(spark, f"{p.root}/joined", [Side(p.load_side1(), "id"), Side(p.load_side3(), "row_id")])
    feed = ViewFeed.create(p.view, f"{p.root}/published")
    follow = start(feed) if start else None
    for number, (batch, version) in enumerate([(b, m), (None, None)], start=1):
        p.upsert_side1(up_to=batch)
        p.land_side3(up_to=version)
        p.view.refresh(1)
        p.view.refresh(2)
        feed.publish(number)
        if follow:
            follow()
    return feed


def view_change_feed(spark: SparkSession, folder: str, b: int = 31, m: int = 10000) -> DataFrame:
    """The net changes of the side 1 to side 3 view per round of refreshes, as a change feed."""
    return _published_rounds(spark, folder, "view-feed", b, m).table.changes().drop("_commit_timestamp")


def view_summary_refresh(spark: SparkSession, folder: str, b: int = 31, m: int = 10000) -> DataFrame:
    """Rows and newest batch per id of the side 1 to side 3 view, kept current from its changes."""
    made = []

    def start(feed: ViewFeed) -> Callable[[], object]:
        made.append(ViewSummary.create(feed, f"{feed.table.root}-summary", [
            F.count(F.lit(1)).alias("joined_rows"), F.max("batch3").alias("newest_batch3")]))
        return made[0].refresh

    _published_rounds(spark, folder, "view-summary", b, m, start)
    return made[0].table.read()


def partner_index_refresh(spark: SparkSession, folder: str, width: int = 1000, m: int = 10000) -> DataFrame:
    """The index from join key to side 3's buckets after its feed arrived in two landings.

    With it, the side 1 to side 3 view takes in side 1's batches by reading only the buckets
    of side 3 that hold partners of changed ids.  ``width`` is the number of row ids in a bucket
    of the index; the table's folders hold many of them.
    """
    p = _pipeline(spark, folder, "partner-index")
    p.view = JoinView.create(spark, f"{p.root}/joined",
                             [Side(p.load_side1(), "id"), Side(p.load_side3(width), "row_id")])
    index = PartnerIndex.of(p.t3, "id", width)
    for up_to in (m, None):
        p.land_side3(up_to)
        index.refresh()
    p.upsert_side1()
    p.view.refresh(1)
    return index.read()


def compact_key_state(spark: SparkSession, folder: str, b: int = 31, m: int = 10000) -> DataFrame:
    """The side 1 to side 3 view after two rounds of refreshes, its key state compacted in between.

    The view's metadata tells how many keys were remembered before and after.
    """
    p = _pipeline(spark, folder, "compact-keys")
    p.view = JoinView.create(spark, f"{p.root}/joined", [Side(p.load_side1(), "id"), Side(p.load_side3(), "row_id")])
    for batch, version in ((b, m), (None, None)):
        p.upsert_side1(up_to=batch)
        p.land_side3(up_to=version)
        p.view.refresh(1)
        p.view.refresh(2)
        if version:
            p.view.compact_keys()
    return p.view.read()


def two_sided_refresh(spark: SparkSession, folder: str, b: int = 31, m: int | None = None) -> DataFrame:
    """How many joined rows each pair of writes produced, with both sides' changes taken in at once.

    Round 1 brings side 1's batches up to ``b`` and side 2's commits up to ``m`` (by default
    the middle of its versions), round 2 the rest.
    """
    p = _pipeline(spark, folder, "two-sided")
    m = middle_version(p.inputs.side2_feed) if m is None else m
    counts = JoinCounts.create(spark, f"{p.root}/counts", p.load_side1(), p.load_side2(), ["batch1", "batch2"])
    for batch, version in ((b, m), (None, None)):
        p.upsert_side1(up_to=batch)
        p.land_side2(up_to=version)
        counts.refresh()
    return counts.read()


def top_rows_per_id(spark: SparkSession, folder: str, n: int = 3, b: int = 31, m: int = 10000) -> DataFrame:
    """The ``n`` newest side 3 rows per id of the side 1 to side 3 view, kept current from its changes."""
    made = []

    def start(feed: ViewFeed) -> Callable[[], object]:
        made.append(TopRows.create(feed, f"{feed.table.root}-top", n, "row_id", [F.col("batch3"), -F.col("row_id")]))
        return made[0].refresh

    _published_rounds(spark, folder, "top-rows", b, m, start)
    return made[0].read().select("id", "place", "row_id", "batch3", "random3")

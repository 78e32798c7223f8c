"""Tables set back to an earlier version, and columns that arrive after the first load."""

import datetime as dt

import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from joinkeep.operators.changes import latest_changes
from joinkeep.plans import recompute_sql as s
from joinkeep.plans import upkeep as u
from joinkeep.plans.feeds import land_changes
from joinkeep.plans.restores import NotLogged, restore_version
from joinkeep.plans.upserts import apply_batches
from joinkeep.schemas import SIDE3, SIDE3_FEED
from joinkeep.streaming.publish import ViewFeed
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable

T0 = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_restored_rows_match_a_recompute(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(u.restore_side3_version(spark, folder).drop("_commit_timestamp"), folder, s.SIDE3_RESTORED_TO_15000)


def test_a_join_follows_a_restore_from_its_commit_alone(spark, tmp_path):
    t1 = KeyedTable.create(spark, f"{tmp_path}/t1", spark.range(4), "id", capture=True)
    loaded = spark.createDataFrame([(r, r % 2, 3, 1, None) for r in range(8)], SIDE3)
    t3 = KeyedTable.create(spark, f"{tmp_path}/t3", loaded, "row_id", capture=True, width=2)
    view = JoinView.create(spark, f"{tmp_path}/view", [Side(t1, "id"), Side(t3, "row_id")])
    land_changes(t3, spark.createDataFrame([
        (0, 3, 3, 2, "kept", "update_postimage", 5, T0), (0, 2, 3, 3, "moved", "update_postimage", 6, T0),
        (5, 1, 3, 1, None, "delete", 6, T0), (9, 1, 3, 3, "new", "insert", 7, T0),
        (6, 0, 3, 1, None, "update_postimage", 7, T0)], SIDE3_FEED))
    view.refresh(2)
    assert restore_version(t3, 5, loaded) == 8
    back = sorted((r["row_id"], r["_change_type"]) for r in t3.changes(8).collect())
    assert back == [(0, "update_postimage"), (0, "update_preimage"), (5, "insert"), (9, "delete")]
    assert view.refresh(2)["rows"] == 4
    want = sorted([(0, 3, "kept"), *((r, r % 2, None) for r in range(1, 8))])
    assert sorted(map(tuple, view.read().select("row_id", "id", "random3").collect())) == want
    assert restore_version(t3, 5, loaded) is None and t3.version == 8
    assert restore_version(t3, 7, loaded) == 9
    assert t3.read().where("random3 = 'moved'").count() == 1 and t3.changes(6).where("_commit_version = 6").count() == 2
    with pytest.raises(NotLogged):
        restore_version(t3, 0, loaded)


def test_new_columns_reach_table_feed_and_join(spark, tmp_path):
    t1 = KeyedTable.create(spark, f"{tmp_path}/t1", spark.range(4).selectExpr("id", "'old' AS a"), "id", capture=True)
    t2 = KeyedTable.create(spark, f"{tmp_path}/t2", spark.range(9).selectExpr("id", "id AS b"), "id", capture=True)
    view = JoinView.create(spark, f"{tmp_path}/view", [Side(t1, "id"), Side(t2, "id")])
    feed = ViewFeed.create(view, f"{tmp_path}/feed")

    def deliver(rows, columns):
        apply_batches(t1, spark.createDataFrame(rows, f"batch_no int, id long, a string{columns}"), new_columns=True)
        return view.refresh(1)["rows"]

    assert deliver([(2, 0, "x")], "") == 2
    assert deliver([(3, 1, "y", 1.5), (3, 7, "z", None)], ", c double") == 3
    assert view.read().columns == ["id", "a", "c", "b"]
    feed.publish(1)
    assert deliver([(4, 1, "w")], "") == 2
    assert sorted(map(tuple, view.read().collect())) == [
        (0, "x", None, 0), (1, "w", None, 1), (2, "old", None, 2), (3, "old", None, 3), (7, "z", None, 7)]
    published = latest_changes(feed.table.changes(), "id").where(F.col("c").isNotNull())
    assert [(r["id"], r["c"]) for r in published.collect()] == [(1, 1.5)]
    apply_batches(t1, spark.createDataFrame([(5, 2, "v", 1)], "batch_no int, id long, a string, d int"))
    assert t1.read().columns == ["id", "a", "c"]

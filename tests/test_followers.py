"""Stores that follow change feeds: stops in between, repeats far apart, and what is read again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from joinkeep.plans.feeds import land_changes
from joinkeep.plans.upserts import upsert_rows
from joinkeep.schemas import SIDE3, SIDE3_FEED
from joinkeep.streaming.counts import JoinCounts
from joinkeep.streaming.distinct import DistinctFeed
from joinkeep.streaming.publish import TopRows, ViewFeed
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable

T0 = dt.datetime(2026, 1, 1)


def test_counts_survive_a_stop_and_read_changes_once(spark, tmp_path, monkeypatch):
    tables = [KeyedTable.create(spark, f"{tmp_path}/{tag}", spark.range(10).selectExpr("id", f"id % 2 AS {tag}"), "id",
                                capture=True, width=4) for tag in "ab"]
    counts = JoinCounts.create(spark, f"{tmp_path}/counts", *tables, ["a", "b"])
    for table, tag in zip(tables, "ab"):
        upsert_rows(table, spark.createDataFrame([(1, 8), (30, 9)], f"id long, {tag} long"))
    monkeypatch.setattr(JoinCounts, "_count", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        counts.refresh()
    monkeypatch.undo()
    counts = JoinCounts(spark, counts.root)
    assert counts.refresh() == {"rows": [0, 0]}
    assert sorted(map(tuple, counts.read().collect())) == [(0, 0, 5), (1, 1, 4), (8, 8, 1), (9, 9, 1)]
    upsert_rows(tables[0], spark.createDataFrame([(1, 9)], "id long, a long"))
    assert counts.refresh() == {"rows": [2, 0]}
    assert sorted(map(tuple, counts.read().collect())) == [(0, 0, 5), (1, 1, 4), (9, 8, 1), (9, 9, 1)]


def test_repeats_drop_out_across_batches_and_restarts(spark, tmp_path):
    schema = "id long, value string, _change_type string, _commit_version long, _commit_timestamp timestamp"
    deliveries = [[(1, "a", "insert", 2), (1, "a", "insert", 2), (2, "b", "insert", 25)],
                  [(1, "c", "update_postimage", 26), (1, "a", "insert", 2)],
                  [(3, "late", "delete", 3), (2, "b", "insert", 25)]]
    stream = None
    for rows in deliveries:
        spark.createDataFrame([(*r, T0) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        feed = (DistinctFeed.create(stream, f"{tmp_path}/out", "id", versions_per_bucket=10) if rows is deliveries[0]
                else DistinctFeed(spark, f"{tmp_path}/out", ["id", "_commit_version", "_change_type"]))
        feed.follow(stream)
    want = [(1, "a", "insert", 2), (1, "c", "update_postimage", 26), (2, "b", "insert", 25), (3, "late", "delete", 3)]
    assert sorted(tuple(r)[:4] for r in feed.read().collect()) == want
    feed.apply(spark.read.schema(schema).parquet(f"{tmp_path}/in"), 0)
    assert feed.read().count() == len(want)


def test_top_rows_are_read_again_only_when_used_up(spark, tmp_path, monkeypatch):
    t1 = KeyedTable.create(spark, f"{tmp_path}/t1", spark.range(3), "id", capture=True)
    t3 = KeyedTable.create(spark, f"{tmp_path}/t3", spark.createDataFrame(
        [(r, r % 2, 3, r, "x") for r in range(20)], SIDE3), "row_id", capture=True)
    view = JoinView.create(spark, f"{tmp_path}/view", [Side(t1, "id"), Side(t3, "row_id")])
    feed = ViewFeed.create(view, f"{tmp_path}/feed")
    top = TopRows.create(feed, f"{tmp_path}/top", 2, "row_id", [F.col("batch3"), -F.col("row_id")], reserve=2)
    read = []
    read_buckets = KeyedTable.read_buckets

    def top_after(version, deleted, *rows):
        changes = [(r, r % 2, 3, r, "x", "delete", version, T0) for r in deleted]
        changes += [(r, i, 3, b, "x", "update_postimage", version, T0) for r, i, b in rows]
        land_changes(t3, spark.createDataFrame(changes, SIDE3_FEED))
        view.refresh(2)
        feed.publish(version)
        read.clear()
        monkeypatch.setattr(KeyedTable, "read_buckets", lambda self, b: read.append(self.root) or read_buckets(self, b))
        top.refresh()
        monkeypatch.undo()
        got = {}
        for r in top.read().orderBy("id", "place").collect():
            got.setdefault(r["id"], []).append(r["row_id"])
        return got, feed.table.root in read

    assert top_after(2, [18], (3, 1, 50)) == ({0: [16, 14], 1: [3, 19]}, False)
    assert top_after(3, [16], (19, 0, 15)) == ({0: [19, 14], 1: [3, 17]}, False)
    assert top_after(4, [14, 12]) == ({0: [19, 10], 1: [3, 17]}, True)

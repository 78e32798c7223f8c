"""Folding a change stream into a copy does not depend on how the stream is cut."""

import datetime as dt

from joinkeep.operators.changes import fold_changes
from joinkeep.plans.feeds import land_changes
from joinkeep.schemas import SIDE2, SIDE2_FEED
from joinkeep.streaming.fold import FoldedCopy
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable

T0 = dt.datetime(2026, 1, 1)


def _rows(changes):
    return [(i, 2, v, f"r{i}-{v}", None, t, v, T0 + dt.timedelta(seconds=v))
            for i, t, v in changes]


def test_fold_with_one_file_per_micro_batch(spark, tmp_path):
    base = spark.createDataFrame([(i, 2, 1, f"r{i}-1", None) for i in range(6)], SIDE2)
    t = KeyedTable.create(spark, str(tmp_path / "t"), base, "id", capture=True, width=3)
    # Newer versions are committed to the feed first; older ones arrive in later files.
    batches = [
        [(1, "delete", 9), (2, "update_postimage", 8), (2, "update_preimage", 8)],
        [(1, "update_postimage", 4), (1, "update_preimage", 4), (7, "insert", 5)],
        [(2, "update_postimage", 3), (2, "update_preimage", 3), (7, "delete", 6)],
        [(1, "insert", 10)],
    ]
    for i, b in enumerate(batches):
        spark.createDataFrame(_rows(b), SIDE2_FEED).coalesce(1).write.mode("append") \
            .parquet(t.changes_path)
    copy = FoldedCopy.create(spark, str(tmp_path / "copy"), base, "id", width=3)
    runs = copy.follow(t.change_stream(2, max_files=1))
    assert runs["batches"] == 4
    want = fold_changes(base, t.changes(), "id")
    assert sorted(tuple(r) for r in copy.read().collect()) == sorted(tuple(r) for r in want.collect())
    got = {r["id"]: r["batch2"] for r in copy.read().collect()}
    assert got[1] == 10 and got[2] == 8 and 7 not in got


def test_view_refresh_with_one_file_per_micro_batch(spark, tmp_path):
    left = spark.createDataFrame([(i, 1, 1, f"l{i}", None) for i in range(6)],
                                 "id long, table1 int, batch1 int, random1 string, note1 string")
    t1 = KeyedTable.create(spark, str(tmp_path / "t1"), left, "id", capture=True, width=3)
    base = spark.createDataFrame([(i, 2, 1, f"r{i}-1", None) for i in range(6)], SIDE2)
    t2 = KeyedTable.create(spark, str(tmp_path / "t2"), base, "id", capture=True, width=3)
    view = JoinView.create(spark, str(tmp_path / "v"), [Side(t1, "id"), Side(t2, "id")], "id")
    for b in ([(3, "delete", 7)], [(3, "update_postimage", 5), (4, "update_postimage", 5)]):
        land_changes(t2, spark.createDataFrame(_rows(b), SIDE2_FEED).coalesce(1))
    stats = view.refresh(2, max_files=1)
    assert stats["batches"] == 2
    got = {r["id"]: r["batch2"] for r in view.read().collect()}
    assert 3 not in got and got[4] == 5 and got[0] == 1


def test_a_batch_staged_before_a_crash_is_not_taken_for_a_new_one(spark, tmp_path, monkeypatch):
    base = spark.createDataFrame([(i, 2, 1, f"r{i}-1", None) for i in range(6)], SIDE2)
    copy = FoldedCopy.create(spark, str(tmp_path / "copy"), base, "id", width=3)
    monkeypatch.setattr(copy, "_publish", lambda stage: None)
    copy.apply(spark.createDataFrame(_rows([(1, "update_postimage", 4)]), SIDE2_FEED), 0)
    again = FoldedCopy(spark, copy.root)
    again.apply(spark.createDataFrame(_rows([(9, "insert", 5)]), SIDE2_FEED), 0)
    got = {r["id"]: r["batch2"] for r in again.read().collect()}
    assert got[1] == 4 and got[9] == 5


def test_landing_opens_the_log_only_for_late_rows(spark, tmp_path, monkeypatch):
    base = spark.createDataFrame([(i, 2, 1, f"r{i}-1", None) for i in range(6)], SIDE2)
    table = KeyedTable.create(spark, str(tmp_path / "t"), base, "id", capture=True, width=3)
    read_from = []
    changes = KeyedTable.changes
    monkeypatch.setattr(KeyedTable, "changes", lambda self, v=None: read_from.append(v) or changes(self, v))
    for version in (3, 4, 6):
        land_changes(table, spark.createDataFrame(_rows([(1, "update_postimage", version)]), SIDE2_FEED))
    assert read_from == []
    land_changes(table, spark.createDataFrame(_rows([(1, "update_postimage", 5)]), SIDE2_FEED))
    assert set(read_from) == {5}
    assert {r["id"]: r["batch2"] for r in table.read().collect()}[1] == 6

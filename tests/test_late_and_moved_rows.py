"""Late deliveries, repaired batches, retries and moved join keys must not lose or leave rows."""

import datetime as dt
import random

import pytest

from joinkeep.operators.joins import join_sides
from joinkeep.plans.feeds import land_changes
from joinkeep.plans.upserts import apply_batches, quarantine, upsert_rows
from joinkeep.schemas import SIDE1, SIDE1_BATCHES, SIDE2, SIDE2_FEED, SIDE3, SIDE3_FEED
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable

T0 = dt.datetime(2026, 1, 1)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def side1(spark, path, ids=range(4), width=3):
    rows = spark.createDataFrame([(i, 1, 1, "first", None) for i in ids], SIDE1)
    return KeyedTable.create(spark, str(path), rows, "id", capture=True, width=width)


def batch(spark, *rows):
    return spark.createDataFrame([(n, i, tag, str(n), f"batch {n}", None) for n, i, tag in rows], SIDE1_BATCHES)


def test_late_changes_are_logged_and_never_overwrite_newer_ones(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "t"), spark.createDataFrame([(1, 2, 1, "x", None)], SIDE2),
                              "id", capture=True)
    feed = lambda *rows: spark.createDataFrame(
        [(i, 2, v, "x", None, kind, v, T0) for i, kind, v in rows], SIDE2_FEED)
    land_changes(table, feed((1, "update_postimage", 10)))
    late = feed((1, "update_postimage", 5), (2, "insert", 5), (1, "update_postimage", 10))
    assert land_changes(table, late) == {"first": 5, "last": 5}
    assert {r.id: r.batch2 for r in table.read().collect()} == {1: 10, 2: 5}
    assert sorted(r._commit_version for r in table.changes().collect()) == [5, 5, 10]
    assert land_changes(table, late) == {"first": None, "last": None}


def test_a_repaired_batch_is_applied_below_later_ones(spark, tmp_path):
    table = side1(spark, tmp_path / "t")
    assert quarantine(table).count() == 0
    first = batch(spark, (2, 0, "1"), (2, 1, "no number"), (3, 1, "1"))
    assert apply_batches(table, first) == {"accepted": [3], "rejected": [2]}
    assert quarantine(table).count() == 2
    worse = batch(spark, (2, 0, "still none"))
    assert apply_batches(table, worse) == {"accepted": [], "rejected": [2]}
    repaired = batch(spark, (2, 0, "1"), (2, 1, "1"), (3, 1, "1"))
    assert apply_batches(table, repaired) == {"accepted": [2], "rejected": []}
    assert {r.id: r.batch1 for r in table.read().collect()} == {0: 2, 1: 3, 2: 1, 3: 1}
    assert quarantine(table).count() == 0
    assert apply_batches(table, repaired) == {"accepted": [], "rejected": []}


def test_a_batch_that_arrives_before_the_retry_keeps_inserts_inserts(spark, tmp_path, monkeypatch):
    table = side1(spark, tmp_path / "t")

    def crash(*args):
        raise RuntimeError("made-up crash between the bucket overwrite and the feed append")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(KeyedTable, "publish_changes", crash)
        apply_batches(table, batch(spark, (2, 9, "1")))
    table = KeyedTable(spark, table.root)
    assert apply_batches(table, batch(spark, (2, 9, "1"), (3, 8, "1")))["accepted"] == [2, 3]
    assert sorted((r.id, r._change_type) for r in table.changes().collect()) == [(8, "insert"), (9, "insert")]


def test_text_keys_and_plain_upserts(spark, tmp_path):
    frame = lambda name, *rows: spark.createDataFrame(rows, f"code string, {name} int")
    left = KeyedTable.create(spark, str(tmp_path / "l"), frame("a", ("x", 1), ("y", 1), ("é", 1)), "code",
                             capture=True, rows_per_bucket=1)
    right = KeyedTable.create(spark, str(tmp_path / "r"), frame("b", ("x", 1), ("z", 1)), "code",
                              capture=True, rows_per_bucket=1)
    view = JoinView.create(spark, str(tmp_path / "v"), [Side(left, "code"), Side(right, "code")], "code")
    assert upsert_rows(left, frame("a", ("x", 2), ("z", 2))) == 2
    view.refresh(1)
    assert sorted(map(tuple, view.read().collect())) == [("x", 2, 1), ("z", 2, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_rows_that_move_between_refreshes_leave_no_stale_pairs(spark, tmp_path, seed):
    rnd = random.Random(seed)
    one = side1(spark, tmp_path / "1", range(12))
    now = {100 + i: rnd.randrange(12) for i in range(8)}
    many = KeyedTable.create(spark, str(tmp_path / "3"), spark.createDataFrame(
        [(r, i, 3, 1, "x") for r, i in now.items()], SIDE3), "row_id", capture=True, width=3)
    view = JoinView.create(spark, str(tmp_path / "v"), [Side(one, "id"), Side(many, "row_id")], "id")
    for version in (2, 3):
        changes = []
        for r in rnd.sample(sorted(now), min(6, len(now))):
            kind = rnd.choice(["update_postimage", "update_postimage", "delete"])
            i = now.pop(r) if kind == "delete" else rnd.choice([None, *range(12)])
            if kind != "delete":
                now[r] = i
            changes.append((r, i, 3, version, "x", kind, version, T0))
        land_changes(many, spark.createDataFrame(changes, SIDE3_FEED))
        apply_batches(one, batch(spark, *((version, i, "1") for i in range(14))))
        view.refresh(1)
    view.refresh(2)
    assert rows_of(view.read()) == rows_of(join_sides([one.read(), many.read()], "id", ["id", "row_id"]))


def test_a_rebuilt_view_reads_only_later_changes(spark, tmp_path):
    one, two = side1(spark, tmp_path / "1"), KeyedTable.create(
        spark, str(tmp_path / "2"), spark.createDataFrame([(i, 2, 1, "x", None) for i in range(9)], SIDE2), "id")
    view = JoinView.create(spark, str(tmp_path / "v"), [Side(one, "id"), Side(two, "id")], "id")
    apply_batches(one, batch(spark, (2, 5, "1")))
    view.rebuild()
    assert view.refresh(1)["rows"] == 0
    apply_batches(one, batch(spark, (3, 6, "1")))
    assert view.refresh(1)["rows"] == 1
    assert rows_of(view.read()) == rows_of(join_sides([one.read(), two.read()], "id", ["id", "id"]))

"""Choosing the latest change per key, folding feeds and capturing upsert changes."""

import datetime as dt

from joinkeep.operators.changes import after_images, fold_changes, latest_changes
from joinkeep.operators.merge import capture_changes, replay_batches, upsert
from joinkeep.schemas import SIDE1, SIDE2, SIDE2_FEED

T0 = dt.datetime(2026, 1, 1)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(i, 2, b, r, None, t, v, T0 + dt.timedelta(seconds=v)) for i, b, r, t, v in rows],
        SIDE2_FEED)


def test_latest_change_ignores_arrival_order(spark):
    rows = [(1, 5, "e", "update_postimage", 5), (1, 3, "c", "update_postimage", 3),
            (1, 4, "d", "delete", 9), (1, 3, "c", "update_preimage", 9),
            (2, 2, "b", "insert", 2), (2, 2, "b", "insert", 2)]
    got = {r["id"]: (r["random2"], r["_change_type"], r["_commit_version"])
           for r in latest_changes(_feed(spark, rows), "id").collect()}
    assert got == {1: ("d", "delete", 9), 2: ("b", "insert", 2)}
    with_pre = {r["id"]: r["_change_type"] for r in
                latest_changes(_feed(spark, [(3, 1, "a", "update_preimage", 4),
                                             (3, 1, "b", "update_postimage", 4)]),
                               "id", include_preimages=True).collect()}
    assert with_pre == {3: "update_postimage"}


def test_fold_deletes_and_reinserts(spark):
    base = spark.createDataFrame([(1, 2, 1, "a", None), (2, 2, 1, "b", None),
                                  (3, 2, 1, "c", None)], SIDE2)
    feed = _feed(spark, [(1, 1, "a", "delete", 2), (1, 3, "a2", "insert", 3),
                         (2, 1, "b", "delete", 4), (4, 2, "d", "insert", 2)])
    got = sorted((r["id"], r["random2"]) for r in fold_changes(base, feed, "id").collect())
    assert got == [(1, "a2"), (3, "c"), (4, "d")]


def test_after_images_keep_deletes(spark):
    feed = _feed(spark, [(1, 1, "a", "update_preimage", 2), (1, 2, "b", "update_postimage", 2),
                         (2, 1, "x", "delete", 3)])
    out = after_images(feed)
    assert out.columns == SIDE2.fieldNames()
    assert sorted(r["random2"] for r in out.collect()) == ["b", "x"]


def _side1(spark, rows):
    return spark.createDataFrame(rows, SIDE1)


def test_capture_changes_for_ordered_batches(spark):
    prior = _side1(spark, [(1, 1, 1, "a", None), (2, 1, 1, "b", "n")])
    batches = spark.createDataFrame(
        [(2, 1, 1, 2, "a", None), (2, 3, 1, 2, "c", None),      # identical values still update
         (3, 3, 1, 3, "c3", None), (4, 1, 1, 4, "a4", "x")],
        "batch_no int, id long, table1 int, batch1 int, random1 string, note1 string")
    ch = capture_changes(prior, batches, "id", "batch_no", commit_time=T0)
    got = sorted((r["id"], r["_commit_version"], r["_change_type"], r["batch1"])
                 for r in ch.collect())
    assert got == [
        (1, 2, "update_postimage", 2), (1, 2, "update_preimage", 1),
        (1, 4, "update_postimage", 4), (1, 4, "update_preimage", 2),
        (3, 2, "insert", 2), (3, 3, "update_postimage", 3), (3, 3, "update_preimage", 2),
    ]
    final = sorted((r["id"], r["batch1"]) for r in
                   replay_batches(prior, batches, "id", "batch_no").collect())
    assert final == [(1, 4), (2, 1), (3, 3)]


def test_upsert_replaces_every_column(spark):
    target = _side1(spark, [(1, 1, 1, "a", "keep?"), (2, 1, 1, "b", None)])
    source = _side1(spark, [(1, 1, 2, "A", None), (9, 1, 2, "z", None)])
    got = sorted(tuple(r) for r in upsert(target, source, "id").collect())
    assert got == [(1, 1, 2, "A", None), (2, 1, 1, "b", None), (9, 1, 2, "z", None)]


def test_upsert_refuses_repeated_or_null_source_keys(spark):
    import pytest
    from joinkeep.operators.merge import DuplicateSourceKeys
    target = _side1(spark, [(1, 1, 1, "a", None)])
    for rows in ([(2, 1, 2, "x", None), (2, 1, 2, "y", None)], [(None, 1, 2, "z", None)]):
        with pytest.raises(DuplicateSourceKeys):
            upsert(target, _side1(spark, rows), "id", check=True)
    assert upsert(target, _side1(spark, [(2, 1, 2, "x", None)]), "id", check=True).count() == 2

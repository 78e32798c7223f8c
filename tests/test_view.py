"""The stored join kept current from change feeds, on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from joinkeep import fs
from joinkeep.operators.joins import DuplicatePayloadColumn, join_sides
from joinkeep.plans.feeds import land_changes
from joinkeep.plans.upserts import apply_batches
from joinkeep.schemas import SIDE1, SIDE1_BATCHES, SIDE2, SIDE2_FEED, SIDE3, SIDE3_FEED
from joinkeep.streaming.refresh import BadSide, JoinView, Side
from joinkeep.tables import BadKeys, KeyExists, KeyedTable

T0 = dt.datetime(2026, 1, 1)
EXTRA = {"score": 0.5, "tags": ["A", "a ", "Å"]}


def s1(i, b=1, r=None, note=None):
    return (i, 1, b, r or f"r1-{i}-{b}", note)


def s2(i, b=1, r=None, extra=None):
    return (i, 2, b, r or f"r2-{i}-{b}", extra)


def feed2(rows):
    """Rows (id, batch2, change type, version) as side-2 change rows."""
    return [(i, 2, b, f"r2-{i}-{b}", None, t, v, T0 + dt.timedelta(seconds=v))
            for i, b, t, v in rows]


def rows_of(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def recompute(t1, t2):
    return join_sides([t1.read(), t2.read()], "id", ["id", "id"])


@pytest.fixture
def pair(spark, tmp_path):
    # Keys spread over several buckets (width 10) so that bucket rewrites are exercised.
    t1 = KeyedTable.create(spark, str(tmp_path / "t1"),
                           spark.createDataFrame([s1(i) for i in range(0, 40)], SIDE1), "id",
                           capture=True, width=10)
    t2 = KeyedTable.create(spark, str(tmp_path / "t2"),
                           spark.createDataFrame([s2(i, extra=EXTRA if i % 3 else None)
                                                  for i in range(5, 45)], SIDE2), "id",
                           capture=True, width=10)
    view = JoinView.create(spark, str(tmp_path / "view"), [Side(t1, "id"), Side(t2, "id")], "id")
    return t1, t2, view


def test_full_load_join_and_refusals(spark, pair, tmp_path):
    t1, t2, view = pair
    assert rows_of(view.read()) == rows_of(recompute(t1, t2))
    assert view.read().count() == 35
    with pytest.raises(KeyExists):
        KeyedTable.create(spark, t1.root, t1.read(), "id")
    dup = spark.createDataFrame([s1(1), s1(1, r="other")], SIDE1)
    with pytest.raises(BadKeys):
        KeyedTable.create(spark, str(tmp_path / "dup"), dup, "id")
    with pytest.raises(BadSide):
        view.refresh(3)


def test_refresh_side2_deletes_and_late_rows(spark, pair):
    t1, t2, view = pair
    # id 6 is deleted, 7 updated twice (the older row arrives last), 50 inserted
    # without partner, 8 deleted and inserted again.
    f = spark.createDataFrame(feed2([
        (6, 1, "delete", 2), (7, 3, "update_postimage", 3), (7, 1, "update_preimage", 2),
        (7, 2, "update_postimage", 2), (50, 2, "insert", 2), (8, 1, "delete", 2),
        (8, 4, "insert", 4), (7, 2, "update_preimage", 3)]), SIDE2_FEED)
    land_changes(t2, f)
    stats = view.refresh(2)
    assert stats["batches"] == 1 and stats["rows"] == 8
    got = {r["id"]: r["batch2"] for r in view.read().collect()}
    assert 6 not in got and got[7] == 3 and got[8] == 4 and 50 not in got
    assert rows_of(view.read()) == rows_of(recompute(t1, t2))
    idle = view.refresh(2)
    assert idle == {"batches": 0, "rows": 0}


def test_older_change_in_later_micro_batch_changes_nothing(spark, pair):
    t1, t2, view = pair
    land_changes(t2, spark.createDataFrame(feed2([(9, 1, "delete", 5)]), SIDE2_FEED))
    view.refresh(2)
    # A late delivery of an older after-image for id 9, appended to the feed.
    late = spark.createDataFrame(feed2([(9, 3, "update_postimage", 4)]), SIDE2_FEED)
    late.write.mode("append").parquet(t2.changes_path)
    view.refresh(2)
    assert 9 not in {r["id"] for r in view.read().collect()}


def test_both_sides_change_either_order(spark, tmp_path):
    results = []
    for order in ((1, 2), (2, 1)):
        root = tmp_path / f"o{order[0]}"
        t1 = KeyedTable.create(spark, str(root / "t1"),
                               spark.createDataFrame([s1(i) for i in range(10)], SIDE1), "id",
                               capture=True, width=4)
        t2 = KeyedTable.create(spark, str(root / "t2"),
                               spark.createDataFrame([s2(i) for i in range(3, 13)], SIDE2), "id",
                               capture=True, width=4)
        view = JoinView.create(spark, str(root / "v"), [Side(t1, "id"), Side(t2, "id")], "id")
        batches = spark.createDataFrame(
            [(2, 1, "1", "2", "x", None), (2, 11, "1", "2", "y", None),
             (3, 11, "1", "3", "z", "n"), (4, 20, "1", "4", "w", None)], SIDE1_BATCHES)
        apply_batches(t1, batches)
        land_changes(t2, spark.createDataFrame(feed2([
            (3, 1, "delete", 2), (11, 5, "update_postimage", 2), (11, 1, "update_preimage", 2),
            (20, 2, "insert", 3)]), SIDE2_FEED))
        for k in order:
            view.refresh(k)
        assert rows_of(view.read()) == rows_of(recompute(t1, t2))
        results.append(rows_of(view.read()))
    assert results[0] == results[1]


def test_untouched_buckets_keep_their_files(spark, pair):
    t1, t2, view = pair
    before = set(fs.data_files(spark, view.data.data_path))
    land_changes(t2, spark.createDataFrame(feed2([(12, 7, "update_postimage", 2),
                                                  (12, 1, "update_preimage", 2)]), SIDE2_FEED))
    view.refresh(2)
    after = set(fs.data_files(spark, view.data.data_path))
    kept = {f for f in before if "_bucket=1/" not in f}
    assert kept <= after
    assert {f for f in before if "_bucket=1/" in f}.isdisjoint(after)


def test_replayed_micro_batch_gives_same_table(spark, pair):
    t1, t2, view = pair
    land_changes(t2, spark.createDataFrame(feed2([(6, 1, "delete", 2), (44, 9, "insert", 3)]),
                                           SIDE2_FEED))

    class Boom(RuntimeError):
        pass

    def fail(batch_id):
        raise Boom("made-up failure after the write, before the checkpoint")

    with pytest.raises(Exception):
        view.refresh(2, on_written=fail)
    view.refresh(2)
    assert rows_of(view.read()) == rows_of(recompute(t1, t2))


def test_payloads_and_side_checks(spark, tmp_path):
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([(1, "y")], "id long, v string")
    with pytest.raises(DuplicatePayloadColumn):
        join_sides([a, b], "id")
    m = spark.createDataFrame([(1, {"k": [1, 2]}, None)],
                              "id long, m map<string,array<int>>, s struct<x:int>")
    t = KeyedTable.create(spark, str(tmp_path / "m"), m, "id", width=5)
    assert t.read().collect()[0]["m"] == {"k": [1, 2]}


def test_many_to_one_side_moves_and_null_keys(spark, tmp_path):
    t1 = KeyedTable.create(spark, str(tmp_path / "t1"),
                           spark.createDataFrame([s1(i) for i in range(6)], SIDE1), "id",
                           capture=True, width=3)
    rows3 = [(100 + i, i % 3, 3, 1, f"r3-{i}") for i in range(9)] + [(200, None, 3, 1, "n")]
    t3 = KeyedTable.create(spark, str(tmp_path / "t3"), spark.createDataFrame(rows3, SIDE3),
                           "row_id", capture=True, width=4)
    view = JoinView.create(spark, str(tmp_path / "v"), [Side(t1, "id"), Side(t3, "row_id")], "id")
    assert view.read().columns[:2] == ["row_id", "id"]
    f3 = [(100, 0, "update_preimage", 2), (100, 5, "update_postimage", 2),
          (101, 1, "update_preimage", 3), (101, None, "update_postimage", 3),
          (200, None, "update_preimage", 4), (200, 2, "update_postimage", 4),
          (102, 2, "delete", 5), (300, 4, "insert", 5)]
    land_changes(t3, spark.createDataFrame(
        [(r, i, 3, v, f"r3-{r}-{v}", t, v, T0) for r, i, t, v in f3], SIDE3_FEED))
    batches = spark.createDataFrame([(2, 0, "1", "2", "new", None), (2, 4, "1", "2", "n4", None)],
                                    SIDE1_BATCHES)
    apply_batches(t1, batches)
    view.refresh(2)
    view.refresh(1)
    want = join_sides([t1.read(), t3.read()], "id", ["id", "row_id"])
    assert rows_of(view.read()) == rows_of(want)
    got = {r["row_id"]: (r["id"], r["batch1"]) for r in view.read().collect()}
    assert got[100] == (5, 1) and 101 not in got and got[200] == (2, 1)
    assert got[103] == (0, 2) and got[300] == (4, 2) and 102 not in got


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1)])
def test_three_sides_with_concurrent_changes(spark, tmp_path, order):
    t1 = KeyedTable.create(spark, str(tmp_path / "t1"),
                           spark.createDataFrame([s1(i) for i in range(8)], SIDE1), "id",
                           capture=True, width=3)
    t2 = KeyedTable.create(spark, str(tmp_path / "t2"),
                           spark.createDataFrame([s2(i) for i in range(1, 10)], SIDE2), "id",
                           capture=True, width=3)
    rows3 = [(100 + i, i % 9, 3, 1, f"r3-{i}") for i in range(18)]
    t3 = KeyedTable.create(spark, str(tmp_path / "t3"), spark.createDataFrame(rows3, SIDE3),
                           "row_id", capture=True, width=5)
    sides = [Side(t1, "id"), Side(t2, "id"), Side(t3, "row_id")]
    view = JoinView.create(spark, str(tmp_path / "v"), sides, "id")
    # Side 1 updates keys already in the view (2, 3), inserts 8 (no partners yet)
    # and 9 (partners on both other sides).
    apply_batches(t1, spark.createDataFrame(
        [(2, 2, "1", "2", "u2", None), (2, 3, "1", "2", "u3", None),
         (2, 8, "1", "2", "i8", None), (2, 9, "1", "2", "i9", None)], SIDE1_BATCHES))
    land_changes(t2, spark.createDataFrame(feed2([
        (3, 1, "update_preimage", 2), (3, 4, "update_postimage", 2), (2, 1, "delete", 3),
        (8, 5, "insert", 3)]), SIDE2_FEED))
    f3 = [(101, 1, "update_preimage", 2), (101, 9, "update_postimage", 2),
          (200, 8, "insert", 3), (103, 3, "delete", 4)]
    land_changes(t3, spark.createDataFrame(
        [(r, i, 3, v, f"r3-{r}-{v}", t, v, T0) for r, i, t, v in f3], SIDE3_FEED))
    for k in order:
        view.refresh(k)
    want = join_sides([t1.read(), t2.read(), t3.read()], "id", ["id", "id", "row_id"])
    assert rows_of(view.read()) == rows_of(want)
    got = {r["row_id"]: (r["id"], r["random1"], r["batch2"]) for r in view.read().collect()}
    assert got[101] == (9, "i9", 1) and got[200] == (8, "i8", 5)
    assert got[112] == (3, "u3", 4) and 103 not in got and 102 not in got


def test_refresh_log_records_each_micro_batch(spark, pair):
    t1, t2, view = pair
    land_changes(t2, spark.createDataFrame(feed2([(6, 1, "delete", 2)]), SIDE2_FEED))
    view.refresh(2)
    view.refresh(2)
    log = view.refresh_log().collect()
    assert [(r["side"], r["batch_id"], r["rows_read"], r["buckets"]) for r in log] == [(2, 0, 1, [0])]

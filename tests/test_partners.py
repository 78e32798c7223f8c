"""The partner index reads only touched buckets, and a compacted view still finds old places."""

import datetime as dt
import random

import pytest

from joinkeep.operators.joins import join_sides
from joinkeep.operators.reports import multiset_difference_counts
from joinkeep.plans.feeds import land_changes
from joinkeep.plans.upserts import upsert_rows
from joinkeep.schemas import SIDE3, SIDE3_FEED
from joinkeep.streaming.partners import PartnerIndex
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable

T0 = dt.datetime(2026, 1, 1)


def _view(spark, folder, rows):
    left = spark.range(20).selectExpr("id", "id * 10 AS value")
    t1 = KeyedTable.create(spark, f"{folder}/t1", left, "id", capture=True, width=5)
    t3 = KeyedTable.create(spark, f"{folder}/t3", spark.createDataFrame(
        [(r, i, 3, 1, "x") for r, i in rows.items()], SIDE3), "row_id", capture=True, width=10)
    return t1, t3, JoinView.create(spark, f"{folder}/view", [Side(t1, "id"), Side(t3, "row_id")])


def _same_as_join(view, t1, t3):
    r = multiset_difference_counts(view.read(), join_sides([t1.read(), t3.read()], "id", ["id", "row_id"])).first()
    return (r["missing"], r["extra"]) == (0, 0)


def test_one_changed_id_reads_only_its_partners_buckets(spark, tmp_path, monkeypatch):
    t1, t3, view = _view(spark, tmp_path, {r: r % 50 // 5 for r in range(100)})
    PartnerIndex.of(t3, "id")
    upsert_rows(t1, spark.createDataFrame([(2, 7)], "id long, value long"))
    side3 = view.sides[1].table
    read, whole = [], []
    read_buckets = KeyedTable.read_buckets
    monkeypatch.setattr(KeyedTable, "read_buckets", lambda self, b: read.append((self.root, sorted(b))) or read_buckets(self, b))
    monkeypatch.setattr(KeyedTable, "read", lambda self, *a, **k: whole.append(self.root))
    view.refresh(1)
    monkeypatch.undo()
    assert [b for root, b in read if root == side3.root] == [[1, 6]] and not whole
    assert _same_as_join(view, t1, t3)


@pytest.mark.parametrize("seed", [1])
def test_index_and_compacted_view_follow_a_random_history(spark, tmp_path, seed):
    """Some updates and deletes come without their before-image, as a careless source sends them."""
    rnd = random.Random(seed)
    now = {r: rnd.choice([None, *range(25)]) for r in range(60)}
    t1, t3, view = _view(spark, tmp_path, now)
    index, version = PartnerIndex.of(t3, "id"), 1
    for round_no in range(3):
        feed = []
        for _ in range(3):
            version += 1
            for r in rnd.sample(range(70), 6):
                if r in now and rnd.random() < 0.3:
                    feed.append((r, now.pop(r), "delete", version))
                    continue
                if r in now and rnd.random() < 0.5:
                    feed.append((r, now[r], "update_preimage", version))
                kind = "update_postimage" if r in now else "insert"
                now[r] = rnd.choice([None, *range(25)])
                feed.append((r, now[r], kind, version))
        land_changes(t3, spark.createDataFrame(
            [(r, i, 3, v, "x", kind, v, T0 + dt.timedelta(seconds=v)) for r, i, kind, v in feed], SIDE3_FEED))
        upsert_rows(t1, spark.createDataFrame([(rnd.randrange(25), version)], "id long, value long"))
        if round_no == 1:
            view.refresh(1)
        view.refresh(2)
        view.refresh(1)
        index.refresh()
        counts = view.compact_keys()
        assert counts[2]["before"] > 0 and counts[2]["after"] == 0
        assert _same_as_join(view, t1, t3)
        want = {}
        for r, i in now.items():
            if i is not None:
                want[i, r // 10] = want.get((i, r // 10), 0) + 1
        assert {(e["id"], e["bucket"]): e["partner_rows"] for e in index.read().collect()} == want


def test_pending_changes_keep_their_keys(spark, tmp_path):
    t1, t3, view = _view(spark, tmp_path, {r: r % 7 for r in range(30)})
    land_changes(t3, spark.createDataFrame([(4, 12, 3, 5, "y", "update_postimage", 5, T0)], SIDE3_FEED))
    assert view.compact_keys() == {2: {"before": 30, "after": 1}}
    view = JoinView(spark, view.root)
    view.refresh(2)
    assert _same_as_join(view, t1, t3)


def test_index_names_finer_buckets_than_the_table_has_folders(spark, tmp_path, monkeypatch):
    t1 = KeyedTable.create(spark, f"{tmp_path}/t1", spark.range(20).selectExpr("id", "id * 10 AS value"), "id", capture=True)
    t3 = KeyedTable.create(spark, f"{tmp_path}/t3", spark.createDataFrame(
        [(r, r % 50 // 5, 3, 1, "x") for r in range(100)], SIDE3), "row_id", capture=True, width_step=10)
    view = JoinView.create(spark, f"{tmp_path}/view", [Side(t1, "id"), Side(t3, "row_id")])
    index = PartnerIndex.of(t3, "id", 10)
    assert len(t3.stored_buckets()) == len(index.by_bucket.stored_buckets()) == 1
    land_changes(t3, spark.createDataFrame([(14, 9, 3, 5, "y", "update_postimage", 5, T0)], SIDE3_FEED))
    index.refresh()
    upsert_rows(t1, spark.createDataFrame([(2, 7)], "id long, value long"))
    partners = PartnerIndex.partners_of
    read = []
    monkeypatch.setattr(PartnerIndex, "partners_of", lambda self, keys: read.append(partners(self, keys)) or read[-1])
    view.refresh(1)
    view.refresh(2)
    assert {r["row_id"] // 10 for r in read[0].collect()} == {1, 6}
    assert {(e["id"], e["bucket"]): e["partner_rows"] for e in index.read().where("id IN (2, 9)").collect()} == {
        (2, 1): 4, (2, 6): 5, (9, 1): 1, (9, 4): 5, (9, 9): 5}
    assert _same_as_join(view, t1, t3)

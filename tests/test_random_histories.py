"""Random change histories on both sides, refreshed incrementally, equal a full recompute."""

import datetime as dt
import random

import pytest

from joinkeep.operators.joins import join_sides
from joinkeep.operators.reports import multiset_difference_counts
from joinkeep.plans.feeds import land_changes
from joinkeep.plans.upserts import apply_batches
from joinkeep.schemas import SIDE1, SIDE1_BATCHES, SIDE2, SIDE2_FEED
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable


def _history(seed):
    rnd = random.Random(seed)
    keys = list(range(30))
    side1 = sorted(rnd.sample(keys, 20))
    side2 = {k: 1 for k in rnd.sample(keys, 20)}
    batches, feed, version = [], [], 1
    for b in range(2, 8):
        for k in rnd.sample(keys, 5):
            batches.append((b, k, "1", str(b), f"s1-{k}-{b}", None))
        version += 1
        for k in rnd.sample(keys, 6):
            if k in side2 and rnd.random() < 0.3:
                feed.append((k, 2, side2.pop(k), "x", None, "delete", version))
            elif k in side2:
                feed.append((k, 2, side2[k], "x", None, "update_preimage", version))
                side2[k] = version
                feed.append((k, 2, version, "x", None, "update_postimage", version))
            else:
                side2[k] = version
                feed.append((k, 2, version, "x", None, "insert", version))
    rnd.shuffle(feed)
    return side1, batches, feed


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_history_matches_recompute(spark, tmp_path, seed):
    side1, batches, feed = _history(seed)
    t0 = dt.datetime(2026, 1, 1)
    t1 = KeyedTable.create(spark, str(tmp_path / "t1"),
                           spark.createDataFrame([(k, 1, 1, f"s1-{k}", None) for k in side1],
                                                 SIDE1), "id", capture=True, width=7)
    t2 = KeyedTable.create(spark, str(tmp_path / "t2"),
                           spark.createDataFrame([(k, 2, 1, "x", None) for k in range(0, 30, 2)],
                                                 SIDE2), "id", capture=True, width=7)
    view = JoinView.create(spark, str(tmp_path / "v"), [Side(t1, "id"), Side(t2, "id")], "id")
    fdf = spark.createDataFrame([r + (t0 + dt.timedelta(seconds=r[-1]),) for r in feed], SIDE2_FEED)
    bdf = spark.createDataFrame(batches, SIDE1_BATCHES)
    apply_batches(t1, bdf, up_to=4)
    land_changes(t2, fdf, up_to=4)
    view.refresh(2 if seed % 2 else 1)
    view.refresh(1 if seed % 2 else 2)
    apply_batches(t1, bdf)
    land_changes(t2, fdf)
    view.refresh(1)
    view.refresh(2)
    want = join_sides([t1.read(), t2.read()], "id", ["id", "id"])
    r = multiset_difference_counts(view.read(), want).first()
    assert (r["missing"], r["extra"]) == (0, 0) and r["view_rows"] == r["recompute_rows"]

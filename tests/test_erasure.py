"""Ids that are erased from tables, change logs and joins."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from joinkeep.plans import recompute_sql as s
from joinkeep.plans import upkeep as u
from joinkeep.plans.erasure import without_keys
from joinkeep.plans.feeds import land_changes
from joinkeep.schemas import SIDE3, SIDE3_FEED
from joinkeep.session import storage_root
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable

T0 = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_erased_rows_match_a_recompute_and_the_old_stores_are_gone(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(u.erase_deleted_ids(spark, folder), folder, s.ERASED_ROWS_BY_STORE)
    assert not list(Path(storage_root(spark).removeprefix("file:")).glob("joinkeep/before-erasure-*"))


def test_no_file_and_no_later_delivery_holds_an_erased_id(spark, tmp_path):
    loaded = spark.createDataFrame([(r, r % 3, 3, 1, f"old{r}") for r in range(6)] + [(6, None, 3, 1, None)], SIDE3)
    t1 = KeyedTable.create(spark, f"{tmp_path}/t1", spark.range(4), "id", capture=True)
    t3 = KeyedTable.create(spark, f"{tmp_path}/t3", loaded, "row_id", capture=True, width=2)
    feed = spark.createDataFrame([
        (0, 0, 3, 1, "old0", "update_preimage", 5, T0), (0, 1, 3, 5, "moved", "update_postimage", 5, T0),
        (1, 1, 3, 1, "old1", "update_preimage", 6, T0), (1, 2, 3, 6, "left", "update_postimage", 6, T0),
        (9, None, 3, 6, "new", "insert", 6, T0)], SIDE3_FEED)
    land_changes(t3, feed)
    erased = spark.createDataFrame([(1,)], "id long")
    kept1, kept3 = (without_keys(t, erased, f"{tmp_path}/new/{k}") for k, t in enumerate((t1, t3)))
    view = JoinView.create(spark, f"{tmp_path}/new/view", [Side(kept1, "id"), Side(kept3, "row_id")])

    def rows():
        return sorted((r["row_id"], r["id"]) for r in view.read().collect())

    assert sorted(r["row_id"] for r in kept3.read().collect()) == [1, 2, 3, 5, 6, 9]
    assert sorted((r["row_id"], r["_change_type"]) for r in kept3.changes().collect()) == [
        (0, "update_preimage"), (1, "update_postimage"), (9, "insert")]
    assert kept3.history().count() == t3.history().count()
    assert rows() == [(1, 2), (2, 2), (3, 0), (5, 2)]

    land_changes(kept3, feed.unionByName(spark.createDataFrame([(7, 0, 3, 7, "later", "insert", 7, T0)], SIDE3_FEED)))
    view.refresh(2)
    assert rows() == [(1, 2), (2, 2), (3, 0), (5, 2), (7, 0)]
    files = [f for f in (tmp_path / "new").rglob("*.parquet") if f.is_file()]
    held = [i for f in files for c in ("id", "_on") if c in pq.ParquetFile(f).schema_arrow.names
            for i in pq.ParquetFile(f).read(columns=[c])[c].to_pylist()]
    assert held and 1 not in held

    again = without_keys(kept3, erased, f"{tmp_path}/again")
    assert again.read().count() == kept3.read().count() and again.changes().count() == kept3.changes().count()


def test_records_of_many_commits_are_written_by_several_tasks(spark, tmp_path):
    feed = spark.range(2, 402).selectExpr("id AS row_id", "id % 7 AS id", "3 AS table3", "id AS batch3", "'x' AS random3",
                                          "'insert' AS _change_type", "id AS _commit_version",
                                          "timestamp'2026-01-01 00:00:00' AS _commit_timestamp")
    feed = feed.select(*[F.col(f.name).cast(f.dataType) for f in SIDE3_FEED.fields])
    table = KeyedTable.create(spark, f"{tmp_path}/t", spark.createDataFrame([(1, 1, 3, 1, "x")], SIDE3), "row_id", capture=True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        land_changes(table, feed)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(table.history_path).glob("v000000000002-*"))) > 1
    assert table.history().where("operation = 'CDC'").count() == 400

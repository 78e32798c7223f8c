"""Commit logs, second replays and upserts by text key."""

import pytest
from conftest import rows_of, sql_rows

from joinkeep.plans import recompute_sql as s
from joinkeep.plans import upkeep as u
from joinkeep.streaming.refresh import BadSide, JoinView, Side
from joinkeep.tables import KeyedTable


def test_the_commit_log_names_the_switch(spark, sf001):
    log = [r.asDict() for r in u.side1_history_with_switch(spark, sf001).orderBy("commit_no").collect()]
    assert [r["commit_no"] for r in log] == list(range(1, len(log) + 1))
    assert [(r["operation"], r["batch_no"], r["captured"]) for r in log[:2]] == [
        ("LOAD", 1, False), ("START CAPTURE", None, False)]
    assert (log[1]["rows_inserted"], log[1]["rows_updated"]) == (0, 0)
    columns, merges = sql_rows(sf001, s.SIDE1_MERGE_HISTORY)
    want = sorted((m["version"], m["rows_inserted"], m["rows_updated"]) for m in (dict(zip(columns, r)) for r in merges))
    assert [(r["batch_no"], r["rows_inserted"], r["rows_updated"]) for r in log[2:]] == want
    assert all(r["captured"] for r in log[2:])
    assert all(a["commit_time"] <= b["commit_time"] for a, b in zip(log, log[1:]))


def test_text_keys_differ_by_case(spark):
    left = spark.createDataFrame([("K1", 1), ("k1", 2)], "code string, a int")
    right = spark.createDataFrame([("K1", 10)], "code string, b int")
    rows = spark.createDataFrame([("k1", 20), ("x", 30)], "code string, b int")
    assert sorted(rows_of(u.join_after_upsert(left, right, rows, "code"))) == [("K1", 1, 10), ("k1", 2, 20)]


def test_a_left_view_refuses_sides_with_many_rows(spark, tmp_path):
    one = KeyedTable.create(spark, str(tmp_path / "a"), spark.range(2), "id")
    many = KeyedTable.create(spark, str(tmp_path / "b"), spark.range(2).selectExpr("id AS row_id", "id"), "row_id")
    with pytest.raises(BadSide):
        JoinView.create(spark, str(tmp_path / "v"), [Side(one, "id"), Side(many, "row_id")], how="left")

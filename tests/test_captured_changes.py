"""Queries whose output carries wall-clock commit times, checked on every other column."""

from pyspark.sql import functions as F

from conftest import assert_same, rows_of, sql_rows
from joinkeep.plans import queries as q
from joinkeep.plans import recompute_sql as s


def _times_follow_versions(df):
    per_version = df.groupBy("_commit_version").agg(
        F.countDistinct("_commit_timestamp").alias("n"), F.min("_commit_timestamp").alias("t"))
    rows = sorted((r["_commit_version"], r["n"], r["t"]) for r in per_version.collect())
    assert all(n == 1 for _, n, _ in rows)
    assert all(a[2] <= b[2] for a, b in zip(rows, rows[1:]))


def test_capture_side1_changes(spark, sf001):
    df = q.capture_side1_changes(spark, sf001)
    assert df.schema["_commit_timestamp"].dataType.typeName() == "timestamp"
    assert df.schema["_commit_version"].dataType.typeName() == "long"
    assert_same(df.drop("_commit_timestamp"), sf001, s.CAPTURED_SIDE1_CHANGES)
    _times_follow_versions(df)


def test_side1_feed_preview(spark, sf001):
    df = q.side1_feed_preview(spark, sf001)
    bound = f"(SELECT min(id) + (max(id) - min(id)) * 98 // 100 FROM side1_full)"
    sql = f"SELECT * FROM ({s.CAPTURED_SIDE1_CHANGES}) WHERE id >= {bound}"
    assert_same(df.drop("_commit_timestamp"), sf001, sql)


def test_side1_history(spark, sf001):
    df = q.side1_history(spark, sf001)
    assert_same(df.drop("commit_time"), sf001, s.SIDE1_MERGE_HISTORY)
    times = [r["commit_time"] for r in df.orderBy("version").collect()]
    assert all(t is not None for t in times) and times == sorted(times)


def test_enable_change_feed(spark, sf001):
    df = q.enable_change_feed(spark, sf001)
    got = rows_of(df.drop("_commit_timestamp"))
    _, want = sql_rows(sf001, f"SELECT * FROM ({s.CAPTURED_SIDE1_CHANGES.replace('FROM side1_batches', 'FROM side1_batches WHERE batch_no IN (2, 3)')}) WHERE _commit_version = 3")
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_register_tables(spark, sf001):
    rows = {r["table_name"]: r["rows"] for r in q.register_tables(spark, sf001).collect()}
    _, n1 = sql_rows(sf001, "SELECT count(*) FROM (SELECT DISTINCT * FROM side1_full)")
    _, n2 = sql_rows(sf001, "SELECT count(*) FROM side2_full")
    _, nj = sql_rows(sf001, f"SELECT count(*) FROM ({s.FULL_LOAD_JOIN})")
    assert rows == {"table1": n1[0][0], "table2": n2[0][0], "joined": nj[0][0]}


def test_foreach_batch_sink_counts_every_change_row(spark, sf001):
    df = q.foreach_batch_sink(spark, sf001)
    got = {r["_change_type"]: r["n"] for r in
           df.groupBy("_change_type").agg(F.sum("rows").alias("n")).collect()}
    _, want = sql_rows(sf001, "SELECT _change_type, count(*) FROM side2_feed "
                              "WHERE _commit_version >= 2 GROUP BY 1")
    assert got == dict(want)


def test_incremental_cost_report(spark, sf001):
    rows = {r["step"]: r for r in q.incremental_cost_report(spark, sf001).collect()}
    assert rows["idle refresh from side 2"]["change_rows_read"] == 0
    assert rows["idle refresh from side 2"]["files_written"] == 0
    assert rows["refresh from side 2"]["change_rows_read"] > 0

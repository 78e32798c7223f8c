"""Commits and reports write and shuffle no more than they must."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep import fs
from joinkeep.operators.reports import commit_history, multiset_difference_counts
from joinkeep.plans.upserts import upsert_rows
from joinkeep.tables import KeyedTable


def test_commits_write_compressed_files(spark, tmp_path):
    t = KeyedTable.create(spark, str(tmp_path / "t"), spark.range(20).withColumn("a", F.lit("x")), "id", capture=True)
    upsert_rows(t, spark.range(5).withColumn("a", F.lit("y")))
    for path in (t.data_path, t.changes_path):
        assert all(f.endswith(".zstd.parquet") or f.endswith(".zst.parquet") for f in fs.data_files(spark, path))
    assert any(f.endswith(".json.gz") for f in fs.data_files(spark, t.history_path))
    assert sorted(r["version"] for r in t.history().where("operation <> 'SET TBLPROPERTIES'").collect()) == [1, 2]


def test_history_counts_copies_once_and_different_rows_each(spark):
    feed = spark.createDataFrame(
        [(1, "x", "insert", 2), (1, "x", "insert", 2), (1, "y", "insert", 2), (2, None, "delete", 2), (2, None, "delete", 2),
         (3, "z", "update_preimage", 3), (3, "w", "update_postimage", 3)],
        "id long, v string, _change_type string, _commit_version long").withColumn("_commit_timestamp", F.lit("2026-01-01").cast("timestamp"))
    history = commit_history(feed)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in history.collect()) == [(2, 2, 0, 1), (3, 0, 1, 0)]


def test_multisets_meet_in_one_grouping(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id long, v string")
    b = spark.createDataFrame([(1, None), (2, "y"), (2, "x")], "id long, v string")
    found = multiset_difference_counts(a, b)
    assert tuple(found.first()) == (3, 3, 1, 1)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_history_finds_copies_without_shuffling_rows(spark):
    feed = spark.createDataFrame(
        [(1, None, "x", "insert", 2), (1, "x", None, "insert", 2), (1, "x", None, "insert", 2)],
        "id long, a string, b string, _change_type string, _commit_version long").withColumn(
        "_commit_timestamp", F.lit("2026-01-01").cast("timestamp"))
    history = commit_history(feed)
    assert [r.rows_inserted for r in history.collect()] == [2]
    assert "Join" not in history._jdf.queryExecution().optimizedPlan().toString()


def test_commits_place_whole_buckets_without_a_shuffle(spark, tmp_path, monkeypatch):
    t = KeyedTable.create(spark, str(tmp_path / "t"), spark.range(60).withColumn("a", F.lit("x")), "id",
                          width=10, rows_per_file=10)
    shuffles = []
    for name in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(DataFrame, name, lambda self, *a, f=getattr(DataFrame, name), **k: shuffles.append(a) or f(self, *a, **k))
    upsert_rows(t, spark.range(0, 70, 5).withColumn("a", F.lit("y")))
    assert not shuffles
    files = fs.data_files(spark, t.data_path)
    assert len(files) == len(t.stored_buckets()) == 7
    assert {r.id: r.a for r in t.read().collect()} == {
        **{k: "y" if k % 5 == 0 else "x" for k in range(60)}, 60: "y", 65: "y"}

"""Stored tables: touched-bucket commits, change capture switches, history and reloads."""

from joinkeep import fs
from joinkeep.plans.upserts import apply_batches
from joinkeep.schemas import SIDE1, SIDE1_BATCHES
from joinkeep.tables import KeyedTable


def _t1(spark, path, capture=True):
    rows = [(i, 1, 1, f"r{i}", None) for i in range(30)]
    return KeyedTable.create(spark, path, spark.createDataFrame(rows, SIDE1), "id",
                             capture=capture, width=10)


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    t = _t1(spark, str(tmp_path / "t"))
    before = set(fs.data_files(spark, t.data_path))
    b = spark.createDataFrame([(2, 3, "1", "2", "x", None), (2, 7, "1", " 2", "y", "n")],
                              SIDE1_BATCHES)
    res = apply_batches(t, b)
    assert res == {"accepted": [2], "rejected": []}
    after = set(fs.data_files(spark, t.data_path))
    untouched = {f for f in before if "_bucket=0/" not in f}
    assert untouched <= after
    got = {r["id"]: (r["batch1"], r["random1"]) for r in t.read().collect()}
    assert got[3] == (2, "x") and got[7] == (2, "y") and got[4] == (1, "r4") and len(got) == 30
    hist = t.history().where("operation = 'MERGE'").collect()
    assert [(h["version"], h["rows_source"], h["rows_updated"], h["rows_inserted"])
            for h in hist] == [(2, 2, 2, 0)]


def test_rejected_batch_changes_nothing_and_rerun_skips(spark, tmp_path):
    t = _t1(spark, str(tmp_path / "t"))
    b = spark.createDataFrame([(2, 3, "1", "2", "x", None), (3, 4, "1", "bad", "y", None),
                               (4, 40, "1", "4", "z", None)], SIDE1_BATCHES)
    assert apply_batches(t, b) == {"accepted": [2, 4], "rejected": [3]}
    assert t.version == 4
    assert apply_batches(t, b) == {"accepted": [], "rejected": []}
    ch = t.changes().collect()
    assert sorted((r["id"], r["_commit_version"], r["_change_type"]) for r in ch) == [
        (3, 2, "update_postimage"), (3, 2, "update_preimage"), (40, 4, "insert")]
    q = spark.read.parquet(t.quarantine_path).collect()
    assert [(r["batch_no"], r["batch1"], list(r["reasons"])) for r in q] == [(3, "bad", ["bad_tag"])]


def test_capture_switch_and_reload(spark, tmp_path):
    t = _t1(spark, str(tmp_path / "t"), capture=False)
    apply_batches(t, spark.createDataFrame([(2, 1, "1", "2", "a", None)], SIDE1_BATCHES))
    t.enable_capture()
    apply_batches(t, spark.createDataFrame([(3, 1, "1", "3", "b", None)], SIDE1_BATCHES))
    ch = sorted((r["_commit_version"], r["_change_type"], r["batch1"]) for r in t.changes().collect())
    assert ch == [(3, "update_postimage", 3), (3, "update_preimage", 2)]
    ops = [r["operation"] for r in t.history().orderBy("version", "operation").collect()]
    assert "SET TBLPROPERTIES" in ops
    t.reload(spark.createDataFrame([(i, 1, 1, "again", None) for i in range(5)], SIDE1))
    assert t.read().count() == 5 and t.base_version == t.version == 3


def test_large_rewrites_split_by_key_range(spark, tmp_path):
    from pyspark.sql import functions as F
    rows = [(i, 1, 1, f"r{i}", None) for i in range(60)]
    t = KeyedTable.create(spark, str(tmp_path / "t"), spark.createDataFrame(rows, SIDE1), "id",
                          capture=True, width=30, rows_per_file=4)
    b = spark.createDataFrame([(2, i, "1", "2", f"n{i}", None) for i in range(0, 60, 3)],
                              SIDE1_BATCHES)
    apply_batches(t, b)
    got = {r["id"]: r["batch1"] for r in t.read().collect()}
    assert len(got) == 60 and all(got[i] == (2 if i % 3 == 0 else 1) for i in range(60))
    ranges = (t.read(with_bucket=True).groupBy("_bucket", F.input_file_name())
              .agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect())
    by_bucket = {}
    for r in ranges:
        by_bucket.setdefault(r["_bucket"], []).append((r["lo"], r["hi"]))
    assert any(len(v) > 1 for v in by_bucket.values())
    for v in by_bucket.values():
        v.sort()
        assert all(a[1] < b[0] for a, b in zip(v, v[1:]))


def test_retry_after_failure_resumes_from_the_stage(spark, tmp_path, monkeypatch):
    import pytest
    t = _t1(spark, str(tmp_path / "t"))
    b = spark.createDataFrame([(2, 3, "1", "2", "x", None), (2, 77, "1", "2", "new", None)],
                              SIDE1_BATCHES)
    real = KeyedTable.publish_changes
    calls = {"n": 0}

    def fail_once(self, *a, **k):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up crash after the bucket overwrite, before the feed append")
        return real(self, *a, **k)

    monkeypatch.setattr(KeyedTable, "publish_changes", fail_once)
    with pytest.raises(RuntimeError):
        apply_batches(t, b)
    # The data was already overwritten; recomputing now would see id 77 as stored.
    t = KeyedTable(spark, t.root)
    assert t.version == 1
    assert apply_batches(t, b) == {"accepted": [2], "rejected": []}
    ch = sorted((r["id"], r["_change_type"]) for r in t.changes().collect())
    assert ch == [(3, "update_postimage"), (3, "update_preimage"), (77, "insert")]
    assert t.read().count() == 31 and t.version == 2

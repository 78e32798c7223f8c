"""Drifted ranges are found and repaired; files of the others stay."""

from joinkeep import fs
from joinkeep.operators.drift import repair_drift
from joinkeep.tables import KeyedTable


def test_only_drifted_ranges_are_written_again(spark, tmp_path):
    schema = "k long, value string"
    right = {k: f"v{k}" for k in range(0, 60, 2)} | {8: None}
    stored = dict(right)
    del stored[12], stored[14]
    stored |= {13: "surplus", 30: "old", 32: "V32"}
    for k in range(40, 50):
        right.pop(k, None)
    table = KeyedTable.create(spark, str(tmp_path / "t"), spark.createDataFrame(list(stored.items()), schema), "k", width=10)
    before = set(fs.data_files(spark, table.data_path))
    wanted = spark.createDataFrame(list(right.items()), schema)
    assert sorted(map(tuple, repair_drift(table, wanted).collect())) == [(1, 2, 1, 0), (3, 0, 0, 2), (4, 0, 5, 0)]
    assert dict(map(tuple, table.read().collect())) == right
    kept = before & set(fs.data_files(spark, table.data_path))
    assert {f.split("_bucket=")[1].split("/")[0] for f in kept} == {"0", "2", "5"}
    assert repair_drift(table, wanted).count() == 0


def test_ranges_finer_than_buckets(spark, tmp_path):
    schema = "k long, value string"
    right = {k: f"v{k}" for k in range(100)}
    stored = right | {5: "old", 37: None, 203: "surplus"}
    del stored[61]
    table = KeyedTable.create(spark, str(tmp_path / "t"), spark.createDataFrame(list(stored.items()), schema), "k", width=35)
    before = set(fs.data_files(spark, table.data_path))
    report = repair_drift(table, spark.createDataFrame(list(right.items()), schema), 10)
    assert sorted(map(tuple, report.collect())) == [(0, 0, 0, 1), (3, 0, 0, 1), (6, 1, 0, 0), (20, 0, 1, 0)]
    assert dict(map(tuple, table.read().collect())) == right
    kept = before & set(fs.data_files(spark, table.data_path))
    assert {f.split("_bucket=")[1].split("/")[0] for f in kept} == {"2"}

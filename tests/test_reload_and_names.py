"""Reloads, registration, tags and empty quarantines: cases that must not lose or misread rows."""

import pytest
from pyspark.sql import functions as F

from joinkeep.operators.batches import conform
from joinkeep.plans.upserts import apply_batches
from joinkeep.schemas import SIDE1
from joinkeep.sources import catalog
from joinkeep.tables import KeyedTable


def side1(spark, ids, note="first"):
    return spark.createDataFrame([(i, 1, 1, note, None) for i in ids], SIDE1)


def test_the_batch_after_a_reload_is_applied(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "t"), side1(spark, range(4)), "id", capture=True)
    batch = lambda n, i: spark.createDataFrame(
        [(n, i, "1", str(n), "new", None)], "batch_no int, id long, table1 string, batch1 string, random1 string, note1 string")
    apply_batches(table, batch(2, 10))
    table.reload(side1(spark, range(5), "again"))
    assert apply_batches(table, batch(3, 11))["accepted"] == [3]
    assert {r.id for r in table.read().collect()} == {0, 1, 2, 3, 4, 11}


def test_a_table_that_grew_is_rewritten_into_many_files(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "t"), side1(spark, range(4)), "id", rows_per_file=100)
    rows = spark.range(5000).select(F.lit(2).alias("batch_no"), "id", F.lit("1").alias("table1"), F.lit("2").alias("batch1"),
                                    F.lit("x").alias("random1"), F.lit(None).cast("string").alias("note1"))
    apply_batches(table, rows)
    assert table.read().count() == 5000 and len(table.read().inputFiles()) > 20


def test_line_breaks_and_nulls_are_no_tags(spark):
    rows = spark.createDataFrame([(2, k, t, "2", "x", None) for k, t in enumerate(["1", " 1 ", "1\n", None])],
                                 "batch_no int, id long, table1 string, batch1 string, random1 string, note1 string")
    assert [r.ok for r in conform(rows, SIDE1).orderBy("id").collect()] == [True, True, False, False]


def test_a_name_keeps_its_folder(spark, tmp_path):
    for folder in "ab":
        side1(spark, [1]).write.parquet(str(tmp_path / folder))
    db = f"names_{tmp_path.name}".replace("-", "_")
    catalog.register_schema(spark, db, str(tmp_path))
    for _ in range(2):
        catalog.register_table(spark, db, "t", str(tmp_path / "a"), partitioned=False)
    with pytest.raises(ValueError):
        catalog.register_table(spark, db, "t", str(tmp_path / "b"), partitioned=False)

"""The nine-step scenario on made-up tables, checked after every step.

Both tables start with ids 0 to 999.  Batch 2 replaces 990 to 999 and adds 1000
to 1009; batch 3 replaces those and adds 1010 to 1019.
"""

from pyspark.sql import functions as F

from joinkeep.plans.upserts import apply_batches
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable

def rows_of(spark, side, batch, first, end):
    """Made-up rows with consecutive ids; their tags are ints for a load and text for a batch."""
    kind = "int" if batch == 1 else "string"
    return spark.range(first, end).selectExpr(
        "id", f"cast({side} as {kind}) as table{side}", f"cast({batch} as {kind}) as batch{side}",
        f"concat('value ', id, ' of batch {batch}') as random{side}")


def _counts(view):
    rows = view.read().groupBy("batch1", "batch2").count().collect()
    return {(r["batch1"], r["batch2"]): r["count"] for r in rows}


def test_nine_steps(spark, tmp_path):
    t1 = KeyedTable.create(spark, str(tmp_path / "t1"), rows_of(spark, 1, 1, 0, 1000), "id",
                           capture=True, rows_per_bucket=250)
    t2 = KeyedTable.create(spark, str(tmp_path / "t2"), rows_of(spark, 2, 1, 0, 1000), "id",
                           capture=True, rows_per_bucket=250)
    view = JoinView.create(spark, str(tmp_path / "joined"), [Side(t1, "id"), Side(t2, "id")],
                           "id")
    assert view.read().count() == 1000
    expected_rows = {1: 1000, 2: 1010}
    for k, table in ((1, t1), (2, t2)):
        apply_batches(table, rows_of(spark, k, 2, 990, 1010).withColumn("batch_no", F.lit(2)))
        stats = view.refresh(k)
        assert stats["rows"] == 30
        assert view.read().count() == expected_rows[k]
    assert t1.read().count() == 1010
    for k, table in ((1, t1), (2, t2)):
        apply_batches(table, rows_of(spark, k, 3, 1000, 1020).withColumn("batch_no", F.lit(3)))
        view.refresh(k)
    assert view.read().count() == 1020
    assert _counts(view) == {(1, 1): 990, (2, 2): 10, (3, 3): 20}
    tail = view.read().where(F.col("id") >= 980).orderBy("id")
    assert [r["id"] for r in tail.collect()] == list(range(980, 1020))

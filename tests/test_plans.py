"""Physical plans: filters and columns reach the scan, aggregates combine map-side,
and no join falls back to a nested loop or a cartesian product."""

from pyspark.sql import functions as F

from joinkeep.operators.changes import latest_changes
from joinkeep.operators.joins import join_on_key
from joinkeep.operators.reports import multiset_difference_counts
from joinkeep.plans.jobs import Inputs, tail
from joinkeep.sources.inputs import read_input
from joinkeep.tables import KeyedTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_bound_and_version_bound_reach_the_scan(spark, sf001, tmp_path):
    inputs = Inputs(spark, sf001)
    t = KeyedTable.create(spark, str(tmp_path / "t2"), inputs.side2_full, "id", capture=True)
    plan = _plan(tail(t.read(), 1_000_300))
    assert "GreaterThanOrEqual(id,1000300)" in plan
    feed_plan = _plan(t.changes(5))
    assert "GreaterThanOrEqual(_commit_version,5)" in feed_plan


def test_only_needed_columns_are_read(spark, sf001):
    side2 = read_input(spark, sf001, "side2_full")
    plan = _plan(side2.select("id", "batch2").where(F.col("batch2") > 0))
    assert "ReadSchema: struct<id:bigint,batch2:int>" in plan


def test_latest_change_aggregates_map_side(spark, sf001):
    feed = read_input(spark, sf001, "side2_feed")
    plan = _plan(latest_changes(feed, "id"))
    assert "partial_max_by" in plan


def test_joins_are_keyed(spark, sf001):
    inputs = Inputs(spark, sf001)
    joined = join_on_key(inputs.side1, inputs.side2_full)
    for df in (joined, multiset_difference_counts(joined, joined)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan

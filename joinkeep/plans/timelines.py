"""Jobs that follow the change feeds through time, or work on a feed as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep.functions.changes import DELETE
from joinkeep.operators import changes as oc
from joinkeep.operators.layout import even_ranges
from joinkeep.operators.timeline import FOR_EVER, SINCE_EVER, overlaps, state_periods, with_latest
from joinkeep.plans.jobs import Inputs
from joinkeep.session import new_run_dir
from joinkeep.sources.inputs import distinct_rows, stream_input
from joinkeep.streaming.distinct import DistinctFeed


def _stored(rows: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _states(full: DataFrame, feed: DataFrame, key: str, state: Column) -> DataFrame:
    """(key, time, version, state): what each change sets, null for a delete; the full load holds since ever."""
    loaded = full.select(key, F.lit(SINCE_EVER).alias("time"), F.lit(0).cast("long").alias("version"), state.alias("state"))
    return loaded.unionByName(oc.without_preimages(feed).select(
        key, F.unix_micros("_commit_timestamp").alias("time"), F.col("_commit_version").alias("version"),
        F.when(F.col("_change_type") != DELETE, state).alias("state")))


def joined_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a side 3 row was joined to a side 2 row.

    A null start means since the full loads, a null end that they are still joined.
    """
    inputs = Inputs(spark, folder)
    # Stored first: the join then starts from plain scans, and Spark can split its frequent ids.
    present = _stored(state_periods(_states(inputs.side2_full, inputs.side2_feed, "id", F.lit(True)), "id"), "present")
    placed = _stored(state_periods(_states(inputs.side3_full, inputs.side3_feed, "row_id", F.col("id")), "row_id")
                     .withColumnRenamed("state", "id"), "placed")
    moment = lambda c: F.when(F.abs(F.col(c)) < FOR_EVER, F.timestamp_micros(c))
    return overlaps(placed, present, "id").select(
        "row_id", "id", moment("start").alias("joined_from"), moment("end").alias("joined_to"))


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each side 3 change with side 2's row as it stood at that moment."""
    inputs = Inputs(spark, folder)
    payload = [c for c in inputs.side2_full.columns if c != "id"]
    image = F.struct(*payload)
    states = _states(inputs.side2_full, inputs.side2_feed, "id", image).select(
        "id", "time", "version", F.struct("state").alias("was"))
    changes = distinct_rows(oc.without_preimages(inputs.side3_feed))
    asked = changes.select("id", F.unix_micros("_commit_timestamp").alias("time"), F.struct(*changes.columns).alias("change"))
    found = with_latest(states.unionByName(asked, allowMissingColumns=True), "id", "time", ["version"], F.col("was"),
                        "then", including_same_time=True).where(F.col("change").isNotNull())
    row = F.col("then").getField("state")
    return found.select("change.*", *(row.getField(c).alias(c) for c in payload))


def key_ranges_by_rank(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Ranges of side 3's join keys with about equal numbers of rows."""
    inputs = Inputs(spark, folder)
    current = oc.fold_changes(inputs.side3_full, inputs.side3_feed, "row_id")
    return even_ranges(current, "id", n).withColumnsRenamed(
        {"first_key": "first_id", "last_key": "last_id", "distinct_keys": "distinct_ids"})


def feed_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Side 2's change feed, streamed from its files, with each change once."""
    stream = stream_input(spark, folder, "side2_feed")
    passed_on = DistinctFeed.create(stream, new_run_dir(spark, "distinct-feed"), "id")
    passed_on.follow(stream)
    return passed_on.read()

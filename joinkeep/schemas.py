"""Declared schemas of the keyed tables, their raw batches and change feeds."""

from __future__ import annotations

from pyspark.sql import types as T

EXTRA2 = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

SIDE1 = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("table1", T.IntegerType()),
    T.StructField("batch1", T.IntegerType()),
    T.StructField("random1", T.StringType()),
    T.StructField("note1", T.StringType()),
])

SIDE2 = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("table2", T.IntegerType()),
    T.StructField("batch2", T.IntegerType()),
    T.StructField("random2", T.StringType()),
    T.StructField("extra2", EXTRA2),
])

SIDE3 = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("table3", T.IntegerType()),
    T.StructField("batch3", T.IntegerType()),
    T.StructField("random3", T.StringType()),
])

# Raw upsert batches for side 1: the tags arrive as text.
SIDE1_BATCHES = T.StructType([
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("table1", T.StringType()),
    T.StructField("batch1", T.StringType()),
    T.StructField("random1", T.StringType()),
    T.StructField("note1", T.StringType()),
])

CHANGE_COLUMNS = ["_change_type", "_commit_version", "_commit_timestamp"]

FEED_META = [
    T.StructField("_change_type", T.StringType()),
    T.StructField("_commit_version", T.LongType()),
    T.StructField("_commit_timestamp", T.TimestampType()),
]


def feed_schema(base: T.StructType) -> T.StructType:
    """The change-feed schema of a table: its columns plus the three change columns."""
    return T.StructType(list(base.fields) + FEED_META)


SIDE2_FEED = feed_schema(SIDE2)
SIDE3_FEED = feed_schema(SIDE3)
SIDE1_FEED = feed_schema(SIDE1)

# Input tables by name, with the schema each is declared to have.
INPUTS = {
    "side1_full": SIDE1,
    "side2_full": SIDE2,
    "side3_full": SIDE3,
    "side1_batches": SIDE1_BATCHES,
    "side1_runs": SIDE1_BATCHES,
    "side2_feed": SIDE2_FEED,
    "side3_feed": SIDE3_FEED,
}

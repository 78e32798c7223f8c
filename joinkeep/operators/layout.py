"""File layout: clustering rows by a key, Z-ordering on two columns, and sizing key ranges.

The first two rewrite files only; rows and their count stay the same.  Clustering
range-partitions on the key (Spark samples the key to pick boundaries), so each
output file covers one key range and Parquet min/max statistics let a key
range filter skip the other files.  Z-ordering maps each column to a 21-bit
rank by its min/max range, interleaves the bits, and range-partitions on the
interleaved value, so a range on either column meets a fraction of the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinkeep.session import new_run_dir

ZORDER_BITS = 21


def _ranged(df: DataFrame, keys: list[str], files: int | None) -> DataFrame:
    """Range partitions on ``keys``; without a number of files Spark sizes them by data."""
    ranged = df.repartitionByRange(max(1, int(files)), *keys) if files else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def cluster_by_key(df: DataFrame, key: str | list[str], files: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``key``, into ``files`` partitions if given, and sorted in each."""
    keys = [key] if isinstance(key, str) else list(key)
    return _ranged(df, keys, files)


def _scaled(col: str, lo: int | None, hi: int | None, bits: int) -> Column:
    """A column's value scaled to [0, 2^bits); nulls sort first as 0."""
    if lo is None or hi is None or hi <= lo:
        return F.lit(0).cast("long")
    span = F.lit(float(hi - lo))
    top = float((1 << bits) - 1)
    v = F.floor((F.col(col).cast("double") - F.lit(float(lo))) / span * F.lit(top)).cast("long")
    return F.coalesce(v, F.lit(0).cast("long"))


def interleave_bits(a: Column, b: Column, bits: int = ZORDER_BITS) -> Column:
    """Z-value of two non-negative ints below 2^bits: a's bits at odd places, b's at even."""
    z = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(one), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(one), 2 * i))
    return z


def zorder(df: DataFrame, first: str, second: str, files: int | None = None,
           bits: int = ZORDER_BITS) -> DataFrame:
    """Rows laid out in Z-order of two numeric columns , across ``files`` files if given.

    One small aggregate finds each column's range; the rewrite itself is one
    range shuffle on the interleaved value.
    """
    r = df.agg(F.min(first), F.max(first), F.min(second), F.max(second)).first()
    z = interleave_bits(_scaled(first, r[0], r[1], bits), _scaled(second, r[2], r[3], bits), bits)
    return _ranged(df.withColumn("_z", z), ["_z"], files).drop("_z")


def even_ranges(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Cut keys in ascending order into ranges of about a ``n``-th of the rows each.

    All rows of a key stay together.  A range of several keys holds at most 1.5 times its
    share, so a more frequent key stands alone, and there are at most ``2 * n`` ranges.
    Returns (range_no, first_key, last_key, distinct_keys, range_rows); rows with a null key
    are left out.

    Keys are counted first; running totals then go over parts of the key range and the
    parts' totals, so no task sees all keys.  The driver joins at most ``16 * n`` pieces.
    """
    spark, size = rows.sparkSession, F.col("rows")
    path = new_run_dir(spark, "key-counts")
    (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
     .repartitionByRange("key").withColumn("part", F.spark_partition_id()).write.parquet(path))
    counted = spark.read.schema("key long, rows long, part int").parquet(path)
    parts = counted.groupBy("part").agg(F.sum(size).alias("part_rows"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_rows").over(in_order), F.lit(0)).alias("before"))
    total = counted.agg(F.sum(size)).first()[0] or 0
    piece = total / n / 8
    before = F.coalesce(F.sum(size).over(Window.partitionBy("part").orderBy("key").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)) + F.col("before")
    pieces = (counted.join(parts, "part").select("key", "rows", F.floor(before / F.lit(piece or 1.0)).alias("band"))
              .groupBy("band", (size > piece).alias("large"))
              .agg(F.min("key"), F.max("key"), F.count("*"), F.sum("rows")).orderBy("band", "large"))
    ranges: list[list[int]] = []
    for _, _, first, last, keys, held in pieces.collect():
        if ranges and ranges[-1][3] + held <= 1.5 * total / n:
            ranges[-1][1:] = [last, ranges[-1][2] + keys, ranges[-1][3] + held]
        else:
            ranges.append([first, last, keys, held])
    return spark.createDataFrame([(k, *r) for k, r in enumerate(ranges, start=1)],
                                 "range_no int, first_key long, last_key long, distinct_keys long, range_rows long")

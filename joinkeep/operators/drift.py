"""Where a stored table differs from what it should hold, and repairing only that.

Both are summed up by key range: a row count and a checksum each.  Single rows are compared
only in the ranges where these differ, and only those ranges get new rows.  Ranges may be
much finer than the table's buckets, so that a large table needs no folder for each of them.
Buckets without a differing range are neither read again nor touched; in the others, rows of
the remaining ranges are taken over as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.functions.buckets import BUCKET, bucket_of
from joinkeep.session import new_run_dir
from joinkeep.tables import KeyedTable


RANGE = "range_no"


def _checksums(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    content = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return rows.groupBy(BUCKET, RANGE).agg(F.struct(F.count(F.lit(1)), content).alias(name))


def repair_drift(stored: KeyedTable, right: DataFrame, width: int | None = None) -> DataFrame:
    """Bring a stored table back to ``right`` and report the key ranges that differed.

    One row per range: ``range_no`` (the key divided by ``width``, by default the table's
    bucket width), ``missing_rows`` that only ``right`` has, ``surplus_rows`` that it lacks, and
    ``outdated_rows`` with another value in any column.  Nulls are equal.
    """
    spark, key, columns = stored.spark, stored.key, stored.schema.fieldNames()
    range_no = bucket_of(key, width or stored.width).alias(RANGE)
    right = right.select(*columns, bucket_of(key, stored.width).alias(BUCKET), range_no)
    sums = _checksums(stored.read(with_bucket=True).select("*", range_no), columns, "was").join(
        _checksums(right, columns, "now"), [BUCKET, RANGE], "full_outer")
    path = new_run_dir(spark, "drift")
    sums.where(~F.col("was").eqNullSafe(F.col("now"))).select(BUCKET, RANGE).write.parquet(f"{path}/ranges")
    ranges = spark.read.schema(f"{BUCKET} long, {RANGE} long").parquet(f"{path}/ranges")
    # Only the numbers of buckets with a range that differs reach the driver.
    buckets = sorted(r[0] for r in ranges.select(BUCKET).distinct().collect())
    (right.where(F.col(BUCKET).isin(buckets)).join(ranges, [BUCKET, RANGE], "left_semi").select(*columns)
     .write.parquet(f"{path}/fresh"))
    fresh = spark.read.schema(stored.schema).parquet(f"{path}/fresh")
    before = stored.read_buckets(buckets).select("*", range_no)
    row = lambda rows, name: rows.select(key, F.struct(*columns).alias(name))
    both = row(before.join(ranges, [BUCKET, RANGE], "left_semi"), "was").join(row(fresh, "now"), key, "full_outer")
    was, now = F.col("was"), F.col("now")
    count = lambda condition: F.count(F.when(condition, 1))
    (both.groupBy(range_no).agg(
        count(was.isNull()).alias("missing_rows"), count(now.isNull()).alias("surplus_rows"),
        count(was.isNotNull() & now.isNotNull() & ~was.eqNullSafe(now)).alias("outdated_rows"))
     .write.parquet(f"{path}/report"))
    stored.stage_rows(before.join(ranges, [BUCKET, RANGE], "left_anti").select(*columns).unionByName(fresh), f"{path}/rows")
    stored.overwrite_from_stage(f"{path}/rows", buckets)
    return spark.read.schema("range_no long, missing_rows long, surplus_rows long, outdated_rows long").parquet(f"{path}/report")

"""Key buckets: the Hive-style partition a stored row lives in.

Stored tables are partitioned by ``_bucket = floor(key / width)``.  Ordered keys
that change in contiguous runs then touch few buckets, and an upsert rewrites
only the buckets its keys fall in.  Keys that are not whole numbers are hashed
into buckets instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = "_bucket"


def bucket_of(key: str, width: int) -> Column:
    """The bucket number of a key column.

    A positive ``width`` cuts whole-number keys into ranges by exact floor
    division.  A negative one spreads keys of any type over that many hash buckets.
    """
    w = int(width)
    if w < 0:
        return F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(-w).cast("long")))
    return F.expr(f"(`{key}` - pmod(`{key}`, {w}L)) div {w}L")

"""Upserts with change capture, and replaying ordered batches of upserts.

An upsert replaces every column of the target row with the same key, inserts
rows with new keys and keeps all other rows.  A matched row counts as updated
even when its values are unchanged, so change capture is not a snapshot diff:
each source row gives a before-image and an after-image when its key was
present, and an insert otherwise.

Several ordered batches are applied in one pass.  For every key, the rows of
the batches that touch it are ordered by batch number behind the key's stored
row, and a ``lag`` over that short sequence yields each batch's before-image.
A batch holds a key at most once (validation rejects repeats), so the window
per key holds at most one row per batch plus the stored row: its size is
bounded by the number of batches, never by the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinkeep.functions.changes import INSERT, UPDATE_POSTIMAGE, UPDATE_PREIMAGE


class DuplicateSourceKeys(ValueError):
    """The source of an upsert holds a key more than once or a null key."""


def upsert(target: DataFrame, source: DataFrame, key: str | list[str],
           check: bool = False) -> DataFrame:
    """Target rows without a source partner, plus every source row.

    With ``check`` the source is first verified to hold each key once and no
    null key (one aggregate job), so a bad source fails before anything is
    written.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if check:
        check_unique_keys(source, keys)
    src = source.select(*target.columns)
    return target.join(src.select(*keys), keys, "left_anti").unionByName(src)


def check_unique_keys(df: DataFrame, key: str | list[str]) -> None:
    """Raise when a key is null or occurs twice (one small aggregate job)."""
    keys = [key] if isinstance(key, str) else list(key)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    row = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("repeated"),
                F.sum(F.when(null_key, 1).otherwise(0)).alias("nulls"))
           .first())
    if row and ((row["repeated"] or 0) > 0 or (row["nulls"] or 0) > 0):
        raise DuplicateSourceKeys(
            f"keys {keys}: {row['repeated'] or 0} repeated, {row['nulls'] or 0} null")


def _ordered_images(prior: DataFrame, batches: DataFrame, key: str, order_col: str,
                    columns: list[str]) -> DataFrame:
    """Stored rows (order -inf) and batch rows of touched keys, with the previous image."""
    touched = batches.select(key).distinct()
    stored = (prior.join(touched, key, "left_semi")
              .select(F.lit(None).cast("long").alias("_order"), *columns))
    incoming = batches.select(F.col(order_col).cast("long").alias("_order"), *columns)
    seq = stored.unionByName(incoming)
    w = Window.partitionBy(key).orderBy(F.col("_order").asc_nulls_first())
    image = F.struct(*[F.col(c) for c in columns])
    return seq.select("_order", *columns, F.lag(image).over(w).alias("_prev"))


def capture_changes(prior: DataFrame, batches: DataFrame, key: str, order_col: str,
                    commit_time: datetime | None = None,
                    time_col: str | None = None) -> DataFrame:
    """Change rows that applying ``batches`` in ``order_col`` order to ``prior`` makes.

    ``batches`` holds the table's columns plus ``order_col``, which becomes
    ``_commit_version``.  Commit times come from ``time_col`` of the batches or
    are ``commit_time`` for all.
    """
    columns = list(prior.columns)
    extra = [time_col] if time_col else []
    b = batches.select(order_col, *columns, *extra)
    seq = _ordered_images(prior, b.drop(*extra), key, order_col, columns)
    seq = seq.where(F.col("_order").isNotNull())
    ts = F.lit(commit_time).cast("timestamp") if commit_time else F.current_timestamp()
    if time_col:
        times = b.select(F.col(order_col).cast("long").alias("_order"), time_col).distinct()
        seq = seq.join(times, "_order", "left")
        ts = F.col(time_col)
    meta = lambda t: [F.lit(t).alias("_change_type"), F.col("_order").alias("_commit_version"),
                      ts.cast("timestamp").alias("_commit_timestamp")]
    pre = seq.where(F.col("_prev").isNotNull()).select(
        *[F.col("_prev").getField(c).alias(c) for c in columns], *meta(UPDATE_PREIMAGE))
    post = seq.select(*columns, *meta(UPDATE_POSTIMAGE),
                      F.col("_prev").isNotNull().alias("_matched"))
    post = post.select(*columns,
                       F.when(F.col("_matched"), F.lit(UPDATE_POSTIMAGE))
                       .otherwise(F.lit(INSERT)).alias("_change_type"),
                       "_commit_version", "_commit_timestamp")
    return pre.unionByName(post)


def replay_batches(base: DataFrame, batches: DataFrame, key: str, order_col: str) -> DataFrame:
    """``base`` after applying every batch in ``order_col`` order: a later batch wins.

    The batches are reduced to the latest row per key by one aggregate, which
    meets the table in one full outer join.
    """
    from joinkeep.operators.changes import overlay
    columns = list(base.columns)
    latest = batches.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns if c != key]), F.col(order_col))
        .alias("_row"))
    latest = latest.select(key, *[F.col("_row").getField(c).alias(c)
                                  for c in columns if c != key])
    return overlay(base, latest, [key], F.lit(False), F.col("_n").isNotNull())

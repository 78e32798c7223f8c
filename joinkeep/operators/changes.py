"""Change feeds: after-images, the latest change per key and folding a feed.

Choosing the latest change per key is a ``max_by`` hash aggregate keyed by the
row key, ordered by commit version.  It combines map-side, so a key that holds
a large share of the feed is reduced in every task before the shuffle, and the
result never depends on the order in which rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.functions.changes import DELETE, UPDATE_PREIMAGE, change_rank
from joinkeep.schemas import CHANGE_COLUMNS


def drop_change_columns(df: DataFrame) -> DataFrame:
    """Remove the three change columns, keeping the row image."""
    return df.drop(*CHANGE_COLUMNS)


def without_preimages(feed: DataFrame) -> DataFrame:
    """Discard the before-image of each update."""
    return feed.where(F.col("_change_type") != UPDATE_PREIMAGE)


def after_images(feed: DataFrame) -> DataFrame:
    """The rows a refresh joins: no before-images and no change columns.

    Delete rows pass and lose their label, as a plain filter on the change type
    leaves them.
    """
    return drop_change_columns(without_preimages(feed))


def from_version(feed: DataFrame, version: int | None) -> DataFrame:
    """Changes committed at ``version`` or later."""
    if version is None:
        return feed
    return feed.where(F.col("_commit_version") >= F.lit(int(version)))


def up_to_version(feed: DataFrame, version: int | None) -> DataFrame:
    """Changes committed at ``version`` or earlier."""
    if version is None:
        return feed
    return feed.where(F.col("_commit_version") <= F.lit(int(version)))


def latest_changes(feed: DataFrame, key: str | list[str], include_preimages: bool = False) -> DataFrame:
    """One row per key: the change with the highest commit version.

    Without ``include_preimages`` before-images never compete; with it, an
    update's after-image still wins over its before-image at the same version.
    Output columns are the feed's, in the feed's order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = feed if include_preimages else without_preimages(feed)
    others = [c for c in feed.columns if c not in keys]
    order = F.struct(F.col("_commit_version"), change_rank("_change_type"))
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_latest"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("_latest").getField(c).alias(c) for c in others]) \
        .select(*feed.columns)


def fold_changes(base: DataFrame, feed: DataFrame, key: str | list[str]) -> DataFrame:
    """A table with a feed applied: per key the latest change decides.

    Inserts and after-images set the row, a delete removes it, and keys absent
    from the feed keep their row of ``base``.  Columns are ``base``'s.  The
    feed is aggregated once and met with the table in one full outer join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = latest_changes(feed, keys)
    return overlay(base, latest, keys, F.col("_n._change_type") == DELETE,
                   F.col("_n._change_type").isNotNull())


def overlay(base: DataFrame, newest: DataFrame, keys: list[str], removed, present) -> DataFrame:
    """Rows of ``base`` replaced by ``newest`` where ``present``, dropped where ``removed``."""
    payload = [c for c in base.columns if c not in keys]
    b = base.select(*keys, F.struct(*[F.col(c) for c in payload]).alias("_b"))
    n = newest.select(*keys, F.struct(*[F.col(c) for c in newest.columns if c not in keys])
                      .alias("_n"))
    j = b.join(n, keys, "full_outer")
    pick = lambda c: F.when(present, F.col(f"_n.{c}")).otherwise(F.col(f"_b.{c}")).alias(c)
    return (j.where((present & ~removed) | (~present & F.col("_b").isNotNull()))
            .select(*keys, *[pick(c) for c in payload]))


def as_of_version(base: DataFrame, feed: DataFrame, key: str | list[str], version: int) -> DataFrame:
    """The table as it stood right after commit ``version``."""
    return fold_changes(base, up_to_version(feed, version), key)

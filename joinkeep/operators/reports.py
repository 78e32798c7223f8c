"""Reports over inputs, feeds and stored results.

All are aggregates or joins keyed by the row key; none collects rows to the
driver.  Reports that count repeats group by every column first, so exact
copies are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinkeep.functions.buckets import bucket_of
from joinkeep.functions.changes import DELETE, INSERT, UPDATE_POSTIMAGE, UPDATE_PREIMAGE
from joinkeep.schemas import CHANGE_COLUMNS


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys occurring more than once: their copies and whether all copies are equal."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("_variants"))
            .where(F.col("copies") > 1)
            .select(key, "copies", (F.col("_variants") == 1).alias("identical")))


def repeated_changes(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Feed groups of one key, version and change type that hold more than one row."""
    per_row = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("_variants"))
            .where(F.col("copies") > 1)
            .select(*keys, "copies", (F.col("_variants") > 1).alias("conflicting")))


def commit_history(feed: DataFrame) -> DataFrame:
    """One row per commit version of a feed with its time and change counts.

    Exact repeated rows count once.
    """
    kind = F.when(F.col("_change_type") == INSERT, 1).when(F.col("_change_type") == UPDATE_POSTIMAGE, 2).when(
        F.col("_change_type") == DELETE, 3)
    # Copies are told by 128 bits of a digest, so that no whole row is shuffled; JSON keeps nulls in their place.
    row = F.to_json(F.struct(*[c for c in feed.columns if c not in CHANGE_COLUMNS]),
                    {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    digest = F.substring(F.unhex(F.sha2(row, 256)), 1, 16)
    d = feed.select("_commit_version", "_commit_timestamp", kind.alias("_kind"),
                    F.when(kind.isNotNull(), digest).alias("_row")).dropDuplicates()
    count_of = lambda k: F.count(F.when(F.col("_kind") == k, 1)).cast("long")
    return (d.groupBy(F.col("_commit_version").alias("version"))
            .agg(F.min("_commit_timestamp").alias("commit_time"),
                 count_of(1).alias("rows_inserted"),
                 count_of(2).alias("rows_updated"),
                 count_of(3).alias("rows_deleted")))


def top_changed_keys(feed: DataFrame, k: int = 10, key: str = "id") -> DataFrame:
    """The k keys changed at the most distinct versions; ties go to the smaller key."""
    per_version = feed.select(key, "_commit_version").distinct()
    counts = per_version.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.min("_commit_version").alias("first_version"),
        F.max("_commit_version").alias("last_version"))
    return counts.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(int(k))


def key_moves(before: DataFrame, after: DataFrame, row_key: str = "row_id",
              join_key: str = "id") -> DataFrame:
    """Rows inserted, deleted, or moved to another join key (null compared as a value)."""
    b = before.select(row_key, F.col(join_key).alias("old_id"), F.lit(True).alias("_b"))
    a = after.select(row_key, F.col(join_key).alias("new_id"), F.lit(True).alias("_a"))
    j = b.join(a, row_key, "full_outer")
    status = (F.when(F.col("_b").isNull(), F.lit("inserted"))
              .when(F.col("_a").isNull(), F.lit("deleted"))
              .otherwise(F.lit("moved")))
    return (j.where(F.col("_b").isNull() | F.col("_a").isNull()
                    | ~F.col("old_id").eqNullSafe(F.col("new_id")))
            .select(row_key, "old_id", "new_id", status.alias("status")))


def one_sided_keys(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Keys present in exactly one of two tables, with the side (1 or 2) that has them."""
    l = left.select(key).distinct().withColumn("_l", F.lit(True))
    r = right.select(key).distinct().withColumn("_r", F.lit(True))
    j = l.join(r, key, "full_outer")
    return (j.where(F.col("_l").isNull() | F.col("_r").isNull())
            .select(key, F.when(F.col("_l").isNotNull(), F.lit(1)).otherwise(F.lit(2))
                    .alias("side")))


def multiset_difference_counts(view: DataFrame, expected: DataFrame) -> DataFrame:
    """Row counts of both and the rows each lacks, as multisets over all columns."""
    cols = expected.columns
    # One grouping of both: it treats nulls as equal and compares nested values whole.
    both = (view.select(*cols, F.lit(1).alias("_v"), F.lit(0).alias("_e"))
            .unionByName(expected.select(*cols, F.lit(0).alias("_v"), F.lit(1).alias("_e"))))
    j = both.groupBy(*cols).agg(F.sum("_v").alias("_v"), F.sum("_e").alias("_e"))
    vn, en = F.col("_v"), F.col("_e")
    return j.agg(F.sum(vn).cast("long").alias("view_rows"),
                 F.sum(en).cast("long").alias("recompute_rows"),
                 F.sum(F.greatest(en - vn, F.lit(0))).cast("long").alias("missing"),
                 F.sum(F.greatest(vn - en, F.lit(0))).cast("long").alias("extra"))


def feed_breaks(base: DataFrame, feed: DataFrame, key: str = "id",
                version_chunk: int = 256) -> DataFrame:
    """Feed rows that contradict the feed's own history.

    For a row of key k at version v the prior row is k's state after every
    change below v: the last insert or after-image, or the base row, and absent
    after a later delete.  Before-images and deletes must repeat it; inserts
    must find no prior row; updates need both images.

    The prior state comes from a two-level scan so that a hot key is split:
    versions are cut into chunks of ``version_chunk``; a hash aggregate takes
    the last state change of each (key, chunk), a window over the few chunk
    summaries of a key gives each chunk's starting state, and a window inside
    each (key, chunk) finishes the scan.
    """
    payload = [c for c in base.columns if c != key]
    d = feed.dropDuplicates()
    image = F.struct(*[F.col(c) for c in payload])
    sets_state = F.col("_change_type").isin(INSERT, UPDATE_POSTIMAGE, DELETE)
    state = F.when(sets_state, F.struct(
        (F.col("_change_type") != DELETE).alias("present"), image.alias("row")))
    events = d.select(key, "_commit_version", "_change_type", *payload,
                      (F.col("_commit_version") - F.pmod("_commit_version", F.lit(version_chunk)))
                      .alias("_chunk"), state.alias("_state"))
    # Base rows act as the state before the first version.
    start = base.select(key, F.struct(F.lit(True).alias("present"), image.alias("row"))
                        .alias("_base"))
    wk = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    wc = (Window.partitionBy(key, "_chunk").orderBy("_commit_version")
          .rangeBetween(Window.unboundedPreceding, -1))
    scanned = events.select("*", F.last("_state", ignorenulls=True).over(wc).alias("_in_chunk"))
    last_per_chunk = (events.where(F.col("_state").isNotNull())
                      .groupBy(key, "_chunk")
                      .agg(F.max_by("_state", "_commit_version").alias("_chunk_last")))
    every_chunk = (events.select(key, "_chunk").distinct()
                   .join(last_per_chunk, [key, "_chunk"], "left")
                   .select(key, "_chunk",
                           F.last("_chunk_last", ignorenulls=True).over(wk).alias("_carry")))
    scanned = scanned.join(every_chunk, [key, "_chunk"], "left").join(start, key, "left")
    prior = F.coalesce(F.col("_in_chunk"), F.col("_carry"), F.col("_base"))
    present = F.coalesce(prior.getField("present"), F.lit(False))
    ctype = F.col("_change_type")
    same = None
    for c in payload:
        t = F.col(c).eqNullSafe(prior.getField("row").getField(c))
        same = t if same is None else same & t
    pair = (d.where(ctype.isin(UPDATE_PREIMAGE, UPDATE_POSTIMAGE))
            .groupBy(key, "_commit_version")
            .agg(F.max(F.when(ctype == UPDATE_PREIMAGE, 1).otherwise(0)).alias("_has_pre"),
                 F.max(F.when(ctype == UPDATE_POSTIMAGE, 1).otherwise(0)).alias("_has_post")))
    scanned = scanned.join(pair, [key, "_commit_version"], "left")
    is_update = ctype.isin(UPDATE_PREIMAGE, UPDATE_POSTIMAGE)
    unpaired = is_update & ((F.col("_has_pre") == 0) | (F.col("_has_post") == 0))
    checks_image = ctype.isin(UPDATE_PREIMAGE, DELETE)
    problem = (F.when(checks_image & ~present, F.lit("no prior row"))
               .when(checks_image & ~same, F.lit("values differ"))
               .when((ctype == INSERT) & present, F.lit("insert over present row"))
               .when(unpaired, F.lit("unpaired update")))
    return (scanned.select(key, "_commit_version", "_change_type", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def refresh_cost(base: DataFrame, batches: DataFrame, partners: DataFrame, width: int,
                 key: str = "id", batch_col: str = "batch_no") -> DataFrame:
    """Stored join rows that each batch's refresh changes, and must rewrite, per bucket.

    ``base`` and ``partners`` hold the keys of both sides before the batches, and
    ``batches`` the keys that each accepted batch upserts into the first side.  A
    refresh rewrites the buckets that hold a join row of its batch.  One row per
    batch and rewritten bucket; no refresh has to run for it.
    """
    start = F.lit(None).cast("int").alias(batch_col)
    joined = base.select(key, start).unionByName(batches.select(key, batch_col)).join(
        partners.select(key), key, "left_semi")
    # A key is in the join from the start, or else from the first batch that brings it.
    first = joined.groupBy(key).agg(F.when(F.count(batch_col) == F.count(F.lit(1)), F.min(batch_col)).alias(batch_col))
    rows = (joined.where(F.col(batch_col).isNotNull()).select(key, batch_col, F.lit(1).alias("changed"), F.lit(0).alias("added"))
            .unionByName(first.select(key, batch_col, F.lit(0).alias("changed"), F.lit(1).alias("added"))))
    counts = rows.groupBy(bucket_of(key, width).alias("bucket"), batch_col).agg(
        F.sum("changed").alias("changed_rows"), F.sum("added").alias("_added"))
    so_far = Window.partitionBy("bucket").orderBy(F.asc_nulls_first(batch_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("bucket_rows", F.sum("_added").over(so_far)).where("changed_rows > 0")
            .select(batch_col, "bucket", "changed_rows", "bucket_rows"))


def commit_log(history: DataFrame) -> DataFrame:
    """A table's commits in order, with the switch that starts change capture among them.

    ``captured`` says whether a commit's row changes are in the change feed.  The
    history has one short record per commit, so one task numbers them.
    """
    names = F.create_map(*map(F.lit, ("WRITE", "LOAD", "MERGE", "MERGE", "SET TBLPROPERTIES", "START CAPTURE")))
    is_switch = F.col("operation") == "START CAPTURE"
    order = Window.orderBy("version", is_switch)
    switched = F.coalesce(F.max(is_switch).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    return history.withColumn("operation", names[F.col("operation")]).select(
        F.row_number().over(order).cast("long").alias("commit_no"), "operation",
        F.when(~is_switch, F.col("version")).cast("int").alias("batch_no"), "rows_inserted", "rows_updated",
        ((F.col("operation") == "MERGE") & switched).alias("captured"), "commit_time")

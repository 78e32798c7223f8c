"""Applying raw upsert batches to a stored table, with change capture.

All pending batches are applied in one group commit: one validation
aggregate, one write of the quarantined rows, one staged computation of the
change rows for every accepted batch (each at its own version), from which the
new contents of the touched buckets follow, then the bucket overwrite, the feed
append and one history row per batch.  The result equals applying the batches
one by one in batch order, at a fixed number of Spark jobs.

The commit history says which batches were applied, so a job that stopped part
way resumes without applying a batch twice, and a batch that was rejected and
comes back repaired is applied even after later ones.  Its rows then count only
where no later batch changed their key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinkeep.functions.buckets import bucket_of
from joinkeep.functions.changes import INSERT, UPDATE_POSTIMAGE
from joinkeep.operators.batches import conform, reasons_column, validation_report
from joinkeep.operators.changes import fold_changes
from joinkeep.operators.merge import capture_changes, check_unique_keys
from joinkeep.tables import KeyedTable


class LateBatch(ValueError):
    """A batch comes after later ones, and no change log says which of its rows are outdated."""


def apply_batches(table: KeyedTable, batches: DataFrame, batch_col: str = "batch_no",
                  up_to: int | None = None, only: list[int] | None = None,
                  new_columns: bool = False) -> dict:
    """Upsert raw batches into ``table`` in ``batch_col`` order; bad batches rejected whole.

    ``up_to`` limits the batches to numbers at or below it and ``only`` to a
    list of numbers.  Batches up to the table's latest full load are part of it.
    With ``new_columns`` the table takes on columns that it lacks, as they are delivered;
    otherwise they are left out.  Batches without a column that was added so set it to null.
    Returns the accepted and rejected batch numbers; a batch that was rejected
    before and has not changed since is not reported again.
    """
    finished = table.finish_commits()
    if new_columns:
        table.add_columns(T.StructType(table.schema.fields + [
            f for f in batches.schema.fields if f.name not in (batch_col, *table.schema.fieldNames())]))
    batches = batches.withColumns({c: F.lit(None).cast(table.schema[c].dataType)
                                   for c in table.meta.get("added", []) if c not in batches.columns})
    todo = batches.where(F.col(batch_col) > table.base_version)
    if up_to is not None:
        todo = todo.where(F.col(batch_col) <= int(up_to))
    if only is not None:
        todo = todo.where(F.col(batch_col).isin([int(b) for b in only]))
    if table.version > table.base_version:
        # A short list of numbers, which the scans below can push down.
        applied = table.history().where("operation = 'MERGE'").select(F.col("version").alias(batch_col))
        pending = todo.select(batch_col).distinct().join(applied, batch_col, "left_anti").collect()
        todo = todo.where(F.col(batch_col).isin([int(r[0]) for r in pending]))
    report = validation_report(todo, table.schema, table.key, batch_col,
                               bucket=bucket_of(table.key, table.width))
    # One row per batch reaches the driver: its number, status, reasons and the
    # bucket numbers it touches (at most the table's bucket count).
    summary = {int(r[batch_col]): r for r in report.select(
        batch_col, "status", "buckets", reasons_column().alias("reasons")).collect()}
    accepted = sorted(b for b, r in summary.items() if r["status"] == "applied")
    rejected = _set_aside(table, todo, batch_col,
                          {b: r["reasons"] for b, r in summary.items() if r["status"] == "rejected"})
    if not accepted:
        return {"accepted": sorted(finished), "rejected": rejected}
    rows = conform(todo.where(F.col(batch_col).isin(accepted)), table.schema, table.key,
                   (batch_col,)).drop("ok")
    if accepted[0] <= table.version:
        if not table.logs_all_after(accepted[0]):
            raise LateBatch(f"batch {accepted[0]} comes after version {table.version}, "
                            "and changes since then were not captured")
        rows = table.without_superseded(rows, batch_col, accepted[0])
    touched = sorted({int(b) for a in accepted for b in summary[a]["buckets"]})
    prior = table.read_buckets(touched).drop("_bucket")
    now = datetime.now(timezone.utc)
    stage, changes = table.stage_changes(
        "merge", capture_changes(prior, rows, table.key, batch_col, commit_time=now))
    table.commit(stage, accepted, touched, fold_changes(prior, changes, table.key),
                 _merge_history(changes, accepted, now))
    return {"accepted": sorted(finished + accepted), "rejected": rejected}


def upsert_rows(table: KeyedTable, rows: DataFrame) -> int:
    """Upsert an ordinary DataFrame with the table's columns as the table's next version.

    Null and repeated keys are refused before anything is written.  Returns the
    new version.  Batches numbered below it count as older from then on.
    """
    check_unique_keys(rows, table.key)
    table.finish_commits()
    version = table.version + 1
    result = apply_batches(table, rows.withColumn("_batch", F.lit(version).cast("long")), "_batch")
    if result["rejected"]:
        raise ValueError("a value does not convert to its column's type")
    return version


def _set_aside(table: KeyedTable, todo: DataFrame, batch_col: str, reasons: dict[int, list[str]]) -> list[int]:
    """Quarantine rejected batches, except those that are there with the same content."""
    if not reasons:
        return []
    bad = todo.where(F.col(batch_col).isin(list(reasons)))
    content = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")).cast("string")
    known = table.meta.get("rejected", {})
    contents = {str(r[0]): r[1] for r in bad.groupBy(batch_col).agg(content).collect()}
    changed = sorted(int(b) for b, c in contents.items() if known.get(b) != c)
    if changed:
        why = table.spark.createDataFrame(
            [(b, reasons[b]) for b in changed],
            T.StructType([todo.schema[batch_col], T.StructField("reasons", T.ArrayType(T.StringType()))]))
        rows = bad.join(why, batch_col)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(batch_col).parquet(table.quarantine_path))
        table.note(rejected=known | contents, quarantine_schema=rows.schema.jsonValue(),
                   quarantine_batch=batch_col)
    return changed


def _merge_history(changes: DataFrame, accepted: list[int], now: datetime) -> DataFrame:
    """One record per accepted batch, also for one whose rows were all outdated."""
    count = lambda kind: F.count(F.when(F.col("_change_type") == kind, 1))
    counts = changes.groupBy(F.col("_commit_version").alias("version")).agg(
        count(UPDATE_POSTIMAGE).alias("rows_updated"), count(INSERT).alias("rows_inserted"))
    batches = changes.sparkSession.createDataFrame([(b,) for b in accepted], "version long").coalesce(1)
    return batches.join(counts, "version", "left").na.fill(0).select(
        "version", F.lit(now).alias("commit_time"), F.lit("MERGE").alias("operation"),
        (F.col("rows_updated") + F.col("rows_inserted")).alias("rows_source"),
        "rows_updated", "rows_inserted", F.lit(0).cast("long").alias("rows_deleted"),
        F.lit("upsert batch").alias("detail"))


def quarantine(table: KeyedTable) -> DataFrame:
    """Rows of batches that stand rejected, with reasons; no rows if there are none."""
    schema = table.meta.get("quarantine_schema")
    if not schema:
        return table.spark.createDataFrame([], T.StructType(
            [*table.schema.fields, T.StructField("reasons", T.ArrayType(T.StringType()))]))
    rows = table.spark.read.schema(T.StructType.fromJson(schema)).parquet(table.quarantine_path)
    return rows.where(F.col(table.meta["quarantine_batch"]).isin([int(b) for b in table.meta["rejected"]]))

"""Landing an upstream change feed into a stored table.

A table that another system changes arrives as its row-level change feed.
Landing appends the feed rows to the table's own change log as delivered
(repeats and before-images included) and rewrites the touched buckets with the
latest change per key applied.

The change log is the memory of what was landed: a row is new when the log lacks
its key, version and change type.  So rows that arrive late, after later versions
were landed, still reach the log; the table takes them only where the log has no
later change of their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.functions.buckets import bucket_of
from joinkeep.operators.changes import fold_changes, latest_changes
from joinkeep.operators.reports import commit_history
from joinkeep.tables import KeyedTable


def land_changes(table: KeyedTable, feed: DataFrame, up_to: int | None = None) -> dict:
    """Commit the feed rows that the table's log lacks (versions at most ``up_to``).

    Rows up to the table's latest full load are part of that load and left out.
    ``feed`` may be the whole feed or only what was newly delivered.  The log is only
    opened for rows of versions already landed, and read from the oldest of them on.  Returns the first and last version landed.
    """
    if not table.capture:
        raise ValueError(f"{table.root}: landing a feed needs change capture, which records what was landed")
    finished = table.finish_commits()
    version = F.col("_commit_version")
    rows = feed.where(version > table.base_version)
    if up_to is not None:
        rows = rows.where(version <= int(up_to))
    if table.version > table.base_version:
        old = rows.where(version <= table.version)
        oldest = old.agg(F.min(version)).first()[0]
        rows = rows.where(version > table.version)
        if oldest is not None:
            identity = [table.key, "_commit_version", "_change_type"]
            late = old.join(table.changes(oldest).select(*identity), identity, "left_anti")
            rows = rows.unionByName(late.select(*rows.columns))
    stage, staged = table.stage_changes("land", rows)
    r = staged.agg(F.min(version).alias("lo"), F.max(version).alias("hi"),
                   F.collect_set(bucket_of(table.key, table.width)).alias("b")).first()
    if r["lo"] is None:
        table.drop_stage(stage)
        return {"first": min(finished, default=None), "last": max(finished, default=None)}
    latest = latest_changes(staged, table.key)
    if r["lo"] <= table.version:
        latest = table.without_superseded(latest, "_commit_version", r["lo"])
    touched = sorted(int(b) for b in r["b"])
    new_rows = fold_changes(table.read_buckets(touched).drop("_bucket"), latest, table.key)
    history = commit_history(staged).select(
        "version", "commit_time", F.lit("CDC").alias("operation"),
        (F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_deleted")).alias("rows_source"),
        "rows_updated", "rows_inserted", "rows_deleted", F.lit("landed change feed").alias("detail"))
    landed = [int(r["lo"]), int(r["hi"])]
    table.commit(stage, landed, touched, new_rows, history)
    return {"first": min(finished + landed), "last": max(finished + landed)}

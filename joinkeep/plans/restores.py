"""Setting a stored table back to an earlier version.

The restore is a commit like any other: it adds change rows to the table's feed and
leaves the undone commits there.  So joins and copies that follow the feed take it in
with their next refresh, and it can be undone in turn.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.functions.buckets import BUCKET
from joinkeep.operators.changes import fold_changes
from joinkeep.operators.reports import commit_history
from joinkeep.streaming.publish import row_changes
from joinkeep.tables import KeyedTable


class NotLogged(ValueError):
    """The change log does not reach back to the version asked for."""


def restore_version(table: KeyedTable, version: int, loaded: DataFrame) -> int | None:
    """Give every row the values it had right after commit ``version``.

    ``loaded`` is the table's latest full load, on which its change log builds; only rows
    that changed after ``version`` are looked up there.  Rows that a late delivery added
    to the log count by their own version.  Returns the version of the restore, or None if
    no row differs; nothing is committed then.
    """
    table.finish_commits()
    if version < table.base_version or not table.logs_all_after(table.base_version):
        raise NotLogged(f"{table.root}: no change log from the full load to version {version}")
    key, log = table.key, table.changes(table.base_version + 1)
    later = table.changes(version + 1).select(key).distinct()
    now = table.read_buckets(table.touched_buckets(later)).drop(BUCKET).join(later, key, "left_semi")
    earlier = log.where(F.col("_commit_version") <= version).join(later, key, "left_semi")
    then = fold_changes(loaded.join(later, key, "left_semi"), earlier, key)
    restored = table.version + 1
    stage, changes = table.stage_changes("restore", row_changes(now, then, [key]).select(
        "*", F.lit(restored).cast("long").alias("_commit_version"),
        F.lit(datetime.now(timezone.utc)).alias("_commit_timestamp")))
    touched = table.touched_buckets(changes)
    if not touched:
        table.drop_stage(stage)
        return None
    history = commit_history(changes).select(
        "version", "commit_time", F.lit("RESTORE").alias("operation"),
        (F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_deleted")).alias("rows_source"),
        "rows_updated", "rows_inserted", "rows_deleted", F.lit(f"back to version {version}").alias("detail"))
    table.commit(stage, [restored], touched,
                 fold_changes(table.read_buckets(touched).drop(BUCKET), changes, key), history)
    return restored

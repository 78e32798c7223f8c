"""Erasing keys from stored tables, as a right to be forgotten demands.

Deleting a row leaves its old values in the change log.  An erasure writes the table
anew without them, log included, in another folder.  The old folder stays whole until
its owner deletes it, so a crash on the way loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from joinkeep.tables import TS_TEXT, KeyedTable


def without_keys(table: KeyedTable, erased: DataFrame, root: str) -> KeyedTable:
    """A new table at ``root`` with all that ``table`` holds but the rows with erased keys.

    ``erased`` has one column, named like the table's column to judge rows by, which need
    not be its row key.  Every row and every change row is judged by its own value; null
    stays.  The commit history, which holds only counts, is taken over; quarantined rows
    are not.

    The new table counts as a full load at the old one's version: change rows up to it that are
    delivered again, or late, are left out, so they cannot bring an erased row back.
    Joins on the old table have to be created anew on this one.
    """
    table.finish_commits()
    (on,) = erased.columns
    new = KeyedTable.create(table.spark, root, table.read().join(erased, on, "left_anti").select(*table.schema.fieldNames()),
                            table.key, capture=table.capture, rows_per_file=int(table.meta["rows_per_file"]),
                            check_keys=False, width=table.width, version=table.version, history=False)
    (table.changes().join(erased, on, "left_anti").select(*table.feed_schema.fieldNames())
     .sortWithinPartitions("_commit_version", table.key).write.mode("append").parquet(new.changes_path))
    table.history().write.mode("append").option("timestampFormat", TS_TEXT).json(new.history_path)
    return new

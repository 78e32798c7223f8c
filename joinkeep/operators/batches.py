"""Raw upsert batches: type conformance, validation and quarantine.

A batch is applied whole or not at all.  It is rejected when a row has a null
key, a key occurs in it more than once, or a text tag does not convert to the
int column it is merged into.  All checks are two-level hash aggregates
(per batch and key, then per batch), so a batch holding most rows is
pre-aggregated in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinkeep.functions.tags import int_tag

# Reasons a batch is rejected, in sorted order.
REASONS = ["bad_tag", "null_id", "repeated_id"]


def _converted(name: str, src_type: T.DataType, dst_type: T.DataType):
    """(value, ok) columns converting one batch column to its table type."""
    c = F.col(name)
    if isinstance(src_type, T.StringType) and isinstance(
            dst_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        v = int_tag(c).cast(dst_type)
        return v, v.isNotNull()
    if type(src_type) is type(dst_type):
        return c, F.lit(True)
    v = c.try_cast(dst_type)
    return v, c.isNull() | v.isNotNull()


def conform(batch: DataFrame, schema: T.StructType, key: str = "id",
            keep: tuple[str, ...] = ("batch_no",)) -> DataFrame:
    """Match batch columns to the table's by name and convert their types.

    Returns the ``keep`` columns, the table's columns in table order with the
    converted values, and ``ok``: false when a value cannot be converted or the
    key is null.  A value that fails to convert becomes null.
    """
    src = {f.name: f.dataType for f in batch.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in src]
    if missing:
        raise ValueError(f"batch lacks columns {missing}")
    cols, oks = [], []
    for f in schema.fields:
        v, ok = _converted(f.name, src[f.name], f.dataType)
        cols.append(v.alias(f.name))
        oks.append(ok)
    ok = F.col(key).isNotNull()
    for o in oks:
        ok = ok & o
    return batch.select(*[F.col(k) for k in keep], *cols, ok.alias("ok"))


def tags_ok(batch: DataFrame, schema: T.StructType, key: str = "id") -> DataFrame:
    """Adds ``tags_ok``: every column converts to the table's type (key ignored)."""
    src = {f.name: f.dataType for f in batch.schema.fields}
    ok = F.lit(True)
    for f in schema.fields:
        if f.name == key:
            continue
        ok = ok & _converted(f.name, src[f.name], f.dataType)[1]
    return batch.withColumn("tags_ok", ok)


def validation_report(batch: DataFrame, schema: T.StructType, key: str = "id",
                      batch_col: str = "batch_no", bucket=None) -> DataFrame:
    """One row per batch: rows, null keys, repeated keys, bad tags and status.

    With ``bucket`` (a column expression over the key) the report also lists
    the distinct buckets each batch touches, so an upsert learns them from the
    same aggregate.
    """
    flagged = tags_ok(batch, schema, key)
    per_key = (flagged.groupBy(batch_col, key)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(~F.col("tags_ok"), 1).otherwise(0)).alias("bad")))
    extra = [F.collect_set(bucket).alias("buckets")] if bucket is not None else []
    rep = (per_key.groupBy(batch_col)
           .agg(F.sum("n").alias("rows"),
                F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("repeated_ids"),
                F.sum("bad").alias("bad_tags"), *extra))
    status = F.when((F.col("null_ids") == 0) & (F.col("repeated_ids") == 0)
                    & (F.col("bad_tags") == 0), F.lit("applied")).otherwise(F.lit("rejected"))
    return rep.select(
        F.col(batch_col), F.col("rows").cast("long").alias("rows"),
        F.col("null_ids").cast("long").alias("null_ids"),
        F.col("repeated_ids").cast("long").alias("repeated_ids"),
        F.col("bad_tags").cast("long").alias("bad_tags"), status.alias("status"),
        *([F.col("buckets")] if bucket is not None else []))


def reasons_column() -> F.Column:
    """Sorted array of the reasons found in a validation report row."""
    return F.filter(F.array(
        F.when(F.col("bad_tags") > 0, F.lit("bad_tag")),
        F.when(F.col("null_ids") > 0, F.lit("null_id")),
        F.when(F.col("repeated_ids") > 0, F.lit("repeated_id")),
    ), lambda x: x.isNotNull())


def quarantined_rows(batch: DataFrame, report: DataFrame,
                     batch_col: str = "batch_no") -> DataFrame:
    """Every row of every rejected batch, unchanged, with its batch's reasons."""
    rejected = (report.where(F.col("status") == "rejected")
                .select(batch_col, reasons_column().alias("reasons")))
    return batch.join(rejected, batch_col, "inner")


def sound_rows(batch: DataFrame, schema: T.StructType, key: str = "id",
               batch_col: str = "batch_no") -> DataFrame:
    """Rows of rejected batches that can be applied once the others are left out.

    These have a key, convert to the table's types, and are the only row of their
    key in the batch as it was received.
    """
    once = (batch.groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("_n"))
            .where((F.col("_n") == 1) & F.col(key).isNotNull()).select(batch_col, key))
    return (tags_ok(batch, schema, key).where("tags_ok").drop("tags_ok")
            .join(once, [batch_col, key], "left_semi"))


def accepted_rows(batch: DataFrame, report: DataFrame, schema: T.StructType,
                  key: str = "id", batch_col: str = "batch_no") -> DataFrame:
    """Rows of accepted batches with the table's types, plus the batch number."""
    accepted = report.where(F.col("status") == "applied").select(batch_col)
    return (conform(batch.join(accepted, batch_col, "left_semi"), schema, key, (batch_col,))
            .drop("ok"))

"""Reading input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from joinkeep.schemas import INPUTS


class SchemaMismatch(ValueError):
    """Files hold columns or types other than the declared schema."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields))
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return _same_type(a.keyType, b.keyType) and _same_type(a.valueType, b.valueType)
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(
            b, (T.TimestampType, T.TimestampNTZType)):
        return type(a) is type(b)
    return type(a) is type(b)


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  strict: bool = False) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema.

    With ``strict`` the files' own schema (from their footers) must equal the
    declared one, column for column and type for type; otherwise Spark's
    reader would widen or null out mismatching columns silently.
    """
    if strict:
        found = spark.read.parquet(path).schema
        if len(found.fields) != len(schema.fields) or not all(
                f.name == d.name and _same_type(f.dataType, d.dataType)
                for f, d in zip(found.fields, schema.fields)):
            raise SchemaMismatch(
                f"{path}: files have {found.simpleString()}, declared {schema.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read one input table, ``<folder>/<name>.parquet``, with its declared schema."""
    return read_declared(spark, f"{folder.rstrip('/')}/{name}.parquet", INPUTS[name], strict)


def stream_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table's files as a stream, with the declared schema.

    The path is written as a pattern that only the table matches: Spark then streams a
    single file as well as a folder of files.
    """
    return spark.readStream.schema(INPUTS[name]).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once.  Repeats are collapsed by a hash aggregate,
    which combines map-side, so a row delivered many times shuffles once per task."""
    return df.dropDuplicates()

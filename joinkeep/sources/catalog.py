"""Names for stored tables in the session catalog, and SQL over them.

A schema is bound to a folder and each table name to its data folder, so a
table reads the same by name and by path.  Names and values are passed to
SQL as parameters, never pasted into the query text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _name(part: str) -> str:
    if not isinstance(part, str) or not _NAME.match(part):
        raise ValueError(f"not a plain identifier: {part!r}")
    return part


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _plain_path(location: str) -> str:
    return re.sub(r"^file:/+", "/", location).rstrip("/")


def register_schema(spark: SparkSession, db: str, location: str) -> None:
    """Create the schema at ``location`` unless it exists."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:db) LOCATION {_quote_path(location)}",
              args={"db": _name(db)})


def register_table(spark: SparkSession, db: str, name: str, data_path: str,
                   partitioned: bool = True) -> None:
    """Name a Parquet folder ``db.name`` unless it has that name; then load its partitions.

    A name that is bound to another folder is an error.

    Registering after the data exists lets the catalog take the schema from
    the files.
    """
    full = f"{_name(db)}.{_name(name)}"
    if not spark.catalog.tableExists(full):
        spark.catalog.createTable(full, path=data_path, source="parquet")
    else:
        bound = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": full}).where(
            "col_name = 'Location'").first()["data_type"]
        if _plain_path(bound) != _plain_path(data_path):
            raise ValueError(f"{full} is already bound to {bound}")
    if partitioned:
        spark.catalog.recoverPartitions(full)


def scan_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of a named table; ``columns`` leaves out storage columns such as buckets."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def parse_bound(value) -> int:
    """A key bound as an int; text must be an integer, anything else is an error."""
    if isinstance(value, bool):
        raise TypeError("a key bound must be an integer")
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
        return int(value)
    raise ValueError(f"not an integer key bound: {value!r}")


def key_slice(spark: SparkSession, table: str, key: str, lower) -> DataFrame:
    """``SELECT * FROM table WHERE key >= lower ORDER BY key`` with bound parameters."""
    parts = table.split(".")
    for p in parts:
        _name(p)
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:t) WHERE IDENTIFIER(:k) >= :lo ORDER BY IDENTIFIER(:k)",
        args={"t": table, "k": _name(key), "lo": parse_bound(lower)})

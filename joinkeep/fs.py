"""Small file-system steps through the Hadoop FileSystem of the session.

Only metadata-sized work happens here: existence checks, renames of finished
files, deleting folders this library wrote, and tiny JSON documents.  Row data
is always read and written by Spark.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one data file."""
    return len(data_files(spark, path)) > 0 if exists(spark, path) else False


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def data_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Data files under a folder, skipping names that start with '_' or '.'."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        rel = status.getPath().toString()
        parts = rel[len(p.toString()):].split("/") if rel.startswith(p.toString()) else [name]
        if any(x.startswith(("_", ".")) and "=" not in x for x in parts if x):
            continue
        out.append(rel)
    return sorted(out)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def unpublished(spark: SparkSession, root: str) -> list[str]:
    """Stages under ``root`` that are complete but were not published."""
    stages = [f"{root}/{name}" for name in child_dirs(spark, root)]
    return [s for s in stages
            if exists(spark, f"{s}/_STAGED") and not exists(spark, f"{s}/_PUBLISHED")]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_json(spark: SparkSession, path: str, doc: dict) -> None:
    write_text(spark, path, json.dumps(doc, sort_keys=True))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))

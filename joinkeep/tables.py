"""Stored keyed tables over plain Parquet.

A table lives in one folder:

``data/``        current rows, Hive-partitioned by ``_bucket`` of the key and
                 sorted by key inside each file
``changes/``     the row-level change feed: append-only Parquet files with the
                 table's columns plus ``_change_type``, ``_commit_version`` and
                 ``_commit_timestamp``, each file sorted by version
``history/``     one row per commit: version, time, operation and row counts
``_stage/``      staged results of a commit that is being applied
``_table.json``  key, schema, bucket width, capture switch and last version

A commit stages its change rows and the new contents of the buckets it
touches, both computed from the old data; then it overwrites only those
buckets (dynamic partition overwrite), moves the staged change files into
``changes/`` and appends its history rows.  After a crash the next writer first
finishes a complete stage, whatever work it was asked for itself: planning on
half-published data would label inserts as updates.  The metadata file records
the last finished version.

All files are compressed by zstd or gzip: every commit writes its buckets twice, and
text takes about half the room that Spark's default gives it.

There is one writer per table at a time.  Readers are not isolated from a
commit in progress.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinkeep import fs
from joinkeep.functions.buckets import BUCKET, bucket_of
from joinkeep.operators.changes import without_preimages
from joinkeep.schemas import feed_schema

HISTORY = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("rows_source", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_deleted", T.LongType()),
    T.StructField("detail", T.StringType()),
])

# Commit times in history records: ISO 8601 with microseconds and UTC offset.
TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TS_TEXT_PY = "%Y-%m-%dT%H:%M:%S.%f+00:00"

# Layout defaults: buckets hold about this many rows, files about this many.
ROWS_PER_BUCKET = 1_000_000
ROWS_PER_FILE = 1_000_000
# A stage is read back in about this many groups of buckets at most.
MOST_READS = 200

PACKED = {"compression": "zstd"}

_made_here: set[str] = set()


def _now() -> datetime:
    """The current time, timezone-aware in UTC, so that any session time zone reads it right."""
    return datetime.now(timezone.utc)


def _made(path: str) -> str:
    """Remember a folder this process created, so that it may remove it later."""
    _made_here.add(path)
    return path


def _remove_own(spark: SparkSession, path: str) -> None:
    if path in _made_here:
        fs.delete(spark, path)
        _made_here.discard(path)


def _arranged(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], rows_per_file: int) -> DataFrame:
    """Rows staged by bucket, as a table's files hold them: sorted by ``keys``, without files that overlap.

    One task reads all of a bucket, or of a few small ones, straight from its files, so
    nothing is shuffled.  Only a bucket with more rows than two files take is cut into
    ranges of ``keys``; a hot key is then split too if further keys follow it.
    """
    schema = T.StructType([*schema.fields, T.StructField(BUCKET, T.LongType())])

    def read(buckets: list[int]) -> DataFrame:
        return (spark.read.schema(schema).option("basePath", path)
                .parquet(*[f"{path}/{BUCKET}={'__HIVE_DEFAULT_PARTITION__' if b is None else b}" for b in buckets]))

    # One small row per bucket reaches the driver.
    counts = [tuple(r) for r in spark.read.schema(schema).parquet(path).groupBy(BUCKET).count().collect()]
    counts.sort(key=lambda r: (r[0] is not None, r[0]))
    large = [b for b, n in counts if n > 2 * rows_per_file]
    most = max(rows_per_file, sum(n for _, n in counts) // MOST_READS)
    groups, size = [], 0
    for b, n in counts:
        if b in large:
            continue
        if not groups or size + n > most:
            groups.append([])
            size = 0
        groups[-1].append(b)
        size += n
    parts = [read(buckets).coalesce(1) for buckets in groups]
    if large:
        files = math.ceil(sum(n for b, n in counts if b in large) / rows_per_file)
        parts.append(read(large).repartitionByRange(files, BUCKET, *keys))
    if len(parts) != 1:
        # Spark merges a union of nothing but single partitions into one; a frame without any keeps them apart.
        parts.append(spark.createDataFrame(spark.sparkContext.emptyRDD(), schema))
    return reduce(DataFrame.union, parts).sortWithinPartitions(BUCKET, *keys)


class KeyExists(ValueError):
    """The table's location already holds data."""


class BadKeys(ValueError):
    """A key is null, or repeated with different values."""


@dataclass
class Layout:
    width: int
    rows_per_file: int


def plan_layout(spark: SparkSession, rows: DataFrame, key: str,
                rows_per_bucket: int = ROWS_PER_BUCKET,
                rows_per_file: int = ROWS_PER_FILE,
                check_keys: bool = True) -> tuple[Layout, int]:
    """Bucket width from the key range and row count, with one aggregate job.

    Keys that are not whole numbers have no range to cut: they get hash buckets,
    which a negative width stands for (see :func:`bucket_of`).

    With ``check_keys`` the same job counts null and repeated keys and the
    load fails on either.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")]
    if check_keys:
        aggs += [F.count_distinct(key).alias("distinct"),
                 F.sum(F.when(F.col(key).isNull(), 1).otherwise(0)).alias("nulls")]
    r = rows.agg(*aggs).first()
    n = int(r["n"] or 0)
    if check_keys and ((r["nulls"] or 0) > 0 or int(r["distinct"] or 0) != n - int(r["nulls"] or 0)):
        raise BadKeys(f"key {key}: {r['nulls'] or 0} null, "
                      f"{n - (r['nulls'] or 0) - int(r['distinct'] or 0)} repeated with other values")
    buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))
    if not isinstance(rows.schema[key].dataType, T.IntegralType):
        return Layout(width=-buckets, rows_per_file=rows_per_file), n
    if r["lo"] is None:
        return Layout(width=rows_per_bucket, rows_per_file=rows_per_file), n
    width = max(1, math.ceil((r["hi"] - r["lo"] + 1) / buckets))
    return Layout(width=width, rows_per_file=rows_per_file), n


class KeyedTable:
    """A stored table with one row per key, a change feed and a commit history."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.meta = fs.read_json(spark, self.meta_path)
        self.schema = T.StructType.fromJson(self.meta["schema"])
        self.key = self.meta["key"]

    # Paths -----------------------------------------------------------------
    @property
    def meta_path(self) -> str:
        return f"{self.root}/_table.json"

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def width(self) -> int:
        return int(self.meta["width"])

    @property
    def version(self) -> int:
        return int(self.meta["version"])

    @property
    def base_version(self) -> int:
        """Version of the latest full load; a new feed reader starts after it."""
        return int(self.meta.get("base_version", 1))

    @property
    def capture(self) -> bool:
        return bool(self.meta.get("capture", False))

    def logs_all_after(self, version: int) -> bool:
        """Whether the change log holds every change made after a version."""
        return self.capture and version >= int(self.meta.get("logged_after", 1))

    @property
    def feed_schema(self) -> T.StructType:
        return feed_schema(self.schema)

    def _save_meta(self) -> None:
        fs.write_json(self.spark, self.meta_path, self.meta)

    def note(self, **entries) -> None:
        """Keep facts about the table in its metadata file."""
        self.meta |= entries
        self._save_meta()

    def add_columns(self, schema: T.StructType) -> None:
        """Take on the columns of ``schema`` that the table lacks, in the order given there.

        No file is rewritten: stored rows and recorded changes have null in a new column.
        A name registered in the catalog shows it once it is registered anew.
        """
        known = set(self.schema.fieldNames())
        new = [f.name for f in schema.fields if f.name not in known]
        if not new:
            return
        if known - set(schema.fieldNames()):
            raise ValueError(f"{self.root}: the new schema lacks {sorted(known - set(schema.fieldNames()))}")
        self.schema = T.StructType([self.schema[f.name] if f.name in known else T.StructField(f.name, f.dataType)
                                    for f in schema.fields])
        self.note(schema=self.schema.jsonValue(), added=self.meta.get("added", []) + new)

    def see_new_columns(self) -> None:
        """Read the schema again, which another writer may have extended."""
        self.meta["schema"] = fs.read_json(self.spark, self.meta_path)["schema"]
        self.schema = T.StructType.fromJson(self.meta["schema"])

    # Creation -------------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, rows: DataFrame, key: str,
               capture: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET,
               rows_per_file: int = ROWS_PER_FILE, check_keys: bool = True,
               width: int | None = None, version: int = 1,
               history: bool = True, replace: bool = False, width_step: int = 1) -> "KeyedTable":
        """Full load: write ``rows`` as a new table at ``root``.

        Fails if the location already holds data (unless ``replace``), or (with ``check_keys``) if a
        key is null or repeated.  Files are clustered by key.  With ``capture``
        the change feed is on from the next commit; the load itself is not in it.
        A bucket width that is not given is rounded up to a multiple of ``width_step``.
        """
        root = root.rstrip("/")
        if not replace and fs.has_data(spark, f"{root}/data"):
            raise KeyExists(f"{root} already holds data")
        if width and not check_keys:
            layout, n = Layout(width=int(width), rows_per_file=rows_per_file), None
        else:
            layout, n = plan_layout(spark, rows, key, rows_per_bucket, rows_per_file, check_keys)
            if width:
                layout.width = int(width)
            elif layout.width > 0:
                layout.width = math.ceil(layout.width / width_step) * width_step
        out = rows.withColumn(BUCKET, bucket_of(key, layout.width))
        stage = None
        if n is not None and n <= layout.rows_per_file:
            out = out.repartition(1).sortWithinPartitions(BUCKET, key)
        else:
            stage = _made(f"{root}/_stage/load-{uuid.uuid4().hex[:12]}")
            out.write.partitionBy(BUCKET).parquet(stage, **PACKED)
            out = _arranged(spark, stage, rows.schema, [key], layout.rows_per_file)
        (out.write.mode("overwrite" if replace else "errorifexists")
         .partitionBy(BUCKET).parquet(f"{root}/data", **PACKED))
        if stage:
            _remove_own(spark, stage)
        fs.mkdirs(spark, f"{root}/data")
        fs.mkdirs(spark, f"{root}/changes")
        fs.mkdirs(spark, f"{root}/history")
        meta = {"key": key, "schema": rows.schema.jsonValue(), "width": layout.width,
                "rows_per_file": layout.rows_per_file, "capture": False,
                "version": version, "base_version": version}
        fs.write_json(spark, f"{root}/_table.json", meta)
        t = cls(spark, root)
        entries = [(version, _now(), "WRITE", n, 0, n, 0, "full load")]
        if n is None:
            history = False
        if capture:
            t.meta |= {"capture": True, "logged_after": version}
            t._save_meta()
            entries.append((version, _now(), "SET TBLPROPERTIES", 0, 0, 0, 0, "change capture on"))
        if history:
            t._append_history(entries)
        return t

    @classmethod
    def create_empty(cls, spark: SparkSession, root: str, schema: T.StructType, key: str,
                     width: int, rows_per_file: int = ROWS_PER_FILE) -> "KeyedTable":
        """An empty table with a given layout; no Spark job runs."""
        root = root.rstrip("/")
        for sub in ("data", "changes", "history"):
            fs.mkdirs(spark, f"{root}/{sub}")
        fs.write_json(spark, f"{root}/_table.json", {
            "key": key, "schema": schema.jsonValue(), "width": int(width),
            "rows_per_file": rows_per_file, "capture": False, "version": 0, "base_version": 0})
        return cls(spark, root)

    # Reading --------------------------------------------------------------
    def read(self, with_bucket: bool = False) -> DataFrame:
        """Current rows.  The file list is taken now: re-read after a commit."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField(BUCKET, T.LongType())])
        df = self.spark.read.schema(schema).parquet(self.data_path)
        return df if with_bucket else df.drop(BUCKET)

    def stored_buckets(self) -> list[int]:
        """Numbers of the buckets that have a folder."""
        return [int(name.split("=", 1)[1]) for name in fs.child_dirs(self.spark, self.data_path)
                if name.startswith(f"{BUCKET}=")]

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        """Rows of the given buckets only.

        The table's folder is listed once, by name; files are listed and read only in
        the buckets asked for, which keeps a small commit cheap on a table with many.
        """
        schema = T.StructType(list(self.schema.fields) + [T.StructField(BUCKET, T.LongType())])
        stored = set(self.stored_buckets()) if buckets else set()
        paths = [f"{self.data_path}/{BUCKET}={int(b)}" for b in sorted(stored.intersection(buckets))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.data_path)
                .parquet(*paths))

    def changes(self, from_version: int | None = None) -> DataFrame:
        """The change feed as a batch DataFrame, from a version on."""
        df = self.spark.read.schema(self.feed_schema).parquet(self.changes_path)
        if from_version is not None:
            df = df.where(F.col("_commit_version") >= F.lit(int(from_version)))
        return df

    def change_stream(self, from_version: int | None = None,
                      max_files: int | None = None) -> DataFrame:
        """The change feed as a stream of the files committed to it.

        ``max_files`` caps the files per micro-batch, which bounds a batch's
        size when a large backlog is drained.
        """
        reader = self.spark.readStream.schema(self.feed_schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", int(max_files))
        df = reader.parquet(self.changes_path)
        if from_version is not None:
            df = df.where(F.col("_commit_version") >= F.lit(int(from_version)))
        return df

    def history(self) -> DataFrame:
        """One row per commit: version, time, operation and row counts."""
        return (self.spark.read.schema(HISTORY).option("timestampFormat", TS_TEXT)
                .json(self.history_path))

    # Switches -------------------------------------------------------------
    def enable_capture(self) -> None:
        """Record row changes from the next commit on, as a history entry."""
        if self.capture:
            return
        self.meta |= {"capture": True, "logged_after": self.version}
        self._append_history([(self.version, _now(), "SET TBLPROPERTIES", 0, 0, 0, 0,
                               "change capture on")])
        self._save_meta()

    # Commits --------------------------------------------------------------
    def _append_history(self, rows: list[tuple]) -> None:
        """Append commit records as one small JSON-lines file (no Spark job)."""
        first = rows[0][0]
        name = f"v{int(first):012d}-{uuid.uuid4().hex[:8]}.json"
        lines = []
        for r in rows:
            rec = dict(zip(HISTORY.fieldNames(), r))
            rec["commit_time"] = rec["commit_time"].astimezone(timezone.utc).strftime(TS_TEXT_PY)
            lines.append(json.dumps(rec))
        fs.write_text(self.spark, f"{self.history_path}/{name}", "\n".join(lines) + "\n")

    def _stage_path(self, name: str) -> str:
        return f"{self.root}/_stage/{name}"

    def touched_buckets(self, keys: DataFrame, key: str | None = None) -> list[int]:
        """Bucket numbers of a set of keys; only these numbers reach the driver."""
        k = key or self.key
        rows = keys.where(F.col(k).isNotNull()).select(bucket_of(k, self.width).alias("b")) \
            .distinct().collect()
        return sorted(int(r["b"]) for r in rows)

    def stage_rows(self, rows: DataFrame, path: str) -> None:
        """Write new rows for some buckets to a stage folder, partitioned by bucket."""
        (rows.withColumn(BUCKET, bucket_of(self.key, self.width))
         .write.mode("overwrite").partitionBy(BUCKET).parquet(path, **PACKED))

    def overwrite_from_stage(self, path: str, touched: list[int],
                             sort_keys: list[str] | None = None) -> None:
        """Replace the touched buckets with the staged rows; only those buckets are rewritten.

        Whole buckets are placed by one task each, without a shuffle.  A bucket or a key holding
        many rows (a hot join key in a view) is cut by key and ``sort_keys`` and split across
        tasks; every file is sorted and files of a bucket never overlap.
        A touched bucket with no staged rows is overwritten with an empty file set.
        """
        if not touched:
            return
        present = {int(d.split("=", 1)[1]) for d in fs.child_dirs(self.spark, path)
                   if d.startswith(f"{BUCKET}=")}
        if present:
            keys = [self.key] + [k for k in (sort_keys or []) if k != self.key]
            out = _arranged(self.spark, path, self.schema, keys, int(self.meta["rows_per_file"]))
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET).parquet(self.data_path, **PACKED))
        for b in touched:
            if b not in present:
                (self.spark.createDataFrame([], self.schema).coalesce(1)
                 .write.mode("overwrite").parquet(f"{self.data_path}/{BUCKET}={b}"))

    def replace_all(self, path: str, sort_keys: list[str] | None = None) -> None:
        """Replace every row by those staged at ``path``."""
        keys = [self.key] + [k for k in (sort_keys or []) if k != self.key]
        (_arranged(self.spark, path, self.schema, keys, int(self.meta["rows_per_file"]))
         .write.mode("overwrite").partitionBy(BUCKET).parquet(self.data_path, **PACKED))

    def publish_changes(self, staged: str, first: int, last: int) -> None:
        """Move staged change files into the feed under names tied to the commit."""
        for f in fs.data_files(self.spark, staged):
            name = f.rsplit("/", 1)[1]
            target = f"{self.changes_path}/v{first:012d}-{last:012d}-{name}"
            if not fs.exists(self.spark, target):
                fs.rename(self.spark, f, target)

    def stage_changes(self, label: str, change_rows: DataFrame) -> tuple[str, DataFrame]:
        """Write a commit's change rows to a new stage; returns the stage and the rows read back.

        Everything else about the commit is computed from the staged rows, so
        their source is read once.
        """
        stage = _made(self._stage_path(f"{label}-{uuid.uuid4().hex[:12]}"))
        (change_rows.select(*self.feed_schema.fieldNames())
         .sortWithinPartitions("_commit_version", self.key).write.parquet(f"{stage}/changes", **PACKED))
        return stage, self.spark.read.schema(self.feed_schema).parquet(f"{stage}/changes")

    def drop_stage(self, stage: str) -> None:
        """Give up a stage that turned out to hold nothing to commit."""
        _remove_own(self.spark, stage)

    def commit(self, stage: str, versions: list[int], touched: list[int], new_rows: DataFrame,
               history: DataFrame) -> None:
        """Apply a stage made by :meth:`stage_changes`.

        ``versions`` are the commits it covers (or their first and last),
        ``new_rows`` the touched buckets' new contents and ``history`` one record
        per commit.  All are staged before any visible write.
        """
        self.stage_rows(new_rows, f"{stage}/data")
        # A feed can hold millions of commits, so their records are not gathered in one task.
        (history.select(*HISTORY.fieldNames()).write.mode("overwrite")
         .option("timestampFormat", TS_TEXT).json(f"{stage}/history", compression="gzip"))
        fs.write_json(self.spark, f"{stage}/_STAGED", {"versions": versions, "touched": touched})
        self._publish(stage)

    def finish_commits(self) -> list[int]:
        """Publish commits that were staged in full before a crash; returns their versions.

        Every writer calls this before it plans new work: planned against
        half-published data, new keys of the old commit would look like stored ones.
        """
        return [v for stage in fs.unpublished(self.spark, f"{self.root}/_stage")
                for v in self._publish(stage)]

    def _publish(self, stage: str) -> list[int]:
        info = fs.read_json(self.spark, f"{stage}/_STAGED")
        versions = [int(v) for v in info["versions"]]
        first, last = min(versions), max(versions)
        self.overwrite_from_stage(f"{stage}/data", info["touched"])
        if self.capture:
            self.publish_changes(f"{stage}/changes", first, last)
        for f in fs.data_files(self.spark, f"{stage}/history"):
            target = f"{self.history_path}/v{first:012d}-{last:012d}-{f.rsplit('/', 1)[1]}"
            if not fs.exists(self.spark, target):
                fs.rename(self.spark, f, target)
        self.meta["version"] = max(self.version, last)
        for v in versions:
            self.meta.get("rejected", {}).pop(str(v), None)
        self._save_meta()
        fs.write_text(self.spark, f"{stage}/_PUBLISHED", "")
        _remove_own(self.spark, stage)
        return versions

    def without_superseded(self, rows: DataFrame, version_col: str, oldest: int | None = None) -> DataFrame:
        """Rows whose key has no later change in the change log.

        Late rows pass through here, so that they never overwrite newer ones.  With
        ``oldest``, the lowest version among ``rows``, the log is read from there only.
        """
        logged = (without_preimages(self.changes(oldest)).groupBy(self.key)
                  .agg(F.max("_commit_version").alias("_logged")))
        return (rows.join(logged, self.key, "left")
                .where(F.col("_logged").isNull() | (F.col("_logged") <= F.col(version_col)))
                .select(*rows.columns))

    def reload(self, rows: DataFrame, check_keys: bool = True, version: int | None = None) -> None:
        """Replace every row by a full reload that stands at an upstream version.

        ``version`` is the last one that ``rows`` contain, by default the last applied
        here.  The reload takes no version of its own, so the next upstream commit or
        batch is still ahead of the table.  Readers of the change feed that start
        afresh begin after it; changes recorded before it are history.
        """
        self.finish_commits()
        version = max(self.version, version or 0)
        stage = _made(self._stage_path(f"reload-{version}-{uuid.uuid4().hex[:8]}"))
        if check_keys:
            plan_layout(self.spark, rows, self.key, check_keys=True)
        self.stage_rows(rows, f"{stage}/data")
        self.replace_all(f"{stage}/data")
        n = self.read().count()
        self._append_history([(version, _now(), "WRITE", n, 0, n, 0, "full reload")])
        self.meta |= {"base_version": version, "version": version}
        self._save_meta()
        _remove_own(self.spark, stage)

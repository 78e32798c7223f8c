"""A change feed passed on without its repeats.

Repeats can arrive at any distance, so no watermark says when a row may be forgotten.  What
was passed on is itself the memory: it is stored by commit version, and a micro-batch is
compared with the stored rows of its own versions only.  The stream keeps no state besides,
and a batch that is run again finds its rows there and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep.functions.buckets import BUCKET, bucket_of
from joinkeep.streaming.drain import drain
from joinkeep.tables import KeyedTable

VERSIONS_PER_BUCKET = 10_000


class DistinctFeed:
    """The stored rows of a change feed, each key, version and change type once."""

    def __init__(self, spark: SparkSession, root: str, identity: list[str]):
        self.root, self.identity = root.rstrip("/"), identity
        self.store = KeyedTable(spark, f"{self.root}/rows")

    @classmethod
    def create(cls, stream: DataFrame, root: str, key: str, versions_per_bucket: int = VERSIONS_PER_BUCKET) -> "DistinctFeed":
        """An empty store for the rows of ``stream``, a change feed of rows with this key."""
        spark = stream.sparkSession
        KeyedTable.create_empty(spark, f"{root}/rows", stream.schema, "_commit_version", versions_per_bucket)
        return cls(spark, root, [key, "_commit_version", "_change_type"])

    def read(self) -> DataFrame:
        return self.store.read()

    def follow(self, stream: DataFrame) -> dict:
        """Pass on what the stream has delivered since the last call."""
        return drain(stream, self.apply, f"{self.root}/_checkpoint")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch that were not passed on before."""
        touched = self.store.touched_buckets(batch)
        passed_on = self.store.read_buckets(touched).select(*self.identity)
        (batch.dropDuplicates(self.identity).join(passed_on, self.identity, "left_anti")
         .withColumn(BUCKET, bucket_of(self.store.key, self.store.width))
         .repartition(BUCKET, *self.identity[:1]).sortWithinPartitions(BUCKET, "_commit_version")
         .write.mode("append").partitionBy(BUCKET).parquet(self.store.data_path))

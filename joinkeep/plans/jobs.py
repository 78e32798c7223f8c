"""Jobs over the two-sided (and three-sided) layout of the input tables.

Each job reads its inputs from a folder of Parquet tables, stores what it
builds under a run folder, and returns DataFrames read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep.plans.feeds import land_changes
from joinkeep.plans.upserts import apply_batches
from joinkeep.sources import catalog
from joinkeep.sources.inputs import distinct_rows, read_input
from joinkeep.streaming.refresh import JoinView, Side
from joinkeep.tables import KeyedTable


@dataclass
class Inputs:
    """The input tables of one folder, read with their declared schemas."""
    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_input(self.spark, self.folder, name)

    @property
    def side1(self) -> DataFrame:
        """side1_full with exact repeated rows once."""
        return distinct_rows(self.side1_full)


@dataclass
class Pipeline:
    """Stored tables and views of one run."""
    spark: SparkSession
    root: str
    inputs: Inputs
    db: str | None = None
    t1: KeyedTable | None = None
    t2: KeyedTable | None = None
    t3: KeyedTable | None = None
    view: JoinView | None = None
    landed: dict[str, int] = field(default_factory=dict)

    def load_side1(self) -> KeyedTable:
        self.t1 = KeyedTable.create(self.spark, f"{self.root}/table1", self.inputs.side1, "id",
                                    capture=True)
        return self.t1

    def load_side2(self) -> KeyedTable:
        self.t2 = KeyedTable.create(self.spark, f"{self.root}/table2", self.inputs.side2_full,
                                    "id", capture=True)
        return self.t2

    def load_side3(self, width_step: int = 1) -> KeyedTable:
        self.t3 = KeyedTable.create(self.spark, f"{self.root}/table3", self.inputs.side3_full,
                                    "row_id", capture=True, width_step=width_step)
        return self.t3

    def full_load(self) -> JoinView:
        """Store both sides clustered by id with capture on, then store their join."""
        self.load_side1()
        self.load_side2()
        self.view = JoinView.create(self.spark, f"{self.root}/joined",
                                    [Side(self.t1, "id"), Side(self.t2, "id")], "id")
        if self.db:
            self.register()
        return self.view

    def register(self) -> None:
        """Bind the schema and the names table1, table2 and joined to their folders."""
        catalog.register_schema(self.spark, self.db, self.root)
        catalog.register_table(self.spark, self.db, "table1", self.t1.data_path)
        catalog.register_table(self.spark, self.db, "table2", self.t2.data_path)
        catalog.register_table(self.spark, self.db, "joined", self.view.data.data_path)

    def upsert_side1(self, up_to: int | None = None, only: list[int] | None = None) -> dict:
        return apply_batches(self.t1, self.inputs.side1_batches, up_to=up_to, only=only)

    def _land(self, table: KeyedTable, feed: DataFrame, up_to: int | None) -> dict:
        """Land what this run has not landed yet: each landing takes all versions up to a cut."""
        delivered = feed.where(F.col("_commit_version") > self.landed.get(table.root, table.base_version))
        done = land_changes(table, delivered, up_to)
        self.landed[table.root] = table.version if up_to is None else up_to
        return done

    def land_side2(self, up_to: int | None = None) -> dict:
        return self._land(self.t2, self.inputs.side2_feed, up_to)

    def land_side3(self, up_to: int | None = None) -> dict:
        return self._land(self.t3, self.inputs.side3_feed, up_to)


def middle_version(feed: DataFrame) -> int:
    """A version inside the feed's range: the middle of its lowest and highest."""
    r = feed.agg(F.min("_commit_version"), F.max("_commit_version")).first()
    return (int(r[0]) + int(r[1])) // 2


def tail_bound(df: DataFrame, key: str = "id") -> int:
    """A key bound that keeps the top 2 % of a table's key range."""
    r = df.agg(F.min(key), F.max(key)).first()
    lo, hi = int(r[0]), int(r[1])
    return lo + (hi - lo) * 98 // 100


def middle_batch(batches: DataFrame) -> int:
    r = batches.agg(F.min("batch_no"), F.max("batch_no")).first()
    return (int(r[0]) + int(r[1])) // 2


def tail(df: DataFrame, lower: int, key: str = "id") -> DataFrame:
    """Rows with key at or above ``lower``, in ascending key order."""
    return df.where(F.col(key) >= F.lit(int(lower))).orderBy(key)

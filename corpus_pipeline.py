"""Prepare a training corpus: every stage works on all documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep.llm import decontaminate, exact_dedup, jobs, mixing, quality, simhash
from joinkeep.llm.storage import stored


def _only(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The documents with these ids, and those without an id; repeated rows once."""
    named = docs.join(kept_ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return named.unionByName(docs.where("doc_id IS NULL"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= jobs.ACCEPTED_SCORE)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the longest original of each group of texts that are equal but for white space."""
    return _only(docs, exact_dedup.exact_duplicates(docs).where("kept").select("doc_id"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of linked SimHash fingerprints."""
    groups = simhash.near_duplicates(docs, words_per_shingle=3, max_distance=2)
    return _only(docs, groups.where("doc_id = component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Their ids are stored first: as Spark then knows how few they are, it sends them to the
    documents, whose texts are neither shuffled nor sorted.
    """
    leaks = decontaminate.leaked_passages(docs, jobs.table(spark, folder, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaking-documents"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until every source has its weight."""
    return mixing.mix_sources(docs, max_repeats=jobs.MAX_REPEATS)


STAGES = [
    ("keep good quality", keep_good_quality),
    ("keep one of equal texts", keep_one_of_equal_texts),
    ("keep one of near duplicates", keep_one_of_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``, writing each result as Parquet."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The operators applied to whole tables: each job takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkeep.llm import (centroids, decontaminate, exact_dedup, language, line_dedup, mixing, page_text,
                          private_data, quality, simhash, token_counts, url_rules)

ACCEPTED_SCORE = 0.3
BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]
MAX_REPEATS = 2.0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(docs: DataFrame, labels: DataFrame):
    """A quality model that never saw the labels of fold 0 of 5."""
    return quality.fit(docs, labels.where(fold(5) != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality and say whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"),
                       quality.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in every document."""
    return private_data.private_data(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that hold passages of the benchmark, with the item and the place."""
    return decontaminate.leaked_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw fold 1 of 3."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(fold(3) != 1))
    return docs.select("doc_id", (fold(3) == 1).alias("held_out"),
                       language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by encoded length, with totals for every context limit."""
    lengths = table(spark, folder, "documents").select(
        token_counts.encoded_length(F.col("text"), token_counts.default_ranks_file()).alias("n_tokens"))
    return token_counts.length_histogram(lengths)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove sentences that an earlier document, or the same one, already had."""
    return line_dedup.without_repeats(table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Say for every document which one of its group of equal texts stays."""
    groups = exact_dedup.exact_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules for its URL."""
    return url_rules.judge(table(spark, folder, "pages"), BLOCKED, ALLOWED)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources so that none is repeated more than twice while all documents are used."""
    return mixing.mix_sources(table(spark, folder, "documents"), max_repeats=MAX_REPEATS).select(
        "doc_id", "source", "n_tokens", "epoch", "block_order", "row_order")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around eight centroids, with exact distances."""
    return centroids.centroid_clusters(table(spark, folder, "embeddings"), clusters=8, rounds=10)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_text.page_texts(table(spark, folder, "pages"))

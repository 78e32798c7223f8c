"""Token totals, quantiles and truncated totals from an exact histogram of lengths."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored

# The pattern that splits text into pieces before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 1024


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})


def encoded_length(text: Column, ranks_file: str) -> Column:
    """Number of tokens of a text; 0 for null.

    ``ranks_file`` lists byte pairs by rank.  The driver reads it and sends its
    content, under a megabyte, to the tasks, which need no access to the file.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks).encode_ordinary
        return pa.array(np.array([len(encode(t.as_py() or "")) for t in texts], np.int64))

    return tokens(text)


def default_ranks_file() -> str:
    """The multilingual ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Documents by length, with sums over all longer ones.

    One row per length n that occurs: ``documents`` and ``tokens`` of that length;
    ``documents_from`` and ``tokens_from`` for lengths n and above;
    ``tokens_cut`` in all when every text is cut to n tokens; ``quantile``, the
    share of documents with at most n tokens.  An empty table gives no row.

    Sums run within blocks of lengths and over block totals, so no task sees the
    whole histogram.  The counts are stored first, so that every text is encoded once.
    """
    n = F.col("n_tokens")
    counts = stored(lengths.groupBy(F.col(length_col).cast("long").alias("n_tokens"))
                    .agg(F.count("*").alias("documents")), "lengths")
    rows = counts.withColumn("tokens", n * F.col("documents")).withColumn("block", F.floor(n / _BLOCK))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("block", *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_above")
                                      for c in "dt"),
                           *(F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (rows.withColumn("documents_from", F.sum("documents").over(within))
            .withColumn("tokens_from", F.sum("tokens").over(within)).join(blocks, "block")
            .withColumn("documents_from", F.col("documents_from") + F.col("d_above"))
            .withColumn("tokens_from", F.col("tokens_from") + F.col("t_above"))
            .select("n_tokens", "documents", "tokens", "documents_from", "tokens_from",
                    (F.col("t_all") - F.col("tokens_from") + n * F.col("documents_from")).alias("tokens_cut"),
                    ((F.col("d_all") - F.col("documents_from") + F.col("documents")) / F.col("d_all"))
                    .alias("quantile")))


def tokens_at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: texts and tokens in all, texts cut, and tokens kept."""
    longer = F.col("n_tokens") > limit
    return histogram.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.when(longer, F.col("documents"))), F.lit(0)).alias("documents_cut"),
        F.coalesce(F.sum(F.when(longer, F.col("documents") * limit).otherwise(F.col("tokens"))), F.lit(0))
        .alias("tokens_kept"))

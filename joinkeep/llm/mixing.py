"""Mix sources by temperature: raise their token shares to a common power.

An exponent of 1 keeps the natural shares and 0 makes all equal.  The exponent is
found by bisection, and each source is then read in whole or partial epochs until
its share of the token budget is used.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored

LEAST_BLOCKS = 1024
ROWS_PER_BLOCK = 10_000
ADDED = ("n_tokens", "epoch", "block_order", "row_order")


def word_count(text: Column) -> Column:
    """Words of a text, its measure of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, target_entropy: float | None = None,
                    max_repeats: float | None = None, steps: int = 24) -> float:
    """The exponent whose weights meet one target, by bisection between 0 and 1.

    ``sources`` has a positive ``share`` per source.  ``target_entropy`` (in nats)
    gives the largest exponent whose weights have at least that entropy, or 0 if
    none has; ``max_repeats`` the smallest that repeats no source more often, when
    the largest source is read once.  Every step is one aggregate over the sources,
    so there may be any number of them.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(steps):
        exponent = (low + high) / 2
        power = F.pow("share", F.lit(exponent))
        total, logs, least, most = sources.agg(F.sum(power), F.sum(power * F.log("share")),
                                               F.min("share"), F.max("share")).first()
        if total is None:
            return 1.0
        if target_entropy is None:
            flatter_allowed = (most / least) ** (1 - exponent) <= max_repeats
        else:
            flatter_allowed = log(total) - exponent * logs / total < target_entropy
        low, high = (low, exponent) if flatter_allowed else (exponent, high)
    return high if target_entropy is None else low


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
                budget: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 0) -> DataFrame:
    """Repeat or thin out documents until every source has its weight in tokens.

    ``budget`` is the number of tokens to give out; without it, it is the smallest
    that uses every source whole at least once, so no document is lost.  A source's
    documents lie in blocks by the hash of their id, so many that a block stays small
    however large the table is.  Whole epochs take all blocks; a
    last, partial epoch takes blocks in order and then documents of one more block
    while they fit, so a source never exceeds its budget.

    Returns the columns of ``docs`` and, replacing any of the same names, ``n_tokens``,
    ``epoch``, ``block_order`` and ``row_order``: sorted by the last three, every epoch
    is a new permutation of blocks and of the documents in them.  A null source is a
    source of its own.  Sources without any token are read once.  Null texts have no
    tokens.  Repeated rows count each.  An empty table gives an empty result.
    """
    kept = docs.drop(*ADDED)
    rows = kept.withColumn("n_tokens", word_count(F.col(text_col)))
    block_count = max(LEAST_BLOCKS, docs.count() // ROWS_PER_BLOCK)
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(block_count))
    blocks = stored(rows.groupBy(F.col(source_col).alias("source"), block.alias("block"))
                    .agg(F.sum("n_tokens").alias("tokens")), "blocks")
    plan = _plan(blocks, target_entropy, max_repeats, budget)
    joined = (rows.select(F.struct(*rows.columns).alias("row"), F.col(source_col).alias("source"),
                          F.col(id_col).alias("id"), block.alias("block"), "n_tokens").alias("r")
              .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
              .select("r.*", "whole", "cut_block", "left"))
    epochs = F.col("whole") + (F.col("block") < F.col("cut_block")).cast("int")
    full = (joined.where(epochs > 0)
            .select("row", "id", "block", F.explode(F.sequence(F.lit(1), epochs)).alias("epoch")))
    order = Window.partitionBy("source").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = (joined.where(F.col("block") == F.col("cut_block"))
            .withColumn("used", F.sum("n_tokens").over(order)).where("used <= left")
            .select("row", "id", "block", (F.col("whole") + 1).alias("epoch")))
    return full.unionByName(last).select(
        "row.*", "epoch", F.xxhash64("block", "epoch", F.lit(seed)).alias("block_order"),
        F.xxhash64("id", "epoch", F.lit(seed)).alias("row_order"))


def _plan(blocks: DataFrame, target_entropy: float | None, max_repeats: float | None,
          budget: int | None) -> DataFrame:
    """Per source: whole epochs, the block that the last epoch ends in, and tokens left for it."""
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("size"))
    total = sources.agg(F.sum("size")).first()[0] or 0
    filled = stored(sources.where("size > 0").withColumn("share", F.col("size") / total), "sources")
    exponent = mixing_exponent(filled, target_entropy, max_repeats)
    power = F.pow("share", F.lit(exponent))
    scale, largest = filled.agg(F.sum(power), F.max(F.col("share") / power)).first()
    tokens = budget if budget is not None else total * (largest or 0) * (scale or 0)
    due = F.round(power / (scale or 1) * tokens).cast("long")
    weighted = (filled.withColumn("due", due).withColumn("whole", F.expr("due div size").cast("int"))
                .withColumn("rest", F.col("due") - F.col("whole") * F.col("size")))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut = (blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).alias("b")
           .join(weighted.alias("w"), F.col("b.source").eqNullSafe(F.col("w.source")))
           .where("before <= rest")
           .groupBy(F.col("w.source").alias("source"), "whole", "rest")
           .agg(F.max(F.struct("block", "before")).alias("end"))
           .select("source", "whole", F.col("end.block").alias("cut_block"),
                   (F.col("rest") - F.col("end.before")).alias("left")))
    empty = sources.where("size = 0").select("source", F.lit(1).alias("whole"),
                                             F.lit(0).cast("long").alias("cut_block"), F.lit(-1).cast("long").alias("left"))
    return stored(cut.unionByName(empty), "plan")

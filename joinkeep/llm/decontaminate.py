"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed looks at some of the words in a short window and ignores the others, so
that a copied passage is still found when words in it were exchanged.  Seeds of
all documents are looked up among those of the benchmark; around every hit the
two texts are laid on each other and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored

# Places of the words that count.  Together these two hit every passage of 6 to
# 20 words in which up to a fifth of the words, rounded down, were exchanged.
MASKS = ((0, 1, 2, 3), (0, 1, 4, 5))
FEWEST_WORDS = 6
MOST_SEEDS = 1_000_000
PIECE_WORDS = 200


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in order: runs of letters and digits, lower-cased."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(found, lambda word: F.xxhash64(word))


def seeds(hashes: Column, place: Column) -> Column:
    """The seeds that start at one word, one per mask; null where the mask reaches beyond the text."""
    return F.array(*[
        F.when(place + mask[-1] < F.size(hashes), F.xxhash64(F.lit(k), *(F.get(hashes, place + p) for p in mask)))
        for k, mask in enumerate(MASKS)])


def _seed_places(texts: DataFrame) -> DataFrame:
    """(..., seed, place) for every seed of ``words``; ``place`` is the word it starts at.

    Seeds are computed per exploded word rather than in a function over the array:
    that way Spark compiles the whole path from the words to the lookup.
    """
    return (texts.select("*", F.posexplode_outer("words").alias("place", "word")).drop("word")
            .select("*", F.explode(seeds(F.col("words"), F.col("place"))).alias("seed")))


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """(text_id, piece, words): items cut into pieces of bounded length; ``piece`` is the word one starts at.

    Pieces overlap so far that every window lies in one of them, with all seeds that touch it.
    """
    overlap = window + 2 * max(mask[-1] for mask in MASKS)
    starts = F.sequence(F.lit(0), F.greatest(F.size("item_words") - overlap - 1, F.lit(0)), F.lit(PIECE_WORDS))
    return (texts.select("text_id", "item_words", F.explode(starts).alias("piece"))
            .select("text_id", "piece", F.slice("item_words", F.col("piece") + 1, PIECE_WORDS + overlap).alias("words")))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8, window: int = 20,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", most_seeds: int = MOST_SEEDS) -> DataFrame:
    """(id, item, start_word, share): documents that hold a passage of a benchmark item.

    A document holds an item when, in some window of ``window`` words of the item (or
    the whole of a shorter one), at least ``min_share`` of the words stand at the same
    places in the document.  No passage is missed while
    ``min_share`` is 0.8 or more and ``window`` at most 20.  Items of fewer than six words are
    too short to tell from chance and are not looked for.  The best such place is returned, once per document and
    item.  Null and empty texts hold nothing; an item without words is in no document;
    items with equal words are all returned.  Other columns are ignored.

    Each part of the benchmark has at most about ``most_seeds`` seeds and is sent to
    every task; a larger benchmark takes more passes over the documents.  Long items are
    cut into pieces, whose words are sent once and not with every seed.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_words"))
    items = stored(items.where(F.size("item_words") >= FEWEST_WORDS), "items")
    distinct = items.groupBy("item_words").agg(F.min("item").alias("text_id"))
    pieces = _pieces(distinct, window)
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = max(1, -(-total * len(MASKS) // most_seeds))
    words = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    # Every place of a seed counts: a copy of a phrase's second occurrence fits only there.
    table = _seed_places(pieces).where("seed IS NOT NULL").select(
        "text_id", "piece", F.size("words").alias("length"), "seed", F.col("place").alias("item_place")).distinct()
    found = None
    for part in range(parts):
        mine = F.pmod(F.xxhash64("text_id", "piece"), F.lit(parts)) == part
        hits = _passages(_seed_places(words).join(F.broadcast(table.where(mine)), "seed")).join(
            F.broadcast(pieces.where(mine).withColumnRenamed("words", "item_words")), ["text_id", "piece"])
        hits = _compared(hits, window)
        found = hits if found is None else found.unionByName(hits)
    best = found.where(F.col("share") >= min_share).groupBy("id", "text_id").agg(F.max(F.struct("share", -F.col("start_word"))).alias("best"))
    same = distinct.join(items, "item_words").select("text_id", "item")
    return best.join(same, "text_id").select(
        F.col("id").alias(id_col), F.col("item").alias(item_col),
        (-F.col("best.col2")).alias("start_word"), F.col("best.share").alias("share"))


def _passages(hits: DataFrame) -> DataFrame:
    """(id, text_id, piece, offset, passage): the words of a document that a piece would cover, once per place.

    ``offset`` is the place of the piece's first word in the document, and may lie before its start.
    A long document can have very many hits, so none of them keeps more of it than its passage, and
    hits at the same place are merged as they are found.
    """
    offset = F.col("place") - F.col("item_place")
    start = F.greatest(offset, F.lit(0))
    return hits.select("id", "text_id", "piece", offset.alias("offset"), F.slice(
        "words", start + 1, offset + F.col("length") - start).alias("passage")).distinct()


def _compared(hits: DataFrame, window: int) -> DataFrame:
    """Lay each piece over its passages: (id, text_id, start_word, share) per place of the item."""
    before = F.least(F.col("offset"), F.lit(0))
    laid = F.transform("item_words", lambda word, i: F.when(
        (before + i >= 0) & (F.get("passage", (before + i).cast("int")) == word), 1).otherwise(0))
    width = F.least(F.size("same"), F.lit(window))
    shares = F.transform(F.sequence(F.lit(1), F.size("same") - width + 1), lambda start: F.aggregate(
        F.slice("same", start, width), F.lit(0), lambda a, b: a + b) / width)
    return (hits.select("id", "text_id", (F.col("offset") - F.col("piece")).alias("start_word"), laid.alias("same"))
            .groupBy("id", "text_id", "start_word").agg(F.max(F.array_max(shares)).alias("share")))

"""Passages that repeat across documents, found by hashing lines, sentences or paragraphs."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored

# What ends a unit.  Sentences also end with their line.
_SEPARATORS = {"sentence": re.compile(r"(?<=[.!?…])\s+|\n"), "line": re.compile(r"\n"),
               "paragraph": re.compile(r"\n[^\S\n]*\n\s*")}
_UNITS = "id long, content long, start long, end long, digest binary"


def units(text: str, unit: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, digest) of the units of a text; the end includes the separator.

    The digest ignores case and spacing.  A unit of fewer than ``min_words`` words says
    little alone, so its digest covers the unit before it as well; without one it is
    left out, as are units without words.
    """
    start, before = 0, ""
    for stop, after in [*(m.span() for m in _SEPARATORS[unit].finditer(text)), (len(text), len(text))]:
        words = text[start:stop].lower().split()
        if words:
            own = " ".join(words)
            if len(words) >= min_words or before:
                content = own if len(words) >= min_words else f"{before}\n{own}"
                yield start, after, hashlib.blake2b(content.encode(), digest_size=16).digest()
            before = own
        start = after


def repeated_passages(docs: DataFrame, unit: str = "sentence", min_words: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, content, start, end) of every unit that occurred before, in characters of the text.

    Occurrences rank by document id, nulls first, then by place; the first of each unit is not
    returned.  Rows that repeat an id and its text count as one document; ``content``, a hash
    of the text, tells apart different texts under one id.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row.as_py(), content.as_py(), *found) for row, content, text in zip(*batch.columns)
                    for found in units(text.as_py() or "", unit, min_words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5,
                                                (*[pa.int64()] * 4, pa.binary()))],
                names=["id", "content", "start", "end", "digest"])

    every = stored(docs.select(id_col, F.xxhash64(text_col).alias("content"), text_col).mapInArrow(split, _UNITS), "units")
    place = F.struct("id", "content", "start")
    # Stored before the join: Spark then splits the copies of a very frequent unit among tasks.
    first = stored(every.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                   .where("times > 1").select("digest", "first"), "repeated-units")
    return (every.join(first, "digest").where(place > F.col("first"))
            .select(F.col("id").alias(id_col), "content", "start", "end"))


def without_repeats(docs: DataFrame, unit: str = "sentence", min_words: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines, sentences or paragraphs that occurred before.

    Returns (id, text, removed) per row: ``removed`` lists the cut spans as
    (start, end) in characters of the original text, in order, empty where nothing
    repeats.  A null text stays null.  Other columns are ignored.
    """
    cuts = (repeated_passages(docs, unit, min_words, id_col, text_col)
            .groupBy(F.col(id_col).alias("_id"), "content").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed")))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept = []
        for text, spans in zip(texts, removed):
            text, done, parts = text.as_py(), 0, []
            for span in spans.as_py() or []:
                parts.append(text[done:span["start"]])
                done = span["end"]
            kept.append(text and "".join([*parts, text[done:]]))
        return pa.array(kept, pa.string())

    joined = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(
        cuts, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("content")), "left")
    return joined.select(
        id_col, F.when(F.col("removed").isNull(), F.col("text")).otherwise(cut("text", "removed")).alias("text"),
        F.coalesce("removed", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("removed"))

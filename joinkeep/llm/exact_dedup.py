"""Exact duplicates by content digest, found with an index of live digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.cuckoo import DigestIndex
from joinkeep.llm.storage import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LIVE_DIGESTS = 200_000
_GROUP = "digest binary, keep_length long, keep_id long, group_size long"


def _digests(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text's UTF-8 bytes without ASCII white space; null counts as empty."""
    return pa.array([hashlib.sha256((t.as_py() or b"").translate(None, WHITE_SPACE)).digest()
                     for t in texts], pa.binary())


def _rank(row: tuple) -> tuple:
    """Order of (length, id): longer texts first, then smaller ids, none last."""
    return -row[0], row[1] is None, row[1]


def _merge(batches: Iterator[pa.RecordBatch], live_digests: int) -> Iterator[pa.RecordBatch]:
    """Fold rows of one digest into one: the longest text, then the smallest id, stays.

    Holds about ``live_digests`` digests: beyond that the oldest are written out and
    deleted from the index.  They may come again, unless the rows are sorted by digest.
    """
    index = DigestIndex()

    def out(groups: list) -> pa.RecordBatch:
        columns = zip(*((d, *v) for d, v in groups)) if groups else [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3))],
            names=["digest", "keep_length", "keep_id", "group_size"])

    for batch in batches:
        for digest, length, row, size in zip(*(c.to_pylist() for c in batch.columns)):
            known = index.get(digest)
            if known:
                best = min(known[:2], (length, row), key=_rank)
                index.insert(digest, (*best, known[2] + size))
            else:
                index.insert(digest, (length, row, size))
        if len(index) > live_digests:
            oldest = [d for d, _ in islice(index.items(), len(index) - max(live_digests // 2, 1))]
            yield out([(d, index.delete(d)) for d in oldest])
    yield out(list(index.items()))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     live_digests: int = LIVE_DIGESTS) -> DataFrame:
    """Say for every row which document of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space.  The
    document with the most characters stays, the smallest id among those.
    Returns (id, keep_id, group_size, kept, digest) per row.  Null texts count as
    empty and form one group.  Rows that repeat an id and its text are counted
    each and share their verdict.  Other columns are ignored; an empty table
    gives an empty result.  Ids are BIGINT; a row without one stays only if its
    group has no other.

    Each task first merges its own rows in a bounded index, so a text that makes
    up a third of all rows sends few rows per task to the shuffle.  Behind it the
    rows are sorted, so the same bounded index sees each digest in one run.
    """
    rows = stored(docs.select(
        F.col(id_col), F.arrow_udf(_digests, "binary")(F.col(text_col).cast("binary")).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("length")), "digests")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge(batches, live_digests)

    partial = rows.select("digest", "length", id_col, F.lit(1).cast("long").alias("size")).mapInArrow(merge, _GROUP)
    groups = partial.repartition("digest").sortWithinPartitions("digest").mapInArrow(merge, _GROUP)
    return rows.join(groups, "digest").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "digest")

"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that differ in few words differ in few bits.  Fingerprints are
cut into segments and indexed by each segment's number and value.  Of two that are
close, at least one segment differs in its share of the bits or less, so looking up
the small Hamming ball around every segment finds all partners, whose complete
distance is then checked.

Near copies can crowd one segment value.  Such values are left out of the index, and
the fingerprints that look them up are matched by whole values instead, which no two
share: each lists the ball of half the distance around it, and close ones meet there.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.components import connected_components
from joinkeep.llm.storage import stored

SEGMENTS = 2
CROWD = 64
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of one text, as an unsigned number.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased;
    a shingle is consecutive words joined by one space.  A text with fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    count = len(words) - size + 1
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[k:] for k in range(size)))),
                 repeat(seed))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(_SHINGLES_AT_ONCE, count - start))
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """(id, fingerprint BIGINT) per row of ``docs``; a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py() or b"", words_per_shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select(F.col(id_col), simhash(F.col(text_col).cast("binary")).alias("fingerprint"))


def ball(bits: int, radius: int) -> list[int]:
    """What to XOR a number of that many bits with to reach every value within ``radius`` bits."""
    flips = [sum(1 << bit for bit in c) for size in range(radius + 1) for c in combinations(range(bits), size)]
    return [x - (1 << 64) if x >> 63 else x for x in flips]


def _around(value: str, bits: int, radius: int):
    flips = F.array(*[F.lit(x).cast("long") for x in ball(bits, radius)])
    return F.explode(F.transform(flips, lambda flip: F.col(value).bitwiseXOR(flip))).alias("value")


def segment_index(distinct: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """(fingerprint, segment, value): every fingerprint under each of its segments."""
    width = 64 // segments
    values = [F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(F.lit((1 << width) - 1))
              for k in range(segments)]
    return distinct.select("fingerprint", F.posexplode(F.array(*values)).alias("segment", "value"))


def close_links(distinct: DataFrame, max_distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits (0, 2 or 4).

    ``distinct`` holds each ``fingerprint`` once.  A segment value with more than
    ``crowd`` fingerprints counts as crowded; the bound decides how a link is found, not whether.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4: fingerprints in crowds meet half way")
    place = ["segment", "value"]
    index = segment_index(distinct)
    crowded = stored(index.groupBy(*place).count().where(F.col("count") > crowd).select(*place), "crowded")
    lookups = index.select(F.col("fingerprint").alias("a"), "segment",
                           _around("value", 64 // SEGMENTS, max_distance // SEGMENTS))
    matches = (lookups.join(index.join(crowded, place, "left_anti").withColumnRenamed("fingerprint", "b"), place)
               .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))
    near_crowds = lookups.join(crowded, place, "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    return matches.select("a", "b").unionByName(_met_half_way(near_crowds, max_distance)).distinct()


def _met_half_way(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all close fingerprints, found by whole values.

    Each partner spends half of the allowed bits, so all that list one value are within
    ``max_distance`` of each other and are linked to the smallest among them.
    """
    entries = distinct.select("fingerprint", _around("fingerprint", 64, max_distance // 2))
    met = (entries.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("members"))
           .where("members > 1").select("value", "b"))
    return (entries.join(met, "value").select(F.col("fingerprint").alias("a"), "b")
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by few differing bits.

    Returns (id, fingerprint BIGINT, component_id) per row of ``docs``;
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Null and empty texts share fingerprint 0 and are linked like any
    others.  Repeated rows come back as often as they came in.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    groups = connected_components(close_links(first.select("fingerprint"), max_distance))
    first = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    first = first.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")

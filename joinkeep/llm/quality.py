"""Quality classifier: supervised subword embeddings averaged per document.

Every word, pair of neighbouring words and character n-gram is hashed to a
bucket that has a learned vector.  A document is the average of its features'
vectors, and a softmax over that average gives the probability of good quality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.ngrams import (Family, character_ngrams, groups_of_texts, joined, mixed, sums,
                                 words)

BUCKET_BITS = 17
NGRAM_SIZES = (3, 4)
_WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FIXED_POINT = 1 << 16
_ANY_TEXT = 0


def features(texts: list[bytes]) -> list[Family]:
    """Buckets of all features of the texts, family by family.

    A pair of words is hashed by their difference, so that a word said twice in a
    row gives the same feature whatever the word.
    """
    data, starts, ends = joined(texts)
    word, _ = words(data, starts, ends, ~_WHITE_SPACE[data])
    pairs = Family(word.hashes[1:] - word.hashes[:-1], word.first,
                   np.maximum(word.last - 1, word.first))
    families = [word, pairs, *(character_ngrams(data, starts, ends, n) for n in NGRAM_SIZES)]
    return [f._replace(hashes=mixed(f.hashes, k, BUCKET_BITS)) for k, f in enumerate(families)]


def _counted(texts: pa.Array) -> pa.Array:
    """Each text's distinct buckets and how often it has them."""
    found = [np.unique(np.concatenate([[_ANY_TEXT], *(f.hashes for f in features([t.as_py() or b""]))]),
                       return_counts=True) for t in texts]
    ends = np.cumsum([0, *(len(b) for b, _ in found)]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, np.concatenate([[], *(f[k] for f in found)]).astype(np.int32))
             for k in (0, 1)]
    return pa.StructArray.from_arrays(lists, ["buckets", "counts"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", per_label: int = 1000, size: int = 8, epochs: int = 8,
        rate: float = 4.0, seed: int = 7) -> np.ndarray:
    """Learn how much each bucket speaks for label 1, from labelled documents.

    At most ``per_label`` labelled ids of either label are used, chosen by their
    hash.  The driver receives their feature counts, which are bounded by the
    number of buckets however long a text is, and runs stochastic gradient
    descent over them.  Labels other than 0 and 1, and ids without a document,
    are passed over; without any example every text scores 0.5.

    As the softmax is taken of an average, each vector only counts through its
    product with the output weights: that product is returned, one number per
    bucket in fixed point.
    """
    chosen = [labels.where(F.col(label_col) == label).select(id_col, F.lit(label).alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(per_label) for label in (0, 1)]
    counted = F.arrow_udf(_counted, "struct<buckets: array<int>, counts: array<int>>")
    rows = (docs.select(id_col, F.col(text_col).cast("binary").alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
            .select(id_col, "label", counted("text").alias("f")).select(id_col, "label", "f.*")
            .toArrow().sort_by(id_col))
    labels = rows["label"].to_numpy()
    buckets, counts = ([x.values.to_numpy() for chunk in rows[c].chunks for x in chunk]
                       for c in ("buckets", "counts"))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    output = np.zeros((2, size), np.float32)
    steps = epochs * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = rng.permutation(len(labels))
        k = order[step % len(labels)]
        share = (counts[k] / counts[k].sum()).astype(np.float32)
        average = share @ vectors[buckets[k]]
        raw = output @ average
        chance = np.exp(raw - raw.max())
        error = chance / chance.sum()
        error[labels[k]] -= 1
        error *= rate * (1 - step / steps)
        back = error @ output
        output -= np.outer(error, average)
        vectors[buckets[k]] -= np.outer(share, back)
    return np.round(vectors @ (output[1] - output[0]) * _FIXED_POINT).astype(np.int32)


def score(text: Column, model: np.ndarray) -> Column:
    """The probability, 0 to 1, that a text has label 1; null counts as empty."""

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = []
        for group in groups_of_texts(texts):
            total = np.full(len(group), model[_ANY_TEXT], np.int64)
            count = np.ones(len(group), np.int64)
            for family in features(group):
                total += sums(model[family.hashes], family)
                count += family.last - family.first
            scores.append(1 / (1 + np.exp(-np.clip(total / count / _FIXED_POINT, -500, 500))))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return quality_score(text.cast("binary"))

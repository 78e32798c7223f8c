"""Centroid clustering with exact distances from bit planes.

The components of a vector are whole numbers.  Bit p of all 64 components is packed
into one 64-bit word, its bit plane p, so the number of components in which two
planes are both set is one AND and one popcount, and the dot product of two vectors
is the sum of these counts weighted by the planes' powers of two.  No rounding is
involved: the result does not depend on how the rows are split among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored

SIZE = 64
# Components of at most 27 bits and a sign: the squared distance of two vectors then fits in 64 bits.
MOST_PLANES = 28


def to_planes(whole: np.ndarray) -> np.ndarray:
    """Bit planes (rows, planes) of vectors of 64 whole numbers; the last plane is the sign's."""
    reach = max(int(whole.max(initial=0)), -int(whole.min(initial=0)) - 1)
    count = reach.bit_length() + 1
    if count > MOST_PLANES:
        raise ValueError(f"a component needs {count} bits; distances are exact up to {MOST_PLANES}")
    bits = (whole[:, None, :] >> np.arange(count)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def _weights(count: int) -> np.ndarray:
    weights = 1 << np.arange(count, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products (rows of ``a``, rows of ``b``) of vectors given as bit planes."""
    out = np.zeros((len(a), len(b)), np.int64)
    for p, weight in enumerate(_weights(a.shape[1])):
        both = np.bitwise_count(a[:, p, None, None] & b[None])
        out += weight * (both @ _weights(b.shape[1]))
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid's number and squared distance; of equally near ones the first."""
    centre = to_planes(centroids)
    own = np.zeros(len(planes), np.int64)
    for p, weight in enumerate(_weights(planes.shape[1])):
        own += weight * (np.bitwise_count(planes[:, p, None] & planes) @ _weights(planes.shape[1]))
    far = own[:, None] + (centroids ** 2).sum(axis=1) - 2 * dots(planes, centre)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(far)), best]


def _sums(planes: np.ndarray) -> np.ndarray:
    """The sum of all vectors, component by component."""
    bits = np.unpackbits(planes.view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return _weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def _packed(scale: float):
    """A task that keeps whole vectors and gives their ids and bit planes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            fits = np.flatnonzero(lengths == SIZE)
            values = vectors.take(pa.array(fits)).flatten().cast(pa.float64())
            values = values.to_numpy(zero_copy_only=False).reshape(-1, SIZE)  # a null becomes a NaN
            sound = np.isfinite(values).all(axis=1)
            scaled = np.floor(scale * values[sound])
            if np.abs(scaled).max(initial=0) >= 2 ** 62:
                raise ValueError("a component is too large for exact distances")
            planes = to_planes(scaled.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(fits[sound])),
                 pa.array([p.tobytes() for p in planes], pa.binary())], ["id", "planes"])

    return pack


def _read(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, planes) per number of planes: packed vectors come in few lengths."""
    lengths = np.array([len(x.as_buffer()) for x in column], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        data = b"".join(column.take(pa.array(rows)).to_pylist())
        yield rows, np.frombuffer(data, np.uint64).reshape(len(rows), -1)


def _next(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assign every vector, then move each centroid to the floor of its vectors' mean.

    A task sends one row per centroid and batch; only the totals reach the driver.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, planes in _read(batch.column(0)):
                cluster, _ = nearest(planes, centroids)
                rows += [(int(k), int((cluster == k).sum()), *map(Decimal, _sums(planes[cluster == k]).tolist()))
                         for k in np.unique(cluster)]
            columns = list(zip(*rows)) if rows else [()] * (SIZE + 2)
            types = [pa.int32(), pa.int64(), *[pa.decimal128(38, 0)] * SIZE]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["cluster", "members", *(f"c{i}" for i in range(SIZE))]
    schema = "cluster int, members long, " + ", ".join(f"{c} decimal(38,0)" for c in names[2:])
    sums = vectors.select("planes").mapInArrow(total, schema).groupBy("cluster").agg(
        *(F.sum(c).alias(c) for c in names[1:]))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row["cluster"]] = [int(row[c]) // row["members"] for c in names[2:]]
    return moved


def _first(vectors: DataFrame, clusters: int, order: Column) -> np.ndarray:
    """The vectors that come first by ``order``, as whole numbers."""
    rows = vectors.orderBy(order, "id", "planes").limit(clusters).collect()
    found = []
    for row in rows:
        planes = np.frombuffer(row["planes"], np.uint64)[None]
        found.append(_sums(planes))
    return np.array(found, np.int64).reshape(-1, SIZE)


def centroid_clusters(rows: DataFrame, clusters: int = 8, rounds: int = 10, scale: float = 1024.0,
                      seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster vectors of 64 components around ``clusters`` centroids.

    Components become the whole numbers below ``scale`` times their value.  The vectors
    whose ids have the smallest SHA-256 (of ``seed:id``) are the first centroids; then
    ``rounds`` times every vector goes to the nearest and every centroid to the floor of
    its vectors' mean.  A centroid without vectors stays where it is.

    Returns (id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per kept
    row: the squared distance to the row's centroid, its sums over the cluster and over
    all rows, and a digest of the centroid.  Rows whose vector is null, has another
    length or a null, infinite or not-a-number component are left out.  Repeated rows
    count each.  With fewer rows than ``clusters`` there are as many centroids as rows;
    an empty table gives an empty result.  Other columns are ignored.  A component
    beyond 27 bits is refused, as its distances would not fit in a BIGINT.
    """
    vectors = stored(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInArrow(
        _packed(scale), f"id {rows.schema[id_col].dataType.simpleString()}, planes binary"), "planes")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    centroids = _first(vectors, clusters, F.sha2(name, 256))
    for _ in range(rounds if len(centroids) else 0):
        moved = _next(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assign(packed: pa.Array) -> pa.Array:
        cluster, distance = np.zeros(len(packed), np.int32), np.zeros(len(packed), np.int64)
        for place, planes in _read(packed):
            cluster[place], distance[place] = nearest(planes, centroids)
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(distance)], ["cluster", "distance"])

    placed = stored(vectors.select("id", assign("planes").alias("found")).select("id", "found.*"), "clusters")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    named = rows.sparkSession.createDataFrame(
        [(k, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
         for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(named), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

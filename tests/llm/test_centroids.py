"""Clustering compared with plain arithmetic on whole numbers, and its odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from joinkeep.llm.centroids import centroid_clusters, dots, to_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int) -> dict[int, tuple]:
    whole = {k: [math.floor(1024 * float(np.float32(x))) for x in v] for k, v in vectors.items()}
    first = sorted(whole, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:clusters]
    centres = [whole[k] for k in first]

    def assign(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        groups = {}
        for v in whole.values():
            groups.setdefault(assign(v)[0], []).append(v)
        for k, members in groups.items():
            centres[k] = [sum(x) // len(members) for x in zip(*members)]
    found = {k: assign(v) for k, v in whole.items()}
    inertia = {c: sum(d for k, d in found.values() if k == c) for c, _ in found.values()}
    return {k: (c, d, inertia[c], sum(inertia.values()),
                hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for k, (c, d) in found.items()}


def test_planes_give_exact_dot_products():
    rng = np.random.default_rng(1)
    for reach in (1, 5, 1000, 2 ** 27):
        a, b = rng.integers(-reach, reach, (2, 20, 64))
        assert (dots(to_planes(a), to_planes(b)) == a @ b.T).all()


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    vectors = {int(k): (rng.normal(0, 0.2, 64) + (k % 5)).astype(float).tolist() for k in range(200)}
    vectors |= {300: vectors[7], 301: [0.0] * 64, 302: [-5.0] * 64}
    rows = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], SCHEMA).repartition(7)
    got = {r[0]: tuple(r)[1:] for r in centroid_clusters(rows, 8, 10).collect()}
    assert got == plain_clusters(vectors, 8, 10)


def test_only_whole_vectors_are_kept(spark):
    good = [0.5] * 64
    odd = [None, [], good[:63], good + [0.5], [None, *good[1:]], [math.nan, *good[1:]], [math.inf, *good[1:]]]
    rows = spark.createDataFrame([(k, v, None) for k, v in enumerate([*odd, good, good])], SCHEMA)
    got = centroid_clusters(rows).collect()
    assert sorted(r["vec_id"] for r in got) == [7, 8] and {r["distance"] for r in got} == {0}
    assert {r["cluster"] for r in got} == {0}
    assert centroid_clusters(rows.where("vec_id < 7")).count() == 0
    assert centroid_clusters(rows.where("false")).count() == 0

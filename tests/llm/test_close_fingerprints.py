"""Links between fingerprints, compared with a search over all pairs."""

import random
from itertools import combinations

import pytest

from joinkeep.llm import simhash
from joinkeep.llm.components import connected_components


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance,crowd", [(0, 64), (2, 64), (2, 3), (2, 0), (4, 64), (4, 2)])
def test_links_reach_every_close_fingerprint(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    values = set(centres)
    for centre in centres:
        half = rng.choice((0, 32))
        for _ in range(25):
            bits = rng.sample(range(64), rng.randint(1, 5)) if rng.random() < 0.5 else rng.sample(range(half, half + 32), 3)
            values.add(centre ^ sum(1 << b for b in bits))
    smallest = {v: signed(v) for v in values}
    close = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance]
    changed = True
    while changed:
        changed = False
        for a, b in close:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = low
    found = simhash.close_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), distance, crowd)
    links = {(r.a % 2**64, r.b % 2**64) for r in found.collect()}
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    linked = {signed(v) for pair in close for v in pair}
    got = {r.node: r.component for r in connected_components(found).collect()}
    assert got == {signed(v): c for v, c in smallest.items() if signed(v) in linked}

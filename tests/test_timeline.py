"""Periods, overlaps and latest values, also for keys that are cut into many time slices."""

import random

import pytest
from pyspark.sql import functions as F

from joinkeep.operators.layout import even_ranges
from joinkeep.operators.timeline import FOR_EVER, SINCE_EVER, overlaps, state_periods, with_latest


@pytest.mark.parametrize("rows_per_slice", [3, 1_000_000])
def test_latest_value_before_each_row(spark, rows_per_slice):
    rnd = random.Random(rows_per_slice)
    rows = [(rnd.choice([None, 1, 1, 1, 2]), rnd.choice([SINCE_EVER, *range(40)]), v, rnd.choice([None, v])) for v in range(120)]
    given = spark.createDataFrame(rows, "k int, time long, version long, value long")
    for same_time in (False, True):
        got = with_latest(given, "k", "time", ["version"], F.col("value"), "then", same_time, rows_per_slice)
        want = set()
        for k, time, version, value in rows:
            earlier = [r for r in rows if k and r[0] == k and r[3] is not None and (r[1] < time or (same_time and r[1] == time))]
            want.add((k, time, version, value, max(earlier, key=lambda r: r[2])[3] if earlier else None))
        assert set(map(tuple, got.collect())) == want and got.count() == len(rows)


@pytest.mark.parametrize("rows_per_slice", [4, 1_000_000])
def test_periods_and_their_overlaps(spark, rows_per_slice):
    rnd = random.Random(5)

    def made_up(keys):
        rows = [(k, SINCE_EVER, 0, rnd.choice("ab")) for k in keys[::2]]
        return rows + [(rnd.choice(keys), v // 2, v, rnd.choice([None, "a", "b"])) for v in range(1, 60)]

    def plain(rows):
        """(key, state, start, end), moment by moment."""
        found = []
        for k in {r[0] for r in rows}:
            state, start = None, None
            for time in sorted({r[1] for r in rows if r[0] == k}):
                now = max((r[2], r[3] or "") for r in rows if r[0] == k and r[1] == time)[1] or None
                if now != state:
                    if state:
                        found.append((k, state, start, time))
                    state, start = now, time
            if state:
                found.append((k, state, start, FOR_EVER))
        return sorted(found)

    tables = []
    for keys in ([1, 2, 3], [1, 2, 4]):
        rows = made_up(keys)
        got = state_periods(spark.createDataFrame(rows, "k int, time long, version long, state string"), "k", rows_per_slice)
        assert sorted(map(tuple, got.collect())) == plain(rows)
        tables.append((got, plain(rows)))
    (left, a), (right, b) = tables
    want = sorted((k, s, max(x, u), min(y, v)) for k, s, x, y in a for j, _, u, v in b if k == j and x < v and u < y)
    assert sorted(map(tuple, overlaps(left, right, "k", rows_per_slice).collect())) == want


@pytest.mark.parametrize("n", [1, 2, 7, 50])
def test_even_ranges_keep_their_bounds(spark, n):
    rnd = random.Random(n)
    keys = [None] * 5 + [7] * 300 + [int(rnd.paretovariate(0.7)) for _ in range(700)]
    ranges = [tuple(r) for r in even_ranges(spark.createDataFrame([(k,) for k in keys], "k long"), "k", n).orderBy("range_no").collect()]
    keys = [k for k in keys if k is not None]
    assert [r[0] for r in ranges] == list(range(1, len(ranges) + 1)) and len(ranges) <= 2 * n
    assert sum(r[4] for r in ranges) == len(keys)
    for (_, first, last, distinct, held), after in zip(ranges, [*ranges[1:], (0, float("inf"))]):
        inside = [k for k in keys if first <= k <= last]
        assert (len(inside), len(set(inside)), min(inside), max(inside)) == (held, distinct, first, last) and last < after[1]
        assert distinct == 1 or held <= 1.5 * len(keys) / n
    assert even_ranges(spark.createDataFrame([], "k long"), "k", n).count() == 0

"""Every query compared with SQL that recomputes its result from the inputs."""

import pytest

from cases import DIRECT, STORED
from conftest import assert_same


@pytest.mark.parametrize("fn,sql,ordered", DIRECT, ids=[f.__name__ for f, _, _ in DIRECT])
def test_direct_queries(spark, sf001, fn, sql, ordered):
    assert_same(fn(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("fn,sql,ordered", DIRECT, ids=[f.__name__ for f, _, _ in DIRECT])
def test_direct_queries_on_odd_rows(spark, odd, fn, sql, ordered):
    assert_same(fn(spark, odd), odd, sql, ordered)


@pytest.mark.parametrize("fn,sql,ordered", STORED, ids=[f.__name__ for f, _, _ in STORED])
def test_stored_queries(spark, sf001, fn, sql, ordered):
    assert_same(fn(spark, sf001), sf001, sql, ordered)


ODD_STORED = [c for c in STORED if c[0].__name__ in (
    "alternating_refresh", "one_to_many_refresh", "three_way_refresh", "stream_upsert_side2",
    "refresh_after_reload", "replay_repaired_batches", "left_join_refresh", "view_change_feed",
    "view_summary_refresh")]


@pytest.mark.parametrize("fn,sql,ordered", ODD_STORED, ids=[f.__name__ for f, _, _ in ODD_STORED])
def test_stored_queries_on_odd_rows(spark, odd, fn, sql, ordered):
    assert_same(fn(spark, odd), odd, sql, ordered)

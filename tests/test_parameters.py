"""Parameter edges of the as-of and from-version queries."""

from conftest import assert_same, sql_rows
from joinkeep.plans import queries as q


def test_side1_as_of_batch_one_is_the_full_load(spark, sf001):
    assert_same(q.side1_as_of_batch(spark, sf001, b=1), sf001,
                "SELECT DISTINCT * FROM side1_full")


def test_side2_as_of_version_edges(spark, sf001):
    assert_same(q.side2_as_of_version(spark, sf001, v=1), sf001, "SELECT * FROM side2_full")
    _, top = sql_rows(sf001, "SELECT max(_commit_version) FROM side2_feed")
    last = q.side2_as_of_version(spark, sf001, v=int(top[0][0]))
    assert sorted(map(tuple, last.collect()), key=repr) == \
        sorted(map(tuple, q.apply_side2_feed(spark, sf001).collect()), key=repr)


def test_feed_from_version_edges(spark, sf001):
    _, top = sql_rows(sf001, "SELECT max(_commit_version) FROM side2_feed")
    assert q.feed_from_version(spark, sf001, v=int(top[0][0]) + 1).count() == 0
    assert_same(q.feed_from_version(spark, sf001, v=0), sf001,
                "SELECT DISTINCT * FROM side2_feed")


def test_top_changed_keys_k(spark, sf001):
    assert q.top_changed_keys(spark, sf001, k=3).count() == 3
    _, n = sql_rows(sf001, "SELECT count(DISTINCT id) FROM side2_feed")
    assert q.top_changed_keys(spark, sf001, k=10 ** 6).count() == n[0][0]


def test_sql_key_slice_rejects_bad_bounds(spark, sf001):
    import pytest
    from joinkeep.sources.catalog import key_slice, parse_bound
    assert parse_bound(" 12") == 12
    for bad in ("12; DROP TABLE x", "1.5", "", True):
        with pytest.raises((ValueError, TypeError)):
            parse_bound(bad)
    with pytest.raises(ValueError):
        key_slice(spark, "db.`t` x", "id", 1)

"""Equi-joins of keyed sides in USING form.

The join key appears once and first, then each side's payload columns in side
order.  No side is forced to broadcast: Spark picks a broadcast only under its
size threshold and adaptive execution re-plans from measured sizes, so a large
change backlog falls back to a shuffle join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class DuplicatePayloadColumn(ValueError):
    """Two sides share a payload column name, so the join row would be ambiguous."""


def check_payloads(sides: list[DataFrame], on: str, row_keys: list[str] | None = None) -> None:
    seen: dict[str, int] = {}
    shared = {on} | set(row_keys or [])
    for i, df in enumerate(sides):
        for c in df.columns:
            if c in shared:
                continue
            if c in seen:
                raise DuplicatePayloadColumn(f"column {c!r} is on sides {seen[c] + 1} and {i + 1}")
            seen[c] = i


def join_on_key(left: DataFrame, right: DataFrame, on: str = "id") -> DataFrame:
    """Inner join on one key: key first, left payload, then right payload.

    NULL keys never match.
    """
    check_payloads([left, right], on)
    return left.join(right, on, "inner").select(
        on, *[c for c in left.columns if c != on], *[c for c in right.columns if c != on])


def join_sides(sides: list[DataFrame], on: str = "id",
               row_keys: list[str | None] | None = None, how: str = "inner") -> DataFrame:
    """Join of several sides on ``on``; with ``how="left"`` every row of the first side stays.

    ``row_keys[i]`` names side i's row key when it differs from the join key.
    Output: those row keys in side order, the join key, then every side's payload.
    """
    row_keys = row_keys or [None] * len(sides)
    extra = [k for k in row_keys if k and k != on]
    check_payloads(sides, on, extra)
    out = sides[0]
    for s in sides[1:]:
        out = out.join(s, on, how)
    payload = []
    for s, rk in zip(sides, row_keys):
        payload += [c for c in s.columns if c != on and c != rk]
    return out.select(*extra, on, *payload)

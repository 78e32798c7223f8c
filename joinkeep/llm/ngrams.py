"""Vectorised hashing of words and character n-grams over many texts at once.

Characters are taken as UTF-8 bytes.  Texts are joined into one byte array and
every feature family is one array of hashes in text order, with the slice of it
that belongs to each text; no feature spans two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)


class Family(NamedTuple):
    """Hashes in text order; text i owns ``hashes[first[i]:last[i]]``."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def groups_of_texts(texts: pa.Array, at_most: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``at_most`` bytes; a longer text stands alone."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        value = text.as_py() or b""
        if group and size + len(value) > at_most:
            yield group
            group, size = [], 0
        group.append(value)
        size += len(value)
    if group:
        yield group


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one byte array, each closed by a line break, with starts and ends."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + 1) - lengths - 1
    return data, starts, starts + lengths


def mixed(codes: np.ndarray, family: int, bits: int) -> np.ndarray:
    """Spread codes of one feature family over ``2**bits`` buckets."""
    spread = (codes + np.uint64(family)) * _ODD
    spread ^= spread >> np.uint64(29)
    return (spread * _ODD >> np.uint64(64 - bits)).astype(np.int32)


def character_ngrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> Family:
    """Codes of ``size`` (at most 8) neighbouring bytes, one at each position of a text."""
    count = max(len(data) - size + 1, 0)
    codes = np.zeros(count, np.uint64)
    for k in range(size):
        codes |= data[k:k + count].astype(np.uint64) << np.uint64(8 * k)
    first = np.minimum(starts, count)
    return Family(codes, first, np.maximum(ends - size + 1, first))


def words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          inside: np.ndarray) -> tuple[Family, np.ndarray]:
    """A hash of each word, a run of bytes where ``inside`` is true, and where it starts."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    at = np.flatnonzero(opens)
    if not len(at):
        none = np.zeros(len(starts), np.int64)
        return Family(np.zeros(0, np.uint64), none, none), at
    place = np.arange(len(data))
    place[at[0]:] -= np.repeat(at, np.diff(at, append=len(data)))
    place[:at[0]] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    hashes = np.add.reduceat(np.where(inside, (data + np.uint64(1)) * powers[place], np.uint64(0)), at)
    return Family(hashes, np.searchsorted(at, starts), np.searchsorted(at, ends)), at


def sums(values: np.ndarray, family: Family) -> np.ndarray:
    """Per text, the sum of whole-number ``values`` given for each feature: exact in any grouping."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[family.last] - total[family.first]

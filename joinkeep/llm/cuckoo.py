"""An index of live digests: a cuckoo filter in front of bucketed keys."""

from __future__ import annotations

_SLOTS = 4
_MAX_MOVES = 200


class DigestIndex:
    """A dictionary of digests that answers most misses from a cuckoo filter.

    Every live digest has a 16-bit tag in one of two buckets of the filter.  A
    digest whose tag is in neither bucket is certainly new; otherwise the keys
    stored beside the tags decide, so a tag shared by chance never merges two
    texts.  Digests can be removed again.  When an insertion finds no free slot
    after many moves, the filter doubles and is rebuilt from the stored keys.
    """

    def __init__(self, buckets: int = 1024):
        self._buckets = 1 << max(buckets - 1, 1).bit_length()
        self._slots: list[list[tuple[int, bytes]]] = [[] for _ in range(self._buckets)]
        self._values: dict[bytes, object] = {}

    def __len__(self) -> int:
        return len(self._values)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "little")
        home = int.from_bytes(digest[2:10], "little") & (self._buckets - 1)
        return tag, home, self._other(home, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ ((tag + 1) * 0x5BD1E995 & (self._buckets - 1))

    def _holds(self, digest: bytes) -> bool:
        tag, home, other = self._places(digest)
        return any(t == tag and key == digest
                   for b in {home, other} for t, key in self._slots[b])

    def get(self, digest: bytes):
        """The value stored for a live digest, else None."""
        return self._values[digest] if self._holds(digest) else None

    def insert(self, digest: bytes, value) -> None:
        """Add a digest, or give a live one a new value."""
        new = not self._holds(digest)
        self._values[digest] = value
        if new and not self._place(digest):
            self._resize()

    def delete(self, digest: bytes):
        """Remove a live digest and return its value; None if it is not live."""
        tag, home, other = self._places(digest)
        for bucket in (home, other):
            if (tag, digest) in self._slots[bucket]:
                self._slots[bucket].remove((tag, digest))
                return self._values.pop(digest)
        return None

    def items(self):
        """Live digests with their values, oldest first."""
        return self._values.items()

    def _place(self, digest: bytes) -> bool:
        tag, home, other = self._places(digest)
        bucket = home if len(self._slots[home]) < _SLOTS else other
        entry = (tag, digest)
        for move in range(_MAX_MOVES):
            slots = self._slots[bucket]
            if len(slots) < _SLOTS:
                slots.append(entry)
                return True
            slots[move % _SLOTS], entry = entry, slots[move % _SLOTS]
            bucket = self._other(bucket, entry[0])
        return False

    def _resize(self) -> None:
        while True:
            self._buckets *= 2
            self._slots = [[] for _ in range(self._buckets)]
            if all(self._place(digest) for digest in self._values):
                return

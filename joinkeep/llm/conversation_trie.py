"""The prefix trie of conversations, from range minima over sorted common prefixes.

Conversations are sorted by their turns, so those that share a prefix stand side by
side, and the length of the prefix that neighbours share (LCP) says where each group
ends: a prefix of d turns reaches as far left and right as no LCP on the way is below d.
A sparse table answers the minimum of any run of LCPs at once, so both ends of a
prefix are found by binary search, each prefix by itself.

The sorted conversations are cut into blocks, each with a sparse table of its own, and
one more table over the blocks' minima finds the block in which a prefix begins.  A
prefix that reaches over the edge of its block is put together from one row per block,
so that even a prefix that all conversations share is spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored

BLOCK_CONVERSATIONS = 50_000
BLOCK_TURNS = 1_000_000
_DIGEST = 16
_NOTHING = hashlib.sha256(b"").hexdigest()
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL = ("home long, depth long, open boolean, conv_id long, parent_home long, parent_conv_id long, "
            + ", ".join(f"{c} long" for c in _SUMS) + ", block long, ends string")


def shared_turns(a: bytes, b: bytes) -> int:
    """How many digests two conversations have in common from the start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // _DIGEST
    k = _DIGEST
    while a[k - _DIGEST:k] == b[k - _DIGEST:k]:
        k += _DIGEST
        if k > 64 * _DIGEST:
            differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
            return int(differ.argmax()) // _DIGEST
    return k // _DIGEST - 1


class Minima:
    """A sparse table: minima of all runs of 1, 2, 4, ... neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from each ``start`` (included) while all values are at least ``least``.

        ``step`` is 1 or -1.  Returns the first place that stops the walk, -1 or the length at an end.
        """
        at = start.astype(np.int64).copy()
        for level in range(len(self.levels) - 1, -1, -1):
            run = self.levels[level]
            first = at if step > 0 else at - (1 << level) + 1
            fits = (first >= 0) & (first < len(run))
            if len(run):
                fits &= run[np.clip(first, 0, len(run) - 1)] >= least
            at += step * fits * (1 << level)
        return at


def _paths(turns: DataFrame, conversations: DataFrame | None, names: dict[str, str]) -> DataFrame:
    """(conv_id, path, tokens): a conversation's turns as joined digests, and their lengths in words."""
    role, text = (F.coalesce(F.col(names[c]), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text).cast("binary"))
    # Only digests are shuffled.  Turns with equal numbers are taken in the order of their digests.
    rows = turns.select(F.col(names["conv_id"]).alias("conv_id"), F.struct(
        F.col(names["turn"]).alias("turn"), digest.alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens")).alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(names["conv_id"]).alias("conv_id")),
                                allowMissingColumns=True)
    turns_in_order = F.sort_array(F.collect_list("one"))
    return (rows.groupBy("conv_id").agg(turns_in_order.alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.tokens")))


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted conversations of a task by block, and give each the turns shared with the one before."""
    before, block, place, turns = None, 0, 0, 0
    for batch in batches:
        rows = []
        for part, path in zip(batch.column(0).to_pylist(), batch.column(2)):
            path = path.as_py()
            if place >= BLOCK_CONVERSATIONS or turns >= BLOCK_TURNS:
                block, place, turns = block + 1, 0, 0
            rows.append(((part << 32) + block, place, None if before is None else shared_turns(before, path)))
            before, place, turns = path, place + 1, turns + len(path) // _DIGEST
        columns = zip(*rows) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), *batch.columns[1:]],
            ["block", "place", "lcp", "conv_id", "path", "tokens"])


def _block_edges(placed: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per block in order: its number, the LCP at its start and its smallest LCP.

    These three numbers per block are all that the driver receives of the conversations,
    besides the first and last of every task, whose shared turns are counted here.
    """
    place = F.struct("block", "place")
    tasks = (placed.groupBy(F.shiftright("block", 32).alias("task"))
             .agg(F.min_by("path", place).alias("first"), F.max_by("path", place).alias("last"))).orderBy("task")
    at_start, last = {}, None
    for row in tasks.toLocalIterator():
        at_start[row["task"]] = -1 if last is None else shared_turns(bytes(last), bytes(row["first"]))
        last = row["last"]
    found = sorted(map(tuple, placed.groupBy("block").agg(
        F.min_by("lcp", "place"), F.min("lcp")).collect()))
    blocks, starts, lowest = [], [], []
    for block, start, least in found:
        start = at_start[block >> 32] if start is None else start
        blocks.append(block)
        starts.append(start)
        lowest.append(start if least is None else min(start, least))
    return tuple(np.array(x, np.int64) for x in (blocks, starts, lowest))


def block_nodes(conv: np.ndarray, length: np.ndarray, lcp: np.ndarray, tokens: np.ndarray,
                number: int, next_lcp: int, homes: Minima) -> dict[str, object]:
    """What one block knows of the prefixes in it, one row each.

    ``tokens`` holds the turns' lengths of all conversations in a row.  A prefix that
    begins in an earlier block, or goes on in a later one, is ``open``: its rows of all
    blocks have the same ``home``, the block it begins in, and depth.
    """
    n = len(conv)
    minima, smallest = Minima(lcp), Minima(conv)
    cumulated = np.concatenate([[0], np.cumsum(tokens)])
    first = np.cumsum(length) - length
    # New prefixes of each conversation, and at the block's start those that come from before.
    begin = lcp + 1
    begin[0] = 0
    count = length - begin + 1
    at = np.repeat(np.arange(n), count)
    depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[at]

    def extent(depth: np.ndarray) -> tuple[np.ndarray, ...]:
        left = minima.reach(at, depth, -1)  # where the prefix begins; -1: before this block
        right = minima.reach(at + 1, depth, 1) - 1
        earlier = left < 0
        home = np.full(len(at), number)
        if earlier.any():
            home[earlier] = homes.reach(np.full(earlier.sum(), number - 1), depth[earlier], -1)
        return np.maximum(left, 0), right, earlier, home, earlier | ((right == n - 1) & (next_lcp >= depth))

    left, right, earlier, home, is_open = extent(depth)
    up = np.maximum(depth - 1, 0)
    parent_left, parent_right, _, parent_home, parent_open = extent(up)
    inner = ~parent_open & (depth > 0)
    parent = np.where(inner, _run_minimum(smallest, parent_left, parent_right), -1)

    shared = np.concatenate([[0], np.cumsum(cumulated[first + np.maximum(lcp, 0)] - cumulated[first])])
    before = cumulated[first[at] + up] - cumulated[first[at]]
    again = left + ~earlier  # the first conversation that repeats the prefix
    saved = shared[right + 1] - shared[again] - (right + 1 - again) * before

    # A child begins where exactly the prefix is shared and the conversation goes on.
    goes_on = np.flatnonzero(length > lcp)
    order = np.sort(np.maximum(lcp[goes_on], -1) * n + goes_on)
    children = (np.searchsorted(order, depth * n + right, "right") - np.searchsorted(order, depth * n + again)
                + (~earlier & (length[left] > depth)))
    ending = np.concatenate([[0], np.cumsum(np.append(lcp[1:], next_lcp) < length)])

    names = conv.astype(str)
    ends = np.full(len(at), None, object)
    start_of_run = np.flatnonzero((lcp < length) | (np.arange(n) == 0))
    stop_of_run = np.append(start_of_run[1:], n)
    node = np.cumsum(count)[start_of_run] - 1
    for k, a, b in zip(node.tolist(), start_of_run.tolist(), stop_of_run.tolist()):
        listed = ",".join(names[a:b])
        ends[k] = listed if is_open[k] else hashlib.sha256(listed.encode()).hexdigest()
    return {"home": home, "depth": depth, "open": is_open,
            "conv_id": _run_minimum(smallest, left, right),
            "parent_home": pa.array(parent_home, mask=~parent_open | (depth == 0)),
            "parent_conv_id": pa.array(parent, mask=~inner),
            "n_convs": right - left + 1, "n_children": children,
            "n_leaves": ending[right + 1] - ending[left], "saved_tokens": saved,
            "block": np.full(len(at), number), "ends": pa.array(ends, pa.string())}


def _run_minimum(table: Minima, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest value between two places, both included: two runs of the sparse table cover them."""
    level = np.frexp((right - left + 1).astype(float))[1] - 1
    out = np.empty(len(left), np.int64)
    for k in np.unique(level):
        some = level == k
        run = table.levels[k]
        out[some] = np.minimum(run[left[some]], run[right[some] + 1 - (1 << int(k))])
    return out


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's parts of a list in order, one part at a time."""
    key, digest, done = None, None, []
    for batch in batches:
        for home, depth, part in zip(*(batch.column(k) for k in range(3))):
            node = home.as_py(), depth.as_py()
            if node != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part.as_buffer())
        yield _hashes(done)
        done = []
    if key:
        yield _hashes([(*key, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["home", "depth", "listed"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (the root) on.

    Conversations are equal as far as their roles and texts are, taken in the order of
    ``turn``, nulls first; a null role or text counts as empty.  ``conversations`` adds
    ids that may have no turn: they are members of the root.

    Returns ``conv_id``, the smallest id of the conversations that begin so; ``depth``,
    the number of turns; ``parent_conv_id``, the same of the prefix one turn shorter (null
    for the root); ``n_convs``; ``n_children``; ``n_leaves``, the prefixes below or equal to
    this one that nothing continues; ``saved_tokens``, the words of repeated turns below
    and including it, which are encoded once instead of once per conversation; and
    ``ends_sha256``, a digest of the ids that end here, ascending and comma-joined.

    Rows with the same id are one conversation, repeated rows included.  A conversation is
    held by one task, with 24 bytes per turn.  An empty table gives an empty result.  Ids are
    BIGINT and not null; rows without one are left out.  Other columns are ignored.
    """
    names = {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
    paths = stored(_paths(turns, conversations, names).where("conv_id IS NOT NULL"), "conversations")
    ordered = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .select(F.spark_partition_id().cast("long").alias("task"), "conv_id", "path", "tokens"))
    placed = stored(ordered.mapInArrow(
        _in_blocks, "block long, place long, lcp long, conv_id long, path binary, tokens array<long>"), "sorted")
    blocks, starts, lowest = _block_edges(placed)

    def nodes(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        number = int(np.searchsorted(blocks, block["block"][0].as_py()))
        lcp = block["lcp"].fill_null(0).to_numpy().copy()
        lcp[0] = starts[number]
        lists = block["tokens"].combine_chunks()
        found = block_nodes(
            block["conv_id"].to_numpy(), lists.value_lengths().to_numpy().astype(np.int64), lcp,
            lists.flatten().to_numpy().astype(np.int64), number,
            int(starts[number + 1]) if number + 1 < len(starts) else -1, Minima(lowest))
        return pa.table(found)

    parts = stored(placed.select("block", "place", "lcp", "conv_id", "tokens").groupBy("block")
                   .applyInArrow(nodes, _PARTIAL), "prefixes")
    whole = parts.where("NOT open").drop("open", "home", "block").withColumnRenamed("ends", "listed")
    key = ["home", "depth"]
    lists = (parts.where("open AND ends IS NOT NULL").select(*key, "ends", "block").repartition(*key)
             .sortWithinPartitions(*key, "block").select(*key, "ends")
             .mapInArrow(_hash_lists, "home long, depth long, listed string"))
    joined = stored(parts.where("open").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_home").alias("parent_home"),
        F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in _SUMS))
        .join(lists, key, "left"), "open-prefixes")
    above = joined.select(F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"),
                          F.col("conv_id").alias("above"))
    return (whole.unionByName(joined.drop("home")).join(above, ["parent_home", "depth"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_SUMS,
                    F.coalesce("listed", F.lit(_NOTHING)).alias("ends_sha256")))

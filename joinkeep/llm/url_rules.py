"""Allow and block rules for URLs, matched in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored

MOST_RULES = 1_000_000
_RULE = ""
_FOUND = "struct<verdict: string, rule: string>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``) of a URL.

    Both are empty for a null URL and for one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """A trie of (verdict, rule) pairs; a rule is a host followed by a path prefix.

    Levels are host labels from the last to the first, then whole path segments.
    A rule hangs where its last whole segment ends, keyed by what must follow.  Of
    equal rules, ``block`` counts.
    """
    root: dict = {}
    for verdict, rule in sorted(rules, key=lambda x: x[0] == "block"):
        host, slash, path = rule.partition("/")
        *segments, rest = (slash + path).split("/")
        node = root
        for label in reversed([x for x in host.lower().split(".") if x]):
            node = node.setdefault(label, {})
        node = node.setdefault(("path",), {})
        for segment in segments:
            node = node.setdefault(segment, {})
        node.setdefault((_RULE,), {})[rest] = (len(host), len(rule), verdict, rule)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(verdict, rule) of the longest rule whose host and path prefix fit, else None."""
    best = None
    segments = path.split("/")
    node = trie
    for label in [None, *reversed(host.split("."))]:
        node = node if label is None else node.get(label)
        if node is None:
            break
        inner = node.get(("path",))
        for segment in segments:
            if inner is None:
                break
            for rest, found in inner.get((_RULE,), {}).items():
                if segment.startswith(rest) and (best is None or (found[1], found[0]) > (best[1], best[0])):
                    best = found
            inner = inner.get(segment)
    return best and best[2:]


def judge(pages: DataFrame, block: Iterable[str], allow: Iterable[str], default: str = "allow",
          id_col: str = "page_id", url_col: str = "url", most_rules: int = MOST_RULES) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    A rule such as ``example.net/en/`` fits its host and all subdomains when the
    path starts with the rule's.  Returns (id, host, path, rule, verdict) per row;
    ``rule`` is null and the verdict is ``default`` where no rule fits, so also for
    null URLs.  Repeated rows are judged alike.  The rules travel to every task as a
    trie of at most ``most_rules`` rules; more take further passes over the pages, each with
    the next part of the rules in the order of their hosts.
    """
    merged = {r: "allow" for r in allow} | {r: "block" for r in block}
    in_order = sorted(merged.items(), key=lambda x: x[0].partition("/")[0].lower().split(".")[::-1])
    host, path = host_and_path(F.col("url"))
    rows = (pages.select(F.col(id_col), F.col(url_col).alias("url"))
            .select(id_col, host.alias("host"), path.alias("path"))
            .withColumn("found", F.lit(None).cast(_FOUND)))
    for start in range(0, len(in_order), most_rules):
        if start:
            rows = stored(rows, "judged")
        trie = build_trie((verdict, rule) for rule, verdict in in_order[start:start + most_rules])
        rows = rows.withColumn("found", _longer_match(trie)("host", "path", "found"))
    return rows.select(id_col, "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def _longer_match(trie: dict):
    """A function of host, path and the match so far: the longest match with this trie's."""

    @F.arrow_udf(_FOUND)
    def match(hosts: pa.Array, paths: pa.Array, known: pa.Array) -> pa.Array:
        found = []
        for host, path, before in zip(hosts.to_pylist(), paths.to_pylist(), known.to_pylist()):
            matches = [longest_match(trie, host, path)]
            if before and before["rule"] is not None:
                matches.append((before["verdict"], before["rule"]))
            found.append(max(filter(None, matches), key=_length, default=(None, None)))
        return pa.StructArray.from_arrays(
            [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["verdict", "rule"])

    return match


def _length(match: tuple[str, str]) -> tuple:
    """What makes a rule the longer one; of rules for the same host and path, ``block`` counts."""
    verdict, rule = match
    return len(rule), len(rule.partition("/")[0]), verdict == "block"

"""Benchmark passages against a plain comparison, and personal data in very long texts."""

from __future__ import annotations

import random
import time

import pytest

from joinkeep.llm.decontaminate import leaked_passages
from joinkeep.llm.private_data import disguised_spans, plain_spans


def holds(doc: list[str], item: list[str], window: int = 20) -> bool:
    """Whether some window of the item stands in the document with at least 80 % of its words in place."""
    width = min(window, len(item))
    for start in range(len(item) - width + 1):
        for place in range(-width, len(doc)):
            same = sum(0 <= place + k < len(doc) and doc[place + k] == item[start + k] for k in range(width))
            if same >= 0.8 * width:
                return True
    return False


def test_passages_equal_a_plain_comparison(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    items = {}
    for size in [*range(4, 25), 30, 40]:
        phrase = [word() for _ in range(size // 2)]
        items[size] = [word() for _ in range(size)]
        items[100 + size] = (phrase + [word()] + phrase + [word()])[:size]
    docs = {}
    for k in range(1500):
        item = rng.choice(list(items.values()))
        width = min(20, len(item))
        start = rng.randrange(len(item) - width + 1)
        copy = item[start:start + width]
        for place in rng.sample(range(width), width // 5 + (k % 4 == 0)):
            copy[place] = "changed"
        docs[k] = [word() for _ in range(rng.randrange(4))] + copy + [word() for _ in range(rng.randrange(4))]
    found = leaked_passages(spark.createDataFrame([(k, " ".join(d)) for k, d in docs.items()], "doc_id long, text string"),
                            spark.createDataFrame([(k, " ".join(i)) for k, i in items.items()], "item_id long, text string"))
    want = {(d, i) for d, doc in docs.items() for i, item in items.items()
            if len(item) >= 6 and set(doc) & set(item) and holds(doc, item)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 1000


@pytest.mark.parametrize("text", [
    "dot " + "one " * 250_000, "one dot " * 125_000, "one-two dot 3 " * 70_000, "dot" + " " * 1_000_000 + "x",
    "a1@example.com b1 at example dot com. " * 50_000, "jane at " * 120_000, "x [at] " * 140_000, "+1 (" * 250_000,
], ids=lambda text: text[:12])
def test_long_texts_take_seconds(text):
    """Made-up addresses and number words, about a megabyte each."""
    start = time.monotonic()
    disguised_spans(text, plain_spans(text))
    assert time.monotonic() - start < 25


def test_spelled_addresses_keep_their_places():
    text = "at one nine two dot 168 dot zero dot one and 10 [dot] 0 [dot] 0 [dot] 7, not one dot two dot three"
    assert [text[a:b] for a, kind, b in disguised_spans(text, []) if kind == 1] == [
        "one nine two dot 168 dot zero dot one", "10 [dot] 0 [dot] 0 [dot] 7"]


def test_one_long_document_with_very_many_hits(spark):
    """A made-up text that repeats an item a thousand times: its hits must not each hold all of its words."""
    item = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(1, "start " + f"{item} " * 1000), (2, "w1 w2 w3 w4 and no more")], "doc_id long, text string")
    found = leaked_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1, 1.0)]

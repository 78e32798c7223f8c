"""Jobs over folders of tables, compared with plain versions that look at every row or pair.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from joinkeep.llm import jobs, token_counts

SPACE = "[\x20\x09-\x0d]"
ODD = [None, "", " \n\t", "one", "One", "Ünï ½ 漢字 🙂", "long " * 20_000]


@pytest.fixture
def folder(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def by_id(df):
    rows = {r[0]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_equal_texts(spark, folder):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \t\n ", k=rng.randrange(6))) for _ in range(200)]
    found = by_id(jobs.exact_duplicate_groups(spark, folder("documents", list(enumerate(texts)), "doc_id long, text string")))
    plain = {k: re.sub(SPACE, "", t or "") for k, t in enumerate(texts)}
    for k, own in plain.items():
        group = [j for j in plain if plain[j] == own]
        stays = min(group, key=lambda j: (-len(texts[j] or ""), j))
        r = found[k]
        assert (r.keep_id, r.group_size, r.kept) == (stays, len(group), stays == k)
        assert r.text_sha256 == hashlib.sha256(own.encode()).hexdigest()


def test_near_duplicates(spark, folder):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(12):
        words = [f"W{rng.randrange(5000)}" for _ in range(400)]
        texts += [" ".join(words), "\n".join(words).lower(), " ".join([*words[:-1], "end"]), " ".join(words[:200])]
    found = by_id(jobs.near_duplicate_groups(spark, folder("documents", list(enumerate(texts)), "doc_id long, text string")))

    def fingerprint(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", lower)
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = Counter(xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles)
        return sum(1 << bit for bit in range(64) if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles))

    prints = {k: fingerprint(t) for k, t in enumerate(texts)}
    group = {k: k for k in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {
        k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_plain_personal_data(spark, folder):
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "x-1.org", ".", "+", "49", "(0)", " ", "-", "10", "255", "256", "0", "7", "4111 1111 1111 1111",
             "4111111111111112", "+1 202 555 0143", "1.2.3.4", "é", "\n"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]
    found = by_id(jobs.personal_data(spark, folder("documents", list(enumerate(texts)), "doc_id long, text string")))

    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)}
    for k, text in enumerate(texts):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, holds)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if holds(m[0])]
        names = [name for *_, name in sorted(spans)]
        r = found[k]
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(order == o for _, o, _ in spans) for order in range(4)], text
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest(), text
        assert set(names) <= set(r.spans.split(",")) or not names


def test_quality_of_held_out_texts(spark, folder):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(300)}{'!!' if k % 2 else ''}" for _ in range(50)) for k in range(400)] + ODD
    folder("labels", [(k, 1 - k % 2) for k in range(400)], "doc_id long, quality int")
    found = by_id(jobs.quality_scores(spark, folder("documents", list(enumerate(texts)), "doc_id long, text string")))
    held_out = {k for k in range(len(texts)) if crc32(str(k).encode()) % 5 == 0}
    assert {k for k, r in found.items() if r.held_out} == held_out and len(found) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    right = [found[k].predicted == 1 - k % 2 for k in held_out if k < 400]
    assert sum(right) >= 0.95 * len(right) > 50


def test_language_of_held_out_texts(spark, folder):
    rng = random.Random(5)
    syllables = {"aa": ["tha", "wen", "ing", "sho"], "bb": ["çon", "eau", "oui", "lle"], "cc": ["ije", "vrz", "ško", "nik"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(40)), lang)
            for k in range(240) for lang in [("aa", "bb", "cc")[k % 3]]] + [(1000 + k, t, None) for k, t in enumerate(ODD)]
    found = by_id(jobs.document_languages(spark, folder("documents", rows, "doc_id long, text string, lang string")))
    held_out = {k for k, *_ in rows if crc32(str(k).encode()) % 3 == 1}
    assert {k for k, r in found.items() if r.held_out} == held_out and len(found) == len(rows)
    assert all(found[k].lang_pred == lang for k, _, lang in rows if k in held_out and lang)
    assert all((found[k].lang_pred == "und") == (not text or text.isspace()) for k, text, _ in rows)


def test_sentences_that_an_earlier_document_had(spark, folder):
    rng = random.Random(6)
    known = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 12))) + "." for _ in range(60)]
    rows = [(k, rng.choices(known, k=rng.randrange(1, 8))) for k in range(80)]
    found = by_id(jobs.documents_without_repeats(
        spark, folder("documents", [(k, " ".join(t)) for k, t in rows] + [(99, None)], "doc_id long, text string")))
    seen = set()
    for k, sentences in rows:
        new = [s for n, s in enumerate(sentences) if s not in seen and s not in sentences[:n]]
        seen |= set(sentences)
        text = " ".join(sentences)
        assert found[k].text.split() == " ".join(new).split()
        assert len(found[k].text) + sum(r.end - r.start for r in found[k].removed) == len(text)
    assert found[99].text is None


def test_token_lengths(spark, folder):
    texts = ODD + ["word " * (k % 9) for k in range(90)]
    path = folder("documents", list(enumerate(texts)), "doc_id long, text string")
    lengths = [r[0] for r in spark.read.parquet(f"{path}/documents.parquet").select(
        token_counts.encoded_length(F.col("text"), token_counts.default_ranks_file())).collect()]
    found = {r.n_tokens: r for r in jobs.token_lengths(spark, path).collect()}
    assert set(found) == set(lengths)
    for n, r in found.items():
        longer = [x for x in lengths if x >= n]
        assert (r.documents, r.documents_from, r.tokens_from) == (lengths.count(n), len(longer), sum(longer))
        assert r.tokens_cut == sum(min(x, n) for x in lengths)


def test_sources_are_repeated_up_to_twice(spark, folder):
    sizes = {"large": 160, "middle": 40, None: 20}
    rows = [(1000 * s + k, "ten words are in each of these made up texts", source)
            for s, (source, size) in enumerate(sizes.items()) for k in range(size)]
    out = jobs.source_mixture(spark, folder("documents", rows, "doc_id long, text string, source string")).collect()
    # The largest source comes once and the smallest twice; between them repeats follow a power of the share.
    exponent = 1 / 3
    want = {source: int(size * (160 / size) ** exponent + 1e-6) for source, size in sizes.items()}
    got = Counter(r.source for r in out)
    assert all(abs(got[source] - n) <= 1 for source, n in want.items()), (got, want)
    assert {r.doc_id for r in out} == {k for k, *_ in rows} and max(Counter(r.doc_id for r in out).values()) == 2

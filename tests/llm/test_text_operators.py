"""Each operator against a brute-force version on small tables, odd rows included.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F

from joinkeep.llm import (decontaminate, exact_dedup, language, line_dedup, mixing, private_data, quality,
                          simhash, token_counts, url_rules)
from joinkeep.llm.cuckoo import DigestIndex

DOCS = "doc_id long, text string, lang string, source string, score string, epoch string, digest string"


def documents(spark, rows):
    """Rows of (id, text, lang, source), with further columns named like the operators' own."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "y", "z") for r in rows], DOCS)


def made_up_text(rng, words=80, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (5, "one"), (6, "long " * 30_000), (7, "Ünï ½ 漢字 🙂")]


def test_digest_index_holds_what_is_live_and_grows():
    index, live, rng = DigestIndex(buckets=2), {}, random.Random(1)
    for step in range(4000):
        digest = rng.randrange(1500).to_bytes(16, "little") * 2
        if rng.random() < 0.4:
            assert index.delete(digest) == live.pop(digest, None)
        else:
            index.insert(digest, step)
            live[digest] = step
    assert dict(index.items()) == live and len(index) == len(live)
    assert all(index.get(k) == v for k, v in live.items())


@pytest.mark.parametrize("live_digests", [2, 1000])
def test_exact_duplicates_keep_the_longest_then_smallest(spark, live_digests):
    rows = ODD + [(10, "a b c"), (11, "a  b c"), (12, "a  b\nc"), (13, "abC"), (8, "a  b c")]
    found = exact_dedup.exact_duplicates(documents(spark, rows), live_digests=live_digests).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\v\f\r"), []).append((-len(text or ""), i))
    expected = sorted((i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected


def test_near_duplicates_link_all_close_fingerprints(spark):
    rng = random.Random(2)
    base = [made_up_text(rng) for _ in range(12)]
    rows = list(ODD) + [(100 + k, " ".join(w if rng.random() > 0.01 else "new" for w in rng.choice(base).split()))
                        for k in range(150)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    bits = {i: simhash.fingerprint((t or "").encode()) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == bits
    component = {i: i for i in bits}
    for _ in bits:
        for a, b in combinations(bits, 2):
            if (bits[a] ^ bits[b]).bit_count() <= 2:
                component[a] = component[b] = min(component[a], component[b])
    assert {i: r.component_id for i, r in found.items()} == component


def test_fingerprint_hash_agrees_with_the_engine(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("one two é"))).first()[0] % 2**64
    assert simhash.fingerprint("One  two é".encode()) == value


def test_every_fifth_word_may_be_exchanged_in_a_leaked_passage(spark):
    rng = random.Random(3)
    items = [(k, made_up_text(rng, 15 + k, 5000)) for k in range(6)]
    items += [(50, items[0][1]), (51, ""), (52, None), (53, "too short")]
    rows = list(ODD)
    for k in range(60):
        item, text = items[k % 6]
        words = text.split()
        for place in rng.sample(range(len(words)), len(words) // 5 if k < 48 else len(words) // 3):
            words[place] = "exchanged"
        rows.append((100 + k, f"{made_up_text(rng, 30, 5000)} {' '.join(words).upper()}, {made_up_text(rng, 9, 5000)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(100 + k, item) for k in range(48) for item in {0: (0, 50)}.get(k % 6, (k % 6,))}
    for most_seeds in (decontaminate.MOST_SEEDS, 60):
        found = decontaminate.leaked_passages(documents(spark, rows), benchmark, most_seeds=most_seeds).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
        assert len(found) == len(expected) and {r.start_word for r in found} == {30}


def test_passages_of_a_long_item_are_found_with_a_small_lookup_table(spark):
    words = made_up_text(random.Random(8), 3000, 10**9).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    places = [*range(0, 480, 7), 2980]
    docs = documents(spark, [(p, " ".join(["own", *words[p:p + 20]])) for p in places])
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "8m")
    try:
        for most_seeds in (decontaminate.MOST_SEEDS, 3000):
            found = decontaminate.leaked_passages(docs, benchmark, most_seeds=most_seeds).collect()
            assert sorted((r.doc_id, r.start_word, r.share) for r in found) == [(p, 1 - p, 1.0) for p in places]
    finally:
        spark.conf.unset(limit)


def test_mixture_meets_repeats_budget_and_loses_nothing(spark):
    rng = random.Random(4)
    rows = [(k, made_up_text(rng, rng.randrange(1, 60)), None, "big" if k % 3 else rng.choice(["a", "b", None]))
            for k in range(900)] + [(1000, None, None, "silent"), (1001, "", None, "silent")]
    docs = documents(spark, rows)
    out = mixing.mix_sources(docs, max_repeats=2.0)
    assert out.columns == [c for c in docs.columns if c != "epoch"] + list(mixing.ADDED)
    given = out.groupBy("doc_id").count().collect()
    assert len(given) == len(rows) and max(r["count"] for r in given) <= 2
    size = {s: sum(len((t or "").split()) for _, t, _, x in rows if x == s) for s in ("big", "a", "b", None)}
    spread = mixing.mix_sources(docs, target_entropy=1.38, budget=20_000).groupBy("source").agg(
        F.sum("n_tokens").alias("n")).collect()
    shares = {r.source: r.n / 20_000 for r in spread if r.source != "silent"}
    assert shares.keys() == size.keys() and shares["big"] == max(shares.values())
    assert -sum(x * log(x) for x in shares.values()) == pytest.approx(1.38, abs=0.01)
    assert sum(r.n for r in spread) <= 20_000


def test_mixing_wants_one_target(spark):
    with pytest.raises(ValueError):
        mixing.mix_sources(documents(spark, ODD))


def test_repeated_sentences_are_cut_with_their_offsets(spark):
    shared = "This passage was copied to many places. Yes. It goes on for a while here."
    rows = ODD + [(20, f"Own words come first in this one. {shared} And an end that is its own."),
                  (21, f"Another text starts in its own way. {shared}\nAnother end that is not shared."), (22, "Yes. No.")]
    found = {r.doc_id: r for r in line_dedup.without_repeats(documents(spark, rows)).collect()}
    texts = dict(rows)
    assert found[20].text == texts[20] and found[20].removed == []
    assert found[21].text == "Another text starts in its own way. Another end that is not shared."
    assert found[22].text == "Yes. No." and found[1].text is None
    for i, r in found.items():
        kept, done = "", 0
        for start, end in r.removed:
            kept, done = kept + texts[i][done:start], end
        assert r.text == (texts[i] and kept + texts[i][done:])


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1023, 1024, 1025, 5000, 70_000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in histogram.collect():
        assert r.documents == lengths.count(r.n_tokens) and r.documents_from == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.n_tokens)
        assert r.tokens_cut == sum(min(n, r.n_tokens) for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    for limit in (0, 4, 1024, 10**6):
        assert token_counts.tokens_at_limit(histogram, limit).first().tokens_kept == sum(min(n, limit) for n in lengths)


def test_encoded_length_counts_odd_texts(spark):
    counted = token_counts.encoded_length(F.col("text"), token_counts.default_ranks_file())
    found = {r[0]: r[1] for r in documents(spark, ODD).select("doc_id", counted).collect()}
    assert found[1] == found[2] == 0 and found[4] == 1 and found[6] >= 30_000


def test_urls_follow_the_longest_rule(spark):
    block, allow = ["net/", "example.com/de/", "both.org/"], ["example.net/en/", "org/fr/", "example.com/de/ok", "both.org/"]
    urls = ["http://a.example.NET/en/1?x", "http://example.net/en", "https://net/", "https://net", "ftp://b.org/fr/#a/b",
            "http://example.com/de/okay/1", "http://example.com/de/no", "http://myexample.com/de/1", "http://both.org/x",
            "no scheme.net/", "http://", "", None, "x://a.net/?://b.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge(pages, block, allow).collect():
        url = urls[r.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        for mark in "?#":
            rest = rest.split(mark)[0]
        host, slash, path = rest.partition("/")
        path, host = slash + path, host.lower()
        fits = [(len(rule), verdict == "block", rule, verdict) for verdict, rules in (("block", block), ("allow", allow))
                for rule in rules for name, _, prefix in [rule.partition("/")]
                if f".{host}".endswith(f".{name}") and path.startswith("/" + prefix)]
        rule, verdict = max(fits)[2:] if fits else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), url


def test_private_data_in_plain_and_disguised_form(spark):
    plain = "Call +49 (30) 1234-5678, mail x.y@mail.example.com or 10.0.0.255; not 300.1.1.1, card 4111 1111 1111 1111."
    hidden = {"mail jane.doe [at] example [dot] org now": "email", "mail jane at example dot org now": "email",
              "card four one one one one one one one one one one one one one one one ok": "card",
              "mail jаne@exаmple.org now": "email", "ip ten or 10 dot 0 dot 0 dot 7 it is": "ip"}
    rows = ODD + [(30, plain), (31, "look at the dot on one side at once")] + [(40 + k, t) for k, t in enumerate(hidden)]
    found = {r.doc_id: r for r in private_data.private_data(documents(spark, rows)).collect()}
    spans = [s.split(":") for s in found[30].spans.split(",")]
    assert [(k, plain[int(a):int(b)]) for k, a, b in spans] == [
        ("phone", "+49 (30) 1234-5678"), ("email", "x.y@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert found[1].spans == found[31].spans == ""
    for k, (text, kind) in enumerate(hidden.items()):
        named = [s.split(":") for s in found[40 + k].spans.split(",")]
        assert any(a == kind and text[int(b) - 1:int(b)] == " " and text[int(c):int(c) + 1] == " " for a, b, c in named), text


def test_worded_addresses_are_judged_by_their_own_surroundings():
    # Made-up addresses.
    addresses = ["jane at example.com", "jane.doe at example.com", "jane at example dot ca", "jane at example dot org dot br",
                 "jane dot doe at example dot pl", "jane (at) example.museum", "jane\nat example.jp"]
    prose = ["more at example.com", "we are at this point in time", "they stay at home.It rains", "look at main.py2"]
    for around in ("{}", "Write to {} today.", "It has a point: {}, they said.", "At noon, {}; at one, lunch."):
        for words in addresses + prose:
            text = around.format(words)
            found = [text[a:b] for a, _, b in private_data.disguised_spans(text, private_data.plain_spans(text))]
            assert found == [words] * (words in addresses), text


def test_language_of_words_that_switch(spark):
    rng = random.Random(5)
    syllables = {"aa": ["tha", "wen", "ing", "sho"], "bb": ["çon", "eau", "oui", "lle"]}
    write = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(n))
    train = [(k, write(lang, 70), lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]] + [(99, "x", None)]
    model = language.fit(documents(spark, train))
    test = [(k, f"{write('aa', 10)} {write('bb', 5 + 10 * (k % 2))}") for k in range(40)]
    said = {r.doc_id: r for r in documents(spark, ODD + [(100 + k, t) for k, t in test])
            .select("doc_id", language.identify(F.col("text"), model).alias("f")).select("doc_id", "f.*").collect()}
    assert all(said[100 + k].lang_pred == ("aa", "bb")[k % 2] and 0.4 < said[100 + k].score < 0.8 for k, _ in test)
    assert [said[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and said[7].lang_pred in ("aa", "bb")


def test_language_of_texts_that_end_in_a_one_letter_word(spark):
    train = [(k, text, lang) for k in range(8) for text, lang in [[("see the plan a", "aa"), ("le don à y", "bb")][k % 2]]]
    model = language.fit(documents(spark, train))
    said = [r[0] for r in documents(spark, train).coalesce(1).orderBy("doc_id").select(
        language.identify(F.col("text"), model)["lang_pred"]).collect()]
    assert said == ["aa", "bb"] * 4
    alone, amid = language.read_words([b"a"]), language.read_words([b"plan", b"a", b"plan"])
    assert amid.affixes[:, 1].tolist() == alone.affixes[:, 0].tolist()


def test_quality_is_learned_and_held_out_texts_are_told_apart(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(f"w{rng.randrange(300)}{'!!' if k % 2 else ''}" for _ in range(50))) for k in range(200)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(120)] + [(500, 1), (3, None)], "doc_id long, quality int")
    docs = documents(spark, rows + [(1000 + i, t) for i, t in ODD])
    score = quality.score(F.col("text"), quality.fit(docs, labels))
    found = {r[0]: r[1] for r in docs.select("doc_id", score).collect()}
    assert all((found[k] > 0.5) == (k % 2 == 0) for k in range(120, 200))
    assert all(0 <= x <= 1 for x in found.values()) and found[1001] == found[1002]


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [(1, "a")]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs), line_dedup.without_repeats(docs),
               decontaminate.leaked_passages(docs, items), private_data.private_data(docs),
               mixing.mix_sources(docs, max_repeats=2.0), token_counts.length_histogram(docs.select(F.length("text").alias("n_tokens"))),
               url_rules.judge(spark.createDataFrame([], "page_id long, url string"), [], []),
               docs.select(quality.score(F.col("text"), quality.fit(docs, labels))),
               docs.select(language.identify(F.col("text"), language.fit(docs)))]
    assert [r.count() for r in results] == [0] * len(results)

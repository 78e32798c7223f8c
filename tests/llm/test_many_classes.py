"""Many languages, many rules, and rows whose ids are missing or used twice."""

from __future__ import annotations

import random

from joinkeep.llm import exact_dedup, language, line_dedup, url_rules


def test_a_hundred_languages_are_all_learned(spark):
    """Invented languages: each has its own small alphabet."""
    rng = random.Random(1)
    letters = {f"l{k}": rng.sample("abcdefghijklmnopqrstuvwxyzàéîöûñßåæø", 5) for k in range(100)}
    word = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(rng.randrange(3, 8)))
    rows = [(k, " ".join(word(lang) for _ in range(60)), lang) for k, lang in enumerate(list(letters) * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id >= 400"), most_documents=2000)
    assert set(model.languages) == set(letters)
    found = docs.where("doc_id < 400").select("lang", language.identify(docs["text"], model).alias("f")).select("lang", "f.*")
    assert found.where("lang = lang_pred").count() > 380


def test_rules_in_parts_judge_like_all_at_once(spark):
    rng = random.Random(2)
    host = lambda: ".".join(rng.choice(["a", "b", "com", "net"]) for _ in range(rng.randrange(1, 4)))
    path = lambda: "/" + "/".join(rng.choice(["", "x", "xy", "z"]) for _ in range(rng.randrange(3)))
    block, allow = ([host() + path() for _ in range(40)] for _ in range(2))
    pages = spark.createDataFrame([(k, f"http://{host()}{path()}") for k in range(500)] + [(-1, None)], "page_id long, url string")
    whole, parts = (sorted(map(tuple, url_rules.judge(pages, block, allow, most_rules=most).collect()), key=repr)
                    for most in (1000, 7))
    assert whole == parts and len({verdict for *_, verdict in whole}) == 2


def test_missing_and_repeated_ids(spark):
    said = "the same long sentence stands here again."
    rows = [(None, "a b"), (3, "ab"), (2, "a  b"), (None, "only here"), (7, f"{said} Something else entirely is said now."),
            (8, said), (8, "Quite another text of more than forty characters, all of it new.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = exact_dedup.exact_duplicates(docs).collect()
    assert len(groups) == len(rows)
    assert {(r.doc_id, r.keep_id, r.kept) for r in groups if r.group_size == 3} == {(None, 2, False), (3, 2, False), (2, 2, True)}
    kept = {(r.doc_id, r.text) for r in line_dedup.without_repeats(docs).collect()}
    assert kept == {(i, "" if t == said else t) for i, t in rows}

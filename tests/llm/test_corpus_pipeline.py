"""The pipeline's stages on a small made-up corpus, and on an empty one."""

from __future__ import annotations

import random

import corpus_pipeline


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda mark="": " ".join(f"w{rng.randrange(3000)}{mark}" for _ in range(60))
    good = {k: text() for k in range(60)}
    docs = {**good, **{k: text("!!") for k in range(100, 140)}}
    docs[200], docs[201] = good[1], good[1] + "  "
    docs[202] = good[2].replace(good[2].split()[-1], "changed")
    leak = text()
    docs[203] = f"{good[3]} {leak} {text()}"
    docs[204], docs[205] = None, ""
    rows = [(k, t, None, None if k % 7 == 0 else f"s{k % 2}", 1) for k, t in docs.items()]
    write_tables(spark, tmp_path, [*rows, rows[5]], [(k, int(k < 100), 0) for k in docs if k < 200], [(1, leak)])
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert not kept & set(range(100, 140)) and 203 not in kept
    assert kept & {1, 200, 201} == {1} or kept & {1, 200, 201} == {201}
    assert set(good) - {1} <= kept


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_leaking_documents_are_dropped_without_shuffling_texts(spark, tmp_path):
    leak = "a made up passage of ten words that leaks here"
    write_tables(spark, tmp_path, [(1, f"before {leak} after", None, "s", 1), (2, "another text", None, "s", 1), (None, leak, None, "s", 1)],
                 [], [(1, leak)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(kept.select("doc_id").collect(), key=str) == [(2,), (None,)]

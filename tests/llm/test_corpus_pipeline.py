"""The stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline


def sentences(seed: int) -> str:
    some = random.Random(seed)
    words = "the and of river house green walk under table morning garden silent writes paper bridge seven".split()
    return " ".join(some.choice(words) + some.choice(["", "s", "ly", "er"]) for _ in range(60))


def test_every_row_is_judged_for_itself(spark, small_dir):
    texts = [sentences(i) for i in range(6)]
    rows = [(None, texts[0], "en", "a", 1), (None, texts[1], "en", "b", 1), (7, texts[2], "en", "c", 1), (7, texts[3], "en", "d", 1)]
    rows += [(9, texts[4], "en", "e", 1), (8, texts[4], "en", "f", 1), (None, texts[4], "en", "g", 1), (5, None, "en", "h", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, small_dir).checkpoint()
    found = {(r["doc_id"], r["text"], r["source"]) for r in docs.collect()}
    assert found == {(None, texts[0], "a"), (None, texts[1], "b"), (7, texts[2], "c"), (7, texts[3], "d"), (8, texts[4], "f")}


def test_all_stages_end_in_token_ids(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert 0.5 * len(texts) < len({r["doc_id"] for r in found}) == len(found) <= len(texts)
    assert all(r["n_tokens"] > 0 and len(r["ids"]) == 4 * r["n_tokens"] for r in found)


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, ids string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0

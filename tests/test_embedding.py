"""Embeddings against a brute-force reference; the service client with a stub service."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import external_embedding as ext
from ledgerlens.operators.skew import hot_keys, salted_lookup_join


def brute_force(text, dim=768):
    s = f" {text} "
    v = [0.0] * dim
    for i in range(len(s) - 2):
        v[int(hashlib.md5(s[i : i + 3].encode()).hexdigest()[:8], 16) % dim] += 1
    n = math.sqrt(sum(x * x for x in v))
    return [x / n for x in v] if n else v


TEXTS = ["POS BRIGHTLEAF MARKET 0417 RIVERTON", "", "A", "STRASSE É ÜBER", "AB", "M" * 700, "tab\there"]


def test_salted_join_equals_plain_join(spark):
    rows = spark.createDataFrame(
        [(f"id{i}", "HOT" if i % 4 else f"K{i % 5}") for i in range(400)] + [("nul", None)],
        "transaction_id string, normalized_desc string",
    )
    counts = rows.groupBy("normalized_desc").agg(F.count(F.lit(1)).alias("rows"))
    lookup = counts.select("normalized_desc", F.length("normalized_desc").alias("v"))
    salted = salted_lookup_join(
        rows, lookup, "normalized_desc", counts, how="left", rows_per_split=20, broadcast_limit_bytes=0
    )
    plain = rows.join(lookup, on="normalized_desc", how="left")
    assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == sorted(
        map(tuple, plain.collect()), key=str
    )


def test_small_lookup_is_broadcast(spark):
    rows = spark.createDataFrame([("a", "K"), ("b", "K")], "transaction_id string, normalized_desc string")
    counts = rows.groupBy("normalized_desc").agg(F.count(F.lit(1)).alias("rows"))
    out = salted_lookup_join(rows, counts.select("normalized_desc", F.lit(1).alias("v")), "normalized_desc", counts)
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
    assert out.count() == 2


class StubService:
    """A stand-in service: fails with the given errors first, then answers."""

    def __init__(self, errors=(), reply=None):
        self.errors = list(errors)
        self.calls = []
        self.reply = reply

    def __call__(self, texts):
        self.calls.append(len(texts))
        if self.errors:
            raise self.errors.pop(0)
        return self.reply(texts) if self.reply else [[1.0, 0.0] for _ in texts]


def test_batches_of_fifteen():
    stub = StubService()
    vecs, flags = ext.embed_batches([str(i) for i in range(31)], stub, dim=2, sleep=lambda s: None)
    assert stub.calls == [15, 15, 1] and len(vecs) == 31 and not any(flags)


def test_quota_backoff_then_success():
    waits = []
    stub = StubService([RuntimeError("429 Quota exceeded")] * 8)
    ext.embed_batches(["a"], stub, dim=2, sleep=waits.append, jitter=lambda a, b: 0.0)
    assert len(stub.calls) == 9
    assert waits[:8] == [2.0 + 3 * k for k in range(1, 9)]


def test_quota_gives_up_after_nine_calls():
    stub = StubService([RuntimeError("RESOURCE_EXHAUSTED")] * 9)
    with pytest.raises(RuntimeError):
        ext.embed_batches(["a"], stub, dim=2, sleep=lambda s: None)
    assert len(stub.calls) == 9


def test_other_errors_raise_at_once():
    stub = StubService([ValueError("bad request")])
    with pytest.raises(ValueError):
        ext.embed_batches(["a"], stub, dim=2, sleep=lambda s: None)
    assert len(stub.calls) == 1


def test_missing_vectors_fall_back_and_short_replies_fail():
    stub = StubService(reply=lambda texts: [None, []] + [[1.0, 1.0]] * (len(texts) - 2))
    vecs, flags = ext.embed_batches(["a", "b", "c"], stub, dim=3, sleep=lambda s: None)
    assert vecs[:2] == [[0.0] * 3, [0.0] * 3] and flags == [True, True, False]
    short = StubService(reply=lambda texts: [[1.0]] * (len(texts) - 1))
    with pytest.raises(ext.EmbeddingCountMismatch):
        ext.embed_batches(["a", "b"], short, dim=3, sleep=lambda s: None)


def test_service_on_executors_matches_builtin(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "normalized_desc string")
    out = ext.embed_with_service(df, "normalized_desc", ext.local_trigram_service(), pause_s=0.0)
    got = {r[0]: r[1] for r in out.collect()}
    for t in TEXTS:
        assert max(abs(a - b) for a, b in zip(got[t], brute_force(t))) < 1e-12


def test_service_query_equals_builtin_embedding(spark, small_dir):
    from ledgerlens.plans import enrichment

    def rows(df):
        return sorted((r[0], tuple(round(x, 12) for x in r[1])) for r in df.collect())

    service = enrichment.embed_external_batched(spark, small_dir).select("transaction_id", "text_embedding")
    builtin = enrichment.embed_text(spark, small_dir).select("transaction_id", "text_embedding")
    assert rows(service) == rows(builtin)


def test_many_hot_keys_are_all_split(spark):
    counts = spark.range(12_000).selectExpr("concat('k', id) AS normalized_desc", "2L AS rows")
    rows = counts.select("normalized_desc", F.explode(F.sequence(F.lit(1), F.lit(2))).alias("i"))
    lookup = counts.select("normalized_desc", F.lit(1).alias("v"))
    out = salted_lookup_join(rows, lookup, "normalized_desc", counts, rows_per_split=1, broadcast_limit_bytes=0)
    assert out.count() == 24_000
    assert hot_keys(counts, "normalized_desc", "rows", 1).where("__splits = 2").count() == 12_000

"""Draws the documents that look most like a target set, by importance resampling.

Words and runs of words are hashed into a fixed number of buckets. A bucket's
gain says how much more frequent it is in the target texts than in the corpus;
a document's weight is the sum of its features' gains, read from one array.
Random noise added to the weights makes taking the highest scores a random draw
in proportion to them. The last score to take is found without sorting the
table: random pivot rows split it, exact counts of the rows before and equal to
each pivot say between which two the wanted row lies, and the search goes on
there. Only the winners are sorted and ranked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.llm.ranking import with_rank
from ledgerlens.llm.rows import map_rows

BLOCK_BYTES = 1 << 20
CACHED_FEATURES = 500_000
PIVOTS = 32
SCORED = "doc_id long, n_features long, weight long, score long, n_words long"
# Digits, letters and all bytes beyond ASCII make words; A-Z are lower-cased, the rest separates.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class Resampling:
    """``percent`` of the documents with at least ``min_words`` words are drawn; features are runs of up to ``longest_run`` words."""

    longest_run: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


class Buckets(dict):
    """The bucket of each feature, computed once while there is room."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.count
        if len(self) < CACHED_FEATURES:
            self[feature] = bucket
        return bucket


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about BLOCK_BYTES of it at a time."""
    at = 0
    while at < len(text):
        end = at + BLOCK_BYTES
        part = text[at:end].translate(WORD_BYTES)
        if end < len(text):
            # A block ends behind its last separator; a word longer than a block makes the block longer.
            while (cut := part.rfind(b" ")) < 0 and end < len(text):
                part += text[end : end + BLOCK_BYTES].translate(WORD_BYTES)
                end += BLOCK_BYTES
            part = part[: cut + 1] if cut >= 0 else part
        at += len(part)
        yield part.split()


def feature_buckets(text: bytes, buckets: Buckets, longest_run: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all features, block by block."""
    tail: list[bytes] = []
    for words in word_blocks(text):
        found = [buckets[word] for word in words]
        for run in range(2, longest_run + 1):
            # Runs may begin in the block before.
            joined = (tail[len(tail) - run + 1 :] if len(tail) >= run - 1 else tail) + words
            found += [buckets[b" ".join(joined[i : i + run])] for i in range(len(joined) - run + 1)]
        tail = (tail + words)[-(longest_run - 1) :] if longest_run > 1 else tail
        yield len(words), np.array(found, dtype=np.int64)


def bucket_counts(texts: DataFrame, how: Resampling) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket (one number per bucket reaches the driver)."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        buckets, total = Buckets(how.buckets), np.zeros(how.buckets, np.int64)
        for (text,) in rows:
            for _, found in feature_buckets(text or b"", buckets, how.longest_run):
                total += np.bincount(found, minlength=how.buckets)
        used = np.flatnonzero(total)
        yield from zip(used.tolist(), total[used].tolist(), strict=True)

    counted = map_rows(texts.select(F.col("text").cast("binary")), count, "bucket long, features long")
    counts = np.zeros(how.buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = features
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths of a natural logarithm, with one feature more in every bucket."""
    smooth = len(corpus)
    of_corpus, of_target = float(corpus.sum() + smooth), float(target.sum() + smooth)
    ratios = ((t + 1.0) * of_corpus / ((s + 1.0) * of_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], dtype=np.int64)


def score_documents(documents: DataFrame, gain: np.ndarray, how: Resampling) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``n_words`` of every row."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)  # one number per bucket

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        buckets = Buckets(how.buckets)
        for doc_id, text in rows:
            n_words = n_features = weight = 0
            for words, found in feature_buckets(text or b"", buckets, how.longest_run):
                n_words, n_features, weight = n_words + words, n_features + len(found), weight + int(shared.value[found].sum())
            key = f"{how.seed}:{'' if doc_id is None else doc_id}"
            drawn = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
            yield doc_id, n_features, weight, weight + floor(-1000 * log(-log(drawn))), n_words

    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), score, SCORED)


def select_key(rows: DataFrame, columns: list[str], k: int) -> tuple | None:
    """The values of ``columns`` (whole numbers) in the ``k``-th row in their order, or None if there are fewer rows.

    Each round reads the remaining rows twice: for PIVOTS random keys, and for
    the exact numbers of rows before and equal to each of them. Only the rows
    between two pivots remain, about one in thirty.
    """
    keys, low, high, seed = rows.select(F.struct(*columns).alias("key")), F.lit(True), F.lit(True), 0
    while True:
        left, seed = keys.where(low & high), seed + 1
        drawn = [row["key"] for row in left.orderBy(F.xxhash64(F.lit(seed), "key"), "key").limit(PIVOTS).distinct().collect()]
        if not drawn:
            return None
        pivots = [F.struct(*(F.lit(value).cast("long").alias(c) for c, value in zip(columns, key, strict=True))) for key in drawn]
        sides = [F.struct(F.count_if(F.col("key") < pivot), F.count_if(F.col("key") == pivot)) for pivot in pivots]
        last = 0
        for (before, equal), key, pivot in sorted(zip(left.agg(*sides).first(), drawn, pivots, strict=True), key=lambda one: one[0]):
            if before >= k:
                high = F.col("key") < pivot
                break
            if before + equal >= k:
                return tuple(key)
            low, last = F.col("key") > pivot, before + equal
        k -= last


def draw_documents(documents: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row; ``rank`` is NULL unless the row is drawn.

    Reads ``doc_id`` and ``text`` of ``documents`` and ``text`` of ``target``.
    NULL and empty texts have no features and weigh 0; rows without an id share
    one random draw. Equal scores go to the smaller ``doc_id``, and among repeated
    ids to the row with fewer features. Whole texts are read, block by block. If
    either table is empty, its buckets count as equally frequent.
    """
    gain = gains(bucket_counts(documents, how), bucket_counts(target, how))
    spark, path = documents.sparkSession, workspace.new_folder(documents.sparkSession, "scores")
    score_documents(documents, gain, how).write.parquet(path)
    scored = spark.read.parquet(path)
    result = ["doc_id", "n_features", "weight", "score"]
    order = ["falling", "doc_id", "n_features", "weight"]
    ready = scored.where(F.col("n_words") >= how.min_words).withColumn("falling", -F.col("score"))
    wanted = how.percent * ready.count() // 100
    last = select_key(ready, order, wanted) if wanted else None
    if last is None:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    bound = F.struct(*(F.lit(value).cast("long").alias(c) for c, value in zip(order, last, strict=True)))
    won = F.coalesce((F.col("n_words") >= how.min_words) & (F.struct((-F.col("score")).alias("falling"), *order[1:]) <= bound), F.lit(False))
    winners = with_rank(scored.where(won).withColumn("falling", -F.col("score")), [F.col(c) for c in order])
    # Rows that equal the last winner in every respect share its place; only as many as wanted are drawn.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank")
    return winners.select(*result, rank).unionByName(scored.where(~won).select(*result, F.lit(None).cast("long").alias("rank")))

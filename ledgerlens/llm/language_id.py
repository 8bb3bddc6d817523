"""Language identification with sparse multinomial logistic regression.

Texts become L2-normalised TF-IDF vectors of hashed character 2-grams and
3-grams. The document frequencies cover every labelled row. The weights are
learnt with follow-the-regularised-leader (FTRL-proximal) under L1 and L2
penalties on a bounded sample per language, and a temperature fitted on a part
of the sample that training did not see calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_rows

FEATURES = 1 << 16
BLOCK_CHARS = 1 << 20
UNDETERMINED = "und"


@dataclass(frozen=True)
class Training:
    """``rows_per_language`` bounds the different texts that the weights are learnt from (chosen by hash)."""

    rows_per_language: int = 400
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    calibration_share: float = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """Weights by feature and language (inverse document frequencies in ``idf``), bias and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        features, values = tfidf(text, self.idf)
        return softmax((values @ self.weights[features] + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed 2-grams and 3-grams of the lower-cased text with their counts."""
    total = None
    for at in range(0, max(1, len(text)), BLOCK_CHARS):
        codes = np.frombuffer(text[at : at + BLOCK_CHARS + 2].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        grams = np.concatenate([pairs >> np.uint32(16), triples >> np.uint32(16)]).astype(np.uint16)
        if len(text) <= BLOCK_CHARS:
            grams.sort(kind="stable")
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
            return grams[first], np.diff(np.append(first, len(grams)))
        counts = np.bincount(grams, minlength=FEATURES)
        total = counts if total is None else total + counts
    features = np.flatnonzero(total).astype(np.uint16)
    return features, total[features]


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = ngram_counts(text)
    values = counts * idf[features]
    norm = np.sqrt((values * values).sum())
    return features, values / norm if norm else values


def inverse_frequencies(labelled: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of each feature over all rows of ``labelled`` (text)."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        found, n = np.zeros(FEATURES, dtype=np.int64), 0
        for (text,) in rows:
            found[ngram_counts(text)[0]] += 1
            n += 1
        yield -1, n
        yield from ((int(i), int(found[i])) for i in np.flatnonzero(found))

    summed = map_rows(labelled.select("text"), count, "feature long, docs long").groupBy("feature").agg(F.sum("docs"))
    table = np.array(summed.collect() or [(-1, 0)], dtype=np.int64)  # one row per feature at most
    docs = np.zeros(FEATURES + 1)
    docs[table[:, 0]] = table[:, 1]  # the number of rows lies at -1
    return np.log((1 + docs[-1]) / (1 + docs[:-1])) + 1


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, how: Training) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over sparse rows (features, values, class); the last weight row is the bias."""
    z = np.zeros((FEATURES + 1, n_classes))
    n = np.zeros((FEATURES + 1, n_classes))

    def weights(at):
        zs = z[at]
        shrunk = np.sign(zs) * how.l1 - zs
        return np.where(np.abs(zs) <= how.l1, 0.0, shrunk / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2))

    order = np.random.default_rng(0)
    for _ in range(how.epochs):
        for i in order.permutation(len(rows)):
            features, values, label = rows[i]
            at, x = np.append(features.astype(np.int64), FEATURES), np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / how.alpha * w
            n[at] += squared
    learnt = weights(np.arange(FEATURES + 1))
    return learnt[:-1].astype(np.float32), learnt[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, from a fixed grid.

    The targets are smoothed by the sample's size: without an error among n
    rows, no more certainty than about 1 - 1 / n is warranted.
    """
    if not len(labels) or scores.shape[1] < 2:
        return 1.0
    targets = np.full(scores.shape, 1 / (len(labels) + 2) / (scores.shape[1] - 1))
    targets[np.arange(len(labels)), labels] = (len(labels) + 1) / (len(labels) + 2)
    return float(min(np.geomspace(0.05, 20, 61), key=lambda t: -(targets * np.log(softmax(scores / t) + 1e-300)).sum()))


def train(labelled: DataFrame, how: Training = Training()) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either, and texts without a letter, teach nothing."""
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = usable.select("lang", F.xxhash64("text").alias("key")).distinct()
    counts = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    idf = inverse_frequencies(usable)
    # Somewhat more than needed pass by hash; copies of a text count once, and the first in hash order stay.
    ample = how.rows_per_language + 6 * how.rows_per_language**0.5 + 20
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, ample / counts[lang])).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    drawn = usable.where(place < share).groupBy("lang", F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"))
    order = Window.partitionBy("lang").orderBy(place, "key")
    drawn = drawn.withColumn("number", F.row_number().over(order)).where(F.col("number") <= how.rows_per_language)

    def sparse(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, part, text in rows:
            features, values = tfidf(text, idf)
            yield lang, part, features.tobytes(), values.astype(np.float32).tobytes()

    sample = map_rows(
        drawn.select("lang", (place / share).alias("part"), "text"),
        sparse,
        "lang string, part double, features binary, tfidf binary",
    ).collect()
    sample.sort(key=lambda r: (r["part"], r["lang"], r["features"]))
    rows = [
        (np.frombuffer(r["features"], np.uint16), np.frombuffer(r["tfidf"], np.float32), languages.index(r["lang"]))
        for r in sample
    ]
    held = int(len(rows) * how.calibration_share) if len(rows) >= 20 else 0
    weights, bias = fit_ftrl(rows[held:], len(languages), how)
    scores = np.array([v @ weights[f] + bias for f, v, _ in rows[:held]]).reshape(held, len(languages))
    temperature = fit_temperature(scores, np.array([label for *_, label in rows[:held]], dtype=int))
    return LanguageModel(languages, idf, weights, bias, temperature)


def predict(documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (probability) for every row of ``documents``, with its columns ``keep``.

    Reads ``doc_id``, ``text`` and ``keep`` alone. A NULL text, an empty one or one without
    a letter is ``und`` with score 0, as is every text under a model without languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # features x languages, a fixed size

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = shared.value
        for doc_id, text, lettered, *kept in rows:
            if lettered and model.languages:
                chances = model.probabilities(text)
                best = int(chances.argmax())
                yield doc_id, model.languages[best], float(chances[best]), *kept
            else:
                yield doc_id, UNDETERMINED, 0.0, *kept

    given = documents.select(F.col("doc_id").cast("long"), "text", F.col("text").rlike(r"\p{L}"), *(F.col(c).alias(f"kept_{c}") for c in keep))
    kinds = [f"{c} {documents.schema[c].dataType.simpleString()}".replace("bigint", "long") for c in keep]
    return map_rows(given, work, ", ".join(["doc_id long, lang_pred string, score double", *kinds]))

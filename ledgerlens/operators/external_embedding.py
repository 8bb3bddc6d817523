"""Calling an external embedding service from the executors.

``embed_with_service`` runs a user-supplied client inside ``mapInPandas``:
each task sends its descriptions in batches (15 by default), pauses between
calls, and retries a batch whose error message reports a quota problem
(``429``, ``RESOURCE_EXHAUSTED`` or ``Quota exceeded``) with a linear backoff
of ``base + 3 * attempt + U(0, 3)`` seconds, up to 9 attempts. Any other error
fails at once. A missing or empty vector becomes ``dim`` zeros and is
reported in ``fallback``; a reply with a different number of vectors than
texts fails the task. Each batch carries its own keys, so vectors can never
be matched to the wrong rows.

``concurrency`` caps how many tasks call the service at once.
"""

from __future__ import annotations

import hashlib
import random
import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerlens.schemas import EMBEDDING_DIM

QUOTA_MARKERS = ("429", "RESOURCE_EXHAUSTED", "Quota exceeded")
BACKOFF_BASE_S = 2.0

Embedder = Callable[[list[str]], Sequence[Sequence[float] | None]]


class EmbeddingCountMismatch(RuntimeError):
    """The service returned a different number of vectors than texts."""


def is_quota_error(exc: BaseException) -> bool:
    msg = str(exc)
    return any(m in msg for m in QUOTA_MARKERS)


def call_with_backoff(
    embed: Embedder,
    texts: list[str],
    max_attempts: int = 9,
    base_sleep: float = 2.0,
    sleep: Callable[[float], None] = time.sleep,
    jitter: Callable[[float, float], float] = random.uniform,
) -> Sequence[Sequence[float] | None]:
    """One batch call; quota errors are retried with a linear backoff, others raised."""
    attempt = 0
    while True:
        attempt += 1
        try:
            return embed(texts)
        except Exception as exc:
            if not is_quota_error(exc) or attempt >= max_attempts:
                raise
            sleep(base_sleep + 3 * attempt + jitter(0, 3))


def embed_batches(
    texts: list[str],
    embed: Embedder,
    dim: int = EMBEDDING_DIM,
    batch_size: int = 15,
    pause_s: float = 2.0,
    max_attempts: int = 9,
    sleep: Callable[[float], None] = time.sleep,
    jitter: Callable[[float, float], float] = random.uniform,
) -> tuple[list[list[float]], list[bool]]:
    """Vectors and fallback flags for ``texts``, in order, calling the service batch by batch."""
    out: list[list[float]] = []
    fell_back: list[bool] = []
    for start in range(0, len(texts), batch_size):
        batch = texts[start : start + batch_size]
        reply = call_with_backoff(embed, batch, max_attempts, BACKOFF_BASE_S, sleep, jitter)
        if len(reply) != len(batch):
            raise EmbeddingCountMismatch(f"sent {len(batch)} texts, got {len(reply)} vectors")
        for vec in reply:
            ok = vec is not None and len(vec) > 0
            out.append([float(x) for x in vec] if ok else [0.0] * dim)
            fell_back.append(not ok)
        if pause_s:
            sleep(pause_s)
    return out, fell_back


def embed_with_service(
    rows: DataFrame,
    text_col: str,
    embed: Embedder,
    dim: int = EMBEDDING_DIM,
    batch_size: int = 15,
    pause_s: float = 2.0,
    max_attempts: int = 9,
    concurrency: int | None = None,
) -> DataFrame:
    """``rows`` plus ``text_embedding`` and ``fallback``, from the service, on the executors.

    ``concurrency`` caps the number of tasks calling the service at once (the
    rows are spread round-robin over that many partitions); by default the
    input partitioning decides.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema.fields)}, " \
             "text_embedding array<double>, fallback boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf[text_col].astype(str).tolist()
            vecs, flags = embed_batches(texts, embed, dim, batch_size, pause_s, max_attempts)
            yield pdf.assign(text_embedding=vecs, fallback=flags)

    if concurrency is not None:
        rows = rows.repartition(concurrency)
    return rows.mapInPandas(run, schema)


def local_trigram_service(dim: int = EMBEDDING_DIM) -> Embedder:
    """An in-process stand-in for a hosted embedder: hashed character trigrams, unit norm.

    It gives the same vectors as ``operators.embedding`` and needs no network.
    """

    def embed(texts: list[str]) -> list[list[float]]:
        result = []
        for t in texts:
            s = f" {t} "
            v = np.zeros(dim)
            for i in range(len(s) - 2):
                v[int(hashlib.md5(s[i : i + 3].encode("utf-8")).hexdigest()[:8], 16) % dim] += 1.0
            norm = float(np.sqrt(v @ v))
            result.append((v / norm).tolist() if norm else v.tolist())
        return result

    return embed

"""Hashes of words and word n-grams of one UTF-8 text, computed with numpy.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Words are hashed from prefix sums of a polynomial over
the text, so the cost does not depend on their number or length.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

BLOCK_BYTES = 1 << 20
_WHITE_BYTE = re.compile(rb"[ \t-\r]")
_BASE = 0x9E3779B97F4A7C15
_KEYS = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_KEYS = _KEYS.copy()
_LOWER_KEYS[65:91] = _KEYS[97:123]
_PLACE = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_table(size: int, base: int) -> np.ndarray:
    table = np.full(size, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64."""
    size = 1 << max(12, (count - 1).bit_length())
    return _power_table(size, _BASE)[:count], _power_table(size, pow(_BASE, -1, 2**64))[:count]


def prefix_hashes(data: np.ndarray, keys: np.ndarray = _KEYS) -> np.ndarray:
    """Prefix sums of the polynomial; ``span_hashes`` turns differences into hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(keys[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal bytes give equal hashes wherever they lie."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of ``data`` (bytes as uint8)."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~WHITE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _blocks(text: bytes):
    """Pieces of at most about BLOCK_BYTES, cut at white space."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        gap = _WHITE_BYTE.search(text, at + BLOCK_BYTES)
        if gap is None:
            break
        yield text[at : gap.start()]
        at = gap.end()
    yield text[at:] if at else text


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in order; ``lower`` folds A-Z first."""
    found = []
    for block in _blocks(text):
        data = np.frombuffer(block, dtype=np.uint8)
        starts, ends = word_spans(data)
        sums = prefix_hashes(data, _LOWER_KEYS if lower else _KEYS)
        found.append(mix(span_hashes(sums, starts, ends)))
    return found[0] if len(found) == 1 else np.concatenate(found)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word windows; a shorter text counts as one window, no words give none."""
    if 0 < len(words) < n:
        short = np.full(1, len(words), dtype=np.uint64) * _PLACE[-1]
        return mix(short + (words * _PLACE[: len(words)]).sum(dtype=np.uint64))
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total += words[i : i + count] * _PLACE[i]
    return mix(total)

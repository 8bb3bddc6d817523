"""Line-first cleaning of documents.

Every line is judged on its own: lines that look like navigation, boilerplate
or symbol noise, or that repeat an earlier line, are removed. A document that
loses too much of its text that way is rejected as a whole. A few counts over
the whole text reject very short and very repetitive documents beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_rows
from ledgerlens.llm.words import WHITE, ngram_hashes, word_hashes

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

# Phrases of licence, cookie and navigation lines.
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|released under the|creative commons|cookie|terms of (?:use|service)"
    rb"|privacy policy|subscribe|sign (?:in|up)|click here|read more|javascript|copyright",
    re.IGNORECASE,
)
SENTENCE_END = re.compile(rb"[.!?:;\"')\]]\s*\Z|\xe2\x80[\x9d\x99\xa6]\s*\Z")
BLANK = b" \t\n\r\x0b\x0c"

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, n_lines long, n_failed_lines long, lost_share double, kept boolean, text string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are fractions of a line's words or of a document's word bytes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.3
    max_link_marks_per_word: float = 0.2
    min_unpunctuated_words: int = 4
    max_capital_share: float = 0.7
    max_lost_share: float = 0.5


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    _, where, counts = np.unique(ngram_hashes(words, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), dtype=bool)
    again = np.flatnonzero(counts[where] > 1)
    for i in range(3):
        covered[again + i] = True
    return int(covered.sum())


def line_fails(line: bytes, rules: LineRules) -> bool:
    """Whether a line is navigation, boilerplate, shouting, symbol noise or lacks punctuation."""
    words = len(line.split())
    if line.count(b"|") > rules.max_link_marks_per_word * words:
        return True
    data = np.frombuffer(line, dtype=np.uint8)
    if SYMBOLS[data].sum() > rules.max_symbols_per_word * words:
        return True
    capitals = int(((data >= 65) & (data <= 90)).sum())
    letters = capitals + int(((data >= 97) & (data <= 122)).sum())
    if words >= rules.min_unpunctuated_words and capitals > rules.max_capital_share * letters:
        return True
    if words < 30 and BOILERPLATE.search(line):
        return True
    return words < rules.min_unpunctuated_words and not SENTENCE_END.search(line)


def judge(text: bytes, rules: LineRules) -> tuple:
    """Counts, verdict and remaining text of one document (the columns after doc_id)."""
    data = np.frombuffer(text, dtype=np.uint8)
    solid = ~WHITE[data]
    word_chars = int((solid & ((data & 0xC0) != 0x80)).sum())
    n_symbols = int(SYMBOLS[data].sum())
    words = word_hashes(text)
    repeats = repeated_words(words)
    seen: set[bytes] = set()
    kept_lines, n_lines, n_dup, n_failed, lost, whole = [], 0, 0, 0, 0, 0
    for line in text.split(b"\n"):
        size = len(line.strip(BLANK))
        if not size:
            kept_lines.append(line)
            continue
        n_lines, whole = n_lines + 1, whole + size
        repeat = line in seen
        seen.add(line)
        n_dup += repeat
        if repeat or line_fails(line, rules):
            n_failed, lost = n_failed + 1, lost + size
        else:
            kept_lines.append(line)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    share = lost / whole if whole else 0.0
    kept = not failed and share <= rules.max_lost_share
    return (
        len(words), word_chars, n_symbols, n_dup, repeats, failed, n_lines, n_failed, share, kept,
        b"\n".join(kept_lines).decode("utf-8", "replace") if kept else None,
    )


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Judge every document by its lines; one row per row of ``documents``.

    Uses ``doc_id`` and ``text``. ``text`` in the result is what the kept lines
    leave (NULL for a rejected document). A NULL or empty text has no words and
    fails the word count. Repeated rows are judged alike, each on its own.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield (doc_id, *judge(text or b"", rules))

    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_rows(given, work, RESULT)

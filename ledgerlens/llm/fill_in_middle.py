"""Fill-in-middle training texts, cut by a learned index of character offsets.

A cut is drawn as a number of characters, but texts are UTF-8 bytes. A small
learned index turns one into the other: straight segments are fitted to the
byte offsets of all characters so that none is further off than a fixed bound,
a cut is predicted from its segment, and the stored residual of one byte per
character corrects it exactly. Latin text needs about one segment per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
BLOCK_BYTES = 1 << 20
ERROR_BOUND = 120  # residuals fit into one signed byte
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Forms:
    """How many of 100 texts are rearranged, how many of those begin with the suffix, and the seed of all draws."""

    rearranged_percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1


def fit_segment(offsets: np.ndarray, bound: int) -> tuple[int, float]:
    """How many leading ``offsets`` one line through the first of them fits within ``bound``, and its slope.

    Every point narrows the range of slopes that pass near it; the line ends
    where the range is empty. Points are taken in growing chunks.
    """
    low, high, at, step = -np.inf, np.inf, 1, 256
    while at < len(offsets):
        run = np.arange(at, min(at + step, len(offsets)))
        rise = offsets[run] - offsets[0]
        lows = np.maximum(np.maximum.accumulate((rise - bound) / run), low)
        highs = np.minimum(np.minimum.accumulate((rise + bound) / run), high)
        empty = np.flatnonzero(lows > highs)
        if len(empty):
            if empty[0]:
                low, high = lows[empty[0] - 1], highs[empty[0] - 1]
            return at + int(empty[0]), (low + high) / 2
        low, high, at, step = lows[-1], highs[-1], run[-1] + 1, 2 * step
    return len(offsets), (low + high) / 2 if at > 1 else 0.0


class CharacterIndex:
    """Byte offsets of the characters of a UTF-8 text, found by their number."""

    def __init__(self, text: bytes, bound: int = ERROR_BOUND):
        self.size, self.n = len(text), 0
        self.firsts: list[int] = []  # number of the first character of each segment
        self.lines: list[tuple[int, float]] = []  # its offset and the slope
        residuals = []
        for begin in range(0, len(text), BLOCK_BYTES):
            data = np.frombuffer(text, np.uint8, min(BLOCK_BYTES, len(text) - begin), begin)
            offsets = begin + np.flatnonzero((data & 0xC0) != 0x80)
            while len(offsets):
                count, slope = fit_segment(offsets, bound)
                predicted = offsets[0] + np.rint(slope * np.arange(count)).astype(np.int64)
                residuals.append((offsets[:count] - predicted).astype(np.int8))
                self.firsts.append(self.n)
                self.lines.append((int(offsets[0]), slope))
                self.n += count
                offsets = offsets[count:]
        self.residuals = np.concatenate(residuals) if residuals else np.zeros(0, np.int8)

    def offset(self, number: int) -> int:
        """Where character ``number`` begins; the number of characters gives the end of the text."""
        if number == self.n:
            return self.size
        segment = int(np.searchsorted(self.firsts, number, side="right")) - 1
        begin, slope = self.lines[segment]
        return begin + round(slope * (number - self.firsts[segment])) + int(self.residuals[number])


def rearrange(doc_id: int | None, text: bytes, forms: Forms) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of characters, form, length of prefix and middle, and the training text."""
    digest = hashlib.sha256(f"{forms.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    index = CharacterIndex(text)
    if not text or third % 100 >= forms.rearranged_percent or any(mark in text for mark in MARKS):
        return index.n, "plain", None, None, text
    begin, end = sorted((first % (index.n + 1), second % (index.n + 1)))
    cut, stop = index.offset(begin), index.offset(end)
    before, within, after = text[:cut], text[cut:stop], text[stop:]
    mark_p, mark_s, mark_m = MARKS
    if fourth % 100 < forms.suffix_first_percent:
        return index.n, "spm", begin, end - begin, b"".join([mark_s, after, mark_p, before, mark_m, within])
    return index.n, "psm", begin, end - begin, b"".join([mark_p, before, mark_s, after, mark_m, within])


def fill_in_middle(documents: DataFrame, forms: Forms = Forms()) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` (the training text) of every row.

    Reads ``doc_id`` and ``text``. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``, the unchanged text: empty texts,
    texts that contain one of the marks, and a fixed share of the others. NULL
    texts count as empty. The draws depend on ``doc_id`` alone, so repeated rows
    come out alike and rows without an id are all drawn alike. Whole texts are
    used whatever their length; an empty table gives an empty one.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            *found, output = rearrange(doc_id, text or b"", forms)
            yield doc_id, *found, output.decode("utf-8", "replace")

    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), work, RESULT)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, rebuilt from a training text and its form."""

    def between(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substr(F.col(output), F.lit(len(first) + 1))
        rest = F.split_part(body, F.lit(second), F.lit(2))
        return F.split_part(body, F.lit(second), F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(2))

    before, after, within = between(PREFIX, SUFFIX)
    psm = F.concat(before, within, after)
    after, before, within = between(SUFFIX, PREFIX)
    spm = F.concat(before, within, after)
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))

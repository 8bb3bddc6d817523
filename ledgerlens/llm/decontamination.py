"""Search for benchmark items that leaked into documents, edited ones included.

The CGK embedding turns edit distance into Hamming distance: a pointer walks
over a string, and a random bit that depends on the step and the character
decides whether it moves on, so two walks meet again soon after an edit. Each
table of an index samples a few characters of the walk; windows of documents
that agree with an item in one table are candidates. Items are indexed in groups
of similar length, each with windows that fit its items and as many tables as
planted leaks with the most edits allowed need to be found. Candidates whose
walks differ in most places are dropped, and every other one is verified by its
exact edit distance.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_rows

ITEM_BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 1 << 19
PAIRS = 1 << 14
PIECE = 64
RESULT = "doc_id long, item_id long, distance long, item_length long, text_end long"


@dataclass(frozen=True)
class Search:
    """What counts as a leak, and how sure the search must be.

    A passage is a leak when its edit distance to the item is at most
    ``1 - min_similarity`` of the item's length. ``recall`` is the share of leaks
    with that many edits that every group of items must find among ``trials``
    planted ones. ``samples`` characters (8 at most) make the key of a window.
    """

    min_similarity: float = 0.8
    recall: float = 0.98
    samples: int = 8
    trials: int = 300
    most_tables: int = 64

    def slack(self, length: int) -> int:
        return int((1 - self.min_similarity) * length + 1e-9)


def length_group(length: int) -> int:
    """Items of one group differ in length by less than a factor of two; the longest share a group."""
    return min(length.bit_length(), 8)


def edited(text: bytes, edits: int, some: random.Random) -> bytes:
    """``text`` after random insertions, deletions and replacements by characters of its own."""
    letters = list(text)
    for _ in range(edits):
        at, kind = some.randrange(len(letters) + 1), some.randrange(3)
        letters[at : at + (kind > 0)] = [some.choice(text)] if kind < 2 else []
    return bytes(letters)


class GroupIndex:
    """The windows of a group of items by their sampled walks.

    A walk moves on every other step, so a window covers half as many
    characters as it has steps.
    """

    def __init__(self, items: list[tuple[int, bytes]], search: Search):
        self.items, self.search = items, search
        shortest = 1 << (length_group(min(len(text) for _, text in items)) - 1)
        self.steps = max(min(shortest, 8), shortest // 2)
        self.stride = max(1, shortest // 16)
        self.samples = min(search.samples, (self.steps + 1) // 2)
        self.least_equal = self.steps // 2
        draw = np.random.default_rng(11)
        self.moves = draw.integers(0, 2, (self.steps, 256), dtype=np.int64)
        # One sample from each part of the walk, since neighbouring steps mostly see the same characters.
        parts = np.arange(self.samples + 1) * self.steps // self.samples
        self.sampled = draw.integers(parts[:-1], parts[1:], (search.most_tables, self.samples))
        pad = bytes(self.steps)
        self.data = np.frombuffer(b"".join(text + pad for _, text in items), np.uint8)
        begins = np.cumsum([0, *(len(text) + len(pad) for _, text in items)])[:-1]
        # The last windows of an item reach beyond it and are of no use, unless it has no others.
        counts = [max(self.stride, len(text) - self.steps // 2 + 1) for _, text in items]
        self.owner = np.repeat(np.arange(len(items)), counts)
        self.offset = np.concatenate([np.arange(count) for count in counts])
        self.at = begins[self.owner] + self.offset
        self.walked = self.walk(self.data, self.at)
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        self.shift = np.uint64(64 - max(16, (16 * len(self.at)).bit_length()))
        self.present: list[np.ndarray] = []
        self.add_tables()

    def walk(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The characters met by the walk (steps x starts); ``data`` must reach ``steps`` bytes beyond every start."""
        at, seen = starts.astype(np.int64), np.empty((self.steps, len(starts)), np.uint8)
        for step, moves in enumerate(self.moves):
            data.take(at, out=seen[step], mode="clip")
            at += moves.take(seen[step])
        return seen

    def keys(self, walked: np.ndarray, table: int) -> np.ndarray:
        """The sampled characters of each walk, side by side in one number."""
        packed = np.zeros((walked.shape[1], 8), np.uint8)
        for place, step in enumerate(self.sampled[table]):
            packed[:, place] = walked[step]
        return packed.view(np.uint64).ravel()

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def add_table(self) -> None:
        keys = self.keys(self.walked, len(self.tables))
        order = np.argsort(keys)
        self.tables.append((keys[order], order))
        present = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        present[self.slot(keys)] = True
        self.present.append(present)

    def add_tables(self) -> None:
        """Add tables until enough planted leaks are found."""
        some, missed = random.Random(5), []
        for _ in range(self.search.trials):
            number = some.randrange(len(self.items))
            text, other = self.items[number][1], some.choice(self.items)[1]
            leak = edited(text, self.search.slack(len(text)), some)
            missed.append((number, other[: some.randrange(self.stride) + 1] + leak + other))
        allowed = (1 - self.search.recall) * len(missed)
        while len(missed) > allowed and len(self.tables) < self.search.most_tables:
            self.add_table()
            data, owner, place, at = laid_out([text for _, text in missed], self)
            walked = self.walk(data, at)
            wanted = np.array([number for number, _ in missed])
            found = set()
            for start, window in self.pairs(walked, len(self.tables) - 1):
                found.update(owner[start[self.owner[window] == wanted[owner[start]]]].tolist())
            missed = [one for i, one in enumerate(missed) if i not in found]

    def pairs(self, walked: np.ndarray, table: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of walks and windows of items of the pairs that agree in a table and in enough of the other steps."""
        keys, (known, order) = self.keys(walked, table), self.tables[table]
        maybe = np.flatnonzero(self.present[table][self.slot(keys)])
        first, last = (np.searchsorted(known, keys[maybe], side) for side in ("left", "right"))
        ends = np.cumsum(last - first)
        for begin in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
            pair = np.arange(begin, min(begin + PAIRS, int(ends[-1])))
            hit = np.searchsorted(ends, pair, side="right")
            window = order[last[hit] - (ends[hit] - pair)]
            equal = (walked[:, maybe[hit]] == self.walked[:, window]).sum(axis=0)
            near = equal >= self.least_equal
            yield maybe[hit[near]], window[near]


def laid_out(texts: list[bytes], index: GroupIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one array with room after each, and text, place in it and place in the array of every start."""
    pad = bytes(index.steps)
    data = np.frombuffer(b"".join(text + pad for text in texts), np.uint8)
    counts = np.array([len(text) // index.stride + 1 for text in texts])
    begins = np.cumsum([0, *(len(text) + len(pad) for text in texts)])[:-1]
    owner = np.repeat(np.arange(len(texts)), counts)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * index.stride
    return data, owner, place, begins[owner] + place


def indexes_of(items: list[tuple[int, bytes]], search: Search) -> list[GroupIndex]:
    """One index per group of item lengths."""
    groups: dict[int, list[tuple[int, bytes]]] = {}
    for item in items:
        groups.setdefault(length_group(len(item[1])), []).append(item)
    return [GroupIndex(group, search) for _, group in sorted(groups.items())]


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends.

    One bit per character of the item holds the differences of a column of the
    distance table, so a column takes a few operations on whole integers.
    """
    size = len(item)
    full, high = (1 << size) - 1, 1 << (size - 1)
    equal: dict[int, int] = {}
    for i, c in enumerate(item):
        equal[c] = equal.get(c, 0) | 1 << i
    up, down, score = full, 0, size
    best, end = size, 0
    for i, c in enumerate(text, 1):
        same = equal.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        score += bool(more & high) - bool(less & high)
        more, less = more << 1 & full, less << 1 & full
        steady = same | down
        up, down = less | (full & ~(steady | more)), more & steady
        if score < best:
            best, end = score, i
    return best, end


def least_distances(pieces: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Like ``best_match`` for many short pieces at once, each in its own text (one row per pair, distances only)."""
    rows, one = np.arange(len(pieces)), np.uint64(1)
    equal = np.zeros((len(pieces), 256), np.uint64)
    for i in range(pieces.shape[1]):
        used = rows[i < sizes]
        equal[used, pieces[used, i]] |= one << np.uint64(i)
    high = one << (sizes - 1).astype(np.uint64)
    up, down = np.full(len(pieces), ~np.uint64(0)), np.zeros(len(pieces), np.uint64)
    score = sizes.astype(np.int64)
    best = score.copy()
    for column in texts.T:
        same = equal[rows, column]
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up), up & across
        score += (more & high != 0).astype(np.int64) - (less & high != 0)
        more, less, steady = more << one, less << one, same | down
        up, down = less | ~(steady | more), more & steady
        np.minimum(best, score, out=best)
    return best


def alike(index: GroupIndex, window: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether up to PIECE characters of the item have a match near the place with at most twice the share of edits allowed."""
    lengths = np.array([len(text) for _, text in index.items])[index.owner[window]]
    sizes = np.minimum(lengths, PIECE)
    back = np.maximum(index.offset[window] - (lengths - sizes), 0)  # pieces end with their item
    most = np.array([2 * index.search.slack(size) for size in range(PIECE + 1)])[sizes]
    piece = (index.at[window] - back)[:, None] + np.arange(PIECE)
    room = int(most.max(initial=0)) // 2
    text = (at - back)[:, None] + np.arange(-room, PIECE + room)
    return least_distances(index.data.take(piece, mode="clip"), sizes, data.take(text, mode="clip")) <= most


def leaks_in(chunk: list[tuple], index: GroupIndex) -> Iterator[tuple]:
    """Verified leaks of a few documents (id, lower-cased bytes)."""
    data, owner, place, at = laid_out([text for _, text in chunk], index)
    walked = index.walk(data, at)
    slacks = np.array([index.search.slack(len(text)) for _, text in index.items])
    pairs = [pair for table in range(len(index.tables)) for pair in index.pairs(walked, table) if len(pair[0])]
    if not pairs:
        return
    start, window = (np.concatenate(side) for side in zip(*pairs, strict=True))
    item = index.owner[window]
    # Windows of one passage lead to the same spot; one of them is enough.
    spot = (place[start] - index.offset[window]) // (slacks[item] + 1)
    order = np.lexsort((spot, item, owner[start]))
    names = np.stack([owner[start], item, spot])[:, order]
    order, names = (x[..., np.append(True, (names[:, 1:] != names[:, :-1]).any(axis=0))] for x in (order, names))
    near = np.concatenate([alike(index, window[part], data, at[start[part]]) for part in np.split(order, range(PAIRS, len(order), PAIRS))])
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for document, item, spot in names[:, near].T.tolist():
        text, passage, slack = index.items[item][1], chunk[document][1], int(slacks[item])
        if found.get((document, item), (1, 0))[0] == 0:
            continue
        first, last = max(0, spot * (slack + 1) - 2 * slack), (spot + 1) * (slack + 1) + len(text) + 2 * slack
        same = passage.find(text, first, last)
        distance, end = (0, same - first + len(text)) if same >= 0 else best_match(text, passage[first:last])
        if distance <= slack:
            found[document, item] = min(found.get((document, item), (distance, first + end)), (distance, first + end))
    for (document, item), (distance, end) in found.items():
        yield chunk[document][0], index.items[item][0], distance, len(index.items[item][1]), end


def find_leaks(documents: DataFrame, benchmark: DataFrame, search: Search = Search()) -> DataFrame:
    """One row per document and item that leaked into it, with the least ``distance`` and where that passage ends.

    Reads ``doc_id`` and ``text`` of ``documents``, ``item_id`` and ``text`` of
    ``benchmark``. Distances and places count UTF-8 bytes; A-Z are lower-cased.
    NULL and empty texts and items match nothing; repeated rows are each
    searched, and whole texts whatever their length. The items are taken in blocks
    of bounded size, each of which goes over all documents. An empty table on
    either side gives an empty one.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).where("length(text) > 0")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES) + 1
    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        leaks = search_block(given, [(r["item_id"], bytes(r["text"]).lower()) for r in part], search)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def search_block(given: DataFrame, items: list[tuple[int, bytes]], search: Search) -> DataFrame:
    shared = given.sparkSession.sparkContext.broadcast(items)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        if not shared.value:
            return
        indexes, held, size = indexes_of(shared.value, search), [], 0
        for doc_id, text in rows:
            if text:
                held.append((doc_id, text.lower()))
                size += len(text)
            if size >= CHUNK_BYTES:
                for index in indexes:
                    yield from leaks_in(held, index)
                held, size = [], 0
        if held:
            for index in indexes:
                yield from leaks_in(held, index)

    return map_rows(given, work, RESULT)

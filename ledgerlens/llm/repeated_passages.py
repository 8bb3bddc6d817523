"""Removal of passages that repeat anywhere in a corpus, by suffix sorting.

A byte goes when a string of ``length`` bytes around it also starts elsewhere.
All such strings of a text are dealt out by their minimiser: the least hash of
the short substrings in the window. Equal windows have equal minimisers at
equal places, so repeats can only lie among windows with the same minimiser,
and a run of neighbouring windows shares one. Runs that repeat as a whole are
found by counting their hashes: that of the minimiser, that of the whole run,
and its length. Only where different runs meet at a minimiser
are their suffixes sorted: a mergesort compares two suffixes by a binary search
for their common extension on prefix hashes, neighbours in the sorted order
with ``length`` bytes in common are repeats, and the bytes themselves confirm
each before it counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.llm.rows import map_rows
from ledgerlens.llm.words import mix, prefix_hashes, span_hashes

LENGTH = 200
SEED = 32
BLOCK = 1 << 19
GROUP_RUNS = 20_000
SORT_BYTES = 1 << 21
RUNS = "doc_id long, text_key long, start long, windows long, place long, seed long, content long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width``."""
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def runs_of(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, number of windows, minimiser's place in the run, its hash and the run's hash."""
    for begin in range(0, max(0, len(text) - length + 1), BLOCK):
        data = np.frombuffer(text, np.uint8)[begin : begin + BLOCK + length - 1]
        sums = prefix_hashes(data)
        at = np.arange(len(data) - SEED + 1)
        seeds = mix(span_hashes(sums, at, at + SEED))
        low = np.uint64((1 << 20) - 1)
        least = (sliding_least((seeds & ~low) | at.astype(np.uint64), length - SEED + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least))
        contents = mix(span_hashes(sums, first, last + length - 1))
        yield from zip(
            (begin + first).tolist(), (last - first).tolist(), (least[first] - first).tolist(),
            seeds[least[first]].view(np.int64).tolist(), contents.view(np.int64).tolist(), strict=True,
        )


class Suffixes:
    """Suffixes of one text, compared on at most ``length`` bytes."""

    def __init__(self, text: bytes, length: int):
        self.length = length
        self.data = np.frombuffer(text + bytes(length), np.uint8)
        self.sums = prefix_hashes(self.data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common extensions, by binary search on the prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) // 2
            same = span_hashes(self.sums, a, a + middle) == span_hashes(self.sums, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; ``ties`` says what equal ones give."""
        reach = self.common(a, b)
        return np.where(reach == self.length, ties, self.data[a + np.minimum(reach, self.length - 1)] < self.data[b + np.minimum(reach, self.length - 1)])

    def sort(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Mergesort within consecutive groups of ``sizes``; all groups merge in step."""
        base = np.repeat(np.cumsum(sizes) - sizes, sizes)
        size = np.repeat(sizes, sizes)
        rank, width = np.arange(len(starts)) - base, 1
        while width < sizes.max(initial=0):
            run = rank // width
            other = (run ^ 1) * width
            low = np.zeros(len(starts), np.int64)
            high = np.clip(size - other, 0, width)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                partner = starts[base[open_] + other[open_] + middle]
                less = self.before(partner, starts[open_], ties=run[open_] % 2 == 1)
                low[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
            place = base + np.minimum(run, run ^ 1) * width + rank % width + low
            starts = starts[np.argsort(place)]
            width *= 2
        return starts

    def repeats(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The starts whose ``length`` bytes another start of the same group has too."""
        order = np.lexsort((starts, groups))
        starts, groups = starts[order], groups[order]
        _, sizes = np.unique(groups, return_counts=True)
        starts = self.sort(starts, sizes)
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        found = []
        for at in range(0, len(starts) - 1, 8192):
            a, b = starts[at : at + 8192], starts[at + 1 : at + 8193]
            a = a[: len(b)]
            near = np.flatnonzero((groups[at : at + len(b)] == groups[at + 1 : at + 1 + len(b)]) & (self.common(a, b) == self.length))
            near = near[(windows[a[near]] == windows[b[near]]).all(axis=1)]
            found += [a[near], b[near]]
        return np.unique(np.concatenate(found)) if found else starts[:0]


def repeated_windows(rows: list[tuple], length: int) -> Iterator[tuple]:
    """Spans of the ``single`` runs that other runs of their group repeat: document, start and end."""
    text = b"".join(row[6] for row in rows)
    sizes = np.array([len(row[6]) for row in rows])
    windows = sizes - length + 1
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), windows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    names = {name: i for i, name in enumerate(dict.fromkeys(row[0] for row in rows))}
    group = np.array([names[row[0]] for row in rows])[owner]
    aligned = np.array([row[4] for row in rows])[owner] - step + length  # the minimiser's place in the window
    found = Suffixes(text, length).repeats(begins[owner] + step, group * (4 * length) + aligned)
    owners = np.searchsorted(begins, found, side="right") - 1
    steps = found - begins[owners]
    breaks = np.flatnonzero((np.diff(owners) != 0) | (np.diff(steps) != 1)) + 1
    for part in np.split(np.arange(len(found)), breaks):
        if len(part):
            _, doc_id, text_key, start, _, single, _ = rows[owners[part[0]]]
            if single:
                yield doc_id, text_key, start + int(steps[part[0]]), start + int(steps[part[-1]]) + length


def repeated_spans(given: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``end`` of repeated bytes (spans may overlap)."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_key, text in rows:
            for start, windows, place, seed, content in runs_of(text or b"", length):
                yield doc_id, text_key, start, windows, place, seed, content

    spark = given.sparkSession
    runs_path, kinds_path, found_path = (workspace.new_folder(spark, f"passage-{name}") for name in ("runs", "kinds", "repeats"))
    map_rows(given, cut, RUNS).write.parquet(runs_path)
    runs = spark.read.parquet(runs_path)
    # Equal runs are one kind. A kind matters when it occurs twice, or when another kind has its minimiser.
    runs.groupBy("seed", "content", "windows").agg(F.count(F.lit(1)).alias("times")).write.parquet(kinds_path)
    kinds = spark.read.parquet(kinds_path)
    met = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    used = kinds.join(met, "seed", "left").where("times > 1 OR kinds > 1").select("seed", "content", "windows", "times", "kinds")
    # A run is known by two hashes and its length: one 64-bit hash would meet another run's in a large corpus.
    runs.join(used, ["seed", "content", "windows"]).write.parquet(found_path)
    workspace.remove_own(spark, runs_path)
    workspace.remove_own(spark, kinds_path)
    found = spark.read.parquet(found_path)
    whole = found.where("times > 1").select("doc_id", "text_key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    one = F.min(F.struct("doc_id", "text_key", "start", "place", "times", "kinds")).alias("one")
    unsure = found.where("kinds > 1").groupBy("seed", "content", "windows").agg(one).select("seed", "windows", "one.*").withColumn("single", F.col("times") == 1)

    def with_runs(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("seed", "start", "windows", "place", "single")).alias("runs"))
        wanted = wanted.select("doc_id", "text_key", *(F.col(f"runs.{c}").cast("array<long>").alias(c) for c in ("seed", "start", "windows", "place", "single")))
        return given.join(wanted, ["doc_id", "text_key"])

    def slices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_key, text, *runs in rows:
            for seed, start, windows, place, single in zip(*runs, strict=True):
                yield seed, doc_id, text_key, start, place, bool(single), text[start : start + windows + length - 1]

    def sort(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, members in groupby(rows, key=lambda row: row[0]):
            members = list(members)
            held += members if len(members) > 1 else []
            size += sum(len(row[6]) for row in members) if len(members) > 1 else 0
            if size >= SORT_BYTES:
                yield from repeated_windows(held, length)
                held, size = [], 0
        if held:
            yield from repeated_windows(held, length)

    few = with_runs(unsure.where(F.col("kinds") <= GROUP_RUNS))
    cut_out = map_rows(few, slices, "seed long, doc_id long, text_key long, start long, place long, single boolean, part binary")
    parts = map_rows(cut_out.repartition("seed").sortWithinPartitions("seed"), sort, "doc_id long, text_key long, start long, end long")
    spans = whole.unionByName(parts)
    many = unsure.where(F.col("kinds") > GROUP_RUNS)
    return spans if many.isEmpty() else spans.unionByName(counted_windows(with_runs(many), length))


def counted_windows(texts: DataFrame, length: int) -> DataFrame:
    """Spans of the ``single`` runs whose windows occur more than once, for minimisers with too many runs for one task.

    Spark counts equal windows by a 128-bit digest, partly before the shuffle, so no task gathers them.
    """

    def windows_of(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_key, text, _, starts, windows, _, singles in rows:
            for start, count, single in zip(starts, windows, singles, strict=True):
                for at in range(start, start + count):
                    yield hashlib.blake2b(text[at : at + length], digest_size=16).digest(), doc_id, text_key, at, bool(single)

    spark = texts.sparkSession
    windows_path, counts_path = (workspace.new_folder(spark, f"passage-{name}") for name in ("windows", "counts"))
    map_rows(texts, windows_of, "window binary, doc_id long, text_key long, start long, single boolean").write.parquet(windows_path)
    windows = spark.read.parquet(windows_path)
    windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("window").write.parquet(counts_path)
    repeated = windows.where("single").join(spark.read.parquet(counts_path), "window")
    return repeated.select("doc_id", "text_key", "start", (F.col("start") + length).alias("end"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) of every row.

    Reads ``doc_id`` and ``text``. Strings are judged on the input; two rows that
    repeat (or have the same text) lose all their repeated bytes, overlapping
    repeats within one text included. NULL and empty texts are empty. A row
    without ``doc_id`` is treated like the others; 16 bits of a text's hash tell
    different texts under one ``doc_id`` apart.
    """
    missing = -(2**63)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # Neither key can be NULL, so both joins on them deal out the texts alike and share one shuffle.
    text_key = F.xxhash64(text).bitwiseAND(F.lit((1 << 16) - 1))
    given = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc_id"), text_key.alias("text_key"), text.alias("text"))
    spans = repeated_spans(given, length).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select("doc_id", "text_key", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))

    def remove(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, _, text, starts, ends in rows:
            kept, at, spans = [], 0, 0
            reach = -1
            for start, end in sorted(zip(starts or [], ends or [], strict=True)):
                if start > reach:
                    spans += 1
                    kept.append(text[at:start])
                reach = at = max(reach, end)
            kept = b"".join([*kept, text[at:]])
            yield None if doc_id == missing else doc_id, len(text), len(text) - len(kept), spans, kept

    return map_rows(given.join(spans, ["doc_id", "text_key"], "left"), remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

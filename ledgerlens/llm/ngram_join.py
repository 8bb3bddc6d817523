"""Similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a percentage. The overlaps are products of the sparse matrix
of documents by n-grams, computed in blocks of columns:

1. ``profiles`` cuts the matrix into blocks of n-grams. Each block finds the
   n-grams that more than one document has and sends these entries back, with
   their frequency. A document that shares too few of its n-grams to reach the
   threshold with any other is out; most are.
2. ``links`` multiplies the remaining rows through their rarest shared
   n-grams only (a linked pair must have one of them in common), discards
   pairs by bounds from the set sizes, and counts the exact overlap of the rest.

Equal sets form one class, which is joined once. Large groups are first linked
to one central member each; after that only pairs of different groups matter,
so near copies are never expanded into all their pairs and no link between
groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.rows import map_rows
from ledgerlens.llm.words import mix, ngram_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
CHUNK_ENTRIES = 1 << 19
CHUNK_DOCUMENTS = 1 << 16
BLOCK_BYTES = 8 << 20
PARITY_WORDS = 8
HEADER = -1
ENTRIES = "block long, chunk long, grams binary, places binary, ranks binary"


def shingles(text: bytes) -> np.ndarray:
    """The distinct shingles of a text as 48-bit numbers; A-Z are lower-cased."""
    return np.unique(ngram_hashes(word_hashes(text, lower=True), SHINGLE_WORDS) >> np.uint64(16))


def set_key(grams: np.ndarray) -> int:
    """A 64-bit key of a set."""
    spread = mix(grams + np.uint64(len(grams)))
    both = np.array([spread.sum(dtype=np.uint64), np.bitwise_xor.reduce(spread)], dtype=np.uint64)
    return int(mix(both * np.array([3, 5], dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))


def pack48(grams: np.ndarray) -> bytes:
    return np.ascontiguousarray(grams).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack48(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    whole[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def parities(grams: np.ndarray) -> list[int]:
    """For each of 512 classes of n-grams, a bit that says whether the set has an odd number of them.

    Two sets differ in at least as many n-grams as these bits do.
    """
    odd = np.bincount(grams % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8").tolist()


def profiles(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``set_key``, ``grams`` and ``parity`` of every row of ``documents``.

    ``grams`` holds the n-grams found in other rows too, rarest first, and
    ``parity`` their parities; both are NULL where they are too few for any link.
    """
    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    blocks = int((given.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Entries of the matrix by block of n-grams, and a header row with the documents of each chunk."""
        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0
        for doc_id, text in rows:
            held.append((doc_id, shingles(text or b"")))
            size += len(held[-1][1])
            if size >= CHUNK_ENTRIES or len(held) == CHUNK_DOCUMENTS:
                yield from chunk_rows(chunk, held)
                chunk, held, size = chunk + 1, [], 0
        if held:
            yield from chunk_rows(chunk, held)

    def chunk_rows(chunk: int, held: list[tuple]) -> Iterator[tuple]:
        sizes = np.array([len(grams) for _, grams in held], dtype="<i8")
        keys = np.array([set_key(grams) if len(grams) else 0 for _, grams in held], dtype="<i8")
        named = np.array([doc_id is not None for doc_id, _ in held])
        ids = np.array([doc_id or 0 for doc_id, _ in held], dtype="<i8")
        yield HEADER - chunk % blocks, chunk, np.stack([ids, sizes, keys]).tobytes(), named.tobytes(), b""
        grams = np.concatenate([grams for _, grams in held])
        places = np.repeat(np.arange(len(held), dtype="<u2"), sizes)
        order = np.argsort(grams)
        grams, places = grams[order], places[order]
        edges = np.searchsorted(grams, [(i << 48) // blocks for i in range(blocks + 1)])
        for i in np.flatnonzero(np.diff(edges)):
            part = slice(edges[i], edges[i + 1])
            yield int(i), chunk, pack48(grams[part]), places[part].tobytes(), b""

    def shared(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Of each block, the entries of n-grams that occur more than once, by chunk."""
        for block, members in groupby(rows, key=lambda row: row[0]):
            if block <= HEADER:
                yield from members
                continue
            chunks, grams, places = [], [], []
            for _, chunk, packed, place, _ in members:
                chunks.append(chunk)
                grams.append(unpack48(packed))
                places.append(np.frombuffer(place, "<u2"))
            owner = np.repeat(np.arange(len(chunks), dtype=np.int32), [len(g) for g in grams])
            gram, place = np.concatenate(grams), np.concatenate(places)
            del grams, places
            order = np.argsort(gram)
            gram = gram[order]
            first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
            counts = np.diff(np.append(first, len(gram)))
            often = np.repeat(counts > 1, counts)
            rank = np.repeat(np.minimum(8 * np.log2(counts), 255).astype(np.uint8), counts)[often]
            gram, order = gram[often], order[often]
            owner, place = owner[order], place[order]
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(len(chunks) + 1))
            for i, chunk in enumerate(chunks):
                at = order[edges[i] : edges[i + 1]]
                if len(at):
                    yield block, chunk, pack48(gram[at]), place[at].tobytes(), rank[at].tobytes()

    def gather(rows: Iterator[tuple]) -> Iterator[tuple]:
        """The documents of each chunk with their shared n-grams."""
        for _, members in groupby(rows, key=lambda row: row[1]):
            header, grams, places, ranks = None, [], [], []
            for block, _, packed, place, rank in members:
                if block <= HEADER:
                    header = np.frombuffer(packed, "<i8").reshape(3, -1), np.frombuffer(place, bool)
                else:
                    grams.append(unpack48(packed))
                    places.append(np.frombuffer(place, "<u2"))
                    ranks.append(np.frombuffer(rank, np.uint8))
            (ids, sizes, keys), named = header
            found = np.zeros(len(ids) + 1, dtype=np.int64)
            if grams:
                gram, place, rank = np.concatenate(grams), np.concatenate(places), np.concatenate(ranks)
                gram = gram[np.lexsort((gram, rank, place))].astype("<i8")
                found[1:] = np.cumsum(np.bincount(place, minlength=len(ids)))
            for i in range(len(ids)):
                n, begin, end = int(sizes[i]), found[i], found[i + 1]
                linkable = n > 0 and 100 * (end - begin) >= MIN_PERCENT * n
                own = gram[begin:end]
                found_here = (own.tolist(), parities(own)) if linkable else (None, None)
                yield int(ids[i]) if named[i] else None, n, int(keys[i]), *found_here

    entries = map_rows(given, cut, ENTRIES).repartition(blocks, "block").sortWithinPartitions("block")
    entries = map_rows(entries, shared, ENTRIES).repartition(blocks, "chunk").sortWithinPartitions("chunk")
    return map_rows(entries, gather, "doc_id long, n long, set_key long, grams array<long>, parity array<long>")


def overlap_reaches(overlap: Column, n: Column, m: Column) -> Column:
    """Whether sets of sizes ``n`` and ``m`` with this overlap are similar enough."""
    return 100 * overlap >= MIN_PERCENT * (n + m - overlap)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose exact overlap is large enough."""
    a = sets.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    b = sets.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return pairs.join(a, "a").join(b, "b").where(overlap_reaches(overlap, F.col("n_a"), F.col("n_b"))).select("a", "b")


def links(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all linked sets; ``sets`` has one row per ``set_key`` with ``n``, ``grams`` and ``parity``."""
    shared = F.size("grams")
    # A linked pair has one of the first n - t + 1 n-grams in common, where t is the least overlap; unshared ones come first.
    least = F.ceil(F.col("n") * MIN_PERCENT / 100)
    prefix = F.slice("grams", F.lit(1), F.greatest(F.lit(0), shared - least + 1).cast("int"))
    postings = sets.select(F.explode(prefix).alias("gram"), "set_key", "n", shared.alias("shared")).checkpoint()

    def fits(n: str, m: str, s: str, t: str) -> Column:
        """Whether sizes and numbers of shared n-grams leave room for a link."""
        return overlap_reaches(F.least(n, m, s, t), F.col(n), F.col(m))

    # The member with the fewest n-grams of its own is the centre of its posting list.
    centre = F.min(F.struct((F.col("n") - F.col("shared")) / F.col("n"), "set_key", "n", "shared"))
    centres = postings.groupBy("gram").agg(centre.alias("c"))
    centres = centres.select("gram", F.col("c.set_key").alias("a"), F.col("c.n").alias("n_a"), F.col("c.shared").alias("s_a"))
    # Each set is first compared with its most central neighbour alone.
    nearest = F.min(F.struct((F.col("n_a") - F.col("s_a")) / F.col("n_a"), "a"))["a"]
    stars = postings.join(centres, "gram").where("set_key <> a").where(fits("n", "n_a", "shared", "s_a"))
    found = similar(stars.groupBy(F.col("set_key").alias("b")).agg(nearest.alias("a")), sets).select("a", "b").checkpoint()

    groups = connected_components(found)
    grouped = postings.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "gram", "set_key", "n", "shared", F.coalesce("component", "set_key").alias("component")
    )
    # In each list, members outside its largest group are paired with all members of other groups.
    sizes = grouped.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("members"))
    largest = sizes.groupBy("gram").agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("groups"))
    open_lists = grouped.join(largest.where("groups > 1").drop("groups"), "gram")
    open_lists = open_lists.join(sets.select("set_key", "parity"), "set_key").checkpoint()
    outside = open_lists.where("component <> largest").select(
        "gram", F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("s_a"),
        F.col("component").alias("c_a"), F.col("parity").alias("p_a"),
    )
    # The bits in which two sets differ bound their overlap, so that most pairs end here without being written.
    apart = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("p_a")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    close = overlap_reaches((F.col("shared") + F.col("s_a") - apart) / 2, F.col("n"), F.col("n_a"))
    rest = outside.join(open_lists, "gram").where("component <> c_a").where(fits("n", "n_a", "shared", "s_a")).where(close)
    rest = rest.select(F.least("a", "set_key").alias("a"), F.greatest("a", "set_key").alias("b")).distinct()
    return connected_components(found.unionByName(similar(rest, sets)))


def similarity_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the least ``doc_id`` reachable by links, the row's own
    included. A NULL or empty text has no shingles and links with nothing; a text
    of fewer than five words is one shingle. Rows that repeat link with each
    other; a row without ``doc_id`` gets the least id among its links, if any.
    """
    spark = documents.sparkSession
    path = workspace.new_folder(spark, "ngram-profiles")
    profiles(documents).write.parquet(path)
    rows = spark.read.parquet(path)
    sets = rows.where("grams IS NOT NULL").groupBy("set_key").agg(F.first("n").alias("n"), F.first("grams").alias("grams"), F.first("parity").alias("parity"))
    found = links(sets.checkpoint())
    ids = rows.select("doc_id", F.col("n").alias("n_shingles"), "set_key")
    own = ids.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    own = own.join(found, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    least = own.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = own.join(least, "component").select("set_key", "component_id")
    linked = ids.where("n_shingles > 0").join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(ids.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))

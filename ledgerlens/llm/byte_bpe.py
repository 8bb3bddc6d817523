"""Byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one last token in its BPE encoding.
The table of these last tokens is enough to read off the encoding of any
prefix, so bytes can be appended without encoding anew, and after an edit only
the prefixes behind it change. A token may follow another one exactly when BPE
leaves their joined bytes as these two tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import map_rows

# The split pattern that belongs to the published rank files.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same pattern with its classes spelled out for Latin texts, where the standard library matches it faster.
LATIN_TEXT = re.compile(r"[\t-\r -~\xa0-\u024f]*")
LATIN_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-\u024f]+| ?[0-9²³¹¼½¾]+"
    r"| ?[^\sA-Za-zªµºÀ-ÖØ-öø-\u024f0-9²³¹¼½¾]+|\s+(?!\S)|\s+"
)
CACHED_PIECES = 400_000


def parse_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and ranks from the text of a rank file (lines of a base64 token and its rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())}


class Vocabulary:
    """Ranks of the tokens and the memoised rule on which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Finds every token in a string whose characters stand for bytes; of those that end together, the longest first.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self.longest = max(map(len, ranks))
        #: What ``may_follow`` has found so far.
        self.follows: dict[int, bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Plain BPE of a short string: join the adjacent parts of least rank until none joins."""
        parts, rank = [data[i : i + 1] for i in range(len(data))], self.ranks.get
        none = len(self.ranks) + 1
        joined = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (least := min(joined)) < none:
            i = joined.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` may come right after ``before`` (-1: at the start)."""
        allowed = self.follows.get(before << 32 | token)
        if allowed is None:
            parts = [self.tokens[t] for t in (before, token) if t >= 0]
            self.follows[before << 32 | token] = allowed = self.merged(b"".join(parts)) == parts
        return allowed


class PrefixTable:
    """The last token of every prefix of a growing byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string; the entries of its old prefixes stay."""
        last, begin = self.last, len(self.data)
        self.data += more
        known, may_follow = self.vocabulary.follows.get, self.vocabulary.may_follow
        # Tokens that end in the new bytes may begin in the old ones.
        start = max(0, begin - self.vocabulary.longest + 1)
        place = begin - start
        for at, (token, size) in self.vocabulary.finder.iter(self.data[start:].decode("latin-1")):
            if at != place:
                if at < place:
                    continue
                break
            before = last[start + at + 1 - size]
            allowed = known(before << 32 | token)
            if allowed or allowed is None and may_follow(before, token):
                last.append(token)
                place += 1
        if len(last) <= len(self.data):
            raise ValueError("the ranks lack a single byte")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of data[start:end]; prefixes up to ``start`` are kept."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        self.append(new + rest)

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the prefix of length ``end`` (default: of everything)."""
        found, at = [], len(self.data) if end is None else end
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return found[::-1]


class Encoder(dict):
    """Encoded pieces as little-endian 32-bit ids, filled on demand and bounded in number."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.vocabulary = Vocabulary(ranks)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        whole = self.vocabulary.ranks.get(data)  # a piece that is a token stays one
        ids = [whole] if whole is not None else PrefixTable(self.vocabulary, data).ids()
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text, each match of the split pattern encoded separately."""
        split = LATIN_SPLIT if LATIN_TEXT.fullmatch(text) else SPLIT
        return b"".join([self[m] for m in split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def encoder_for(rank_file: str) -> Encoder:
    """The encoder that the tasks of one Python worker share."""
    return Encoder(parse_ranks(rank_file))


def read_rank_file(spark: SparkSession, path: str) -> str:
    """The text of a rank file (its size is fixed by the tokenizer)."""
    return spark.read.text(path, wholetext=True).first()["value"]


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit) and ``n_tokens`` of every row's whole text.

    A NULL or empty text has no tokens. Repeated rows are encoded alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = encoder_for(shared.value)
        for doc_id, text in rows:
            ids = encoder.encode(text or "")
            yield doc_id, ids, len(ids) // 4

    return map_rows(documents.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, ids binary, n_tokens long")


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode the ids again, and give digests of both."""
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = encoder_for(shared.value)
        for doc_id, text in rows:
            ids = encoder.encode(text or "")
            decoded = encoder.decode(ids)
            yield doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return map_rows(
        documents.select(F.col("doc_id").cast("long"), "text"),
        work,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )

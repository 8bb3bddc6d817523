"""Token-id files: a corpus as concatenated ids with coded document boundaries.

``write_corpus`` encodes every text and stores the corpus in ascending order
of ``doc_id`` as a Parquet table of blocks. A block holds the ids of some
documents back to back (16 bits each while the vocabulary allows it, else 32)
and their boundaries in Elias-Fano coding, so one document is found without a
table of 64-bit offsets. Blocks lie in shards, ranges of ``doc_id``; the place
of a document in the whole corpus is its shard's start plus its place there.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import elias_fano
from ledgerlens.llm.rows import map_rows

SHARD_BYTES = 32 << 20
BLOCK_TOKENS = 1 << 15  # Parquet looks at the size of a page after 100 rows only
ROW_GROUP_BYTES = 8 << 20
CACHED_WORDS = 250_000
BLOCKS = "shard long, start long, n_tokens long, doc_ids binary, bounds binary, ids binary, width long"


# Words of lower-case Latin letters, which the tokenizer neither changes nor splits.
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
# The pattern starts with the mark, not with the letter before it: marks are rare, so most of a text is skipped quickly.
MARK = rb"[!-/:-@\[-`{-~]"
CLOSING_MARKS = re.compile(MARK + rb"(?<=[a-z]" + MARK + rb")" + MARK + rb"*(?!\S)")
# Byte-level vocabularies write a byte that has no visible character as the next free one from 256 on.
HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
COMBINING = re.compile(rb"[\xcc\xcd]")


def separate(text: bytes) -> bytes:
    """Lower-case A-Z and set marks at the end of a word apart, as the tokenizer does itself.

    Fewer different words remain to be encoded. Texts with combining characters,
    which may merge with the letter or mark before them, are left as they are.
    """
    return text if COMBINING.search(text) else CLOSING_MARKS.sub(rb" \g<0>", text.lower())


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space; each word between white space is encoded once."""

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.end = end_id.to_bytes(self.width, "little")
        self.known: dict[bytes, bytes] = {}

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text, closed by the end id."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        split = [separate(text).split() for text in texts]
        kind, tokenize = "H" if self.width == 2 else "I", self.tokenizer.model.tokenize
        new = set().union(*split).difference(self.known)
        plain = [word for word in new if PLAIN.fullmatch(word)]
        for word in plain:  # nothing to normalise or to split
            ids = [token.id for token in tokenize(word.decode("latin-1").translate(HIDDEN_BYTES))]
            self.known[word] = struct.pack(f"<{len(ids)}{kind}", *ids)
        rest = list(new.difference(plain))
        for at in range(0, len(rest), 4096):
            part = rest[at : at + 4096]
            coded = self.tokenizer.encode_batch([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            self.known.update(zip(part, (struct.pack(f"<{len(c.ids)}{kind}", *c.ids) for c in coded), strict=True))
        return [b"".join([*map(self.known.__getitem__, words), self.end]) for words in split]


@lru_cache(maxsize=1)
def encoder_for(definition: str, end_id: int) -> WordEncoder:
    """The encoder that the tasks of one Python worker share."""
    return WordEncoder(definition, end_id)


def shard_bounds(documents: DataFrame) -> list[int]:
    """Ascending values of ``doc_id`` that cut the table into shards of about SHARD_BYTES of text."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    cuts = [i / shards for i in range(1, shards)]
    if not cuts:
        return []
    return sorted(set(documents.agg(F.percentile_approx("doc_id", cuts, 10 * shards)).first()[0] or []))


def write_corpus(documents: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode all texts of ``documents`` (``doc_id``, ``text``) and write the corpus to the new folder ``path``.

    ``definition`` is the tokenizer's JSON. NULL and empty texts give the end id
    alone. Rows without ``doc_id`` come first; rows with the same ``doc_id`` all
    stay, ordered by their ids. An empty table gives an empty corpus.
    """
    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    bounds = np.array(shard_bounds(given), dtype=np.int64)
    shared = given.sparkSession.sparkContext.broadcast(definition)

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, held, size = encoder_for(shared.value, end_id), [], 0
        for row in rows:
            held.append(row)
            size += len(row[1] or b"")
            if size > 1 << 20:
                yield from flush(encoder, held)
                held, size = [], 0
        yield from flush(encoder, held)

    def flush(encoder: WordEncoder, held: list[tuple]) -> Iterator[tuple]:
        for (doc_id, _), ids in zip(held, encoder.encode_all([text or b"" for _, text in held]), strict=True):
            shard = 0 if doc_id is None else int(np.searchsorted(bounds, doc_id, side="right"))
            yield shard, doc_id, ids, encoder.width

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, members in groupby(rows, key=lambda row: row[0]):
            start, held, size = 0, [], 0
            for _, doc_id, ids, width in members:
                held.append((doc_id, ids))
                size += len(ids) // width
                if size >= BLOCK_TOKENS:
                    yield block(shard, start, held, width)
                    start, held, size = start + size, [], 0
            if held:
                yield block(shard, start, held, width)

    def block(shard: int, start: int, held: list[tuple], width: int) -> tuple:
        missing = np.iinfo(np.int64).min
        doc_ids = np.array([missing if d is None else d for d, _ in held], dtype="<i8")
        ends = np.cumsum([len(ids) // width for _, ids in held])
        return shard, start, int(ends[-1]), doc_ids.tobytes(), elias_fano.encode(ends), b"".join(ids for _, ids in held), width

    coded = map_rows(given, encode, "shard long, doc_id long, ids binary, width long")
    ordered = coded.repartition(len(bounds) + 1, "shard").sortWithinPartitions("shard", "doc_id", "ids")
    map_rows(ordered, pack, BLOCKS).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a written corpus: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit, little-endian).

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.parquet(path)
    sizes = dict(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())  # one row per shard
    starts = dict(zip(sorted(sizes), accumulate((sizes[s] for s in sorted(sizes)), initial=0)))

    def unpack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, start, _, doc_ids, bounds, ids, width in rows:
            at = starts[shard] + start
            tokens = np.frombuffer(ids, dtype=f"<u{width}").astype("<u4")
            begin = 0
            for doc_id, end in zip(np.frombuffer(doc_ids, "<i8").tolist(), elias_fano.EliasFano(bounds).values().tolist()):
                yield None if doc_id == np.iinfo(np.int64).min else doc_id, at + begin, end - begin, tokens[begin:end].tobytes()
                begin = end

    return map_rows(blocks, unpack, "doc_id long, start long, n_tokens long, ids binary")


def checksums(corpus: DataFrame) -> DataFrame:
    """The corpus without its ids, which are summed up by their CRC-32."""
    return corpus.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON file as text."""
    return spark.read.text(path, wholetext=True).first()["value"]

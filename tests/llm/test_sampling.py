"""Fill-in-middle texts, source mixtures and importance resampling against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from math import floor, log

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import fill_in_middle, importance_resampling, ranking, source_mixture

# Further columns have the names of result columns.
DOCUMENTS = "doc_id long, text string, source string, n long, size long, weight long, rank long"
LONG = "long wörds 漢字 🙂 ends " * 60_000  # spans several blocks


def some_texts() -> list[tuple]:
    some = random.Random(3)
    words = ["alpha", "Beta", "gämma", "漢字", "🙂", "x1", "don't", "tabs\tand", "lines\nhere", "end."]
    texts = [" ".join(some.choice(words) for _ in range(some.randint(1, 90))) for _ in range(60)]
    texts += [None, "", " \n ", "<P> is taken", "a", LONG, texts[0], texts[0]]
    rows = [(i, text, some.choice(["a", "b", "é", "Z", None]), 7, 7, 7, 7) for i, text in enumerate(texts)]
    return [*rows, (None, "an id is missing here", "a", 7, 7, 7, 7), rows[-1], rows[-1]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(some_texts(), DOCUMENTS).repartition(3)


def digest_numbers(key: str) -> list[int]:
    digest = hashlib.sha256(key.encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]


def test_fill_in_middle(documents):
    expected = []
    for doc_id, text, *_ in some_texts():
        text = text or ""
        first, second, third, fourth = digest_numbers(f"1:{'' if doc_id is None else doc_id}")
        begin, end = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        before, within, after = text[:begin], text[begin:end], text[end:]
        if not text or "<P>" in text or third % 100 >= 90:
            row = ("plain", None, None, text)
        elif fourth % 100 < 20:
            row = ("spm", begin, end - begin, f"<S>{after}<P>{before}<M>{within}")
        else:
            row = ("psm", begin, end - begin, f"<P>{before}<S>{after}<M>{within}")
        expected.append((doc_id, len(text), *row, text))
    found = fill_in_middle.fill_in_middle(documents).withColumn("text", fill_in_middle.restored()).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


@pytest.mark.parametrize("bound", [0, 3, 120])
def test_character_index_is_exact(bound, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 1000)
    some = random.Random(bound)
    text = "".join(some.choice("abc") * some.randint(1, 300) + some.choice("é漢🙂") * some.randint(1, 300) for _ in range(40))
    index = fill_in_middle.CharacterIndex(text.encode(), bound)
    assert index.n == len(text)
    assert [index.offset(i) for i in range(0, len(text) + 1, 7)] == [len(text[:i].encode()) for i in range(0, len(text) + 1, 7)]


def features_of(text: str | None, longest: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = (b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_resampling(spark, documents, longest):
    targets = ["alpha x1 x1 here", None, "gämma end"]
    rows = [(row[0], *features_of(row[1], longest)) for row in some_texts()]
    corpus = Counter(bucket for row in rows for bucket in row[2])
    target = Counter(bucket for text in targets for bucket in features_of(text, longest)[1])
    of_corpus, of_target = (sum(counts.values()) + 10_000 for counts in (corpus, target))
    gain = lambda b: floor(1000 * log((target[b] + 1) * of_corpus / ((corpus[b] + 1) * of_target)))
    expected = []
    for doc_id, words, found in rows:
        weight, drawn = sum(map(gain, found)), digest_numbers(f"2024:{'' if doc_id is None else doc_id}")[0]
        expected.append([doc_id, len(found), weight, weight + floor(-1000 * log(-log((drawn + 0.5) / 2**32))), None, words])
    ready = sorted((row for row in expected if row[5] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(ready[: 30 * len(ready) // 100], 1):
        row[4] = rank
    how = importance_resampling.Resampling(longest_run=longest, percent=30)
    found = importance_resampling.draw_documents(documents, spark.createDataFrame([(t,) for t in targets], "text string"), how)
    assert Counter(map(tuple, found.collect())) == Counter(tuple(row[:5]) for row in expected)


def test_selection_among_repeated_keys(spark):
    some = random.Random(1)
    values = [(some.randint(-20, 20), some.choice([None, 1, 2])) for _ in range(3000)]
    rows = spark.createDataFrame(values, "a long, b long").repartition(5)
    ordered = sorted(values, key=lambda v: (v[0], v[1] is not None, v[1] or 0))
    for k in (1, 777, 3000):
        assert importance_resampling.select_key(rows, ["a", "b"], k) == ordered[k - 1]
    assert importance_resampling.select_key(rows, ["a", "b"], 3001) is None


def test_rank_over_ranges(spark):
    numbers = random.Random(2).sample(range(10_000), 2000)
    rows = spark.createDataFrame([(n,) for n in numbers], "n long")
    assert {r["n"]: r["rank"] for r in ranking.with_rank(rows, [F.col("n")]).collect()} == {n: i for i, n in enumerate(sorted(numbers), 1)}


def test_mixture_meets_its_targets(documents):
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = defaultdict(int)
    for _, text, source, *_ in some_texts():
        sizes[source] += size(text)
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weights, full = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, set()
    while True:
        free = [name for name in names if name not in full]
        share = (1.5 * sum(sizes.values()) - sum(2 * sizes[name] for name in full)) / sum(weights[name] for name in free)
        above = {name for name in free if share * weights[name] > 2 * sizes[name]}
        if not above:
            break
        full |= above
    targets = {name: 2.0 * sizes[name] if name in full else share * weights[name] for name in names}
    found = source_mixture.words_taken(documents, source_mixture.Mixture(block_words=8)).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((row[0], size(row[1])) for row in some_texts())
    assert sorted({(r["source_size"], round(r["target"], 3)) for r in found}) == sorted({(sizes[n], round(targets[n], 3)) for n in names})
    taken = defaultdict(int)
    for r in found:
        taken[r["source_size"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[sizes[name]] - targets[name]) <= 16 for name in names)


def test_mixture_holds_the_words_it_counts(documents):
    how = source_mixture.Mixture(block_words=16, shard_slots=10)
    rows = source_mixture.mix(source_mixture.placed_documents(documents, how, with_text=True), how).where("doc_id < 60").collect()
    texts = {row[0]: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in some_texts()}
    assert rows and all(r["text"].split(" ") == texts[r["doc_id"]][r["first"] : r["first"] + r["words"]] for r in rows)
    assert all(0 <= r["slot"] < 10 for r in rows)


def test_permutation_hits_every_number_once(spark):
    for size in (1, 2, 97, 1000):
        found = spark.range(size).select(source_mixture.permuted(F.col("id"), F.lit(size), F.lit(5)).alias("at")).collect()
        assert sorted(r["at"] for r in found) == list(range(size))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert source_mixture.words_taken(none).count() == 0
    assert importance_resampling.draw_documents(none, none).count() == 0

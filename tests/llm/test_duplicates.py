"""Searches across documents against brute-force versions on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import decontamination, line_templates, ngram_join, repeated_passages
from ledgerlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_with_copies() -> list[tuple]:
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    some = random.Random(5)
    word = lambda: "".join(some.choice("abcdefgh") for _ in range(some.randint(2, 7)))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", "  \n", "Few words", "few WORDS", "z" * 900]
    for _ in range(12):
        text = " ".join(word() for _ in range(some.randint(40, 150)))
        texts += [text, text, passage + " " + text]
        for _ in range(4):
            words = text.split()
            words[some.randrange(len(words))] = word()
            texts.append(" ".join(words))
    return [(i, text, 0) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts_with_copies(), "doc_id long, text string, n long").repartition(3)


def test_similarity_components(documents):
    sets = {}
    for doc_id, text, _ in texts_with_copies():
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similarity_components(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("group_runs", [20_000, 1])
def test_repeated_passages(documents, monkeypatch, group_runs):
    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", group_runs)
    texts = {doc_id: (text or "").encode() for doc_id, text, _ in texts_with_copies()}
    times = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in repeated_passages.remove_repeats(documents).collect():
        text = texts[row["doc_id"]]
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        assert bytes(row["kept"]) == bytes(c for c, g in zip(text, gone, strict=True) if not g)
        assert (row["n_removed"], row["n_spans"]) == (sum(gone), len([s for s in bytes(gone).split(b"\x00") if s]))


def test_a_common_passage_is_not_gathered_in_a_task(spark, monkeypatch):
    footer, sort = own_words(1, 40)[:230], repeated_passages.repeated_windows

    def few_rows(rows, length):
        assert len(rows) < 40
        return sort(rows, length)

    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", 10)
    monkeypatch.setattr(repeated_passages, "repeated_windows", few_rows)
    rows = [(i, own_words(10 + i, 30) + footer + own_words(500 + i, 30)) for i in range(60)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(230 <= r["n_removed"] < 236 and r["n_spans"] == 1 for r in found)


def test_leaks_with_edits(spark):
    some = random.Random(2)
    text = lambda n: " ".join("".join(some.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    items = [(i, text(30)) for i in range(5)] + [(8, None), (9, "")]
    edited = items[1][1][:50] + "XX" + items[1][1][55:]
    rows = [(1, text(80) + items[0][1] + text(9)), (2, text(40) + edited), (3, text(200)), (4, None), (5, ""), (5, items[2][1])]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 0), (2, 1), (5, 2)]
    assert {r["doc_id"]: r["distance"] for r in found}[1] == 0


@pytest.mark.parametrize("length", [6, 12, 25, 50, 100, 200, 700])
def test_heavily_edited_leaks_of_every_length(length):
    some, search = random.Random(length), decontamination.Search()
    text = lambda n: bytes(some.choice(b"abcdefghijklmnoprstuvw ") for _ in range(n))
    items = [(i, text(length + some.randrange(length // 3))) for i in range(60)] + [(99, b"qqxzqq")]
    rows = [(i, text(150) + decontamination.edited(item, search.slack(len(item)), some) + text(90)) for i, item in items]
    found = {leak[:3] for index in decontamination.indexes_of(items, search) for leak in decontamination.leaks_in(rows, index)}
    everything = {
        (i, j, distance) for i, row in rows for j, item in items
        if (distance := decontamination.best_match(item, row)[0]) <= search.slack(len(item))
    }
    assert found <= {(i, j, d) for i, j, least in everything for d in range(least, length)}
    assert len({leak[:2] for leak in found}) >= 0.95 * len(everything)


def test_pieces_are_compared_like_single_ones():
    some = random.Random(4)
    text = lambda n: bytes(some.choice(b"abc") for _ in range(n))
    pieces, texts = [text(some.randint(1, 64)) for _ in range(50)], [text(90) for _ in range(50)]
    as_rows = lambda many: np.frombuffer(b"".join(one.ljust(90) for one in many), np.uint8).reshape(len(many), 90)
    found = decontamination.least_distances(as_rows(pieces)[:, :64], np.array([len(piece) for piece in pieces]), as_rows(texts))
    assert found.tolist() == [decontamination.best_match(piece, text)[0] for piece, text in zip(pieces, texts, strict=True)]


def test_best_match_is_the_edit_distance():
    assert decontamination.best_match(b"kitten", b"the sitting cat")[0] == 2
    assert decontamination.best_match(b"abc", b"xxabcxx") == (0, 5)
    assert decontamination.best_match(b"abc", b"")[0] == 3


def test_recurring_lines_go_and_copies_stay(spark):
    body = lambda i: f"text {i} has its own first line here\nand number {i} a second line of its own"
    rows = [(i, f"{chr(97 + i) * 5} {body(i)}\nPosted on day {i} by the editor\nAll rights are reserved here") for i in range(8)]
    copies = [(100 + i, "this copied text has one line\nand another one below it") for i in range(8)]
    documents = spark.createDataFrame([*rows, *copies, (200, None), (201, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(documents).collect()}
    assert all("Posted" not in found[i]["text"] and "rights" not in found[i]["text"] for i in range(8))
    assert all(found[i]["text"].startswith(chr(97 + i) * 5) for i in range(8))
    assert all(found[100 + i]["n_dropped"] == 0 for i in range(8))
    assert found[200]["text"] is None and found[201]["text"] == "" and found[201]["n_dropped"] == 0


def kept_lines(spark, texts) -> list[list[str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"].split("\n") for r in line_templates.drop_recurring_lines(rows).orderBy("doc_id").collect()]


def own_words(number: int, n: int = 12) -> str:
    some = random.Random(number)
    return " ".join("".join(some.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_copies_do_not_shield_a_recurring_line(spark):
    footer = "Read more about this on our pages"
    texts = [own_words(i) + "\n" + footer for i in range(30)] + [own_words(99) + "\n" + footer] * 90
    assert kept_lines(spark, texts) == [[own_words(i if i < 30 else 99)] for i in range(120)]


def test_several_shared_lines_and_blank_ones(spark):
    shared = [own_words(1000 + i, 5) for i in range(6)]
    texts = ["\n".join([*shared[:3], "", own_words(i), "", own_words(100 + i), *shared[3:]]) for i in range(20)]
    near = [[own_words(500 + k) for k in range(12)] for _ in range(20)]
    for i, lines in enumerate(near):
        lines[i % 12] = own_words(700 + i)
    found = kept_lines(spark, [*texts, *("\n".join(lines) for lines in near)])
    assert found[:20] == [["", own_words(i), "", own_words(100 + i)] for i in range(20)]
    assert found[20:] == near


def test_short_lines_go_when_they_recur_word_for_word(spark):
    texts = [f"{own_words(i)}\n\nMenu\nAll rights reserved.\nPage {i}" for i in range(10)]
    assert kept_lines(spark, texts) == [[own_words(i), "", f"Page {i}"] for i in range(10)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_leaks_in_empty_tables(spark):
    none, some = spark.createDataFrame([], "item_id long, doc_id long, text string"), spark.createDataFrame([(1, 1, "a text")], "item_id long, doc_id long, text string")
    assert [decontamination.find_leaks(a, b).count() for a, b in ((none, none), (none, some), (some, none), (some, some))] == [0, 0, 0, 1]


@pytest.mark.parametrize("work", [ngram_join.similarity_components, repeated_passages.remove_repeats, line_templates.drop_recurring_lines])
def test_empty_tables(spark, work):
    assert work(spark.createDataFrame([], "doc_id long, text string")).count() == 0

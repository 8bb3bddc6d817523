"""Tokenizers, rules and models on small texts, against the libraries or by hand."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlens import workspace
from ledgerlens.llm import byte_bpe, elias_fano, language_id, queries, quality_rules, secret_scan, token_files, url_filter

DOCUMENTS = "doc_id long, text string, n_words long"
ODD_TEXTS = [None, "", " ", "a", "It's  here!\n\nNaïve “quotes”. J̌X <|endoftext|>", "x" * 3000, "word " * 2000, "漢字🙂 ÉTÉ,"]


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8") as f:
        return f.read()


def odd_documents(spark):
    """Odd texts, the last of them twice, with a column that clashes with a result's."""
    rows = [(i, text, 7) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], DOCUMENTS)


def test_bpe_equals_the_library_and_round_trips(spark, rank_file):
    ranks = byte_bpe.parse_ranks(rank_file)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    encoder, some = byte_bpe.Encoder(ranks), random.Random(1)
    texts = ["".join(some.choice("abcdeéß漢🙂 \n\t'strelv01!?") for _ in range(some.randint(1, 40))) for _ in range(500)]
    for text in [*texts, *(t or "" for t in ODD_TEXTS)]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    assert byte_bpe.encode_documents(odd_documents(spark), rank_file).count() == len(ODD_TEXTS) + 1


def test_prefix_table_appends_and_edits(rank_file):
    words = byte_bpe.Vocabulary(byte_bpe.parse_ranks(rank_file))
    table = byte_bpe.PrefixTable(words, b"unbeliev")
    table.append(b"ably")
    assert table.ids() == byte_bpe.PrefixTable(words, b"unbelievably").ids()
    assert table.ids(8) == byte_bpe.PrefixTable(words, b"unbeliev").ids()
    table.replace(2, 8, b"reason")
    assert table.ids() == byte_bpe.PrefixTable(words, b"unreasonably").ids()


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 2**40], list(range(0, 9000, 7))])
def test_elias_fano_round_trip(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, dtype=np.int64)))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = workspace.new_folder(spark, "token-files-test")
    token_files.write_corpus(odd_documents(spark), token_files.read_definition(spark, "file://" + path), 2, folder)
    found = token_files.checksums(token_files.read_corpus(spark, folder)).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    library.encode_special_tokens = True
    for row, text in zip(found, [*ODD_TEXTS, ODD_TEXTS[-1]], strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, prose), (2, prose + "\n" + "a | b | c | d\n" * 30), (3, "one two three " * 40), (4, None), (5, "x#y\nx#y\n \n \n")]
    found = {r["doc_id"]: r for r in quality_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["kept"] and found[1]["text"] == prose
    assert found[3]["n_repeat_words"] == 120 and found[3]["base_failed"]
    assert found[4]["n_words"] == 0 and not found[4]["kept"]
    assert (found[5]["n_dup_lines"], found[5]["n_symbols"], found[5]["word_chars"]) == (1, 2, 6)
    assert not found[2]["kept"]


def test_language_on_held_out_documents(spark, mid_dir):
    found = queries.languages(spark, mid_dir).where("held_out").select("doc_id", "lang_pred", "score")
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_without_letters_or_labels(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "12 34!", "en"), (3, "some words", None)], "doc_id long, text string, lang string")
    found = language_id.predict(rows, language_id.train(rows)).collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}


def test_language_sample_holds_each_text_once(spark, monkeypatch):
    sizes, fit = [], language_id.fit_ftrl
    monkeypatch.setattr(language_id, "fit_ftrl", lambda rows, *rest: sizes.append(len(rows)) or fit(rows, *rest))
    texts = [("one text copied often", "en")] * 300 + [(f"other text {i} of many", "en") for i in range(90)] + [("un texte", "fr")] * 50
    how = language_id.Training(rows_per_language=40, calibration_share=0.0)
    language_id.train(spark.createDataFrame(texts, "text string, lang string"), how)
    assert sizes == [41]


def test_url_rules_and_model(spark):
    urls = [
        "http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://x.net/es/2", "http://x.com", None, "no url",
        "http://lucky-casino-slots.example.org/en/1", "http://city-library.example.org/en/1",
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    model = url_filter.train(url_filter.labelled_urls(spark))
    found = [r for r in url_filter.judge(pages, queries.URL_RULES, model).orderBy("page_id").collect()]
    assert [r["rule"] for r in found] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None]
    assert [r["verdict"] for r in found[:3]] == ["block", "allow", "block"]
    assert (found[0]["host"], found[0]["path"], found[4]["host"], found[5]["path"]) == ("a.example.com", "/en/1", "", "")
    assert [r["verdict"] for r in found[6:]] == ["block", "allow"]


def test_secrets_against_lookalikes(spark):
    # All values are made up for the test.
    texts = [
        'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here', "use password=5e884898da28047151d0e56f8dc62927 now",
        "call 4929123412341234 today", "see https://www.example.com/page/20240101/index.html now", None, "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secret_scan.train(secret_scan.labelled_findings(spark))
    found = secret_scan.scan(rows, model).collect()
    assert sorted((r["doc_id"], r["place"]) for r in found) == [(0, 3), (1, 1)]


def test_short_passwords_after_their_name(spark):
    # All values are made up for the test.
    texts = [
        "set password=hunter2024 there", "with api_key=abc12345 only", "then password=Tr0ub4dor&3 too", "a secret:qwertyuiopasdfgh here",
        "the password: hunter2024 works", "password = Tr0ub4dor&3", "the password is required", "a token of the secret garden", "password=required",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan(rows, secret_scan.train(secret_scan.labelled_findings(spark))).collect()
    assert sorted((r["doc_id"], r["place"]) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (5, 2)]


def test_passwords_in_addresses_and_authors(spark):
    # All values are made up for the test.
    texts = [
        "connect to postgres://admin:S3cretPassw0rd@db.internal:5432/main now", "the author: Jane Smith", "author=Miller wrote it",
        "see https://www.example.org/a:b/c@d", "DB_PASSWORD=Winter-Boat_81 is set", "authorization: Zk4rT9vQx2LmW8pB", "", None,
    ]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    model = secret_scan.train(secret_scan.labelled_findings(spark))
    found = secret_scan.scan(rows, model)
    assert sorted((r["doc_id"], r["place"]) for r in found.collect()) == [(0, 2), (4, 0), (5, 1)]
    assert secret_scan.scan(rows.limit(0), model).count() == 0


def test_only_marks_that_close_a_word_are_set_apart():
    given = b"One, two;) a.b (c) d-' 5, e!\n.f g,,x \xc3\xa9. H."
    assert token_files.separate(given) == b"one , two ;) a.b (c ) d -' 5, e !\n.f g,,x \xc3\xa9. h ."

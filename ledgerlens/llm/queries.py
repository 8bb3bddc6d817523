"""The operators applied to a folder of tables with their production settings.

Each function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    importance_resampling,
    language_id,
    line_templates,
    ngram_join,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mixture,
    token_files,
    url_filter,
)

END_ID = 2
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, by place and digest."""
    model = secret_scan.train(secret_scan.labelled_findings(spark))
    return secret_scan.scan(table(spark, tables_dir, "documents"), model)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 200 bytes that repeat in the corpus takes from every document."""
    found = repeated_passages.remove_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with edits."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because their template recurs, with a digest of the rest."""
    found = line_templates.drop_recurring_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and group of similar documents for every document."""
    return ngram_join.similarity_components(table(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and list each document's place and checksum."""
    path = workspace.new_folder(spark, "token-files")
    definition = token_files.read_definition(spark, tokenizer_file("word_bpe_49k.json"))
    token_files.write_corpus(table(spark, tables_dir, "documents"), definition, END_ID, path)
    return token_files.checksums(token_files.read_corpus(spark, path))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and line-first verdict of every document."""
    return quality_rules.clean_lines(table(spark, tables_dir, "documents")).drop("text")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the rows by id is never learnt from."""
    documents = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    found = language_id.predict(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    rank_file = byte_bpe.read_rank_file(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip(table(spark, tables_dir, "documents"), rank_file)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(table(spark, tables_dir, "pages"), URL_RULES, model)


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-middle form of every document, with digests of the training text and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def source_mixture_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mixture takes from every document."""
    return source_mixture.words_taken(table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark's texts."""
    return importance_resampling.draw_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))

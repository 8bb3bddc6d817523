"""From raw documents to encoded training text, in five stages.

Every stage takes the documents that the one before it kept and returns the
documents to go on with, in the columns of the ``documents`` table and ``row``;
the last one returns their token ids. Every row is judged for itself: ``row``
numbers them, as ``doc_id`` may be missing or stand for different texts. ``run`` writes each stage's result as Parquet in
the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.llm import byte_bpe, decontamination, language_id, line_templates, ngram_join, queries

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "row"]


def with_row(docs: DataFrame) -> DataFrame:
    """Add ``row``, a number for each row, unless an earlier stage wrote it."""
    return docs if "row" in docs.columns else docs.withColumn("row", F.monotonically_increasing_id())


def by_row(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the row's number as ``doc_id``."""
    return docs.select(F.col("row").alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language, which replaces the stated one."""
    others = [c for c in docs.columns if c in COLUMNS and c not in ("doc_id", "lang")]
    found = language_id.predict(docs, language_id.train(docs), others).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return with_row(found.withColumnRenamed("lang_pred", "lang")).select(*COLUMNS)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents; a document that held nothing else goes."""
    docs = with_row(docs)
    cleaned = line_templates.drop_recurring_lines(by_row(docs)).where(F.col("text").rlike(r"\S"))
    kept = docs.drop("text", "n_chars").join(cleaned.select(F.col("doc_id").alias("row"), "text"), "row")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of similar documents, keep the one with the least id (one without an id only if none has one)."""
    docs = with_row(docs)
    groups = ngram_join.similarity_components(by_row(docs)).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(docs.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return docs.join(first, "row", "left_semi").select(*COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents into which a benchmark item leaked."""
    docs = with_row(docs)
    leaks = decontamination.find_leaks(by_row(docs), queries.table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents."""
    rank_file = byte_bpe.read_rank_file(spark, queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, rank_file)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_recurring_lines),
    ("ngram_jaccard_join", one_per_group),
    ("benchmark_decontamination", without_benchmark),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = workspace.new_folder(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

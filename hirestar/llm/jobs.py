"""Corpus jobs over the tables stored under a folder: ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm import (
    bpe,
    dart_minhash,
    decontaminate,
    hash_tree,
    importance,
    kneser_ney,
    line_chunks,
    line_frequency,
    secret_scan,
    suffix_index,
    token_counts,
    whitening,
)

SHARDS = 16


def ranks_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def words_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every document, and returns digests of both results."""
    return bpe.token_digests(read(spark, root, "documents"), ranks_file())


def line_frequency_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judges every document by its words and by the lines it shares with its source."""
    return line_frequency.judge_documents(read(spark, root, "documents"))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Places every document in one of 16 shards that can grow without reshuffling."""
    placed = hash_tree.assign_shards(read(spark, root, "documents"), SHARDS)
    return placed.selectExpr("doc_id", "size", "text_crc32", "'key' as law", "shard", "slot", "grown_shard")


def exposed_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Finds credentials and random strings in every document."""
    return secret_scan.secret_report(secret_scan.find_secrets(read(spark, root, "documents"), ranks_file()))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Finds benchmark passages in every document."""
    found = decontaminate.find_benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return decontaminate.contamination(found).select("doc.doc_id", "*").drop("doc")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def perplexity_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document under a language model of the trusted ones."""
    docs = read(spark, root, "documents").select("doc_id", "lang", "text")
    judged = kneser_ney.judge(docs, trusted_documents(spark, root))
    return judged.select("doc.doc_id", "doc.lang", "perplexity", "limit", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Removes multi-line passages that occur in several places from every document."""
    cleaned = line_chunks.drop_repeated_chunks(read(spark, root, "documents"))
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", F.length("text").alias("n_chars_left"), "text")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Groups all documents into classes of near duplicates."""
    return dart_minhash.near_duplicates(read(spark, root, "documents")).select("doc_id", "class_id", "first")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Removes all strings of 200 bytes that occur more than once from every document."""
    return suffix_index.remove_repeats(read(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def target_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """Draws the documents that resemble the benchmark most."""
    return importance.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitens all embeddings and keeps the 32 components that explain most."""
    return whitening.whiten(read(spark, root, "embeddings"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts the tokens of every document and marks those over the length limit."""
    return token_counts.count_tokens(read(spark, root, "documents"), words_file())

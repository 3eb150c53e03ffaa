"""The corpus operators as named jobs over a tables directory: `(spark, tables_dir)` in, DataFrame out.

Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acadstar.llm import (
    byte_bpe,
    cotraining,
    divergence,
    host_rules,
    lattice_lm,
    near_copies,
    near_lines,
    nearest,
    packing,
    perspectives,
    token_counts,
    word_languages,
)

PIECE_LIMIT = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest.nearest(vectors, F.col("vec_id") % 100 == 0, k=10)


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and the verdict of its own text and its host's record."""
    return host_rules.host_quality(table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.encode_and_decode(table(spark, tables_dir, "documents"), ranks)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(byte_bpe.ids_text(F.col("token_ids")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered for each of its speakers."""
    return perspectives.perspectives(table(spark, tables_dir, "conversations"))


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's window."""
    model = token_counts.read_model(tokenizer("piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), model).withColumn(
        "over_limit", F.col("n_tokens") > PIECE_LIMIT)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copies(table(spark, tables_dir, "documents"))


def lattice_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them, by a checksum of the id, is held out of training."""
    return lattice_lm.score(table(spark, tables_dir, "documents"),
                            lattice_lm.read_vocabulary(tokenizer("piece_bpe_32k.model")),
                            F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is fit for training."""
    return cotraining.classify(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch and place of every piece of every document."""
    return packing.pack(table(spark, tables_dir, "documents"))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that went from it and a digest of the text that stays."""
    return near_lines.drop_repeated_lines(table(spark, tables_dir, "documents")).select(
        "doc.doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines",
        F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.diverge(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, by a checksum of the id, is held out of training."""
    return word_languages.identify(table(spark, tables_dir, "documents"),
                                   F.crc32(F.col("doc_id").cast("string")) % 4 == 2).drop("spans")

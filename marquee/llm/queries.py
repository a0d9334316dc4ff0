"""One entry point per operator over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import (
    bpe,
    compression_quality,
    katz,
    lexical_search,
    nearest_vectors,
    ngram_join,
    packing,
    prefix_counts,
    quality_rules,
    resampling,
    substring_dedup,
    token_files,
    vector_duplicates,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's group of near duplicates."""
    return vector_duplicates.near_duplicate_vectors(table(spark, folder, "embeddings"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures, failed rules and verdict."""
    return quality_rules.judged_documents(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a language model of the others."""
    return katz.score_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    return substring_dedup.removal_digests(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def token_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among all ids, as read back from the binary files."""
    return token_files.written_offsets(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and whether it exceeds 2,048."""
    return prefix_counts.token_counts(table(spark, folder, "documents"))


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded, as digests."""
    return bpe.encoding_digests(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from a classifier trained on the labels."""
    return compression_quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, word by word."""
    return lexical_search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return nearest_vectors.nearest_vectors(table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark, with every document's weight."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

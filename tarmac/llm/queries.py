"""The text operators applied to a folder of corpus tables (``documents``, ``benchmark``, ``labels``, ``embeddings``, ``pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    main_text,
    personal_data,
    quality_model,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    source_mix,
    token_counts,
    vector_codes,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the rules of its language and source."""
    judged = quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "symbol_share", "dup_line_share", "repeat_share", "mean_word_chars")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items found."""
    return decontamination.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail addresses, IP addresses, card and phone numbers of every document."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes."""
    return sharding.shard_report(_table(spark, tables_dir, "documents"))


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from whole documents encoded once."""
    return token_counts.token_report(_table(spark, tables_dir, "documents"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicates it belongs to."""
    return simhash.near_duplicate_report(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of every document."""
    return source_mix.mix_report(_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def passage_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stay when passages that repeat in the corpus go."""
    return repeated_passages.repeated_passage_report(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of low quality or toxic, and the verdict."""
    labels = quality_model.known_faults(_table(spark, tables_dir, "labels"))
    return quality_model.quality_report(_table(spark, tables_dir, "documents"), labels)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codes, with the error of each and of each label."""
    return vector_codes.compression_report(_table(spark, tables_dir, "embeddings"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))

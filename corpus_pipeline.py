"""Turns a table of documents into sharded training data.

Five stages, each working on all that the one before kept: unwanted documents go, one
document of each group of near-duplicates stays, benchmark passages are cut out,
sources are mixed to their target weights, and the mix is dealt into shards.  Between
stages the documents are written as Parquet, so that a lost executor repeats part of one
stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, quality_model, sharding, simhash, source_mix
from tarmac.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier takes for low quality or toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_model.keep_wanted(docs, quality_model.known_faults(labels))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group with close SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of the benchmark's items out of the texts."""
    clean = decontamination.remove_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents of each source up to its target, some of them twice."""
    return source_mix.mix_sources(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each document's shard."""
    return sharding.assign_shards(docs, shards=24)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mix", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``tables_dir``; returns the sharded mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    root = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Prepares the documents of a delivery folder for training, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read
again, so that a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import exact_dedup, jobs, language_id, packing, secret_scan, simhash_dedup
from eventmart.session import new_run_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language; null and letterless texts go too."""
    return language_id.in_known_language(docs, jobs.language_network(docs, foreign=True))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every distinct text."""
    return exact_dedup.one_of_each_text(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return simhash_dedup.one_of_each_group(docs)


def secrets_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in texts by a mark; every document stays."""
    model = secret_scan.train(secret_scan.starter_findings(spark))
    return secret_scan.without_secrets(docs, model).withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.packed(docs, jobs.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("secret_scan", secrets_removed),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the sequences."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

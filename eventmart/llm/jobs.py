"""Corpus jobs over the tables of a delivery folder, each a function of (spark, folder).

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url), ``labels.parquet`` (doc_id, quality, toxic)
and ``benchmark.parquet`` (item_id, text). Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (
    exact_dedup,
    language_id,
    lexical_search,
    license_scan,
    packing,
    piece_encoding,
    secret_scan,
    simhash_dedup,
    token_counts,
    url_filter,
)
from eventmart.llm.storage import table

#: Hosts and paths with a set verdict, before any mined rule.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan what a model's context holds."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces under merge-dropout and whether they decode to its text.

    Returns doc_id, n_pieces, ids_crc32 and lossless.
    """
    rows = piece_encoding.encoded(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), verify=True)
    return rows.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "lossless")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal texts, by SimHash over four-word shingles."""
    return simhash_dedup.near_duplicates(table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents carry."""
    return license_scan.licenses(table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Strings in documents that may be credentials, each with the forest's verdict."""
    model = secret_scan.train(secret_scan.starter_findings(spark))
    return secret_scan.secret_findings(table(spark, folder, "documents"), model)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_network(docs: DataFrame, foreign: bool = False) -> language_id.Network | None:
    """A network trained on the labelled documents that are not held out, and on foreign texts if it is to reject them."""
    return language_id.train(docs.filter(~held_out(F.col("doc_id"))), foreign=foreign)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it was held out from training."""
    docs = table(spark, folder, "documents")
    found = language_id.languages(docs, language_network(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    rows = packing.packed(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return rows.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Pages to allow or block by their URLs.

    A page shows the document whose number ends its path, so the labels of
    documents label URLs: toxic or poor ones are to be blocked.
    """
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    shown = F.regexp_extract(url_filter.path(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    poor = (F.col("toxic") == 1) | (F.col("quality") == 0)
    verdict = F.when(poor, url_filter.BLOCK).when(~poor, url_filter.ALLOW)
    labelled = pages.select("url", F.nullif(shown, F.lit("")).cast("long").alias("doc_id"))
    labelled = labelled.join(labels.select("doc_id", verdict.alias("verdict")), "doc_id").select("url", "verdict")
    return url_filter.judged(pages, labelled, URL_RULES)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to find what may have leaked into the corpus."""
    return lexical_search.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

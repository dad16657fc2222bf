"""The training-data operations applied to the tables of a folder, with production parameters.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.sources.raw import read_table

from . import bytepair, filters, language, licenses, mixing, neardup, neighbours, passages, secrets, vectors


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 of 100 three-word shingles."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), width=3, threshold=0.85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat documents so that no source dominates, and shuffle them."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both.

    ``vocabulary`` is a file of token ranks; by default the multilingual one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bytepair.round_trip_digests(read_table(spark, folder, "documents"), bytepair.read_ranks(path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with filters learned from four fifths of the labels."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List every document's secrets."""
    return secrets.scan_secrets(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """List every document's licence statements."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest vectors for every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors of one label with a cosine similarity of 0.93 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Show what each of five text filters removes at every step of every order, per source."""
    return filters.audit_text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Take passages of 200 bytes and more that occur several times out of all documents, and give a digest of the rest."""
    left = passages.drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.col("n_removed") + F.length("kept")
    return left.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

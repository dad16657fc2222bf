"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to the shared checkpoint folder and reads it again, so a lost
executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.llm import bytepair, language, lines, mixing, neardup
from shockpanel.llm.storage import stored
from shockpanel.sources.raw import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a letter of which a known language explains at least a quarter."""
    filters = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.language(F.col("text"), filters)
    return docs.where((found["lang"] != language.UNDETERMINED) & (found["score"] >= 0.25))


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of every group of similar lines; documents of which nothing is left go."""
    kept = lines.drop_repeated_lines(docs).where("lines_removed = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    gone = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(stored(gone, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that no source dominates."""
    return mixing.mix_sources(docs).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and decode it again.

    ``ids`` has four bytes an id, lowest first; ``decodes`` tells whether they
    give the text back, where a null text counts as empty.
    """
    ranks = bytepair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = docs.select("doc_id", "source", bytepair.encode_and_prove(F.col("text"), ranks).alias("coded"))
    size = (F.length("coded.ids") / 4).cast("long")
    return coded.select("doc_id", "source", size.alias("n_tokens"), "coded.ids", "coded.decodes")


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near-duplicates", unique_documents),
    ("mixing", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

"""Finding licence statements by diagonal voting.

Every run of two words of a document is hashed and joined to the places where
templates hold the same two words. Matches that belong to one copy of a
template lie on one diagonal, the document position less the template
position. Votes are counted per diagonal, neighbouring diagonals (a word added
or left out) are merged, and a span counts where enough of the template is
there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common licence notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit-notice",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-notice",
    "licensed under cc by nc 4 0": "cc-by-nc",
}

#: Pairs of two of these words are too common in running text to vote for a notice.
_COMMON = {"a", "and", "by", "in", "is", "it", "of", "or", "the", "this", "to", "with", "are", "that", "be", "for"}

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    """Rows ``pair, at, template, label, phrase, votes``: where templates hold which two words."""
    rows = []
    for phrase, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            words = text.split()
            pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:], strict=False)) if phrase or not {a, b} <= _COMMON]
            rows += [(a, b, i, text, label, phrase, len(pairs)) for i, a, b in pairs]
    held = spark.createDataFrame(rows, "a string, b string, at int, template string, label string, phrase boolean, votes int")
    return held.select(F.xxhash64("a", "b").alias("pair"), "at", "template", "label", "phrase", "votes")


def license_spans(docs: DataFrame, least: float = 0.75, slack: int = 4) -> DataFrame:
    """The places in ``doc_id, text`` that hold a phrase or at least ``least`` of a notice.

    Returns ``doc_id, text_hash, label, phrase, first, score``: ``first`` is the
    number of the span's first word, from 0, and ``score`` the share of the
    template's word pairs found. Diagonals up to ``slack`` words apart are
    merged for notices; phrases must be complete.
    """
    words = F.filter(F.split(F.lower("text"), _BREAKS), lambda w: w != "")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))
    pairs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    placed = rows.select("doc_id", "text_hash", F.posexplode(pairs).alias("place", "pair"))
    # The templates above are all there is on this side: some hundred rows, whatever the input.
    hits = placed.join(F.broadcast(_templates(docs.sparkSession)), "pair")
    diagonals = hits.groupBy(
        "doc_id", "text_hash", "template", "label", "phrase", "votes", (F.col("place") - F.col("at")).alias("diagonal")
    ).agg(F.collect_set("at").alias("found"), F.min("place").alias("first"))
    by = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by)
    starts = F.when(F.col("phrase") | gap.isNull() | (gap > slack), 1).otherwise(0)
    spans = (
        diagonals.withColumn("starts", starts)
        .withColumn("span", F.sum("starts").over(by))
        .groupBy("doc_id", "text_hash", "template", "label", "phrase", "votes", "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"), F.min("first").cast("long").alias("first"))
        .withColumn("score", F.col("n") / F.col("votes"))
    )
    return spans.where(F.col("score") >= F.when(F.col("phrase"), 1.0).otherwise(least)).select(
        "doc_id", "text_hash", "label", "phrase", "first", "score"
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements per document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of
    a phrase), ``first_word`` and ``last_word`` (their smallest and largest
    first word, null without one), ``base_labels`` and ``labels`` (sorted and
    joined by commas; the latter with notices) and ``score``, the largest share
    of a template found, 0 without a finding. A null text counts as empty.
    Repeated rows each get the same result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.col("phrase")
    found = license_spans(docs).groupBy("doc_id", "text_hash").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    ).withColumnRenamed("doc_id", "found_id").withColumnRenamed("text_hash", "found_hash")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return sizes.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )

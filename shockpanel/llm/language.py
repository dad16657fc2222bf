"""Language identification with language-bitmask n-gram filters.

Every language's typical n-grams go into a Bloom filter of its own, and the
filters are stored bit-sliced: one table whose entry holds one bit per
language. Looking an n-gram up so returns, in one step, all languages that
contain it. A text's language is the one with the most n-grams after taking
off the hits expected from false positives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shingles import mix

UNDETERMINED = "und"
GRAM_BYTES = 5
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def grams(text: str) -> np.ndarray:
    """Hashes of all runs of five bytes, letters in lower case, other ASCII characters as single spaces."""
    plain = b" " + re.sub(b"  +", b" ", text.encode("utf-8", "replace").translate(_SPACED)).strip() + b"   "
    data = np.frombuffer(plain, np.uint8).astype(np.uint64)
    n = len(data) - GRAM_BYTES + 1
    packed = np.zeros(max(n, 0), np.uint64)
    for k in range(GRAM_BYTES):
        packed |= data[k : k + n] << np.uint64(8 * k)
    return mix(packed)


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i`` of every row of ``table`` belongs to ``languages[i]``, 64 bits a word."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram, the words with the bits of all languages that contain it."""
        size, words = np.uint64(len(self.table) - 1), self.table.reshape(len(self.table), -1)
        return words[hashes & size] & words[(hashes >> np.uint64(32)) & size]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it explains."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found = self.containing(grams(text))
        hits = np.array([np.count_nonzero(found[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))])
        true = (hits - len(found) * self.false_rate) / (1 - self.false_rate)
        best = int(np.argmax(true))
        return self.languages[best], float(np.clip(true[best] / max(len(found), 1), 0, 1))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            parts.setdefault(lang, []).append(grams(text))
        for lang, hashes in parts.items():
            values, counts = np.unique(np.concatenate(hashes), return_counts=True)
            columns = [pa.array([lang] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def train(labelled: DataFrame, max_rows: int = 20_000, max_grams: int = 40_000, table_bits: int = 20) -> LanguageFilters:
    """Fit the filters on rows with ``text`` and ``lang``; rows where either is null are left out.

    Every language is learned from all its rows up to ``max_rows`` and from a
    hash-chosen sample of about that many beyond, however rare it is among the
    others. A language gets its ``max_grams`` most frequent n-grams, without
    those at least ten times as frequent in another language, so one short text
    is enough to know a language by. Without labelled rows nothing is learned
    and every text is undetermined.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    # One entry per language with many rows.
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().where(F.col("count") > max_rows).collect()}
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    share = F.lit(1.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, max_rows / size).otherwise(share)
    sample = rows.where(place <= share)
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    typical = (
        counts.withColumn("rate", rate)
        .withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
        .where("rate * 10 > top")
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
        .where(F.col("place") <= max_grams)
        .select("lang", "gram")
        .toArrow()
    )
    names = np.array(typical["lang"].to_pylist(), dtype=object)
    hashes = typical["gram"].to_numpy().view(np.uint64)
    languages = sorted(set(names))
    size = 1 << table_bits
    table, false_rate = np.zeros((size, -(-len(languages) // 64)), np.uint64), np.zeros(len(languages))
    for i, name in enumerate(languages):
        own = hashes[names == name]
        places = np.concatenate([own & np.uint64(size - 1), (own >> np.uint64(32)) & np.uint64(size - 1)])
        table[places, i // 64] |= np.uint64(1 << i % 64)
        false_rate[i] = (len(np.unique(places)) / size) ** 2
    return LanguageFilters(languages, table, false_rate)


def language(text: Column, filters: LanguageFilters) -> Column:
    """A struct of ``lang`` and ``score`` for every text.

    ``lang`` is a learned language, or ``und`` for null and for texts without a
    letter; ``score``, from 0 to 1, is the share of n-grams the language explains.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            found = [filters.identify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang", "score"],
            )

    return identify(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def identify_languages(docs: DataFrame, filters: LanguageFilters | None = None) -> DataFrame:
    """Per document ``doc_id, held_out, lang_pred, score``.

    Without ``filters`` they are learned from the documents' own ``text`` and
    ``lang``, leaving out the held-out fifth. Neither ``lang`` nor any other
    column than ``text`` decides a prediction. Repeated rows give repeated rows,
    and an empty table an empty result.
    """
    filters = filters or train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

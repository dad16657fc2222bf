"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import free_name, stored


def tempered_weights(docs: DataFrame, power: float = 0.7, source: str = "source", text: str = "text") -> DataFrame:
    """Weights ``source, weight`` in proportion to each source's characters to a power.

    A power below 1 lifts small sources and holds back dominant ones; 1 keeps the corpus as it is.
    """
    size = F.sum(F.coalesce(F.length(text), F.lit(0)).cast("double"))
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size, F.lit(power)).alias("weight"))


def _repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float, source: str, text: str) -> DataFrame:
    """Per source the target repetition rate and the Poisson distribution function, from the count ``least`` on."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)).cast("double")).alias("size")
    )
    known = stored(sizes.join(weights.toDF("s", "weight"), F.col("source").eqNullSafe(F.col("s"))).where("weight > 0 and size > 0").drop("s"), "source-sizes")
    total = known.agg(F.sum("size").alias("all"), F.sum("weight").alias("mass")).first()
    rate = F.lit(epochs * (total["all"] or 0.0)) * F.col("weight") / F.lit(total["mass"] or 1.0) / F.col("size")
    # Far from the mean, what is left of the distribution is below double precision.
    reach = 12 * F.sqrt("rate") + 30
    counts = F.sequence(F.greatest(F.lit(0), F.floor(F.col("rate") - reach)), F.ceil(F.col("rate") + reach))
    each = known.withColumn("rate", rate).select("source", "rate", F.explode(counts).alias("k"))
    chance = F.exp(F.col("k") * F.log("rate") - F.col("rate") - _log_factorial("k"))
    upto = F.sum(chance).over(Window.partitionBy("source").orderBy("k"))
    return each.withColumn("upto", upto).groupBy(F.col("source").alias("rate_source"), "rate").agg(
        F.min("k").alias("least"), F.array_sort(F.collect_list("upto")).alias("cdf")
    )


def _log_factorial(column: str) -> Column:
    """The logarithm of a whole number's factorial; above 20 by Stirling's series, which is exact to 15 digits there."""
    k = F.greatest(F.col(column), F.lit(1)).cast("double")
    series = k * F.log(k) - k + F.log(2 * math.pi * k) / 2 + 1 / (12 * k) - 1 / (360 * k**3) + 1 / (1260 * k**5)
    return F.when(F.col(column) <= 20, F.log(F.factorial(F.least(F.col(column), F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Repeat documents so that sources make up the target shares of the characters, in random order.

    ``weights`` holds ``source, weight``; without it, tempered weights are taken.
    A source's repetition rate is its target share of ``epochs`` times the
    corpus, divided by its size. Each document's number of copies follows a
    Poisson distribution with that mean: a uniform number hashed from the seed,
    id and text is put through the inverse distribution function, so a rerun
    gives the same copies and no source is ever gathered in one task.

    Returns all columns of ``docs`` and ``copy`` (from 1); a column of that name
    in ``docs`` makes the new one ``copy_``. Null is a source like any other.
    Sources without a positive weight, or without any text, drop out. Repeated
    rows get the same number of copies. An empty table gives an empty result.
    """
    copy = free_name(docs, "copy")
    weights = tempered_weights(docs, source=source, text=text) if weights is None else weights
    rates = stored(_repetition_rates(docs, weights, epochs, source, text), "repetition-rates")
    # 53 bits of the hash, moved off zero: every double strictly between 0 and 1.
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    uniform = (F.shiftrightunsigned(key, 11) + 0.5) / float(2**53)
    row = docs.select(F.struct("*").alias("doc"), F.col(source).alias("doc_source"), uniform.alias("u"))
    counted = row.join(rates, F.col("doc_source").eqNullSafe(F.col("rate_source"))).select(
        "doc", (F.col("least") + F.size(F.filter("cdf", lambda p: p <= F.col("u")))).cast("int").alias("copies")
    )
    copies = counted.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col(f"doc.{id_column}"), F.col(f"doc.{text}"), "copy")
    return (
        copies.withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select("doc.*", F.col("copy").alias(copy))
    )

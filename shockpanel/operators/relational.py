"""Top-k and bottom-k reports with global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import attach_one_row
from .ranking import rank_by, with_position


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based ``rank`` (a top-k report).

    Planned as a distributed take-ordered: each partition keeps its own
    ``k`` best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return rank_by(best, order)


def bottom_k(df: DataFrame, order: list[Column], reversed_order: list[Column], k: int) -> DataFrame:
    """The last ``k`` rows of ``order``, ranked by position in the whole order.

    ``reversed_order`` must be ``order`` with every direction and null
    placement flipped; the last rows are then a top-k of it.
    """
    worst = df.orderBy(*reversed_order).limit(k)
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    numbered = attach_one_row(with_position(worst, reversed_order, "_position"), total)
    return numbered.select((F.col("_total") - F.col("_position") + 1).cast("int").alias("rank"), *df.columns)

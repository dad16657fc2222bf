"""Small relational helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one row is broadcast, so ``df`` is not shuffled. Spark may plan this as
    a nested-loop join; with one row on one side it costs one pass over ``df``.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long form ``(*keep, column, value)`` with the values as doubles."""
    keep = keep or []
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("_cv")).select(*keep, "_cv.column", "_cv.value")


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union by column name of a non-empty list of DataFrames."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

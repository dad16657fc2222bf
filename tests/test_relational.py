"""Top-k and bottom-k reports on a small made-up frame."""

from __future__ import annotations

from pyspark.sql import functions as F

from shockpanel.operators import relational as R


def test_first_and_last_rows_of_an_order(spark):
    rows = [("A", 3.0), ("B", None), ("a", 1.0), ("C", 2.0)]
    df = spark.createDataFrame(rows, "region string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("region")]
    flipped = [F.col("v").asc_nulls_first(), F.col("region").desc()]
    assert [(r["rank"], r.region) for r in R.top_k(df, order, 2).orderBy("rank").collect()] == [(1, "A"), (2, "C")]
    assert [(r["rank"], r.region) for r in R.bottom_k(df, order, flipped, 2).orderBy("rank").collect()] == [(3, "a"), (4, "B")]

"""Staging: raw export rows to typed, cleaned rows and per-key sums.

Each stage keeps only window-year rows (the year text is exactly one of the
window years), derives the region from the area label, scales thousands to
whole persons row by row, and, for sectors and ages, sums per year and region
with one conditional sum per class. The conditional sums plan a single
partial-plus-final aggregation: map-side partial sums collapse the rows of a
hot region (such as a capital published by district) before the shuffle.

``rule="legacy"`` selects the older in-memory definition: all whitespace
trimmed, truncation to persons, looser keyword tests, and rows with a null
number skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import age_bucket, in_window, region_name, sector_class, to_persons

DEFAULT_FIRST_YEAR = 2013
DEFAULT_LAST_YEAR = 2025


def _rounding(rule: str) -> str:
    return {"scheduled": "nearest", "legacy": "truncate"}[rule]


def window_rows(df: DataFrame, first: int = DEFAULT_FIRST_YEAR, last: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Rows whose year text is exactly a year from ``first`` to ``last``.

    This drops export footers (null or ``Notes`` years), starred provisional
    years such as ``2019*`` and years outside the window.
    """
    return df.where(in_window("year", first, last))


def typed_rows(df: DataFrame, rule: str, first: int, last: int) -> DataFrame:
    rows = window_rows(df, first, last)
    if rule == "legacy":
        rows = rows.where(F.col("number").isNotNull())
    return rows.withColumns(
        {
            "year": F.col("year").cast("int"),
            "region": region_name("area", rule),
            "persons": to_persons("number", _rounding(rule)),
        }
    )


def stage_totals(
    raw_total: DataFrame,
    rule: str = "scheduled",
    first: int = DEFAULT_FIRST_YEAR,
    last: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """``(year, region, total_employed)``, one row per window row.

    No grouping and no de-duplication: repeated and revised rows all stay.
    A null number gives a null count.
    """
    return typed_rows(raw_total, rule, first, last).select(
        "year", "region", F.col("persons").alias("total_employed")
    )


def class_sums(rows: DataFrame, class_col: str, classes: dict[str, str]) -> DataFrame:
    """Per (year, region): one conditional sum per class.

    ``sum`` skips nulls and yields null, not 0, when a class has no value.
    """
    aggs = [F.sum(F.when(F.col(class_col) == F.lit(c), F.col("persons"))).alias(out) for c, out in classes.items()]
    return rows.groupBy("year", "region").agg(*aggs)


def stage_sectors(
    raw_sector: DataFrame,
    rule: str = "scheduled",
    first: int = DEFAULT_FIRST_YEAR,
    last: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """``(year, region, manufacturing_employed, healthcare_employed)`` per key."""
    rows = typed_rows(raw_sector, rule, first, last).withColumn("sector", sector_class("sector_label", rule))
    return class_sums(
        rows, "sector", {"manufacturing": "manufacturing_employed", "healthcare": "healthcare_employed"}
    )


def stage_demographics(
    raw_age: DataFrame,
    rule: str = "scheduled",
    first: int = DEFAULT_FIRST_YEAR,
    last: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """``(year, region, pop_under_15, pop_working_age, pop_over_65)`` per key."""
    rows = typed_rows(raw_age, rule, first, last).withColumn("bucket", age_bucket("age_band", rule))
    return class_sums(
        rows,
        "bucket",
        {"under_15": "pop_under_15", "working_age": "pop_working_age", "over_65": "pop_over_65"},
    )


def sector_pivot_observed(
    raw_sector: DataFrame, first: int = DEFAULT_FIRST_YEAR, last: int = DEFAULT_LAST_YEAR
) -> DataFrame:
    """One column per sector class, ``other`` included, per year and region.

    The class list is fixed, so the pivot is one conditional aggregation
    rather than ``pivot()``, which would first scan for distinct values.
    """
    rows = typed_rows(raw_sector, "scheduled", first, last).withColumn("sector", sector_class("sector_label"))
    return class_sums(
        rows, "sector", {"manufacturing": "manufacturing", "healthcare": "healthcare", "other": "other"}
    )


def population_by_bucket(
    raw_age: DataFrame, first: int = DEFAULT_FIRST_YEAR, last: int = DEFAULT_LAST_YEAR
) -> DataFrame:
    """Long form: ``(year, region, age_bucket, population)`` per present bucket."""
    rows = typed_rows(raw_age, "scheduled", first, last).withColumn("age_bucket", age_bucket("age_band"))
    return rows.groupBy("year", "region", "age_bucket").agg(F.sum("persons").alias("population"))

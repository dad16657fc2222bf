"""Scores for the districts of a capital, which the regional panel merges into one region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import age_bucket, area_code, sector_class
from ..sources.raw import RawTables
from .panel import KEYS, with_ratios
from .ranking import looked_up
from .scores import recovery_scores
from .staging import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, typed_rows


def _codes_of(df: DataFrame, capital: str, first: int, last: int) -> DataFrame:
    """The area codes that rows pair with the capital's name."""
    rows = typed_rows(df.where(F.col("area").contains(capital)), "scheduled", first, last)
    return rows.where(F.col("region") == capital).select(area_code("area").alias("code"))


def _by_code(df: DataFrame, districts: DataFrame, first: int, last: int, **sums) -> DataFrame:
    """Sums per year and district code."""
    rows = typed_rows(df, "scheduled", first, last).select(
        "year", area_code("area").alias("code"), "persons", *(c.alias(f"_{n}") for n, c in sums.items())
    )
    totals = [F.sum(F.when(F.col(f"_{name}"), F.col("persons"))).alias(name) for name in sums]
    return rows.join(districts, "code", "left_semi").groupBy("year", "code").agg(*totals)


def district_scores(
    raw: RawTables, capital: str, own_code: str, first: int = DEFAULT_FIRST_YEAR, last: int = DEFAULT_LAST_YEAR
) -> DataFrame:
    """Shock and recovery per district code of ``capital``.

    A district is a code that some sector or age row pairs with the capital's
    name, other than the capital's ``own_code``; all rows with the code count,
    however they spell the name. Districts publish no totals, so employment is
    the sum over all sectors. Otherwise the rules of the regional panel and
    scores apply. The districts are found first, so only their rows are summed.
    """
    named = _codes_of(raw.sector, capital, first, last).union(_codes_of(raw.age, capital, first, last))
    districts = looked_up(named.where(F.col("code") != own_code).distinct())
    sector, age = sector_class("sector_label"), age_bucket("age_band")
    sectors = _by_code(
        raw.sector.withColumn("_class", sector), districts, first, last,
        total_employed=F.lit(True),
        manufacturing_employed=F.col("_class") == "manufacturing",
        healthcare_employed=F.col("_class") == "healthcare",
    )
    ages = _by_code(
        raw.age.withColumn("_class", age), districts, first, last,
        pop_under_15=F.col("_class") == "under_15",
        pop_working_age=F.col("_class") == "working_age",
        pop_over_65=F.col("_class") == "over_65",
    )
    joined = sectors.join(ages, ["year", "code"])
    return recovery_scores(with_ratios(joined.withColumnRenamed("code", KEYS[1]))).withColumnRenamed("region", "district")

"""Read queries over the published scores and forecasts.

These are the questions a dashboard or service asks: the ranked list of
regions, one region's scores, one region's forecast split into history and
future. A lookup matches the name without regard to case and without
trimming; an unknown name gives an empty result rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import rank_by

SCORE_COLUMNS = [
    "region",
    "employed_2019",
    "employed_2020",
    "employed_2023",
    "old_age_dependency_ratio",
    "manufacturing_share",
    "healthcare_share",
    "shock_magnitude",
    "recovery_score",
]


def _matches(name: str):
    return F.lower(F.col("region")) == F.lower(F.lit(name))


def list_regions(scores: DataFrame) -> DataFrame:
    """Every region ranked by recovery, best first; null scores lead, as in SQL."""
    rows = scores.select(
        "region",
        "recovery_score",
        "shock_magnitude",
        "old_age_dependency_ratio",
        "manufacturing_share",
        "healthcare_share",
    )
    return rank_by(rows, [F.col("recovery_score").desc_nulls_first(), F.col("region").asc()])


def region_recovery(scores: DataFrame, name: str) -> DataFrame:
    """All score columns of the region named ``name`` (least stored spelling wins)."""
    return scores.where(_matches(name)).select(*SCORE_COLUMNS).orderBy(F.col("region").asc()).limit(1)


def region_forecast(forecast: DataFrame, name: str) -> DataFrame:
    """One region's forecast rows as year-ordered ``historical`` and ``forecast`` lists.

    The outer ``region`` echoes the caller's spelling; list elements carry the
    stored one. The lists hold one region's calendar, so they are bounded by
    its years plus the horizon.
    """
    element = F.struct("year", "region", "yhat", "yhat_lower", "yhat_upper", "is_forecast")
    rows = forecast.where(_matches(name))
    return rows.groupBy(F.lit(name).alias("region")).agg(
        F.sort_array(F.collect_list(F.when(~F.col("is_forecast"), element))).alias("historical"),
        F.sort_array(F.collect_list(F.when(F.col("is_forecast"), element))).alias("forecast"),
    )


def area_lookups(register: DataFrame, scores: DataFrame, forecast: DataFrame) -> DataFrame:
    """The answers of :func:`region_recovery` and :func:`region_forecast` for every registered area.

    One row per register row. Areas whose names differ only in case get the
    same answer; an unknown name gets nulls and an empty forecast.
    """
    columns = ["region", "recovery_score", "shock_magnitude", "old_age_dependency_ratio", "manufacturing_share", "healthcare_share"]
    best = scores.groupBy(F.lower("region").alias("_name")).agg(F.min(F.struct(*columns)).alias("_s"))
    element = F.struct("year", "region", "yhat", "yhat_lower", "yhat_upper", "is_forecast")
    future = forecast.where("is_forecast").groupBy(F.lower("region").alias("_name")).agg(F.sort_array(F.collect_list(element)).alias("forecast"))
    answers = best.join(future, "_name", "full")
    none = F.array().cast(future.schema["forecast"].dataType)
    return (
        register.select("area_code", "area_name", F.lower("area_name").alias("_name"))
        .join(answers, "_name", "left")
        .select("area_code", "area_name", *(F.col(f"_s.{c}").alias(c) for c in columns), F.coalesce("forecast", none).alias("forecast"))
    )


def region_answers(scores: DataFrame, forecast: DataFrame) -> DataFrame:
    """Recovery, shock and forecast for every region that the scores or the forecast name.

    Each region gets the answers of :func:`region_recovery` and
    :func:`region_forecast` for its name: nulls without a score row, and an
    empty list without forecast rows.
    """
    names = scores.select("region").union(forecast.select("region")).where("region is not null").distinct()
    asked = names.select(F.col("region").alias("area_code"), F.col("region").alias("area_name"))
    answers = area_lookups(asked, scores, forecast)
    return answers.select(F.col("area_name").alias("region"), "recovery_score", "shock_magnitude", "forecast")

"""Backtesting: what the forecasts would have said at a past cutoff, held against the years known since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .forecast import changepoint_trends


def _actuals(series: DataFrame, key: str, value: str) -> DataFrame:
    """The largest value of each entity and year, where there is one."""
    return series.where(F.col(value).isNotNull()).groupBy(key, "year").agg(F.max(value).alias("actual"))


def forecasts_at(
    series: DataFrame, cutoff: int, periods: int = 3, key: str = "region", value: str = "total_employed"
) -> DataFrame:
    """Three forecasts of the ``periods`` years after ``cutoff``, from rows up to ``cutoff`` alone.

    Per entity and year: ``changepoint`` with its bounds ``lower`` and
    ``upper``, ``linear`` (a straight line through all rows) and ``unchanged``
    (the entity's latest value). None is rounded. Entities need values in two
    years up to the cutoff.
    """
    known = series.where(F.col("year") <= cutoff)
    latest = _actuals(known, key, value).groupBy(key).agg(
        F.count(F.lit(1)).alias("_years"), F.max_by("actual", "year").cast("double").alias("unchanged")
    )
    # Sums of whole numbers do not depend on the order of the rows, so neither does the line.
    x, y = (F.col("year") - cutoff).cast("long"), F.col(value)
    sums = {"_n": F.count(y), "_x": F.sum(x), "_y": F.sum(y), "_xx": F.sum(x * x), "_xy": F.sum(x * y)}
    slope = F.expr("try_divide(double(_n * _xy) - double(_x * _y), double(_n * _xx - _x * _x))")
    lines = known.where(y.isNotNull()).groupBy(key).agg(*(total.alias(name) for name, total in sums.items())).select(
        key, slope.alias("_slope"), ((F.col("_y") - slope * F.col("_x")) / F.col("_n")).alias("_at_cutoff")
    )
    trends = changepoint_trends(known, key, value, until=cutoff + periods).where(F.col("year") > cutoff)
    return trends.join(latest.where("_years >= 2"), key).join(lines, key).select(
        key,
        "year",
        F.col("yhat").alias("changepoint"),
        F.col("yhat_lower").alias("lower"),
        F.col("yhat_upper").alias("upper"),
        (F.col("_at_cutoff") + F.col("_slope") * (F.col("year") - cutoff)).alias("linear"),
        "unchanged",
    )


def backtest(
    series: DataFrame, cutoff: int = 2022, periods: int = 3, key: str = "region", value: str = "total_employed"
) -> DataFrame:
    """Mean absolute errors, in percent of the true value, of :func:`forecasts_at` per year after ``cutoff``.

    ``regions`` counts the entities compared: those forecast that have a value
    above 0 in the year. ``changepoint_coverage`` is the percentage of them whose
    value lies within the changepoint forecast's bounds.
    """
    later = series.where(F.col("year").between(cutoff + 1, cutoff + periods))
    pairs = forecasts_at(series, cutoff, periods, key, value).join(_actuals(later, key, value).where("actual > 0"), [key, "year"])
    error = lambda forecast: F.avg(100 * F.abs(F.col(forecast) - F.col("actual")) / F.col("actual"))
    inside = F.col("actual").between(F.col("lower"), F.col("upper"))
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("regions"),
        *(error(name).alias(f"{name}_error") for name in ("changepoint", "linear", "unchanged")),
        F.avg(F.when(inside, 100.0).otherwise(0.0)).alias("changepoint_coverage"),
    )

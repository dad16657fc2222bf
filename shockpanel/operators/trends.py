"""Regression over scores and trends: what drives recovery, and how far regions fell off their path.

Inputs are whole persons and percentages with two decimals, so all sums are
taken over integers. They are exact and do not depend on the order of rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import materialize

PREDICTORS = ("old_age_dependency_ratio", "manufacturing_share", "healthcare_share")
_WHOLE = "decimal(38,0)"


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """Exact inverse of a small matrix, or None if it has none."""
    n = len(matrix)
    rows = [list(row) + [Fraction(int(i == j)) for j in range(n)] for i, row in enumerate(matrix)]
    for i in range(n):
        pivot = next((r for r in range(i, n) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [v - rows[r][i] * w for v, w in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def recovery_drivers(scores: DataFrame, target: str = "recovery_score", predictors: tuple[str, ...] = PREDICTORS) -> DataFrame:
    """Least-squares fit of the recovery on several predictors at once.

    Returns one row per term, ``intercept`` and each predictor: ``n`` (rows
    used: those with all values finite), ``coefficient``, its classical
    ``std_error``, ``t_value`` and the fit's ``r_squared``. With too few rows
    for an error, or linearly dependent predictors, only ``n`` is given. One
    row of sums is all that reaches the driver.
    """
    columns = (*predictors, target)
    finite = [F.col(c).isNotNull() & (F.abs(F.col(c)) < float("inf")) for c in columns]
    rows = scores
    for ok in finite:
        rows = rows.where(ok)
    # Hundredths, as whole numbers; the constant is 1.
    terms = [F.lit(1).cast("decimal(18,0)")] + [F.rint(F.col(c) * 100).cast("decimal(18,0)") for c in columns]
    size = len(terms)
    sums = rows.agg(*(F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i in range(size) for j in range(i, size))).first()
    cross = lambda i, j: Fraction(int(sums[f"s{min(i, j)}_{max(i, j)}"] or 0))
    k, n = size - 1, int(cross(0, 0))
    names = ("intercept", *predictors)
    out = [(name, n, None, None, None, None) for name in names]
    inverse = _inverse([[cross(i, j) for j in range(k)] for i in range(k)]) if n > k else None
    if inverse:
        fit = [sum(inverse[i][j] * cross(j, k) for j in range(k)) for i in range(k)]
        left = cross(k, k) - sum(fit[i] * cross(i, k) for i in range(k))
        spread = cross(k, k) - cross(0, k) ** 2 / n
        r_squared = float(1 - left / spread) if spread else None
        for i, name in enumerate(names):
            unit = 100 if i == 0 else 1
            error = math.sqrt(left / (n - k) * inverse[i][i]) / unit
            value = float(fit[i] / unit)
            out[i] = (name, n, value, error, value / error if error else None, r_squared)
    shape = "term string, n long, coefficient double, std_error double, t_value double, r_squared double"
    return scores.sparkSession.createDataFrame(out, shape)


def pre_shock_trend_gap(panel: DataFrame, shock_year: int = 2020) -> DataFrame:
    """Employment since the shock against the straight line through the years before it.

    Returns ``region, year, actual, expected, gap_percent`` for the region's
    panel years from ``shock_year`` on. ``actual`` is the year's largest total.
    The line is the least-squares fit over all earlier rows with a total,
    repeats counted; regions with fewer than two such years are left out.
    ``gap_percent`` is exact, rounded to 2 decimals with halves away from zero,
    and null without an actual value or with an expected one of 0 or less.
    Exact for up to ten million rows per region.
    """
    employed = F.col("total_employed")
    yearly = panel.groupBy("region", "year").agg(
        F.count(employed).alias("_n"), F.sum(employed).alias("_sum"), F.max(employed).alias("actual")
    )
    x = F.col("year") - shock_year
    region = Window.partitionBy("region")
    before = lambda value: F.sum(F.when(x < 0, value)).over(region).cast(_WHOLE)
    sums = yearly.select(
        "region", "year", "actual", x.cast(_WHOLE).alias("x"),
        before(F.col("_n")).alias("n"), before(F.col("_n") * x).alias("sx"), before(F.col("_n") * x * x).alias("sxx"),
        before(F.col("_sum")).alias("sy"), before(F.col("_sum") * x).alias("sxy"),
    )
    whole = lambda value: value.cast(_WHOLE)
    times = lambda a, b: whole(whole(a) * whole(b))
    col: dict[str, Column] = {c: F.col(c) for c in ("n", "sx", "sxx", "sy", "sxy", "x")}
    spread = times(col["n"], col["sxx"]) - times(col["sx"], col["sx"])
    lines = sums.where("year >= %d" % shock_year).withColumn("spread", whole(spread)).where("spread > 0")
    slope = times(col["n"], col["sxy"]) - times(col["sx"], col["sy"])
    # The expected value is top / bottom.
    top = times(col["sy"], F.col("spread")) + times(slope, times(col["n"], col["x"]) - col["sx"])
    lines = lines.withColumns({"top": whole(top), "bottom": times(col["n"], F.col("spread"))})
    gap = whole(times(F.col("actual"), F.col("bottom")) - F.col("top"))
    hundredths = F.call_function("div", whole(times(F.abs(gap), F.lit(20000)) + F.col("top")), times(F.col("top"), F.lit(2)))
    return lines.select(
        "region",
        "year",
        "actual",
        (F.col("top").cast("double") / F.col("bottom").cast("double")).alias("expected"),
        F.when((F.col("top") > 0) & F.col("actual").isNotNull(), F.when(gap < 0, -hundredths).otherwise(hundredths) / F.lit(100.0)).alias("gap_percent"),
    )


def ageing_gap_by_year(panel: DataFrame, base_year: int = 2019) -> DataFrame:
    """How employment growth since ``base_year`` falls with the old-age dependency ratio, year by year.

    For every year a straight line is fitted through one point per region: its
    dependency ratio in the base year, and 100 times the logarithm of its
    employment relative to the base year. A slope of -0.5 says that regions with
    a ratio one point higher have about half a percent less employment. Returns
    ``year, regions, slope, std_error``. Employment is a year's largest total;
    regions count where it is above 0 in both years and the ratio is known.
    The slope is null if all ratios are equal, the error also below three
    regions.
    """
    yearly = panel.groupBy("region", "year").agg(F.max("total_employed").alias("employed"), F.max("old_age_dependency_ratio").alias("ratio"))
    in_base = lambda c: F.max(F.when(F.col("year") == base_year, F.col(c))).over(Window.partitionBy("region"))
    growth = yearly.where("region is not null and employed > 0").withColumns({"before": in_base("employed"), "x": in_base("ratio")})
    points = materialize(growth.where("before > 0 and x is not null").select("year", "x", (100 * F.log(F.col("employed") / F.col("before"))).alias("y")))
    lines = points.groupBy("year").agg(
        F.count(F.lit(1)).alias("regions"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).alias("slope"),
    )
    # The errors are summed around each year's line: differences of large sums would lose their digits.
    x = F.col("x") - F.col("mean_x")
    left = F.col("y") - F.col("mean_y") - F.col("slope") * x
    variance = F.sum(left * left) / (F.col("regions") - 2) / F.sum(x * x)
    return (
        points.join(lines, "year")
        .groupBy("year", "regions", "slope")
        .agg(F.when((F.col("regions") > 2) & F.col("slope").isNotNull(), F.sqrt(variance)).alias("std_error"))
        .select(F.col("year").cast("int").alias("year"), "regions", "slope", "std_error")
    )

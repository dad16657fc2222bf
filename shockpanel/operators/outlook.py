"""How an area's population ages over the next ten years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import AGE_BANDS
from .revisions import settle_cells

BAND_YEARS = 10  # the age bands between the youngest and the oldest span ten years


def dependency_outlook(rows: DataFrame, year: int = 2025) -> DataFrame:
    """Each area's old-age dependency ratio in ``year``, and as projected ten years on.

    ``rows`` are the cell rows of the age table. Everybody moves up one band in
    ten years. How many stay, arrive or die on the way is taken from the same
    step over the last ten years: a band grows as the band below it did when it
    moved up. The two oldest bands move into the oldest together. Returns
    ``area, ratio, projected_ratio``, in percent and not rounded; null where a
    number is missing or undecided, or a divisor is 0.
    """
    now, before = str(year), str(year - BAND_YEARS)
    cells = settle_cells(rows.where(F.col("year").isin(now, before) & F.col("category").isin(list(AGE_BANDS))))
    number = lambda at, band: F.max(F.when((F.col("year") == at) & (F.col("category") == band), F.col("number")))
    wide = cells.groupBy("area").agg(
        F.max(F.col("year") == now).alias("present"),
        *(number(now, band).alias(f"now_{i}") for i, band in enumerate(AGE_BANDS)),
        *(number(before, band).alias(f"before_{i}") for i, band in enumerate(AGE_BANDS)),
    )
    last = len(AGE_BANDS) - 1
    present = [F.col(f"now_{i}") for i in range(last + 1)]
    past = [F.col(f"before_{i}") for i in range(last + 1)]
    # Dividing first keeps a band exactly as it is where nothing changed.
    moved = [present[i] * F.try_divide(present[i - 1], past[i - 1]) for i in range(1, last)]
    oldest = present[last] * F.try_divide(present[last - 1] + present[last], past[last - 1] + past[last])
    percent = lambda old, working: 100 * F.try_divide(old, sum(working[1:], working[0]))
    return wide.where("present").select(
        "area", percent(present[last], present[1:last]).alias("ratio"), percent(oldest, moved).alias("projected_ratio")
    )

"""What each past refresh changed in the published scores, from the export files alone.

A refresh covers all files that landed before it, so what it publishes only
ever gains rows. The scores need, per region and milestone year, the largest
total so far, and from which refresh on the year has rows of all three kinds.
Both are running values over small per-refresh aggregates: every file is read
once, however many refreshes it is part of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact_percent, region_name, to_persons
from ..sources.exports import read_export_listing
from ..sources.raw import KINDS
from .scores import DEFAULT_MILESTONES


def covering_refresh(landed: Column, hour: int = 6) -> Column:
    """The date of the first monthly refresh, on the first at ``hour``, that is not before ``landed``."""
    start = F.date_trunc("month", landed)
    in_time = landed <= start + F.make_dt_interval(F.lit(0), F.lit(hour))
    return F.when(in_time, F.to_date(start)).otherwise(F.add_months(F.to_date(start), 1))


def _panel_cells(files: DataFrame) -> DataFrame:
    """``region, year, refresh_date, employed`` for every refresh that adds to a panel cell, once the cell exists.

    A cell exists when it has rows of all three kinds; ``employed`` is the
    largest total so far.
    """
    landed = files.select("path", "content", covering_refresh(F.col("modified")).alias("refresh_date"))
    rows = read_export_listing(landed, keep=("refresh_date",)).select(
        "refresh_date", "kind", F.col("year").cast("int").alias("year"), region_name("area").alias("region"), to_persons("number").alias("persons")
    )
    added = rows.where("region is not null").groupBy("region", "year", "refresh_date").agg(
        F.max(F.when(F.col("kind") == "total", F.col("persons"))).alias("employed"),
        *(F.max(F.col("kind") == kind.kind).alias(kind.kind) for kind in KINDS),
    )
    so_far = Window.partitionBy("region", "year").orderBy("refresh_date")
    exists = [F.max(kind.kind).over(so_far) for kind in KINDS]
    return added.select(
        "region", "year", "refresh_date", F.max("employed").over(so_far).alias("employed"), (exists[0] & exists[1] & exists[2]).alias("_exists")
    ).where("_exists").drop("_exists")


def score_changes(files: DataFrame, milestones: tuple[int, int, int] = DEFAULT_MILESTONES) -> DataFrame:
    """Scores that each monthly refresh added or changed.

    ``files`` is a listing of export files (``path, content, modified``). One row
    per refresh and region whose scores are ``new`` or ``changed`` since the
    refresh before, with the scores before the change. A region's latest row
    holds the scores that all files together give.
    """
    so_far = Window.partitionBy("region").orderBy("refresh_date")
    at = lambda year: F.max(F.when(F.col("year") == year, F.col("employed")))
    base, shock, recovery = (f"_{year}" for year in milestones)
    # Largest totals only grow, so the greatest so far is the latest.
    states = _panel_cells(files).groupBy("region", "refresh_date").agg(*(at(year).alias(f"_{year}") for year in milestones)).select(
        "region", "refresh_date", *(F.max(c).over(so_far).alias(c) for c in (base, shock, recovery))
    )
    scores = {
        "shock_magnitude": exact_percent(F.col(shock) - F.col(base), base),
        "recovery_score": exact_percent(F.col(recovery) - F.col(base), base),
    }
    scored = states.select("region", "refresh_date", *(score.alias(name) for name, score in scores.items())).select(
        "*", *(F.lag(name).over(so_far).alias(f"previous_{name}") for name in scores), F.row_number().over(so_far).alias("_n")
    )
    same = [F.col(name).eqNullSafe(F.col(f"previous_{name}")) for name in scores]
    return scored.where((F.col("_n") == 1) | ~(same[0] & same[1])).select(
        "refresh_date",
        "region",
        F.when(F.col("_n") == 1, "new").otherwise("changed").alias("change"),
        *scores,
        *(f"previous_{name}" for name in scores),
    )

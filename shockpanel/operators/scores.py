"""Shock and recovery scores per region, under both definitions.

``recovery_scores`` is the scheduled definition: one aggregation per region
that pivots the milestone years with conditional ``max`` and averages the
covariates over all years, exactly. ``rebound_scores`` is the analysis
notebook's definition: it joins the three milestone snapshots on the region,
so repeated panel rows multiply, measures the rebound from the shock year and
takes covariates from the base year, in double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import binary_percent, exact_mean_2dp, exact_percent

DEFAULT_MILESTONES = (2019, 2020, 2023)
COVARIATES = ["old_age_dependency_ratio", "manufacturing_share", "healthcare_share"]


def _names(milestones: tuple[int, int, int]) -> tuple[str, str, str]:
    return tuple(f"employed_{y}" for y in milestones)


def recovery_scores(panel: DataFrame, milestones: tuple[int, int, int] = DEFAULT_MILESTONES) -> DataFrame:
    """One row per region: milestone employment, mean covariates, shock and recovery.

    Employment at a milestone is the largest ``total_employed`` of the
    region's rows in that year (null if none). Covariates are exact means of
    the rounded panel values over all rows, rounded again. Shock is the change
    from the base to the shock year, recovery from the base to the recovery
    year, both in percent of the base, exact and rounded to 2 decimals. A
    region missing a milestone keeps its row with nulls.
    """
    base, shock, recovery = milestones
    n_base, n_shock, n_recovery = _names(milestones)
    scored = panel.groupBy("region").agg(
        F.max(F.when(F.col("year") == base, F.col("total_employed"))).alias(n_base),
        F.max(F.when(F.col("year") == shock, F.col("total_employed"))).alias(n_shock),
        F.max(F.when(F.col("year") == recovery, F.col("total_employed"))).alias(n_recovery),
        *(exact_mean_2dp(c).alias(c) for c in COVARIATES),
    )
    return scored.select(
        "region",
        n_base,
        n_shock,
        n_recovery,
        *COVARIATES,
        exact_percent(F.col(n_shock) - F.col(n_base), n_base).alias("shock_magnitude"),
        exact_percent(F.col(n_recovery) - F.col(n_base), n_base).alias("recovery_score"),
    )


def rebound_scores(panel: DataFrame, milestones: tuple[int, int, int] = DEFAULT_MILESTONES) -> DataFrame:
    """The notebook's scores: one row per combination of milestone rows.

    A region needs panel rows in all three milestone years. Shock is
    ``(shock - base) / base * 100``; recovery is ``(recovery - shock) / base
    * 100``; both in doubles and rounded with ``rint``. Covariates are those
    of the base-year row.
    """
    base, shock, recovery = milestones
    n_base, n_shock, n_recovery = _names(milestones)
    year = F.col("year")
    s_base = panel.where(year == base).select(
        "region", F.col("total_employed").alias(n_base), *COVARIATES
    )
    s_shock = panel.where(year == shock).select("region", F.col("total_employed").alias(n_shock))
    s_recovery = panel.where(year == recovery).select("region", F.col("total_employed").alias(n_recovery))
    joined = s_base.join(s_shock, "region", "inner").join(s_recovery, "region", "inner")
    return joined.select(
        "region",
        n_base,
        n_shock,
        n_recovery,
        *COVARIATES,
        binary_percent(F.col(n_shock) - F.col(n_base), n_base).alias("shock_magnitude"),
        binary_percent(F.col(n_recovery) - F.col(n_shock), n_base).alias("recovery_score"),
    )

"""Cross-sectional analysis over the panel and the scores.

Cohorts, medians, trend fits and comparisons of the two scoring paths. All of
these aggregate to one row per region, per predictor or per year; the only
lists built are bounded by the number of panel years (trajectories) or by
the cohort size ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact_percent, sign_class
from .common import attach_one_row, unpivot_values
from .panel import KEYS, VALUE_COLUMNS
from .ranking import exact_quantiles, quantiles_of, rank_by, value_places
from .relational import bottom_k, top_k

PREDICTORS = ["old_age_dependency_ratio", "manufacturing_share", "healthcare_share"]
PROFILE_COLUMNS = [
    "total_employed",
    "manufacturing_employed",
    "healthcare_employed",
    "manufacturing_share",
    "healthcare_share",
    "pop_under_15",
    "pop_working_age",
    "pop_over_65",
    "old_age_dependency_ratio",
]


def share_medians(panel: DataFrame, year: int = 2019) -> DataFrame:
    """Exact medians of both sector shares over one year's rows; always one row."""
    rows = panel.where(F.col("year") == F.lit(year))
    long = unpivot_values(rows, ["manufacturing_share", "healthcare_share"])
    medians = exact_quantiles(long, "column", "value", {"median": 0.5})
    return medians.agg(
        F.max(F.when(F.col("column") == "manufacturing_share", F.col("median"))).alias("manufacturing_median"),
        F.max(F.when(F.col("column") == "healthcare_share", F.col("median"))).alias("healthcare_median"),
    )


def approx_share_medians(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-year approximate medians of both shares from a mergeable sketch.

    ``percentile_approx`` keeps a fixed-size summary per group and merges
    partial summaries, so memory does not grow with the data. Its rank error
    is at most ``n / accuracy``.
    """
    return panel.groupBy("year").agg(
        F.percentile_approx("manufacturing_share", 0.5, accuracy).alias("manufacturing_median"),
        F.percentile_approx("healthcare_share", 0.5, accuracy).alias("healthcare_median"),
    )


def panel_value_bounds(panel: DataFrame) -> DataFrame:
    """Per region: year span and extremes of employment and dependency ratio."""
    return panel.groupBy("region").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("total_employed").alias("min_employed"),
        F.max("total_employed").alias("max_employed"),
        F.min("old_age_dependency_ratio").alias("min_ratio"),
        F.max("old_age_dependency_ratio").alias("max_ratio"),
    )


def profile_columns(panel: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each column.

    Everything is computed from the distinct values and their row counts.
    """
    columns = columns or PROFILE_COLUMNS
    long = unpivot_values(panel, columns).where(F.col("value").isNotNull())
    places = value_places(long, ["column", "value"], [F.col("column"), F.col("value")])
    moments = places.groupBy("column").agg(
        F.sum("rows").alias("count"),
        (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # One row per profiled column.
    apart = places.join(F.broadcast(moments.select("column", "mean")), "column").groupBy("column").agg(
        F.sqrt(F.sum(F.col("rows") * F.pow(F.col("value") - F.col("mean"), 2)) / F.nullif(F.sum("rows") - 1, F.lit(0))).alias("stddev")
    )
    quartiles = quantiles_of(places, "column", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    stats = moments.join(apart, "column").join(quartiles, "column")
    names = panel.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(stats, "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
        F.col("min").cast("double").alias("min"),
        "q25",
        "median",
        "q75",
        F.col("max").cast("double").alias("max"),
    )


def region_trajectories(panel: DataFrame) -> DataFrame:
    """Per region, the year-ordered list of (year, employment, dependency ratio).

    A list holds one element per panel row of the region, so its length is
    bounded by the number of panel years times the repeats of a key.
    """
    point = F.struct("year", "total_employed", "old_age_dependency_ratio")
    return panel.groupBy("region").agg(F.sort_array(F.collect_list(point)).alias("points"))


def sector_composition(panel: DataFrame, year: int = 2019) -> DataFrame:
    """One year's rows ranked by manufacturing share, highest first."""
    rows = panel.where(F.col("year") == F.lit(year)).select("region", "manufacturing_share", "healthcare_share")
    order = [
        F.col("manufacturing_share").desc_nulls_last(),
        F.col("region").asc(),
        F.col("healthcare_share").desc_nulls_last(),
    ]
    return rank_by(rows, order)


def _cohort_order() -> list[Column]:
    return [
        F.col("manufacturing_share").desc_nulls_last(),
        F.col("region").asc(),
        F.col("recovery_score").asc_nulls_last(),
    ]


def _reverse_cohort_order() -> list[Column]:
    return [
        F.col("manufacturing_share").asc_nulls_first(),
        F.col("region").desc(),
        F.col("recovery_score").desc_nulls_first(),
    ]


def top_by_share(scores: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` scored rows by manufacturing share (a top-k report)."""
    cols = ["region", "manufacturing_share", "recovery_score"]
    return top_k(scores.select(*cols), _cohort_order(), k)


def bottom_by_share(scores: DataFrame, k: int = 3) -> DataFrame:
    """The last ``k`` rows of the same order, ranked by position in the whole order."""
    cols = ["region", "manufacturing_share", "recovery_score"]
    return bottom_k(scores.select(*cols), _cohort_order(), _reverse_cohort_order(), k)


def score_sign_classes(scores: DataFrame) -> DataFrame:
    """Gain or loss labels for shock and recovery, as the bar charts colour them."""
    return scores.select(
        "region",
        "shock_magnitude",
        "recovery_score",
        sign_class("shock_magnitude", zero_is="gain").alias("shock_class"),
        sign_class("recovery_score", zero_is="loss").alias("recovery_class"),
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _fit_rows(scores: DataFrame) -> DataFrame:
    """``(predictor, x, y)`` with both finite and non-null."""
    long = unpivot_values(scores, PREDICTORS, keep=["recovery_score"]).select(
        F.col("column").alias("predictor"), F.col("value").alias("x"), F.col("recovery_score").cast("double").alias("y")
    )
    return long.where(_finite(F.col("x")) & _finite(F.col("y")))


def recovery_trend_fits(scores: DataFrame) -> DataFrame:
    """Least-squares lines of recovery on each covariate: n, slope, intercept."""
    fits = _fit_rows(scores).groupBy("predictor").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.min("x").alias("_lo"),
        F.max("x").alias("_hi"),
    )
    names = scores.sparkSession.createDataFrame([(p,) for p in PREDICTORS], "predictor string")
    keep_slope = (F.col("n") >= 2) & (F.col("_hi") > F.col("_lo"))
    return names.join(fits, "predictor", "left").select(
        "predictor",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(keep_slope, F.col("slope")).alias("slope"),
        F.when(keep_slope, F.col("intercept")).alias("intercept"),
        "_lo",
        "_hi",
    )


def trend_line_points(scores: DataFrame, points: int = 100) -> DataFrame:
    """Each fitted line evaluated at ``points`` evenly spaced x, ends included."""
    fits = recovery_trend_fits(scores).where(F.col("slope").isNotNull())
    steps = fits.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    return steps.select("predictor", F.col("i").cast("int"), x.alias("x")).join(
        fits.select("predictor", "slope", "intercept"), "predictor"
    ).select("predictor", "i", "x", (F.col("slope") * F.col("x") + F.col("intercept")).alias("y"))


def median_split(scores: DataFrame, panel: DataFrame, year: int = 2019) -> DataFrame:
    """Label each scored row by whether its shares lie strictly above the year's medians."""
    medians = share_medians(panel, year)
    with_medians = attach_one_row(scores, medians)
    m_heavy = F.coalesce(F.col("manufacturing_share") > F.col("manufacturing_median"), F.lit(False))
    h_heavy = F.coalesce(F.col("healthcare_share") > F.col("healthcare_median"), F.lit(False))
    profile = (
        F.when(m_heavy & h_heavy, "both")
        .when(m_heavy, "manufacturing-heavy")
        .when(h_heavy, "healthcare-heavy")
        .otherwise("neither")
    )
    return with_medians.select(
        "region", "manufacturing_share", "healthcare_share", "recovery_score", profile.alias("profile")
    )


def _cohort_summary(cohort: DataFrame, prefix: str) -> DataFrame:
    return cohort.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "region"))), lambda s: s["region"]).alias(
            f"{prefix}_regions"
        ),
        F.avg("recovery_score").alias(f"{prefix}_mean"),
    )


def cohort_contrast(scores: DataFrame, k: int = 3) -> DataFrame:
    """Mean recovery of the top and bottom ``k`` by manufacturing share, and the gap."""
    top = _cohort_summary(top_by_share(scores, k), "top")
    bottom = _cohort_summary(bottom_by_share(scores, k), "bottom")
    both = attach_one_row(top, bottom)
    return both.select(
        "top_regions",
        "bottom_regions",
        "top_mean",
        "bottom_mean",
        (F.col("bottom_mean") - F.col("top_mean")).alias("gap"),
    )


def exclusion_sensitivity(scores: DataFrame, k: int = 3, excluded: str = "Velmora") -> DataFrame:
    """The cohort gap after dropping ``excluded`` from the bottom cohort, unrefilled."""
    bottom = bottom_by_share(scores, k)
    left = bottom.where(~F.coalesce(F.col("region") == F.lit(excluded), F.lit(False))).agg(
        F.count(F.lit(1)).cast("int").alias("bottom_size"),
        F.avg("recovery_score").alias("bottom_mean_without"),
    )
    contrast = cohort_contrast(scores, k)
    return attach_one_row(left, contrast).select(
        F.lit(excluded).alias("excluded"),
        "bottom_size",
        "bottom_mean_without",
        (F.col("bottom_mean_without") - F.col("top_mean")).alias("gap_without"),
        "gap",
    )


def national_series(panel: DataFrame) -> DataFrame:
    """One row per year summed over all regions, with national shares and ratio."""
    sums = panel.groupBy("year").agg(
        F.countDistinct("region").alias("regions"),
        *(
            F.sum(c).alias(c)
            for c in ["total_employed", "manufacturing_employed", "healthcare_employed", "pop_working_age", "pop_over_65"]
        ),
    )
    return sums.select(
        "year",
        F.col("regions").cast("long"),
        "total_employed",
        "manufacturing_employed",
        "healthcare_employed",
        "pop_working_age",
        "pop_over_65",
        exact_percent("manufacturing_employed", "total_employed").alias("manufacturing_share"),
        exact_percent("healthcare_employed", "total_employed").alias("healthcare_share"),
        exact_percent("pop_over_65", "pop_working_age").alias("old_age_dependency_ratio"),
    )


def _single_rows(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys with exactly one row, with that row's values (nulls and NaN kept)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), *(F.first(c, ignorenulls=False).alias(c) for c in columns))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def compare_panel_paths(sql_panel: DataFrame, legacy: DataFrame) -> DataFrame:
    """Cells where the scheduled and legacy panels disagree, for singly present keys."""
    a = unpivot_values(_single_rows(sql_panel, KEYS, VALUE_COLUMNS), VALUE_COLUMNS, KEYS).withColumnRenamed(
        "value", "sql_value"
    )
    b = unpivot_values(_single_rows(legacy, KEYS, VALUE_COLUMNS), VALUE_COLUMNS, KEYS).withColumnRenamed(
        "value", "legacy_value"
    )
    both = a.join(b, [*KEYS, "column"], "inner")
    return both.where(~F.col("sql_value").eqNullSafe(F.col("legacy_value"))).select(
        "year", "region", "column", "sql_value", "legacy_value"
    )


def compare_rule_panels(both: DataFrame) -> DataFrame:
    """:func:`compare_panel_paths` over the two-rule panel in a single aggregation.

    ``both`` is :func:`shockpanel.operators.panel.build_panel_both_rules`.
    Its rows are grouped per ``(year, region)``, counting each rule's rows and
    taking each rule's values, so the two-rule panel is computed once and never
    joined with itself. Values are unpivoted only after that shuffle.
    """
    sides = {"sql": F.col("rule") == "scheduled", "legacy": F.col("rule") == "legacy"}
    counts = [F.count_if(of).alias(f"_n_{side}") for side, of in sides.items()]
    values = [F.max(F.when(of, F.col(c).cast("double"))).alias(f"_{side}_{c}") for side, of in sides.items() for c in VALUE_COLUMNS]
    single = both.groupBy(*KEYS).agg(*counts, *values).where("_n_sql = 1 and _n_legacy = 1")
    pair = lambda c: F.struct(F.lit(c).alias("column"), *(F.col(f"_{side}_{c}").alias(f"{side}_value") for side in sides))
    cells = single.select(*KEYS, F.inline(F.array(*map(pair, VALUE_COLUMNS))))
    return cells.where(~F.col("sql_value").eqNullSafe(F.col("legacy_value")))


def tie_rank(df: DataFrame, score: str, rank_col: str) -> DataFrame:
    """Rank rows by ``score`` descending: 1 plus the rows with a strictly greater score.

    Nulls rank after every non-null score and share one rank. Only the distinct
    scores are sorted; a score's rank is one more than the rows before it.
    """
    places = value_places(df.select(F.col(score).alias("_score")), ["_score"], [F.col("_score").desc_nulls_last()])
    ranks = places.select("_score", (F.col("before") + 1).alias(rank_col))
    return df.join(ranks, df[score].eqNullSafe(ranks["_score"])).drop("_score")


def compare_score_paths(sql_scores: DataFrame, rebound: DataFrame) -> DataFrame:
    """The two recovery definitions side by side per region, with each path's rank."""
    s = _single_rows(sql_scores, ["region"], ["shock_magnitude", "recovery_score"]).withColumnRenamed(
        "recovery_score", "sql_recovery"
    )
    r = _single_rows(rebound, ["region"], ["recovery_score"]).withColumnRenamed("recovery_score", "legacy_recovery")
    both = s.join(r, "region", "inner").withColumn(
        "difference", F.col("legacy_recovery") - F.col("sql_recovery")
    )
    ranked = tie_rank(tie_rank(both, "sql_recovery", "sql_rank"), "legacy_recovery", "legacy_rank")
    return ranked.select(
        "region",
        "shock_magnitude",
        "sql_recovery",
        "legacy_recovery",
        "difference",
        F.col("sql_rank").cast("int"),
        F.col("legacy_rank").cast("int"),
    )


def _yearly_employment(panel: DataFrame) -> DataFrame:
    """``(region, year, employed)``: the largest total of each region's year, as at milestones."""
    return panel.groupBy("region", "year").agg(F.max("total_employed").alias("employed"))


def employment_index(panel: DataFrame, base_year: int = 2019) -> DataFrame:
    """Employment of every panel year as an index of the base year (base = 100).

    Exact and rounded to 2 decimals, halves away from zero; null when the
    region has no base-year employment or it is 0. The base is attached with
    a window partitioned by region, on the partitioning the yearly
    aggregation already produced, so there is a single shuffle.
    """
    yearly = _yearly_employment(panel)
    by_region = Window.partitionBy("region")
    base = F.max(F.when(F.col("year") == base_year, F.col("employed"))).over(by_region)
    return yearly.select(
        "region", "year", "employed", exact_percent("employed", base).alias("employment_index")
    )


def recovery_year(panel: DataFrame, base_year: int = 2019, shock_year: int = 2020) -> DataFrame:
    """Per region: the first year after the shock year with employment back at the base level.

    ``recovery_year`` is null when employment never returns to the base-year
    level in the panel, or the base year is missing; ``years_to_recover`` is
    its distance from the shock year.
    """
    yearly = _yearly_employment(panel)
    by_region = Window.partitionBy("region")
    with_base = yearly.withColumn(
        "_base", F.max(F.when(F.col("year") == base_year, F.col("employed"))).over(by_region)
    )
    back = (F.col("year") > shock_year) & (F.col("employed") >= F.col("_base"))
    out = with_base.groupBy("region").agg(
        F.max("_base").alias(f"employed_{base_year}"),
        F.min(F.when(back, F.col("year"))).alias("recovery_year"),
    )
    return out.select(
        "region",
        f"employed_{base_year}",
        F.col("recovery_year").cast("int"),
        (F.col("recovery_year") - F.lit(shock_year)).cast("int").alias("years_to_recover"),
    )


def dependency_quartile_recovery(scores: DataFrame) -> DataFrame:
    """Mean shock and recovery per quartile of the old-age dependency ratio.

    Quartile boundaries are the exact interpolated 25%, 50% and 75% points
    of the scored regions' ratios; a ratio equal to a boundary belongs to the
    lower quartile. Regions without a ratio are left out.
    """
    rows = scores.where(F.col("old_age_dependency_ratio").isNotNull())
    long = rows.select(F.lit("ratio").alias("column"), F.col("old_age_dependency_ratio").alias("value"))
    bounds = exact_quantiles(long, "column", "value", {"_q1": 0.25, "_q2": 0.5, "_q3": 0.75}).drop("column")
    ratio = F.col("old_age_dependency_ratio")
    quartile = (
        F.when(ratio <= F.col("_q1"), 1).when(ratio <= F.col("_q2"), 2).when(ratio <= F.col("_q3"), 3).otherwise(4)
    )
    tagged = attach_one_row(rows, bounds).withColumn("quartile", quartile.cast("int"))
    return tagged.groupBy("quartile").agg(
        F.count(F.lit(1)).alias("regions"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
        F.avg("shock_magnitude").alias("mean_shock"),
        F.avg("recovery_score").alias("mean_recovery"),
    )


def sector_shift_share(sectors: DataFrame, base_year: int = 2019, end_year: int = 2023) -> DataFrame:
    """Split each region's employment change into national growth, sector mix and local performance.

    ``sectors`` has one row per year and region with a column per sector class.
    A class of a region counts if both years have a sum for it. Returns
    ``region, employed_base, employed_end, national_effect, mix_effect,
    local_effect``; the effects add up to the change. There are no rows if
    nobody was employed in the base year.
    """
    cells = [F.struct(F.lit(c).alias("sector"), F.col(c).alias("persons")) for c in ("manufacturing", "healthcare", "other")]
    rows = sectors.where(F.col("year").isin(base_year, end_year)).select("year", "region", F.inline(F.array(*cells)))
    in_year = lambda year: F.sum(F.when(F.col("year") == year, F.col("persons")))
    pairs = rows.groupBy("region", "sector").agg(in_year(base_year).alias("base"), in_year(end_year).alias("end"))
    pairs = pairs.where("base is not null and end is not null")

    by_class = pairs.groupBy("sector").agg(F.sum("base").alias("class_base"), F.sum("end").alias("class_end"))
    total = by_class.agg(F.sum("class_base").alias("all_base"), F.sum("class_end").alias("all_end")).where("all_base != 0")
    national = F.col("all_end") / F.col("all_base") - 1
    of_class = F.when(F.col("class_base") != 0, F.col("class_end") / F.nullif("class_base", F.lit(0)) - 1).otherwise(national)
    growth = attach_one_row(by_class, total).select("sector", national.alias("national"), of_class.alias("of_class"))
    # One row per sector class.
    return pairs.join(F.broadcast(growth), "sector").groupBy("region").agg(
        F.sum("base").alias("employed_base"),
        F.sum("end").alias("employed_end"),
        F.sum(F.col("base") * F.col("national")).alias("national_effect"),
        F.sum(F.col("base") * (F.col("of_class") - F.col("national"))).alias("mix_effect"),
        F.sum(F.col("end") - F.col("base") * (1 + F.col("of_class"))).alias("local_effect"),
    )

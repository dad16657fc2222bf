"""End-to-end jobs: each reads the input tables of a folder and returns a DataFrame.

A job composes the operators into one lazy plan. Jobs that publish tables
write them through a :class:`~shockpanel.sources.tables.TableStore` (by
default under the session's warehouse directory) and return the stored rows,
so later steps read the written table instead of recomputing it.

``folder`` holds one Parquet table per name (``<folder>/<name>.parquet``):
the three raw tables, ``area_register`` and ``export_files``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    analysis,
    audit,
    backtest,
    cleaning,
    districts,
    forecast,
    lookups,
    outlook,
    peers,
    quality,
    refreshes,
    revisions,
    staging,
    trends,
)
from ..operators.panel import build_panel, build_panel_both_rules, join_panel, legacy_panel, period_snapshot
from ..operators.ranking import materialize
from ..operators.scores import DEFAULT_MILESTONES, rebound_scores, recovery_scores
from ..sources.exports import validate_export_files
from ..sources.raw import AGE, KINDS, read_raw_tables, read_table, table_path
from ..sources.tables import TableStore

PANEL_TABLE = "transformed_labour"
SCORES_TABLE = "recovery_scores"
FORECAST_TABLE = "model_output"
SETTLED_TABLE = "settled_cells"
UNDECIDED_TABLE = "undecided_rows"
CLEAN_CELLS_TABLE = "clean_cells"
CLEAN_SCORES_TABLE = "clean_area_scores"
REJECTED_TABLE = "rejected_rows"
STAGING_VIEWS = ("stg_total_employment", "stg_sector_employment", "stg_age_demographics")


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark)


def panel_of(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled panel of a folder's raw tables, as a lazy plan."""
    return build_panel(read_raw_tables(spark, folder))


def milestone_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel rows of the milestone years, computed once and checkpointed.

    The year filter reaches the raw scans, so only milestone years are read;
    the checkpoint lets the three milestone snapshots share one computation
    instead of each re-reading the raw tables.
    """
    return materialize(panel_of(spark, folder).where(F.col("year").isin(list(DEFAULT_MILESTONES))))


def rebound_of(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook scores of a folder's raw tables."""
    return rebound_scores(milestone_panel(spark, folder))


# Staging and the panel -------------------------------------------------------


def stage_totals(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_totals(read_raw_tables(spark, folder).total)


def stage_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_sectors(read_raw_tables(spark, folder).sector)


def stage_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_demographics(read_raw_tables(spark, folder).age)


def population_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return staging.population_by_bucket(read_raw_tables(spark, folder).age)


def sector_pivot_observed(spark: SparkSession, folder: str) -> DataFrame:
    return staging.sector_pivot_observed(read_raw_tables(spark, folder).sector)


def publish_panel(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Stage, expose the staging results as views, and replace the panel table."""
    store = _store(spark, store)
    raw = read_raw_tables(spark, folder)
    staged = (staging.stage_totals(raw.total), staging.stage_sectors(raw.sector), staging.stage_demographics(raw.age))
    for name, df in zip(STAGING_VIEWS, staged):
        store.expose(name, df)
    return store.replace(PANEL_TABLE, join_panel(*staged))


def publish_scores(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Replace the panel, then score it and replace the scores table."""
    store = _store(spark, store)
    panel = publish_panel(spark, folder, store)
    return store.replace(SCORES_TABLE, recovery_scores(panel))


def legacy_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return legacy_panel(read_raw_tables(spark, folder))


def legacy_transform_run(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The legacy path end to end: it replaces both published tables."""
    store = _store(spark, store)
    panel = store.replace(PANEL_TABLE, legacy_panel(read_raw_tables(spark, folder)))
    return store.replace(SCORES_TABLE, rebound_scores(panel))


def rebound_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return rebound_of(spark, folder)


def period_snapshot_job(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    return period_snapshot(panel_of(spark, folder), year)


# Analysis ----------------------------------------------------------------------


def sector_share_medians(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    return analysis.share_medians(panel_of(spark, folder), year)


def approx_share_medians(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_share_medians(panel_of(spark, folder))


def panel_value_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.panel_value_bounds(panel_of(spark, folder))


def profile_panel_columns(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.profile_columns(panel_of(spark, folder))


def region_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.region_trajectories(panel_of(spark, folder))


def sector_composition(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    return analysis.sector_composition(panel_of(spark, folder), year)


def top_manufacturing_regions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return analysis.top_by_share(rebound_of(spark, folder), k)


def bottom_manufacturing_regions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return analysis.bottom_by_share(rebound_of(spark, folder), k)


def score_sign_classes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.score_sign_classes(rebound_of(spark, folder))


def recovery_trend_fits(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.recovery_trend_fits(rebound_of(spark, folder)).drop("_lo", "_hi")


def trend_line_points(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trend_line_points(rebound_of(spark, folder))


def median_split(spark: SparkSession, folder: str) -> DataFrame:
    panel = milestone_panel(spark, folder)
    return analysis.median_split(rebound_scores(panel), panel, DEFAULT_MILESTONES[0])


def cohort_contrast(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return analysis.cohort_contrast(rebound_of(spark, folder), k)


def exclusion_sensitivity(spark: SparkSession, folder: str, k: int = 3, excluded: str = "Velmora") -> DataFrame:
    return analysis.exclusion_sensitivity(rebound_of(spark, folder), k, excluded)


def national_series(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.national_series(panel_of(spark, folder))


def compare_panel_paths(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.compare_rule_panels(build_panel_both_rules(read_raw_tables(spark, folder)))


def compare_score_paths(spark: SparkSession, folder: str) -> DataFrame:
    panel = materialize(panel_of(spark, folder))
    return analysis.compare_score_paths(recovery_scores(panel), rebound_scores(panel))


def employment_index(spark: SparkSession, folder: str, base_year: int = 2019) -> DataFrame:
    return analysis.employment_index(panel_of(spark, folder), base_year)


def recovery_year(spark: SparkSession, folder: str, base_year: int = 2019, shock_year: int = 2020) -> DataFrame:
    return analysis.recovery_year(panel_of(spark, folder), base_year, shock_year)


def dependency_quartile_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.dependency_quartile_recovery(recovery_scores(panel_of(spark, folder)))


def sector_shift_share(spark: SparkSession, folder: str, base_year: int = 2019, end_year: int = 2023) -> DataFrame:
    return analysis.sector_shift_share(sector_pivot_observed(spark, folder), base_year, end_year)


def capital_district_scores(spark: SparkSession, folder: str, capital: str = "Velmora", own_code: str = "QZ00CAP") -> DataFrame:
    return districts.district_scores(read_raw_tables(spark, folder), capital, own_code)


def recovery_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.recovery_drivers(rebound_of(spark, folder))


def pre_shock_trend_gap(spark: SparkSession, folder: str, shock_year: int = 2020) -> DataFrame:
    return trends.pre_shock_trend_gap(panel_of(spark, folder), shock_year)


def ageing_gap_by_year(spark: SparkSession, folder: str, base_year: int = 2019) -> DataFrame:
    return trends.ageing_gap_by_year(panel_of(spark, folder), base_year)


def peer_recovery(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return peers.peer_recovery(recovery_scores(panel_of(spark, folder)), k)


def dependency_outlook(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    return outlook.dependency_outlook(revisions.cell_rows(read_raw_tables(spark, folder), kinds=(AGE,)), year)


def clean_area_scores(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Score every registered area from settled cells, and write down which rows were left out.

    Writes the scores, and to a table of their own the rows whose label no
    registered area has and those of undecided cells.
    """
    store = _store(spark, store)
    register = read_table(spark, folder, "area_register")
    rows = cleaning.registered_rows(read_raw_tables(spark, folder), register)
    known = rows.where("area is not null")
    cells = store.replace(CLEAN_CELLS_TABLE, revisions.settle_cells(known), partition_by=["source"])
    store.replace(REJECTED_TABLE, rows.where("area is null").unionByName(revisions.undecided_rows(known, cells)))
    scores = recovery_scores(build_panel(cleaning.settled_tables(cells, register)))
    return store.replace(CLEAN_SCORES_TABLE, cleaning.named_scores(scores, register))


# Audits of the raw input --------------------------------------------------------


def drop_metadata_rows(spark: SparkSession, folder: str, first: int = 2013, last: int = 2025) -> DataFrame:
    return audit.drop_metadata_rows(read_raw_tables(spark, folder), first, last)


def raw_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.raw_input_audit(read_raw_tables(spark, folder))


def conflicting_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.conflicting_raw_rows(read_raw_tables(spark, folder))


def settle_raw_revisions(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Write one settled number per raw cell, and the rows of undecided cells to a table of their own."""
    store = _store(spark, store)
    rows = revisions.cell_rows(read_raw_tables(spark, folder))
    settled = store.replace(SETTLED_TABLE, revisions.settle_cells(rows))
    store.replace(UNDECIDED_TABLE, revisions.undecided_rows(rows, settled))
    return settled


def region_label_map(spark: SparkSession, folder: str) -> DataFrame:
    return audit.region_label_map(read_raw_tables(spark, folder))


def resolve_area_labels(spark: SparkSession, folder: str) -> DataFrame:
    return audit.resolve_area_labels(read_raw_tables(spark, folder), read_table(spark, folder, "area_register"))


def sector_label_classes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.sector_label_classes(read_raw_tables(spark, folder).sector)


def age_band_classes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.age_band_classes(read_raw_tables(spark, folder).age)


def unknown_regions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unknown_regions(read_raw_tables(spark, folder), read_table(spark, folder, "area_register"))


def approx_region_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit.approx_region_count(read_raw_tables(spark, folder))


def missing_years(spark: SparkSession, folder: str, first: int = 2013, last: int = 2025) -> DataFrame:
    return audit.missing_years(panel_of(spark, folder), first, last)


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    return validate_export_files(read_table(spark, folder, "export_files"))


def refresh_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which scores each monthly refresh over the folder's export files added or changed."""
    return refreshes.score_changes(read_table(spark, folder, "export_files"))


# Quality ---------------------------------------------------------------------------


def panel_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.panel_quality_checks(panel_of(spark, folder), read_table(spark, folder, "area_register"))


def mart_schema_tests(spark: SparkSession, folder: str) -> DataFrame:
    panel = panel_of(spark, folder)
    return quality.mart_schema_tests(panel, recovery_scores(panel))


# Forecasts and lookups ----------------------------------------------------------------


def forecast_calendar(spark: SparkSession, folder: str, periods: int = 3) -> DataFrame:
    return forecast.forecast_calendar(panel_of(spark, folder), "region", periods)


def forecast_linear(spark: SparkSession, folder: str, periods: int = 3) -> DataFrame:
    return forecast.forecast_linear(panel_of(spark, folder), "region", "total_employed", periods)


def forecast_changepoint(spark: SparkSession, folder: str, periods: int = 3) -> DataFrame:
    return forecast.forecast_changepoint(panel_of(spark, folder), "region", "total_employed", periods)


def forecast_backtest(spark: SparkSession, folder: str, cutoff: int = 2022) -> DataFrame:
    """How well the forecasts would have predicted the three years after ``cutoff``."""
    panel = panel_of(spark, folder).select("region", "year", "total_employed")
    return backtest.backtest(materialize(panel), cutoff)


def publish_forecast(
    spark: SparkSession, folder: str, store: TableStore | None = None, panel: DataFrame | None = None
) -> DataFrame:
    """Forecast every region in one grouped job and replace the forecast table.

    ``panel`` is the panel of the folder's raw tables where it was published
    already; without it, it is built anew.
    """
    store = _store(spark, store)
    return store.replace(FORECAST_TABLE, forecast.forecast_changepoint(panel or panel_of(spark, folder)))


def publish_scores_and_forecast(spark: SparkSession, folder: str, store: TableStore | None = None) -> None:
    """Replace the panel, the scores and the forecast, reading the raw tables once."""
    store = _store(spark, store)
    publish_scores(spark, folder, store)
    publish_forecast(spark, folder, store, store.read(PANEL_TABLE))


def forecast_quality_checks(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    return quality.forecast_quality_checks(publish_forecast(spark, folder, store))


def _published(spark: SparkSession, folder: str, table: str, store: TableStore | None) -> DataFrame:
    """Published scores or forecasts, for lookups; published first where the store has none.

    By default each state of the input has a store of its own, so answers for
    one input never come from another, nor from tables that another job replaced,
    and changed raw tables are published anew.
    """
    store = store or lookup_store(spark, folder)
    if not store.holds(table):
        {SCORES_TABLE: publish_scores, FORECAST_TABLE: publish_forecast}[table](spark, folder, store)
    return store.read(table)


def lookup_store(spark: SparkSession, folder: str) -> TableStore:
    """The store that lookups over the tables of ``folder`` read, as these tables are now.

    Its name comes from the raw files' paths, sizes and times, taken from their
    listing; no file is opened.
    """
    files = spark.read.format("binaryFile").load([table_path(folder, k.table) for k in KINDS])
    seen = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = files.agg(F.count(F.lit(1)), F.sum(seen)).first()
    key = sha256(f"{folder.rstrip('/')} {state[0]} {state[1]}".encode()).hexdigest()[:16]
    return TableStore(spark, f"{TableStore(spark).root}/lookups-{key}")


def list_regions(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    return lookups.list_regions(_published(spark, folder, SCORES_TABLE, store))


def region_recovery(spark: SparkSession, folder: str, name: str = "velmora", store: TableStore | None = None) -> DataFrame:
    return lookups.region_recovery(_published(spark, folder, SCORES_TABLE, store), name)


def region_forecast(spark: SparkSession, folder: str, name: str = "velmora", store: TableStore | None = None) -> DataFrame:
    return lookups.region_forecast(_published(spark, folder, FORECAST_TABLE, store), name)


def published_area_lookups(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Scores and forecast of every registered area, from the published tables alone."""
    store = store or lookup_store(spark, folder)
    if not store.holds(SCORES_TABLE) and not store.holds(FORECAST_TABLE):
        publish_scores_and_forecast(spark, folder, store)
    scores, future = (_published(spark, folder, t, store) for t in (SCORES_TABLE, FORECAST_TABLE))
    return lookups.area_lookups(read_table(spark, folder, "area_register"), scores, future)

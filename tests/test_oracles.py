"""Every query with reference SQL matches DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

import oracle
from shockpanel.plans import jobs
from shockpanel.plans.reference_sql import ORACLES

JOBS = {
    "stage_totals": jobs.stage_totals,
    "stage_sectors": jobs.stage_sectors,
    "stage_demographics": jobs.stage_demographics,
    "population_by_bucket": jobs.population_by_bucket,
    "sector_pivot_observed": jobs.sector_pivot_observed,
    "build_panel": jobs.publish_panel,
    "legacy_panel": jobs.legacy_panel_job,
    "recovery_scores": jobs.publish_scores,
    "rebound_scores": jobs.rebound_scores_job,
    "legacy_transform_run": jobs.legacy_transform_run,
    "list_regions": jobs.list_regions,
    "period_snapshot": jobs.period_snapshot_job,
    "sector_share_medians": jobs.sector_share_medians,
    "panel_value_bounds": jobs.panel_value_bounds,
    "sector_composition": jobs.sector_composition,
    "top_manufacturing_regions": jobs.top_manufacturing_regions,
    "bottom_manufacturing_regions": jobs.bottom_manufacturing_regions,
    "score_sign_classes": jobs.score_sign_classes,
    "national_series": jobs.national_series,
    "drop_metadata_rows": jobs.drop_metadata_rows,
    "conflicting_raw_rows": jobs.conflicting_raw_rows,
    "region_label_map": jobs.region_label_map,
    "resolve_area_labels": jobs.resolve_area_labels,
    "sector_label_classes": jobs.sector_label_classes,
    "age_band_classes": jobs.age_band_classes,
    "raw_input_audit": jobs.raw_input_audit,
    "missing_years": jobs.missing_years,
    "unknown_regions": jobs.unknown_regions,
    "forecast_calendar": jobs.forecast_calendar,
    "mart_schema_tests": jobs.mart_schema_tests,
    "region_recovery": jobs.region_recovery,
    "forecast_linear": jobs.forecast_linear,
    "median_split": jobs.median_split,
    "cohort_contrast": jobs.cohort_contrast,
    "exclusion_sensitivity": jobs.exclusion_sensitivity,
    "compare_panel_paths": jobs.compare_panel_paths,
    "compare_score_paths": jobs.compare_score_paths,
    "panel_quality_checks": jobs.panel_quality_checks,
    "profile_panel_columns": jobs.profile_panel_columns,
    "recovery_trend_fits": jobs.recovery_trend_fits,
    "trend_line_points": jobs.trend_line_points,
    "employment_index": jobs.employment_index,
    "recovery_year": jobs.recovery_year,
    "dependency_quartile_recovery": jobs.dependency_quartile_recovery,
}


def test_every_sql_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = oracle.spark_rows(JOBS[name](spark, folder))
    assert got[1], f"{name} returned no rows"
    assert oracle.diff(got, oracle.duckdb_rows(folder, ORACLES[name])) == ""

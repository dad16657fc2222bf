"""Plan checks: filters and column pruning reach the scan, Python runs only in
the grouped forecast, and no window gathers a whole table into one task."""

from __future__ import annotations

import os

from shockpanel.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = jobs.stage_totals(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [In(year" in plan
    assert "ReadSchema: struct<year:string,area:string,number:double>" in plan


def test_only_the_changepoint_forecast_runs_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("publish_panel", "publish_scores", "list_regions", "forecast_linear", "compare_score_paths",
                 "profile_panel_columns", "panel_quality_checks", "raw_input_audit"):
        assert "Python" not in plan_of(getattr(jobs, name)(spark, folder)), name
    assert "FlatMapGroupsInArrow" in plan_of(jobs.forecast_changepoint(spark, folder)) or "FlatMapGroupsInPandas" in plan_of(
        jobs.forecast_changepoint(spark, folder)
    )


def test_no_unpartitioned_windows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("list_regions", "sector_composition", "compare_score_paths", "profile_panel_columns",
                 "top_manufacturing_regions", "bottom_manufacturing_regions", "cohort_contrast"):
        assert "Window" not in plan_of(getattr(jobs, name)(spark, folder)), name


def test_sector_stage_aggregates_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.stage_sectors(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("HashAggregate") >= 2

"""Each check passes on the clean sample and fails on a planted defect."""

from __future__ import annotations

from samples import raw_tables
from shockpanel.operators.panel import build_panel
from shockpanel.operators.quality import forecast_quality_checks, mart_schema_tests, panel_quality_checks
from shockpanel.operators.scores import recovery_scores

FORECAST_SCHEMA = "year int, region string, yhat bigint, yhat_lower bigint, yhat_upper bigint, is_forecast boolean"


def as_dict(df):
    return {r["check"]: (r.violations, r.passed) for r in df.collect()}


def register(spark, names=("Burgenland", "Carinthia")):
    return spark.createDataFrame([(f"C{i}", n, "area", None, 1995, None) for i, n in enumerate(names)],
                                 "area_code string, area_name string, level string, parent_code string, valid_from int, valid_to int")


def test_panel_checks_pass_on_the_sample(spark):
    checks = as_dict(panel_quality_checks(build_panel(raw_tables(spark)), register(spark)))
    assert len(checks) == 22
    assert all(passed for _, passed in checks.values()), checks


def test_panel_checks_count_planted_defects(spark):
    panel = build_panel(raw_tables(spark))
    bad = panel.unionByName(
        panel.where("region = 'Carinthia' AND year = 2014").selectExpr(
            "2031 AS year", "'Atlantis' AS region", "0 AS total_employed", "manufacturing_employed",
            "healthcare_employed", "150.0 AS manufacturing_share", "healthcare_share", "pop_under_15",
            "pop_working_age", "pop_over_65", "CAST('NaN' AS DOUBLE) AS old_age_dependency_ratio",
        )
    )
    checks = as_dict(panel_quality_checks(bad, register(spark)))
    assert checks["row_count"] == (1, False)
    assert checks["accepted_values:region"] == (1, False)
    assert checks["year_coverage"] == (1, False)
    assert checks["positive:total_employed"] == (1, False)
    assert checks["range:manufacturing_share"] == (1, False)
    assert checks["range:old_age_dependency_ratio"][0] >= 1
    assert checks["not_null:old_age_dependency_ratio"] == (1, False)
    assert checks["order:manufacturing_employed"] == (1, False)
    assert checks["not_null:region"] == (0, True)


def test_mart_schema_tests(spark):
    panel = build_panel(raw_tables(spark))
    scores = recovery_scores(panel)
    assert all(p for _, p in as_dict(mart_schema_tests(panel, scores)).values())
    doubled = scores.unionByName(scores).unionByName(
        scores.limit(1).selectExpr("CAST(NULL AS STRING) AS region", *scores.columns[1:])
    )
    checks = as_dict(mart_schema_tests(panel, doubled))
    assert checks["unique:recovery_scores.region"] == (2, False)
    assert checks["not_null:recovery_scores.region"] == (1, False)


def test_forecast_checks(spark):
    good = spark.createDataFrame(
        [(2025, "A", 10, 9, 11, False), (2026, "A", 10, 9, 11, True), (2027, "A", 10, 9, 11, True),
         (2028, "A", 10, 9, 11, True)], FORECAST_SCHEMA)
    assert all(p for _, p in as_dict(forecast_quality_checks(good)).values())
    bad = spark.createDataFrame(
        [(2025, "A", 10, 0, 11, False), (2026, "A", 10, 12, 11, True), (2029, "A", None, 9, 11, True)], FORECAST_SCHEMA)
    checks = as_dict(forecast_quality_checks(bad))
    assert checks["forecast_years"] == (3, False)
    assert checks["positive:yhat"] == (1, False)
    assert checks["positive:yhat_lower"] == (1, False)
    assert checks["order:interval"] == (2, False)
    none = spark.createDataFrame([(2025, "A", 10, 9, 11, False)], FORECAST_SCHEMA)
    assert as_dict(forecast_quality_checks(none))["any_forecast"] == (1, False)

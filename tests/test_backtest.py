"""Backtested forecasts against hand calculation, and their independence of later rows."""

from __future__ import annotations

import pytest

from shockpanel.operators import backtest

SERIES = "region string, year int, total_employed long"


def rows_of(region, values, first=2018):
    return [(region, first + i, v) for i, v in enumerate(values)]


def test_errors_by_hand(spark):
    rows = rows_of("line", [1000, 1100, 1200, 1300, 1400, 1500, 1600, 1700])  # 2018 to 2025, no surprise
    rows += rows_of("flat", [500, 500, 500, 500, 500, 1000, 500])  # nothing known of 2025
    rows += [("line", 2023, 20), ("line", 2023, None)]  # the largest value of a year counts
    rows += [("one", 2022, 7), ("one", 2023, 7), ("zero", 2021, 5), ("zero", 2022, 5), ("zero", 2023, 0), ("empty", 2021, None), ("empty", 2022, 4), ("empty", 2023, 4)]
    found = {r.year: r for r in backtest.backtest(spark.createDataFrame(rows, SERIES)).collect()}
    assert {year: r.regions for year, r in found.items()} == {2023: 2, 2024: 2, 2025: 1}
    assert found[2023].linear_error == pytest.approx((0 + 50) / 2)
    assert found[2024].linear_error == pytest.approx(0, abs=1e-9)
    assert found[2023].unchanged_error == pytest.approx((100 * 100 / 1500 + 50) / 2)
    assert found[2025].unchanged_error == pytest.approx(100 * 300 / 1700)
    assert found[2023].changepoint_error == pytest.approx(25, abs=0.5)
    assert found[2023].changepoint_coverage == 50 and found[2025].changepoint_coverage == 100


def test_series_that_end_before_the_cutoff_are_forecast_up_to_the_same_year(spark):
    rows = rows_of("early", [100, 110, 120]) + [("early", 2024, 160)]
    (only,) = backtest.backtest(spark.createDataFrame(rows, SERIES)).collect()
    assert (only.year, only.regions) == (2024, 1) and only.linear_error == pytest.approx(0, abs=1e-9)
    assert only.unchanged_error == pytest.approx(25)


def test_later_rows_change_no_forecast(spark):
    known = rows_of("a", [10, 14, 13, 19, 22]) + rows_of("b", [90, 80, 85, 70, 75])
    later = [("a", 2023, 1_000_000), ("b", 2024, 1), ("c", 2023, 5)]
    first, second = (sorted(backtest.forecasts_at(spark.createDataFrame(r, SERIES), 2022).collect()) for r in (known, known + later))
    assert first == second and len(first) == 6

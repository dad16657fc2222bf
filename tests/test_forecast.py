"""Forecast properties: lines are recovered, slope changes followed, bounds
ordered, and results independent of row order and partitioning."""

from __future__ import annotations

import numpy as np
import pytest

from shockpanel.operators.forecast import T975, forecast_calendar, forecast_changepoint, forecast_linear

SCHEMA = "region string, year int, total_employed bigint"


def series(spark, rows, partitions=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def line_rows(name="Line", a=1000, b=50):
    return [(name, y, a + b * (y - 2013)) for y in range(2013, 2026)]


def kinked_rows(name="Kink"):
    rng = np.random.default_rng(5)
    ys = [1000 + 50 * i for i in range(7)] + [1300 - 40 * i for i in range(1, 7)]
    return [(name, 2013 + i, int(v + rng.normal(0, 3))) for i, v in enumerate(ys)]


@pytest.mark.parametrize("model", [forecast_linear, forecast_changepoint])
def test_exact_line_is_recovered(spark, model):
    out = model(series(spark, line_rows())).collect()
    assert len(out) == 16
    for r in out:
        expected = 1000 + 50 * (r.year - 2013)
        assert abs(r.yhat - expected) <= 0.01 * expected
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
    if model is forecast_linear:
        assert all(r.yhat == 1000 + 50 * (r.year - 2013) for r in out)


def test_changepoint_follows_a_slope_change(spark):
    out = {r.year: r.yhat for r in forecast_changepoint(series(spark, kinked_rows())).collect()}
    assert out[2019] > out[2016] and out[2025] < out[2019] and out[2028] < out[2025]


@pytest.mark.parametrize("model", [forecast_linear, forecast_changepoint])
def test_independent_of_row_order_and_partitioning(spark, model):
    rows = line_rows("A") + kinked_rows("B") + [("C", 2013, 5), ("C", 2014, None), ("C", 2015, 9), ("C", 2015, 8)]
    one = sorted(tuple(r) for r in model(series(spark, rows, 1)).collect())
    many = sorted(tuple(r) for r in model(series(spark, list(reversed(rows)), 6)).collect())
    assert one == many


def test_short_series_give_no_rows(spark):
    rows = [("One", 2013, 5), ("Nulls", 2013, None), ("Nulls", 2014, 3), ("Same", 2020, 1), ("Same", 2020, 2)]
    assert forecast_linear(series(spark, rows)).count() == 0
    assert {r.region for r in forecast_changepoint(series(spark, rows)).collect()} == {"Same"}


def test_linear_matches_brute_force(spark):
    rows = kinked_rows("K") + [("K", 2019, 1290)]
    got = {(r.year, r.yhat, r.yhat_lower, r.yhat_upper) for r in forecast_linear(series(spark, rows)).collect()}
    x = np.array([r[1] for r in rows], float)
    y = np.array([r[2] for r in rows], float)
    b, a = np.polyfit(x, y, 1)
    n = len(x)
    s = np.sqrt(np.sum((y - (a + b * x)) ** 2) / (n - 2))
    t = T975[n - 3]
    want = set()
    years = list(x.astype(int)) + [2026, 2027, 2028]
    for yr in years:
        yhat = a + b * yr
        w = t * s * np.sqrt(1 + 1 / n + (yr - x.mean()) ** 2 / np.sum((x - x.mean()) ** 2))
        want.add((int(yr), int(np.rint(yhat)), int(np.rint(yhat - w)), int(np.rint(yhat + w))))
    assert got == want


def test_calendar_adds_years_after_each_own_last_year(spark):
    rows = [("A", 2013, 1), ("A", 2015, 2), ("B", 2020, 3), ("B", 2020, 4)]
    got = sorted((r.region, r.year, r.is_history) for r in forecast_calendar(series(spark, rows)).collect())
    assert got == [
        ("A", 2013, True), ("A", 2015, True), ("A", 2016, False), ("A", 2017, False), ("A", 2018, False),
        ("B", 2020, True), ("B", 2020, True), ("B", 2021, False), ("B", 2022, False), ("B", 2023, False),
    ]


def test_linear_forecast_stays_in_the_jvm(spark):
    plan = forecast_linear(series(spark, line_rows()))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_weighted_pairs_equal_repeated_rows():
    import pandas as pd

    from shockpanel.operators.forecast import forecast_group

    rows = kinked_rows("K") + [("K", 2015, 1100), ("K", 2015, 1100), ("K", 2019, 1290), ("K", 2020, None)]
    expanded = pd.DataFrame(rows, columns=["region", "year", "y"]).assign(w=1)
    expanded["y"] = expanded["y"].astype(float)
    counted = expanded.groupby(["region", "year", "y"], dropna=False, as_index=False).agg(w=("w", "sum"))
    a = forecast_group(expanded, "region", 3, 0.95)
    b = forecast_group(counted, "region", 3, 0.95)
    a = a.groupby("year", as_index=False).first()
    assert np.allclose(a[["yhat", "yhat_lower", "yhat_upper"]].to_numpy(), b[["yhat", "yhat_lower", "yhat_upper"]].to_numpy())


def test_many_copies_of_one_key(spark):
    rows = line_rows("Hot") * 200 + line_rows("Cold", 50, 2)
    out = forecast_changepoint(series(spark, rows, 4))
    assert out.where("region = 'Hot'").count() == 200 * 13 + 3
    assert out.where("region = 'Cold'").count() == 16


@pytest.mark.parametrize("model", [forecast_linear, forecast_changepoint])
def test_rows_without_a_year_change_nothing(spark, model):
    rows = kinked_rows("K")
    want = sorted(map(tuple, model(series(spark, rows)).collect()))
    assert sorted(map(tuple, model(series(spark, rows + [("K", None, 99_999)])).collect())) == want


@pytest.mark.parametrize("model", [forecast_linear, forecast_changepoint])
def test_no_periods_give_the_history_alone(spark, model):
    assert sorted(r.year for r in model(series(spark, line_rows()), periods=0).collect()) == list(range(2013, 2026))
    with pytest.raises(ValueError):
        model(series(spark, line_rows()), periods=-1)


def test_more_steps_do_not_change_a_settled_trend():
    from shockpanel.operators.forecast import fit_changepoint_trend

    t = np.linspace(0, 1, 13)
    for seed in range(20):
        y = np.cumsum(np.random.default_rng(seed).normal(0, 0.1, 13)) + 1
        fit, finer = fit_changepoint_trend(t, y), fit_changepoint_trend(t, y, tol=1e-10)
        assert np.allclose(fit["k"], finer["k"], atol=1e-3) and np.allclose(fit["deltas"], finer["deltas"], atol=1e-3)


def test_series_fitted_together_equal_series_fitted_alone():
    """The numbers are the same, with far fewer systems solved one after another."""
    from unittest import mock

    from shockpanel.operators import forecast

    rng = np.random.default_rng(3)
    size = rng.integers(3, 40, 300)
    first = np.cumsum(size) - size
    t = np.concatenate([np.linspace(0, 1, n) for n in size])
    y, w = rng.normal(1, 0.2, t.size), rng.integers(1, 3, t.size).astype(float)
    with mock.patch.object(np.linalg, "solve", wraps=np.linalg.solve) as together:
        fits = forecast.fit_changepoint_trends(first, t, y, w)
    with mock.patch.object(np.linalg, "solve", wraps=np.linalg.solve) as alone:
        for i, (a, n) in enumerate(zip(first, size)):
            one = forecast.fit_changepoint_trend(t[a : a + n], y[a : a + n], w[a : a + n])
            assert np.allclose([fits["k"][i], fits["m"][i], fits["sigma"][i]], [one["k"], one["m"], one["sigma"]], atol=1e-5)
            assert np.allclose(fits["deltas"][i, : one["count"]], one["deltas"], atol=1e-5)
    assert together.call_count < alone.call_count / 10


@pytest.mark.parametrize("series", [1, 500])
def test_systems_of_many_series_are_solved_exactly(series):
    """Also with the very large weights that hold a slope change at zero."""
    from shockpanel.operators import forecast

    rng = np.random.default_rng(series)
    a = rng.normal(size=(series, 13, 8))
    ata, right = np.einsum("sni,snj->sij", a, a), rng.normal(size=(series, 8))
    ridge = np.where(rng.random((series, 8)) < 0.3, 1e9, 0.1)
    got = forecast._solved(np.moveaxis(ata, 0, 2), ridge.T, right.T)
    assert np.allclose(got.T, np.linalg.solve(ata + ridge[:, None] * np.eye(8), right[..., None])[..., 0], rtol=1e-8, atol=1e-12)

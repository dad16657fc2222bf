"""Regression, trend gaps, settled revisions, district scores and published lookups against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from shockpanel.operators import districts, trends
from shockpanel.plans import jobs
from shockpanel.sources.raw import AGE, SECTOR, TOTAL, RawTables
from shockpanel.sources.tables import TableStore

SCORES = "region string, recovery_score double, old_age_dependency_ratio double, manufacturing_share double, healthcare_share double"


def raw(spark, total=(), sector=(), age=()) -> RawTables:
    """Made-up rows ``(year, area[, category], number, annotations)`` in the shape of the raw tables."""
    return RawTables(
        spark.createDataFrame([(None, y, a, None, n, f, None) for y, a, n, f in total], TOTAL.schema),
        spark.createDataFrame([(None, y, a, None, c, n, f, None) for y, a, c, n, f in sector], SECTOR.schema),
        spark.createDataFrame([(None, y, a, c, n, f, None) for y, a, c, n, f in age], AGE.schema),
    )


def test_drivers_match_least_squares(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        x = [round(rnd.uniform(5, 60), 2) for _ in range(3)]
        rows.append((f"r{i}", round(1.5 - 0.3 * x[0] + 0.1 * x[1] + rnd.gauss(0, 2), 2), *x))
    odd = [("n", None, 1.0, 2.0, 3.0), ("i", float("inf"), 1.0, 2.0, 3.0), ("x", 1.0, float("nan"), 2.0, 3.0)]
    got = trends.recovery_drivers(spark.createDataFrame(rows + odd, SCORES)).collect()
    y, x = np.array([r[1] for r in rows]), np.array([[1.0, *r[2:]] for r in rows])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    left = ((y - x @ fit) ** 2).sum()
    errors = np.sqrt(left / 56 * np.diag(np.linalg.inv(x.T @ x)))
    assert [r.term for r in got] == ["intercept", *trends.PREDICTORS] and {r.n for r in got} == {60}
    assert np.allclose([r.coefficient for r in got], fit) and np.allclose([r.std_error for r in got], errors)
    assert np.allclose([r.t_value for r in got], fit / errors)
    assert np.allclose([r.r_squared for r in got], 1 - left / ((y - y.mean()) ** 2).sum())


def test_drivers_without_a_fit(spark):
    dependent = [(f"r{i}", float(i), float(i * i), 2.0 * i * i, 7.0 * i) for i in range(9)]
    for rows in ([], dependent[:4], dependent):
        got = trends.recovery_drivers(spark.createDataFrame(rows, SCORES)).collect()
        assert [tuple(r)[1:] for r in got] == [(len(rows), None, None, None, None)] * 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trend_gap_matches_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = defaultdict(list)
    for r in jobs.panel_of(spark, folder).select("region", "year", "total_employed").collect():
        rows[r.region].append((r.year, r.total_employed))
    want = {}
    for region, seen in rows.items():
        old = [(Fraction(y), Fraction(v)) for y, v in seen if y < 2020 and v is not None]
        if len({y for y, _ in old}) < 2:
            continue
        my, mv = sum(y for y, _ in old) / len(old), sum(v for _, v in old) / len(old)
        slope = sum((y - my) * (v - mv) for y, v in old) / sum((y - my) ** 2 for y, _ in old)
        for year in {y for y, _ in seen if y >= 2020}:
            actual = max((v for y, v in seen if y == year and v is not None), default=None)
            line = mv + slope * (year - my)
            gap = None
            if actual is not None and line > 0:
                exact = 10000 * (actual - line) / line
                size = (2 * abs(exact.numerator) + exact.denominator) // (2 * exact.denominator)
                gap = (-size if exact < 0 else size) / 100
            want[region, year] = (actual, float(line), gap)
    got = {(r.region, r.year): tuple(r)[2:] for r in jobs.pre_shock_trend_gap(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for key, (actual, line, gap) in want.items():
        assert got[key][0] == actual and got[key][1] == pytest.approx(line, rel=1e-12) and got[key][2] == gap, key


def test_districts_are_scored_by_code(spark):
    people = {"2019": 10.0, "2020": 9.0, "2023": 11.0}
    sector = [(y, name, c, n, None) for y, n in people.items() for name, c in (("Cap <D1>", "MANUFACTURING"), ("CAP <D1>", "TRADE"), ("Cap <OWN>", "TRADE"), ("Else <E1>", "TRADE"), ("Cap", "TRADE"))]
    age = [(y, f"Cap <{code}>", band, n, None) for y in people for code in ("D1", "OWN") for band, n in (("25 to 34 years", 40.0), ("65 years and older", 10.0))]
    got = [tuple(r) for r in districts.district_scores(raw(spark, sector=sector, age=age), "Cap", "OWN").collect()]
    assert got == [("D1", 20000, 18000, 22000, 25.0, 50.0, None, -10.0, 10.0)]


def test_lookups_read_published_tables_only(spark, data_dir, tmp_root, monkeypatch):
    folder, store = os.path.join(data_dir, "sf0.001"), TableStore(spark, tmp_root)
    first = {r.area_code: r for r in jobs.published_area_lookups(spark, folder, store).collect()}
    assert len(first) == jobs.read_table(spark, folder, "area_register").count()
    monkeypatch.setattr(jobs, "read_raw_tables", None)  # any further use would fail
    assert {r.area_code: r for r in jobs.published_area_lookups(spark, folder, store).collect()} == first
    known = [r for r in first.values() if r.region][:3]
    assert known
    for r in known:
        one = jobs.region_recovery(spark, folder, r.area_name.upper(), store).first()
        assert (one.region, one.recovery_score) == (r.region, r.recovery_score)
        assert jobs.region_forecast(spark, folder, r.area_name, store).first().forecast == r.forecast
    assert all(r.forecast == [] for r in first.values() if not r.region)

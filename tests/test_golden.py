"""Golden panel and score rows for the two-region sample, under both definitions."""

from __future__ import annotations

import pytest

from samples import expected_panel, raw_tables
from shockpanel.operators.panel import build_panel, legacy_panel
from shockpanel.operators.scores import rebound_scores, recovery_scores

SHARES = {
    ("Burgenland", 2013): (13.88, 9.03, 29.19),
    ("Burgenland", 2019): (13.54, 9.66, 33.35),
    ("Burgenland", 2025): (10.19, 11.26, 39.18),
    ("Carinthia", 2013): (14.99, 10.17, 29.36),
    ("Carinthia", 2019): (16.04, 11.33, 32.80),
    ("Carinthia", 2022): (18.20, 12.42, 34.63),
    ("Carinthia", 2025): (15.07, 12.89, 37.67),
}


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark)


def test_panel_counts_match_the_sample(raw):
    rows = build_panel(raw).collect()
    assert len(rows) == 26
    got = sorted(
        (r.region, r.year, r.total_employed, r.manufacturing_employed, r.healthcare_employed,
         r.pop_under_15, r.pop_working_age, r.pop_over_65)
        for r in rows
    )
    assert got == sorted(expected_panel())


def test_panel_shares_and_ratio(raw):
    rows = {(r.region, r.year): r for r in build_panel(raw).collect()}
    for key, (m, h, d) in SHARES.items():
        r = rows[key]
        assert (r.manufacturing_share, r.healthcare_share, r.old_age_dependency_ratio) == (m, h, d), key


def test_legacy_truncation_changes_exactly_four_counts(raw):
    sql = {(r.region, r.year): r.asDict() for r in build_panel(raw).collect()}
    legacy = {(r.region, r.year): r.asDict() for r in legacy_panel(raw).collect()}
    changed = {
        (k, c, legacy[k][c])
        for k in sql
        for c in ("total_employed", "pop_under_15", "pop_working_age", "pop_over_65",
                  "manufacturing_employed", "healthcare_employed")
        if sql[k][c] != legacy[k][c]
    }
    assert changed == {
        (("Carinthia", 2017), "total_employed", 259399),
        (("Carinthia", 2022), "pop_working_age", 359199),
        (("Burgenland", 2020), "pop_over_65", 64099),
        (("Carinthia", 2020), "pop_working_age", 358899),
    }


def test_scheduled_scores(raw):
    got = {r.region: tuple(r)[1:] for r in recovery_scores(build_panel(raw)).collect()}
    assert got == {
        "Burgenland": (136600, 136600, 141100, 33.56, 13.02, 9.97, 0.0, 3.29),
        "Carinthia": (264900, 255700, 264700, 32.96, 15.76, 11.57, -3.47, -0.08),
    }


def test_notebook_scores(raw):
    got = {r.region: tuple(r)[1:] for r in rebound_scores(build_panel(raw)).collect()}
    assert got == {
        "Burgenland": (136600, 136600, 141100, 33.35, 13.54, 9.66, 0.0, 3.29),
        "Carinthia": (264900, 255700, 264700, 32.80, 16.04, 11.33, -3.47, 3.40),
    }


def test_both_rules_from_one_scan_equal_each_panel(spark, data_dir):
    import os

    from shockpanel.operators.panel import build_panel_both_rules
    from shockpanel.sources.raw import read_raw_tables

    raw = read_raw_tables(spark, os.path.join(data_dir, "odd"))
    both = build_panel_both_rules(raw)
    for rule, single in (("scheduled", build_panel(raw)), ("legacy", legacy_panel(raw))):
        got = sorted(map(repr, both.where(f"rule = '{rule}'").drop("rule").collect()))
        assert got == sorted(map(repr, single.collect())), rule
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 3

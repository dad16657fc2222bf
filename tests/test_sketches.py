"""Approximate and nested results checked against brute-force versions."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from shockpanel.operators import analysis
from shockpanel.plans import jobs


@pytest.fixture(scope="module")
def panel_rows(spark, data_dir):
    return jobs.panel_of(spark, os.path.join(data_dir, "sf0.01")).collect()


def test_approx_medians_have_bounded_rank_error(spark, data_dir, panel_rows):
    got = {r.year: r for r in jobs.approx_share_medians(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for column in ("manufacturing_share", "healthcare_share"):
        by_year = defaultdict(list)
        for r in panel_rows:
            if r[column] is not None:
                by_year[r.year].append(r[column])
        for year, values in by_year.items():
            values.sort()
            n = len(values)
            answer = got[year][column.replace("share", "median")]
            assert answer in values
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert min(abs(k - n / 2) for k in ranks) <= 0.01 * n


def test_approx_region_counts_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = defaultdict(set)
    for r in jobs.drop_metadata_rows(spark, folder).collect():
        if r.area is not None:
            exact[(r.source, int(r.year))].add(r.area.split("<", 1)[0].strip(" "))
    got = {(r.source, r.year): r.regions_estimate for r in jobs.approx_region_count(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, regions in exact.items():
        assert abs(got[key] - len(regions)) <= 0.05 * len(regions), key


def test_trajectories_are_year_ordered_panel_rows(spark, data_dir, panel_rows):
    got = {r.region: [tuple(p) for p in r.points] for r in jobs.region_trajectories(spark, os.path.join(data_dir, "sf0.01")).collect()}
    want = defaultdict(list)
    for r in panel_rows:
        want[r.region].append((r.year, r.total_employed, r.old_age_dependency_ratio))

    def key(p):
        return tuple((v is not None, v) for v in p)

    assert got == {k: sorted(v, key=key) for k, v in want.items()}


def test_share_medians_give_one_row_for_an_empty_year(spark, data_dir):
    panel = jobs.panel_of(spark, os.path.join(data_dir, "sf0.001"))
    rows = analysis.share_medians(panel, 1990).collect()
    assert [tuple(r) for r in rows] == [(None, None)]

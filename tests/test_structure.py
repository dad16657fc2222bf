"""Ageing gaps, peers, ageing outlook and cleaned scores against brute force and hand-calculated values."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from exportfiles import write_export
from shockpanel.functions.labels import AGE_BANDS
from shockpanel.operators import outlook, peers, trends
from shockpanel.plans import ingest, jobs
from shockpanel.sources.raw import AGE, SECTOR, TOTAL, RawTables
from shockpanel.sources.tables import TableStore

SCORES = "region string, recovery_score double, old_age_dependency_ratio double, manufacturing_share double, healthcare_share double"
PANEL = "region string, year int, total_employed long, old_age_dependency_ratio double"
REGISTER = "area_code string, area_name string, parent_code string"


def test_ageing_gap_matches_least_squares(spark, data_dir):
    panel = jobs.panel_of(spark, os.path.join(data_dir, "odd"))
    employed, ratio = defaultdict(int), {}
    for r in panel.collect():
        employed[r.region, r.year] = max(employed[r.region, r.year], r.total_employed or 0)
        if r.year == 2019:
            ratio[r.region] = r.old_age_dependency_ratio
    points = defaultdict(list)
    for (region, year), value in employed.items():
        if region is not None and value > 0 and employed.get((region, 2019), 0) > 0 and ratio[region] is not None:
            points[year].append((ratio[region], 100 * math.log(value / employed[region, 2019])))
    got = {r.year: r for r in trends.ageing_gap_by_year(panel).collect()}
    assert got.keys() == points.keys() and got[2019].slope == 0
    for year, rows in points.items():
        x, y = np.array(rows).T
        design = np.stack([np.ones(len(x)), x], 1)
        fit = np.linalg.lstsq(design, y, rcond=None)[0]
        error = math.sqrt(((y - design @ fit) ** 2).sum() / (len(x) - 2) * np.linalg.inv(design.T @ design)[1, 1])
        assert got[year].regions == len(rows)
        assert np.allclose([got[year].slope, got[year].std_error], [fit[1], error], atol=1e-9)


def test_ageing_gap_without_a_line_or_an_error(spark):
    rows = [("a", 2019, 100, 30.0), ("b", 2019, 100, 40.0), ("a", 2020, 100, 31.0), ("b", 2020, 200, 31.0), ("a", 2021, 90, 1.0), ("c", 2021, 5, 5.0), ("b", 2022, 0, 5.0)]
    got = {r.year: tuple(r)[1:] for r in trends.ageing_gap_by_year(spark.createDataFrame(rows, PANEL)).collect()}
    assert got == {2019: (2, 0.0, None), 2020: (2, pytest.approx(10 * math.log(2)), None), 2021: (1, None, None)}


def brute_force_peers(rows, k):
    known = [(r[0], *(round(v * 100) for v in r[1:])) for r in rows if None not in r]
    want = {}
    for name, own, *place in known:
        others = sorted((sum((a - b) ** 2 for a, b in zip(place, r[2:])), r[0].encode(), r) for r in known if r[0] != name)[:k]
        mean = gap = None
        if others:
            exact = Fraction(sum(r[1] for _, _, r in others), len(others))
            mean = int(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1)
            gap = (own - mean) / 100
            mean /= 100
        want[name] = (own / 100, [r[0] for _, _, r in others], mean, gap)
    return want


@pytest.mark.parametrize("spread", [0.02, 1, 300])
def test_peers_match_all_pairs(spark, spread):
    rng = random.Random(5)
    value = lambda: round(rng.choice((0, 50, 50, 90)) + rng.random() * spread, 2)
    rows = [(f"{rng.choice('aäZ')}{i}", round(rng.uniform(-9, 9), 2), value(), value(), value()) for i in range(250)]
    rows += [(f"same{i}", i / 4, 7.0, 7.0, 7.0) for i in range(40)] + [("far", 1.0, 9000.0, 0.0, 0.0), ("none", 1.0, None, 0.0, 0.0)]
    got = {r[0]: tuple(r)[1:] for r in peers.peer_recovery(spark.createDataFrame(rows, SCORES)).collect()}
    assert got == brute_force_peers(rows, 3)


def test_peers_of_few_regions(spark):
    rows = [("a", 1.0, 2.0, 3.0, 4.0), ("b", 2.0, 2.0, 30.0, 4.0), ("c", -4.0, 2.0, 3.0, 4.0)]
    for some in ([], rows[:1], rows[:2], rows):
        got = {r[0]: tuple(r)[1:] for r in peers.peer_recovery(spark.createDataFrame(some, SCORES)).collect()}
        assert got == brute_force_peers(some, 3)


def raw(spark, total=(), sector=(), age=()) -> RawTables:
    """Made-up rows ``(year, area[, category], number, annotations)`` in the shape of the raw tables."""
    return RawTables(
        spark.createDataFrame([(None, y, a, None, n, f, None) for y, a, n, f in total], TOTAL.schema),
        spark.createDataFrame([(None, y, a, None, c, n, f, None) for y, a, c, n, f in sector], SECTOR.schema),
        spark.createDataFrame([(None, y, a, c, n, f, None) for y, a, c, n, f in age], AGE.schema),
    )


def test_cleaned_scores_by_hand(spark, tmp_root):
    """Spellings, namesakes, repeats, revisions and districts of three invented areas."""
    register = [("X1", "Öbdorf", None), ("X2", "Twin", None), ("X3", "Twin", None), ("X4", "East", "CAP")]
    total = [
        ("2019", "Öbdorf <X1>", 10.0, None), ("2019", "\toebdorf ", 10.0, None), ("2019", "OEBDORF", 10.0, "p"),
        ("2020", "Öbdorf <X1>", 9.0, None), ("2020", "öbdorf", 8.0, "r"),
        ("2023", "Öbdorf <X1>", 12.0, None), ("2023", "Öbdorf", 13.0, None),
        ("2019", "Twin", 5.0, None), ("2019", "Twin <X2>", 4.0, None), ("2019", "Any name <X3>", 3.0, None),
        ("2019", "City <CAP>", 50.0, None), ("2019", "East <X4>", 20.0, None), ("2019*", "Öbdorf", 99.0, None), ("2019", None, 1.0, None),
    ]
    areas = [("2019", "Öbdorf <X1>"), ("2020", "Öbdorf <X1>"), ("2023", "Öbdorf <X1>"), ("2019", "TWIN <X2>"), ("2019", "East <X4>")]
    sector = [(y, a, "GOODS MANUFACTURING", 2.0, None) for y, a in areas]
    age = [(y, a, band, n, None) for y, a in areas for band, n in ((AGE_BANDS[3], 10.0), (AGE_BANDS[6], 4.0))]
    for repeats in (1, 2):
        folder = os.path.join(tmp_root, f"input-{repeats}")
        write_raw(raw(spark, total * repeats, sector * repeats, age * repeats), folder)
        spark.createDataFrame(register, REGISTER).write.parquet(os.path.join(folder, "area_register.parquet"))
        store = TableStore(spark, os.path.join(tmp_root, f"tables-{repeats}"))
        got = {r.area_code: tuple(r)[1:] for r in jobs.clean_area_scores(spark, folder, store).collect()}
        assert got == {
            # 2023 has two numbers and no revision, so it is undecided.
            "X1": ("Öbdorf", 10000, 8000, None, 40.0, 22.5, None, -20.0, None),
            "X2": ("Twin", 4000, None, None, 40.0, 50.0, None, None, None),
            "CAP": (None, 20000, None, None, 40.0, 10.0, None, None, None),
        }
        left_out = {(r.label, r.number) for r in store.read(jobs.REJECTED_TABLE).collect()}
        assert left_out == {("Twin", 5.0), ("City <CAP>", 50.0), ("Öbdorf <X1>", 12.0), ("Öbdorf", 13.0)}


def test_lookups_follow_changed_input(spark, tmp_root):
    folder = os.path.join(tmp_root, "input")
    sector = [("2019", "A", "GOODS MANUFACTURING", 1.0, None), ("2023", "A", "GOODS MANUFACTURING", 1.0, None)]
    age = [("2019", "A", AGE_BANDS[3], 1.0, None), ("2023", "A", AGE_BANDS[3], 1.0, None)]
    for employed, recovery in ((12.0, 20.0), (15.0, 50.0)):
        tables = raw(spark, [("2019", "A", 10.0, None), ("2023", "A", employed, None)], sector, age)
        for kind in (TOTAL, SECTOR, AGE):
            tables.of(kind.kind).write.mode("overwrite").parquet(os.path.join(folder, f"{kind.table}.parquet"))
        assert [r.recovery_score for r in jobs.region_recovery(spark, folder, "a").collect()] == [recovery]


def write_raw(tables: RawTables, folder: str) -> None:
    for kind in (TOTAL, SECTOR, AGE):
        tables.of(kind.kind).write.parquet(os.path.join(folder, f"{kind.table}.parquet"))


@pytest.fixture()
def raw_reads(monkeypatch):
    """Counts how often a job reads the raw tables."""
    reads = mock.Mock(wraps=jobs.read_raw_tables)
    monkeypatch.setattr(jobs, "read_raw_tables", reads)
    return reads


@pytest.mark.parametrize("years", [(2019, 2020, 2023), (2019, 2020)])
def test_lookups_answer_from_the_refreshed_tables(spark, tmp_root, years, raw_reads):
    """Without the year 2023 a check fails, and the forecast published before goes on answering."""
    old = [("2019", "Old", 10.0, None), ("2020", "Old", 11.0, None), ("2023", "Old", 12.0, None)]
    write_raw(raw(spark, old, [(y, a, "GOODS MANUFACTURING", n, f) for y, a, n, f in old], [(y, a, AGE_BANDS[3], n, f) for y, a, n, f in old]), f"{tmp_root}/raw")
    for kind, middle in (("total", "Employed,"), ("sector", "Employed,GOODS MANUFACTURING,"), ("age", f"{AGE_BANDS[3]},")):
        write_export(f"{tmp_root}/landing", kind, "1.csv", [f"Persons in thousands,{y},New <N1>,{middle}{y - 2009}.0,," for y in years])
    store = TableStore(spark, f"{tmp_root}/tables")
    got = {r.region: r for r in ingest.lookups_after_refresh(spark, f"{tmp_root}/raw", f"{tmp_root}/landing", store).collect()}
    assert raw_reads.call_count == 1
    assert got["New"].shock_magnitude == 10.0
    if 2023 in years:
        assert got.keys() == {"New"} and got["New"].recovery_score == 40.0
        assert [f.year for f in got["New"].forecast] == [2024, 2025, 2026]
    else:
        assert got.keys() == {"New", "Old"} and got["New"].forecast == [] and got["New"].recovery_score is None
        assert got["Old"].recovery_score is None and [f.year for f in got["Old"].forecast] == [2024, 2025, 2026]


def test_area_lookups_publish_from_one_reading(spark, tmp_root, raw_reads):
    rows = [("2019", "A", 10.0, None), ("2020", "A", 11.0, None), ("2023", "A", 12.0, None)]
    write_raw(raw(spark, rows, [(y, a, "GOODS MANUFACTURING", n, f) for y, a, n, f in rows], [(y, a, AGE_BANDS[3], n, f) for y, a, n, f in rows]), tmp_root)
    spark.createDataFrame([("X1", "a", None), ("X2", "b", None)], REGISTER).write.parquet(f"{tmp_root}/area_register.parquet")
    for _ in range(2):  # the second time, the published tables answer
        got = {r.area_code: r for r in jobs.published_area_lookups(spark, tmp_root).collect()}
        assert got["X1"].recovery_score == 20.0 and [f.year for f in got["X1"].forecast] == [2024, 2025, 2026]
        assert got["X2"].region is None and got["X2"].forecast == []
        assert raw_reads.call_count == 1

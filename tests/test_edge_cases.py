"""One case per disagreement between the scheduled and legacy definitions, and
the boundary cases of the analysis, forecast and lookup operators."""

from __future__ import annotations

import math

from samples import UNIT, raw_tables
from shockpanel.operators import analysis, forecast, lookups
from shockpanel.operators.panel import build_panel, legacy_panel
from shockpanel.operators.scores import rebound_scores, recovery_scores
from shockpanel.operators.staging import sector_pivot_observed, stage_demographics, stage_sectors, stage_totals
from shockpanel.sources.raw import AGE, SECTOR, TOTAL, RawTables

PANEL_SCHEMA = (
    "year int, region string, total_employed bigint, manufacturing_employed bigint, healthcare_employed bigint, "
    "manufacturing_share double, healthcare_share double, pop_under_15 bigint, pop_working_age bigint, "
    "pop_over_65 bigint, old_age_dependency_ratio double"
)


def small_raw(spark, total=(), sector=(), age=()):
    return RawTables(
        spark.createDataFrame(list(total), TOTAL.schema),
        spark.createDataFrame(list(sector), SECTOR.schema),
        spark.createDataFrame(list(age), AGE.schema),
    )


def t(year, area, number):
    return (UNIT, str(year), area, "Employed", number, None, None)


def s(year, area, label, number):
    return (UNIT, str(year), area, "Employed", label, number, None, None)


def a(year, area, band, number):
    return (UNIT, str(year), area, band, number, None, None)


def full_key(year, area, total=10.0, man=1.0, hea=2.0, u15=1.0, work=5.0, o65=2.0):
    return (
        [t(year, area, total)],
        [s(year, area, "SECTION C MANUFACTURING", man), s(year, area, "SECTION Q HEALTH", hea)],
        [a(year, area, "Under 15 years", u15), a(year, area, "25 to 34 years", work), a(year, area, "65 years and older", o65)],
    )


def keys(*specs):
    total, sector, age = [], [], []
    for spec in specs:
        tt, ss, aa = full_key(*spec)
        total += tt
        sector += ss
        age += aa
    return total, sector, age


def test_d1_recovery_numerators_differ(spark):
    panel = build_panel(raw_tables(spark))
    sql = {r.region: r.recovery_score for r in recovery_scores(panel).collect()}
    nb = {r.region: r.recovery_score for r in rebound_scores(panel).collect()}
    assert (sql["Carinthia"], nb["Carinthia"]) == (-0.08, 3.40)


def test_d2_covariates_mean_versus_base_year(spark):
    panel = build_panel(raw_tables(spark))
    sql = {r.region: r.old_age_dependency_ratio for r in recovery_scores(panel).collect()}
    nb = {r.region: r.old_age_dependency_ratio for r in rebound_scores(panel).collect()}
    assert (sql["Carinthia"], nb["Carinthia"]) == (32.96, 32.80)


def test_d5_zero_denominator(spark):
    total, sector, age = keys((2019, "Zero <Z>", 0.0))
    sql = build_panel(small_raw(spark, total, sector, age)).first()
    legacy = legacy_panel(small_raw(spark, total, sector, age)).first()
    assert sql.manufacturing_share is None and sql.healthcare_share is None
    assert math.isinf(legacy.manufacturing_share)


def test_d6_missing_milestone(spark):
    total, sector, age = keys((2019, "R <1>"), (2020, "R <1>"))
    panel = build_panel(small_raw(spark, total, sector, age))
    kept = recovery_scores(panel).collect()
    assert len(kept) == 1 and kept[0].recovery_score is None and kept[0].shock_magnitude == 0.0
    assert rebound_scores(panel).count() == 0


def test_d7_sector_keyword(spark):
    rows = [s(2019, "R <1>", "Manufacture of food", 1.0)]
    raw = small_raw(spark, sector=rows)
    assert stage_sectors(raw.sector).first().manufacturing_employed == 1000
    assert stage_sectors(raw.sector, "legacy").first().manufacturing_employed is None


def test_d8_age_labels(spark):
    rows = [a(2019, "R <1>", "55 to 65 years", 1.0), a(2019, "R <1>", "under 15 years", 2.0)]
    raw = small_raw(spark, age=rows)
    sql = stage_demographics(raw.age).first()
    legacy = stage_demographics(raw.age, "legacy").first()
    assert (sql.pop_under_15, sql.pop_working_age, sql.pop_over_65) == (None, 3000, None)
    assert (legacy.pop_under_15, legacy.pop_working_age, legacy.pop_over_65) == (2000, None, 1000)


def test_d9_null_measure_and_label(spark):
    rows = [s(2019, "R <1>", "SECTION C MANUFACTURING", None), s(2019, "R <1>", "SECTION C MANUFACTURING", 1.0),
            s(2019, "R <1>", None, 5.0)]
    raw = small_raw(spark, sector=rows)
    pivot = sector_pivot_observed(raw.sector).first()
    assert (pivot.manufacturing, pivot.healthcare, pivot.other) == (1000, None, 5000)


def test_d10_tab_is_kept(spark):
    raw = small_raw(spark, total=[t(2019, "\tVienna <AT13>", 1.0)])
    assert stage_totals(raw.total).first().region == "\tVienna"
    assert stage_totals(raw.total, "legacy").first().region == "Vienna"


def test_d11_repeated_total_row(spark):
    total, sector, age = keys((2019, "R <1>"), (2020, "R <1>"), (2023, "R <1>"))
    total.append(t(2019, "R <1>", 10.0))
    panel = build_panel(small_raw(spark, total, sector, age))
    assert panel.where("year = 2019").count() == 2
    assert recovery_scores(panel).count() == 1
    assert rebound_scores(panel).count() == 2


def test_d12_null_score_first_in_the_list(spark):
    total, sector, age = keys((2019, "A <1>"), (2020, "A <1>"), (2023, "A <1>", 12.0), (2019, "B <2>"), (2020, "B <2>"))
    ranked = lookups.list_regions(recovery_scores(build_panel(small_raw(spark, total, sector, age)))).orderBy("rank")
    assert [(r["rank"], r.region) for r in ranked.collect()] == [(1, "B"), (2, "A")]


def test_d13_years_outside_the_window(spark):
    raw = small_raw(spark, total=[t(2012, "R <1>", 1.0), t(2026, "R <1>", 1.0), t(2013, "R <1>", 1.0),
                                  t("2019*", "R <1>", 1.0), (None, None, None, None, None, None, None)])
    assert [r.year for r in stage_totals(raw.total).collect()] == [2013]


def test_j1_key_absent_from_the_age_table(spark):
    total, sector, age = keys((2019, "R <1>"))
    total.append(t(2020, "R <1>", 1.0))
    sector.append(s(2020, "R <1>", "SECTION C MANUFACTURING", 1.0))
    assert build_panel(small_raw(spark, total, sector, age)).count() == 1


def scores_frame(spark, rows):
    schema = (
        "region string, employed_2019 bigint, employed_2020 bigint, employed_2023 bigint, "
        "old_age_dependency_ratio double, manufacturing_share double, healthcare_share double, "
        "shock_magnitude double, recovery_score double"
    )
    return spark.createDataFrame(rows, schema)


def test_e4_share_equal_to_median_is_not_heavy(spark):
    panel = spark.createDataFrame(
        [(2019, f"R{i}", 10, 1, 1, m, h, 1, 1, 1, 30.0) for i, (m, h) in enumerate([(1.0, 5.0), (2.0, 6.0), (3.0, 7.0)])],
        PANEL_SCHEMA,
    )
    scores = scores_frame(spark, [(f"R{i}", 1, 1, 1, 30.0, m, h, 0.0, 1.0) for i, (m, h) in
                                  enumerate([(1.0, 5.0), (2.0, 6.0), (3.0, 8.0)])])
    got = {r.region: r.profile for r in analysis.median_split(scores, panel).collect()}
    assert got == {"R0": "neither", "R1": "neither", "R2": "both"}


def test_e5_e6_cohorts_with_a_tie_and_the_outlier(spark):
    shares = [9.0, 8.0, 7.0, 7.0, 5.0, 4.0, 3.0, 2.0, 1.0]
    names = ["A", "B", "D", "C", "E", "F", "Velmora", "H", "I"]
    recov = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 70.0, 8.0, 9.0]
    scores = scores_frame(spark, [(n, 1, 1, 1, 30.0, m, 1.0, 0.0, r) for n, m, r in zip(names, shares, recov)])
    top = [(r["rank"], r.region) for r in analysis.top_by_share(scores).orderBy("rank").collect()]
    assert top == [(1, "A"), (2, "B"), (3, "C")]
    bottom = [(r["rank"], r.region) for r in analysis.bottom_by_share(scores).orderBy("rank").collect()]
    assert bottom == [(7, "Velmora"), (8, "H"), (9, "I")]
    contrast = analysis.cohort_contrast(scores).first()
    assert contrast.top_regions == ["A", "B", "C"] and contrast.bottom_regions == ["Velmora", "H", "I"]
    assert contrast.gap == (70 + 8 + 9) / 3 - (1 + 2 + 4) / 3
    excl = analysis.exclusion_sensitivity(scores).first()
    assert excl.bottom_size == 2 and excl.bottom_mean_without == 8.5


def test_t5_flag_uses_the_whole_table_last_year(spark):
    rows = [(y, "Early", 100 + y, 1, 1, 1.0, 1.0, 1, 1, 1, 30.0) for y in range(2013, 2024)]
    rows += [(y, "Full", 200 + y, 1, 1, 1.0, 1.0, 1, 1, 1, 30.0) for y in range(2013, 2026)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    for fc in (forecast.forecast_linear(panel), forecast.forecast_changepoint(panel)):
        early = {r.year: r.is_forecast for r in fc.where("region = 'Early'").collect()}
        assert early[2024] is False and early[2025] is False and early[2026] is True
        assert max(early) == 2026


def test_r2_r3_lookups_ignore_case_not_spaces(spark):
    scores = recovery_scores(build_panel(raw_tables(spark)))
    assert lookups.region_recovery(scores, "cARINTHIA").first().region == "Carinthia"
    assert lookups.region_recovery(scores, "Atlantis").count() == 0
    assert lookups.region_recovery(scores, " carinthia").count() == 0
    model = spark.createDataFrame(
        [(2025, "Carinthia", 1, 0, 2, False), (2026, "Carinthia", 2, 1, 3, True), (2024, "Carinthia", 1, 0, 2, False)],
        "year int, region string, yhat bigint, yhat_lower bigint, yhat_upper bigint, is_forecast boolean",
    )
    doc = lookups.region_forecast(model, "cARINTHIA").collect()
    assert len(doc) == 1 and doc[0].region == "cARINTHIA"
    assert [e.year for e in doc[0].historical] == [2024, 2025] and [e.year for e in doc[0].forecast] == [2026]
    assert doc[0].historical[0].region == "Carinthia"
    assert lookups.region_forecast(model, "Atlantis").count() == 0


def test_sign_classes_on_scores(spark):
    scores = scores_frame(spark, [("A", 1, 1, 1, 1.0, 1.0, 1.0, 0.0, 0.0), ("B", 1, 1, 1, 1.0, 1.0, 1.0, -1.0, 2.0)])
    got = {r.region: (r.shock_class, r.recovery_class) for r in analysis.score_sign_classes(scores).collect()}
    assert got == {"A": ("gain", "loss"), "B": ("loss", "gain")}


def test_recovery_year_and_index(spark):
    rows = [(y, "Back", e, 1, 1, 1.0, 1.0, 1, 1, 1, 30.0) for y, e in [(2019, 100), (2020, 90), (2021, 95), (2022, 100)]]
    rows += [(y, "Never", e, 1, 1, 1.0, 1.0, 1, 1, 1, 30.0) for y, e in [(2019, 100), (2020, 90), (2023, 99)]]
    rows += [(y, "NoBase", 5, 1, 1, 1.0, 1.0, 1, 1, 1, 30.0) for y in (2020, 2021)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    got = {r.region: (r.recovery_year, r.years_to_recover) for r in analysis.recovery_year(panel).collect()}
    assert got == {"Back": (2022, 2), "Never": (None, None), "NoBase": (None, None)}
    index = {(r.region, r.year): r.employment_index for r in analysis.employment_index(panel).collect()}
    assert index[("Back", 2020)] == 90.0 and index[("Never", 2023)] == 99.0 and index[("NoBase", 2021)] is None


def test_dependency_quartiles(spark):
    scores = scores_frame(spark, [(f"R{i}", 1, 1, 1, float(r), 1.0, 1.0, -1.0, float(i)) for i, r in enumerate([10, 20, 30, 40, 50])]
                          + [("N", 1, 1, 1, None, 1.0, 1.0, 0.0, 0.0)])
    got = {r.quartile: (r.regions, r.min_ratio, r.max_ratio) for r in analysis.dependency_quartile_recovery(scores).collect()}
    assert got == {1: (2, 10.0, 20.0), 2: (1, 30.0, 30.0), 3: (1, 40.0, 40.0), 4: (1, 50.0, 50.0)}


def test_shift_share_splits_the_change_exactly(spark):
    goods, care, farms = "SECTION C - GOODS MANUFACTURING", "SECTION Q - HEALTH CARE", "SECTION A - FARMING"
    rows = [
        s(2019, "North <N1>", goods, 0.1), s(2023, "North <N1>", goods, 0.12),
        s(2019, "North <N1>", farms, 0.1), s(2023, "North <N1>", farms, 0.1),
        s(2019, "South <S1>", goods, 0.1), s(2023, "South <S1>", goods, 0.14),
        s(2019, "South <S1>", care, 0.5), s(2023, "South <S1>", care, None),  # no end value: left out everywhere
    ]
    # Growth is 20% in all, 30% in manufacturing and none elsewhere.
    pivot = sector_pivot_observed(small_raw(spark, sector=rows).sector)
    found = {r.region: tuple(round(x, 6) for x in r[1:]) for r in analysis.sector_shift_share(pivot).collect()}
    assert found == {"North": (200, 220, 40, -10, -10), "South": (100, 140, 20, 10, 10)}
    assert analysis.sector_shift_share(pivot.where("year != 2019")).isEmpty()

"""Export files: positional parsing, structure report, replacing loads, CSV samples."""

from __future__ import annotations

import csv
import os

from exportfiles import AGE_LINES, SECTOR_LINES, TOTAL_LINES, write_export
from shockpanel.plans.ingest import ingest_export_folder, ingest_sample_files
from shockpanel.sources.tables import TableStore


def build(folder):
    write_export(folder, "total", "part00_total.csv", TOTAL_LINES)
    write_export(folder, "total", "part01_total.csv", TOTAL_LINES[:1])
    write_export(folder, "sector", "part00_sector.csv", SECTOR_LINES)
    write_export(folder, "age", "part00_age.csv", AGE_LINES)
    return folder


def test_load_replaces_and_rerun_does_not_append(spark, tmp_root):
    folder = build(os.path.join(tmp_root, "in"))
    store = TableStore(spark, os.path.join(tmp_root, "tables"))
    first = ingest_export_folder(spark, folder, store).count()
    again = ingest_export_folder(spark, folder, store).count()
    assert first == again == 9
    assert store.read("raw_total_employment").count() == 4
    assert store.read("raw_sector_employment").count() == 3
    assert set(store.read("raw_age_demographics").columns) >= {"age_band", "number", "unnamed_6"}
    assert spark.table("raw_sector_employment").count() == 3


def test_sample_csv_round_trip(spark, tmp_root):
    # Made-up sample rows, including a footer row and a starred year.
    rows = [
        ("Persons in Thousand", "2025", "Obertal <QZ2>", "Employed", "41.5", "", ""),
        ("Persons in Thousand", "2019*", "Obertal <QZ2>", "Employed", "40.2", "p", ""),
        ("Source: made up, for tests", "", "", "", "", "", ""),
    ]
    path = os.path.join(tmp_root, "total.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["value_label", "year", "area", "labour_status", "number", "annotations", "unnamed_6"])
        w.writerows(rows)
    store = TableStore(spark, os.path.join(tmp_root, "tables"))
    out = list(tuple(r) for r in ingest_sample_files(spark, {"total": path}, store).collect())
    assert sorted(out, key=repr) == sorted([
        ("total", "2025", "Obertal <QZ2>", None, 41.5),
        ("total", "2019*", "Obertal <QZ2>", None, 40.2),
        ("total", None, None, None, None),
    ], key=repr)
    assert store.read("raw_total_employment").count() == 3


def _sample_exports(folder, null_total=False):
    """Export files of the two-region sample; optionally blank the 2019 totals."""
    from samples import raw_rows

    total, sector, age = raw_rows()

    def number(value):
        return "" if value is None else repr(value)

    totals = [
        f"{r[0]},{r[1]},{r[2]},{r[3]},{'' if null_total and r[1] == '2019' else number(r[4])},,"
        for r in total
    ]
    write_export(folder, "total", "t.csv", totals)
    write_export(folder, "sector", "s.csv", [f"{r[0]},{r[1]},{r[2]},{r[3]},{r[4]},{number(r[5])},," for r in sector])
    write_export(folder, "age", "a.csv", [f"{r[0]},{r[1]},{r[2]},{r[3]},{number(r[4])},," for r in age])
    return folder


def test_refresh_forecasts_only_when_every_check_passes(spark, tmp_root):
    from shockpanel.plans.ingest import monthly_refresh

    good = TableStore(spark, os.path.join(tmp_root, "good"))
    checks = monthly_refresh(spark, _sample_exports(os.path.join(tmp_root, "in-good")), good).collect()
    assert len(checks) == 7 and all(r.passed for r in checks)
    assert good.read("model_output").where("is_forecast").count() == 6

    bad = TableStore(spark, os.path.join(tmp_root, "bad"))
    checks = {r["check"]: r for r in monthly_refresh(spark, _sample_exports(os.path.join(tmp_root, "in-bad"), True), bad).collect()}
    assert checks["not_null:transformed_labour.total_employed"].violations == 2
    assert not checks["not_null:transformed_labour.total_employed"].passed
    assert bad.read("transformed_labour").count() == 26
    assert not os.path.exists(bad.path("model_output"))

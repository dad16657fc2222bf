"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from shockpanel.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert set(listed) == set(available_jobs())
    assert {"publish_panel", "list_regions", "forecast_linear", "validate_exports"} <= set(listed)


def test_runs_a_job_into_parquet(spark, data_dir, tmp_root):
    out = os.path.join(tmp_root, "regions")
    assert main(["list_regions", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["rank", "region"] and written.count() > 0

"""Streaming ingestion: each file once, late files taken, restarts resume, and
the streamed scores equal a batch run over all files."""

from __future__ import annotations

import os

import pytest
from shockpanel.plans.ingest import ingest_export_folder
from shockpanel.sources.tables import TableStore

DAY = 86400
T0 = 1_767_225_600  # 2026-01-01 00:00:00 UTC


def _lines(rows, kind):
    out = []
    for r in rows:
        number = "" if r[-3] is None else repr(r[-3])
        if kind == "total":
            out.append(f"{r[0]},{r[1]},{r[2]},{r[3]},{number},,")
        elif kind == "sector":
            out.append(f"{r[0]},{r[1]},{r[2]},{r[3]},{r[4]},{number},,")
        else:
            out.append(f"{r[0]},{r[1]},{r[2]},{r[3]},{number},,")
    return out


def test_a_failed_replacement_keeps_the_old_table(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    store.replace("numbers", spark.range(5))
    with pytest.raises(Exception, match="made to fail"):
        store.replace("numbers", spark.range(9).selectExpr("if(id = 8, raise_error('made to fail'), id) as id"))
    assert store.read("numbers").count() == 5

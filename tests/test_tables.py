"""The table store while other jobs write to it."""

from __future__ import annotations

import os

from shockpanel.sources.tables import VERSIONS_TABLE, TableStore


def test_replacing_a_table_leaves_other_running_writes_alone(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    running = os.path.join(store.path(VERSIONS_TABLE), "_temporary", "0")
    os.makedirs(running)
    for n in (3, 5):
        assert store.replace("numbers", spark.range(n)).count() == n
    assert store.read("numbers").count() == 5 and store.holds("numbers") and not store.holds("others")
    assert os.path.isdir(running)

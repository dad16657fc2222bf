"""Distributed positions and quantiles against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shockpanel.operators.ranking import exact_quantiles, rank_by, value_places, with_position


def test_positions_are_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3, 4]), f"k{rnd.randrange(50)}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string, i int").repartition(7)
    got = with_position(df, [F.col("v").desc_nulls_first(), F.col("k"), F.col("i")], "pos").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1], r[2]))
    assert sorted((r.pos, r.v, r.k, r.i) for r in got) == [(p + 1, *r) for p, r in enumerate(ordered)]


def test_rank_by_prepends_rank_and_keeps_columns(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None)], "region string, s double")
    out = rank_by(df, [F.col("s").desc_nulls_first(), F.col("region")])
    assert out.columns == ["rank", "region", "s"]
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [(1, "c", None), (2, "a", 2.0), (3, "b", 2.0)]


def test_exact_quantiles_match_numpy_linear_interpolation(spark):
    rnd = random.Random(11)
    rows = []
    for g in ("a", "b", "c", "d"):
        n = {"a": 1, "b": 2, "c": 37, "d": 200}[g]
        rows += [(g, float(rnd.choice(range(20)))) for _ in range(n)]
    rows += [("a", None), ("e", None)]  # null values and an all-null group
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.q25, r.med, r.q90) for r in exact_quantiles(df, "g", "v", {"q25": 0.25, "med": 0.5, "q90": 0.9}).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    for g, qs in got.items():
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.quantile(vals, [0.25, 0.5, 0.9], method="linear")
        assert np.allclose(qs, want), g


def test_no_window_without_partition_keys(spark):
    df = spark.createDataFrame([(i % 13, float(i)) for i in range(100)], "g int, v double")
    plan = with_position(df, [F.col("v")], "p")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_quantiles_with_one_very_common_value(spark):
    values = [7.0] * 900 + [float(i) for i in range(100)]
    df = spark.createDataFrame([(None if i % 2 else "g", v) for i, v in enumerate(values)], "g string, v double")
    places = value_places(df, ["g", "v"], [F.col("g"), F.col("v")])
    assert places.count() == 101  # one row per distinct value, however often it occurs
    got = {r.g: (r.low, r.mid, r.high) for r in exact_quantiles(df, "g", "v", {"low": 0.03, "mid": 0.5, "high": 0.97}).collect()}
    for key, part in (("g", values[::2]), (None, values[1::2])):
        assert np.allclose(got[key], np.quantile(part, [0.03, 0.5, 0.97])), key

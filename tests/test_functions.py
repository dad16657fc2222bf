"""Literal cases for the column expressions, both rule sets included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shockpanel.functions import (
    age_bucket,
    area_code,
    binary_percent,
    exact_mean_2dp,
    exact_percent,
    is_window_year,
    region_name,
    rint_2dp,
    sector_class,
    sign_class,
    to_persons,
)


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_region_name_takes_text_before_code(spark):
    rows = [("Burgenland <AT11>",), ("Vienna <AT13>",), ("Upper Austria <AT31>",), ("Plain",), (None,)]
    assert values(spark, rows, "a string", region_name("a")) == ["Burgenland", "Vienna", "Upper Austria", "Plain", None]


def test_region_name_trims_only_spaces_unless_legacy(spark):
    # A leading tab and a trailing no-break space, as dirty exports carry them.
    rows = [("\tVienna <AT13>",), ("  Graz  <X>",)]
    assert values(spark, rows, "a string", region_name("a")) == ["\tVienna", "Graz "]
    assert values(spark, rows, "a string", region_name("a", "legacy")) == ["Vienna", "Graz"]


def test_area_code(spark):
    rows = [("Vienna <AT13>",), ("Odd <X1",), ("None here",), ("A <B> <C>",)]
    assert values(spark, rows, "a string", area_code("a")) == ["AT13", "X1", None, "B"]


def test_sector_class_scheduled_and_legacy(spark):
    rows = [
        ("SECTION C \u0096 MANUFACTURING",),
        ("SECTION Q \u0096 HUMAN HEALTH AND SOCIAL WORK ACTIVITIES",),
        ("SECTION X  UNKNOWN INDUSTRY",),
        ("Manufacture of food",),
        ("section c – goods manufacturing",),
        ("Health manufacturing",),
        (None,),
    ]
    assert values(spark, rows, "s string", sector_class("s")) == [
        "manufacturing", "healthcare", "other", "manufacturing", "manufacturing", "manufacturing", "other",
    ]
    assert values(spark, rows, "s string", sector_class("s", "legacy")) == [
        "manufacturing", "healthcare", "other", "other", "manufacturing", "manufacturing", "other",
    ]


def test_age_bucket_scheduled_and_legacy(spark):
    rows = [("Under 15 years",), ("65 years and older",), ("25 to 34 years",), ("45 to 54 years",),
            ("55 to 65 years",), ("under 15 years",), ("Total",), (None,)]
    assert values(spark, rows, "b string", age_bucket("b")) == [
        "under_15", "over_65", "working_age", "working_age", "working_age", "working_age", "working_age", "working_age",
    ]
    assert values(spark, rows, "b string", age_bucket("b", "legacy")) == [
        "under_15", "over_65", "working_age", "working_age", "over_65", "under_15", "working_age", "working_age",
    ]


def test_to_persons_rounds_or_truncates(spark):
    rows = [(64.1,), (259.4,), (0.5,), (None,)]
    assert values(spark, rows, "n double", to_persons("n")) == [64100, 259400, 500, None]
    assert values(spark, rows, "n double", to_persons("n", "truncate")) == [64099, 259399, 500, None]


def test_exact_percent_rounds_halves_away_from_zero(spark):
    rows = [(1, 800), (201, 20000), (18500, 136600), (-1, 800), (5, 0), (None, 3), (3, None)]
    assert values(spark, rows, "n long, d long", exact_percent("n", "d")) == [0.13, 1.01, 13.54, -0.13, None, None, None]


def test_binary_percent_rounds_like_numpy(spark):
    rows = [(1, 800), (201, 20000), (5, 0), (-5, 0), (0, 0), (None, 1)]
    got = values(spark, rows, "n long, d long", binary_percent("n", "d"))
    assert got[:2] == [0.12, 1.0]
    assert got[2] == math.inf and got[3] == -math.inf and math.isnan(got[4]) and got[5] is None


def test_rint_2dp_is_half_even_on_the_binary_value(spark):
    assert values(spark, [(1.015,), (0.125,), (2.675,)], "v double", rint_2dp("v")) == [1.01, 0.12, 2.68]


def test_exact_mean_2dp(spark):
    df = spark.createDataFrame([(0.01,), (0.02,), (None,)], "v double")
    assert df.agg(exact_mean_2dp("v").alias("m")).first()["m"] == 0.02
    empty = spark.createDataFrame([(None,)], "v double")
    assert empty.agg(exact_mean_2dp("v").alias("m")).first()["m"] is None


def test_window_year_is_exact_text(spark):
    rows = [("2013",), ("2025",), ("2019*",), (" 2019",), ("2012",), ("2026",), ("Notes",), (None,)]
    assert values(spark, rows, "y string", is_window_year("y")) == [True, True, False, False, False, False, False, False]
    assert values(spark, [("2019",), ("2013",)], "y string", is_window_year("y", 2015, 2020)) == [True, False]


@pytest.mark.parametrize(
    "zero_is, expected", [("gain", ["loss", "gain", "gain", "gain", "gain"]), ("loss", ["loss", "loss", "gain", "loss", "loss"])]
)
def test_sign_class(spark, zero_is, expected):
    rows = [(-1.0,), (0.0,), (2.0,), (None,), (float("nan"),)]
    assert values(spark, rows, "v double", sign_class("v", zero_is)) == expected


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("A <B>", "SECTION C", 1.5)], "a string, s string, n double")
    plan = df.select(region_name("a"), sector_class("s"), to_persons("n"), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_exact_mean_2dp_is_exact_for_very_many_repeats(spark):
    # 20000 rows of 0.01 and 19999 of 0.02: the mean is 0.0149996..., so 0.01.
    df = spark.range(39999).select(F.when(F.col("id") < 20000, 0.01).otherwise(0.02).alias("v"))
    assert df.agg(exact_mean_2dp("v").alias("m")).first()["m"] == 0.01
    tie = spark.range(40000).select(F.when(F.col("id") < 20000, -0.01).otherwise(-0.02).alias("v"))
    assert tie.agg(exact_mean_2dp("v").alias("m")).first()["m"] == -0.02


def test_exact_percent_against_rational_arithmetic(spark):
    import random
    from fractions import Fraction

    rnd = random.Random(3)
    pairs = [(rnd.randrange(-10**7, 10**7), rnd.randrange(1, 10**7)) for _ in range(3000)]
    pairs += [(1, 800), (3, 800), (201, 20000), (-201, 20000), (5, 40000), (10**15, 3), (7, 10**12)]
    got = values(spark, pairs, "n long, d long", exact_percent("n", "d"))

    def half_away(n, d):
        q = Fraction(100 * n, d) * 100
        k = int(abs(q) + Fraction(1, 2))
        return (k if q >= 0 else -k) / 100

    assert got == [half_away(n, d) for n, d in pairs]


def test_binary_percent_matches_numpy(spark):
    import random

    import numpy as np

    rnd = random.Random(4)
    pairs = [(rnd.randrange(0, 10**6), rnd.randrange(1, 10**6)) for _ in range(2000)]
    got = values(spark, pairs, "n long, d long", binary_percent("n", "d"))
    want = [float(np.round(n / d * 100, 2)) for n, d in pairs]
    assert got == want


def test_label_parsing_matches_python_string_rules(spark):
    import random

    rnd = random.Random(9)
    alphabet = [" ", "\t", "\xa0", "<", ">", "a", "Ö", "\x96", "\x1c", "\x85", "\u3000", "\u200b", "Z", "1"]
    labels = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 12))) for _ in range(600)]
    rows = [(s,) for s in labels]
    got = spark.createDataFrame(rows, "a string").select(
        region_name("a").alias("r"), region_name("a", "legacy").alias("l"), area_code("a").alias("c")
    ).collect()

    def code(s):
        return s.split("<", 1)[1].split(">", 1)[0] if "<" in s else None

    want = [(s.split("<", 1)[0].strip(" "), s.split("<", 1)[0].strip(), code(s)) for s in labels]
    assert [tuple(r) for r in got] == want


def test_sector_and_age_rules_match_python_string_rules(spark):
    import random

    rnd = random.Random(12)
    pieces = ["manufactur", "MANUFACTURING", "health", "Health", "ing", " ", "\x96", "ß", "ı", "section ", "x", "65", "under 15"]
    labels = ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(0, 4))) for _ in range(400)] + [None]
    got = spark.createDataFrame([(s,) for s in labels], "s string").select(
        sector_class("s").alias("a"), sector_class("s", "legacy").alias("b"), age_bucket("s", "legacy").alias("c")
    ).collect()

    def sector(s, keyword):
        up = (s or "").upper()
        return "manufacturing" if keyword in up else "healthcare" if "HEALTH" in up else "other"

    def age(s):
        low = (s or "").lower()
        return "under_15" if "under 15" in low else "over_65" if "65" in low else "working_age"

    want = [(sector(s, "MANUFACTUR"), sector(s, "MANUFACTURING"), age(s)) for s in labels]
    assert [tuple(r) for r in got] == want

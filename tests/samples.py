"""Two-region sample data for golden tests, built row by row.

The yearly figures are public statistics of two regions for 2013 to 2025, laid
out here as the expected panel: year, total, manufacturing, healthcare, under
15, working age, over 65. How the working age divides into bands is made up for
the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shockpanel.sources.raw import AGE, SECTOR, TOTAL, RawTables

BURGENLAND = """
2013 134000 18600 12100 37400 190500 55600
2014 133700 17700 12300 37300 189900 57100
2015 133200 18400 13300 37400 189800 58200
2016 133400 19100 12500 38100 190300 59300
2017 135500 17400 14300 38100 189600 60400
2018 136500 19500 12700 38200 188800 61700
2019 136600 18500 13200 38100 188600 62900
2020 136600 17000 13400 38200 188700 64100
2021 137300 17300 15100 38500 188700 65400
2022 140800 17300 14300 39300 189300 67100
2023 141100 19000 14000 39300 189300 68900
2024 140600 17400 14600 39000 187900 70800
2025 139400 14200 15700 38500 185800 72800
"""
CARINTHIA = """
2013 257500 38600 26200 75200 365800 107400
2014 256800 35100 27100 74600 365100 109500
2015 255700 40300 28100 74400 365300 111000
2016 259700 40600 26400 74900 365500 112500
2017 259400 39600 27700 74900 363200 114100
2018 263600 41000 29100 74600 360600 116000
2019 264900 42500 30000 74100 359500 117900
2020 255700 41000 30200 73900 358900 119900
2021 257700 44200 32000 73900 358600 121800
2022 264800 48200 32900 74500 359200 124400
2023 264700 43700 34000 74600 358700 127100
2024 266500 40000 35000 74200 356200 130100
2025 265400 40000 34200 73300 353300 133100
"""
REGIONS = {"Burgenland <AT11>": BURGENLAND, "Carinthia <AT21>": CARINTHIA}
MANUFACTURING = "SECTION C \u0096 MANUFACTURING"
HEALTH = "SECTION Q \u0096 HUMAN HEALTH AND SOCIAL WORK ACTIVITIES"
UNIT = "Persons in Thousand"
# Working-age populations published split so that one band is a value whose
# binary form truncates one person short (64.1 * 1000 = 64099.99...).
SPLIT_WORKING_AGE = {("Carinthia <AT21>", 2022), ("Carinthia <AT21>", 2020)}


def expected_panel() -> list[tuple]:
    rows = []
    for area, block in REGIONS.items():
        for line in block.strip().splitlines():
            rows.append((area.split(" <")[0], *map(int, line.split())))
    return rows


def raw_rows() -> tuple[list[tuple], list[tuple], list[tuple]]:
    total, sector, age = [], [], []
    for area, block in REGIONS.items():
        for line in block.strip().splitlines():
            year, tot, man, hea, u15, work, o65 = map(int, line.split())
            y = str(year)
            total.append((UNIT, y, area, "Employed", tot / 1000, None, None))
            sector.append((UNIT, y, area, "Employed", MANUFACTURING, man / 1000, None, None))
            sector.append((UNIT, y, area, "Employed", HEALTH, hea / 1000, None, None))
            age.append((UNIT, y, area, "Under 15 years", u15 / 1000, None, None))
            if (area, year) in SPLIT_WORKING_AGE:
                age.append((UNIT, y, area, "15 to 24 years", 64.1, None, None))
                age.append((UNIT, y, area, "25 to 34 years", round(work / 1000 - 64.1, 1), None, None))
            else:
                age.append((UNIT, y, area, "25 to 34 years", work / 1000, None, None))
            for band in ("35 to 44 years", "45 to 54 years", "55 to 64 years"):
                age.append((UNIT, y, area, band, 0.0, None, None))
            age.append((UNIT, y, area, "65 years and older", o65 / 1000, None, None))
    return total, sector, age


def raw_tables(spark: SparkSession, extra_total=(), extra_sector=(), extra_age=()) -> RawTables:
    total, sector, age = raw_rows()
    return RawTables(
        spark.createDataFrame(total + list(extra_total), TOTAL.schema),
        spark.createDataFrame(sector + list(extra_sector), SECTOR.schema),
        spark.createDataFrame(age + list(extra_age), AGE.schema),
    )

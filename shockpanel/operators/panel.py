"""The entity-by-period panel: staged totals joined with sectors and demographics.

The join is an inner equi-join on ``(year, region)``: a key missing from any
side is dropped. Sector and age stages are already aggregated to one row per
key, so each staged total row, repeats included, gives at most one panel row.
Both aggregated sides arrive hash-partitioned on the join keys, so the sort
merge join only has to shuffle the totals; adaptive execution switches to a
broadcast join when a side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import age_bucket, binary_percent, exact_percent, region_name, sector_class, to_persons
from ..sources.raw import RawTables
from .staging import (
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    stage_demographics,
    stage_sectors,
    stage_totals,
    window_rows,
)

KEYS = ["year", "region"]
COUNT_COLUMNS = [
    "total_employed",
    "manufacturing_employed",
    "healthcare_employed",
    "pop_under_15",
    "pop_working_age",
    "pop_over_65",
]
RATIO_COLUMNS = ["manufacturing_share", "healthcare_share", "old_age_dependency_ratio"]
PANEL_COLUMNS = [
    "year",
    "region",
    "total_employed",
    "manufacturing_employed",
    "healthcare_employed",
    "manufacturing_share",
    "healthcare_share",
    "pop_under_15",
    "pop_working_age",
    "pop_over_65",
    "old_age_dependency_ratio",
]
VALUE_COLUMNS = PANEL_COLUMNS[2:]


def join_panel(totals: DataFrame, sectors: DataFrame, demographics: DataFrame, rule: str = "scheduled") -> DataFrame:
    """Join the three staged inputs and add the shares and dependency ratio."""
    return with_ratios(totals.join(sectors, KEYS, "inner").join(demographics, KEYS, "inner"), rule)


def with_ratios(joined: DataFrame, rule: str = "scheduled") -> DataFrame:
    """The panel's columns from one row of counts per entity and year.

    Scheduled rule: exact ratios rounded to 2 decimals, halves away from zero,
    null on a zero or null denominator. Legacy rule: double arithmetic rounded
    with ``rint``, infinities and NaN on zero denominators.
    """
    pct = exact_percent if rule == "scheduled" else binary_percent
    return joined.select(
        "year",
        "region",
        "total_employed",
        "manufacturing_employed",
        "healthcare_employed",
        pct("manufacturing_employed", "total_employed").alias("manufacturing_share"),
        pct("healthcare_employed", "total_employed").alias("healthcare_share"),
        "pop_under_15",
        "pop_working_age",
        "pop_over_65",
        pct("pop_over_65", "pop_working_age").alias("old_age_dependency_ratio"),
    )


def build_panel(
    raw: RawTables,
    rule: str = "scheduled",
    first: int = DEFAULT_FIRST_YEAR,
    last: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """The 11-column panel from the three raw tables."""
    return join_panel(
        stage_totals(raw.total, rule, first, last),
        stage_sectors(raw.sector, rule, first, last),
        stage_demographics(raw.age, rule, first, last),
        rule,
    )


def legacy_panel(raw: RawTables, first: int = DEFAULT_FIRST_YEAR, last: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """The panel under the legacy in-memory rules (see :mod:`.staging`)."""
    return build_panel(raw, "legacy", first, last)


RULES = ("scheduled", "legacy")


def _both_rules(df: DataFrame, category: str | None, classify, first: int, last: int) -> DataFrame:
    """Each window row once per rule: ``rule, year, region, persons[, cls]``.

    One scan feeds both definitions. The legacy copy of a row with a null
    number is dropped, as the legacy path skips such rows.
    """
    variants = []
    for rule in RULES:
        fields = [
            F.lit(rule).alias("rule"),
            region_name("area", rule).alias("region"),
            to_persons("number", "nearest" if rule == "scheduled" else "truncate").alias("persons"),
        ]
        if category:
            fields.append(classify(category, rule).alias("cls"))
        variants.append(F.struct(*fields))
    rows = window_rows(df, first, last).select(
        F.col("year").cast("int").alias("year"), F.col("number").isNull().alias("_no_number"), F.explode(F.array(*variants)).alias("_v")
    )
    rows = rows.where((F.col("_v.rule") == "scheduled") | ~F.col("_no_number"))
    cols = ["rule", "region", "persons"] + (["cls"] if category else [])
    return rows.select("year", *(F.col(f"_v.{c}").alias(c) for c in cols))


def build_panel_both_rules(
    raw: RawTables, first: int = DEFAULT_FIRST_YEAR, last: int = DEFAULT_LAST_YEAR
) -> DataFrame:
    """The scheduled and the legacy panel from one scan of each raw table.

    The result has a leading ``rule`` column (``scheduled`` or ``legacy``)
    and otherwise the panel's columns; filtering on ``rule`` gives exactly
    :func:`build_panel` or :func:`legacy_panel`. Every raw row is read once
    and fans out to its two definitions before the partial aggregation.
    """
    keys = ["rule", "year", "region"]
    totals = _both_rules(raw.total, None, None, first, last).withColumnRenamed("persons", "total_employed")
    sector_rows = _both_rules(raw.sector, "sector_label", sector_class, first, last)
    sectors = sector_rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("cls") == "manufacturing", F.col("persons"))).alias("manufacturing_employed"),
        F.sum(F.when(F.col("cls") == "healthcare", F.col("persons"))).alias("healthcare_employed"),
    )
    age_rows = _both_rules(raw.age, "age_band", age_bucket, first, last)
    demographics = age_rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("cls") == "under_15", F.col("persons"))).alias("pop_under_15"),
        F.sum(F.when(F.col("cls") == "working_age", F.col("persons"))).alias("pop_working_age"),
        F.sum(F.when(F.col("cls") == "over_65", F.col("persons"))).alias("pop_over_65"),
    )
    joined = totals.join(sectors, keys, "inner").join(demographics, keys, "inner")
    scheduled = F.col("rule") == "scheduled"

    def pct(n: str, d: str):
        return F.when(scheduled, exact_percent(n, d)).otherwise(binary_percent(n, d))

    return joined.select(
        "rule",
        "year",
        "region",
        "total_employed",
        "manufacturing_employed",
        "healthcare_employed",
        pct("manufacturing_employed", "total_employed").alias("manufacturing_share"),
        pct("healthcare_employed", "total_employed").alias("healthcare_share"),
        "pop_under_15",
        "pop_working_age",
        "pop_over_65",
        pct("pop_over_65", "pop_working_age").alias("old_age_dependency_ratio"),
    )


def period_snapshot(panel: DataFrame, year: int = 2019) -> DataFrame:
    """One year's cross-section: region, employed and the three covariates."""
    return panel.where(F.col("year") == F.lit(year)).select(
        "region",
        F.col("total_employed").alias("employed"),
        "old_age_dependency_ratio",
        "manufacturing_share",
        "healthcare_share",
    )

"""Data-quality checks that report violation counts instead of stopping.

Every check yields one row ``(check, violations, passed)``. The row-level
checks on one table are evaluated in a single aggregation, so a table is
scanned once however many checks run on it. A missing value fails every
comparison check: Spark's ``NOT (NULL > 0)`` is NULL and ``NaN > 0`` is true,
so the predicates below coalesce nulls and test NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import attach_one_row
from .panel import PANEL_COLUMNS

DEFAULT_ALLOWED_ROW_COUNTS = (26, 117)


def _present(c: Column, is_double: bool) -> Column:
    return c.isNotNull() & ~F.isnan(c) if is_double else c.isNotNull()


def _holds(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def _as_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of violation counts into ``(check, violations, passed)`` rows."""
    pairs = [F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("long").alias("violations")) for n in names]
    return one_row.select(F.explode(F.array(*pairs)).alias("_c")).select(
        "_c.check", "_c.violations", (F.col("_c.violations") == 0).alias("passed")
    )


def _double_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}


# Violation counts as aggregate expressions. Any number of them can be
# evaluated together in one aggregation over a table.


def check_row_count(allowed: tuple[int, ...]) -> Column:
    """0 when the row count is one of ``allowed``, else 1."""
    return F.when(F.count(F.lit(1)).isin(list(allowed)), 0).otherwise(1)


def check_not_null(column: str, is_double: bool = False) -> Column:
    """Rows where the column is null, or NaN for a double column."""
    return F.count_if(~_present(F.col(column), is_double))


def check_positive(column: str, is_double: bool = False) -> Column:
    """Rows where the value is not above 0; null and NaN fail."""
    c = F.col(column)
    return F.count_if(~_holds(_present(c, is_double) & (c > 0)))


def check_range(column: str, lo: float, hi: float) -> Column:
    """Rows where the value is outside ``lo`` to ``hi``, inclusive; null and NaN fail."""
    c = F.col(column)
    return F.count_if(~_holds(_present(c, True) & c.between(lo, hi)))


def check_column_order(*columns: str) -> Column:
    """Rows where the columns are not in non-decreasing order; a null operand fails."""
    cols = [F.col(c) for c in columns]
    ordered = cols[0].isNotNull()
    for a, b in zip(cols, cols[1:]):
        ordered = ordered & b.isNotNull() & (a <= b)
    return F.count_if(~_holds(ordered))


def check_any_row(predicate: Column) -> Column:
    """0 when some row satisfies ``predicate``, else 1."""
    return F.when(F.count_if(_holds(predicate)) > 0, 0).otherwise(1)


def check_period_coverage(period: Column, expected: list[int]) -> Column:
    """Periods in exactly one of: the distinct values of ``period`` and ``expected``.

    The distinct periods are gathered as a set, bounded by the number of
    periods, not by the rows.
    """
    want = F.array(*(F.lit(y) for y in expected))
    seen = F.array_compact(F.collect_set(period))
    return F.size(F.array_except(want, seen)) + F.size(F.array_except(seen, want))


def check_accepted_values(df: DataFrame, column: str, accepted: DataFrame, accepted_column: str, name: str) -> DataFrame:
    """One-row frame: rows of ``df`` whose value matches no accepted value (an anti-join)."""
    names = accepted.select(F.col(accepted_column).alias("_accepted")).distinct()
    return df.join(names, df[column] == names["_accepted"], "left_anti").agg(F.count(F.lit(1)).alias(name))


def check_unique(df: DataFrame, column: str, name: str) -> DataFrame:
    """One-row frame: the number of non-null values occurring more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias(name))
    )


def run_checks(df: DataFrame, checks: dict[str, Column], extra: list[DataFrame] = ()) -> DataFrame:
    """Evaluate aggregate checks in one pass, add one-row check frames, return rows."""
    one = df.agg(*(v.alias(k) for k, v in checks.items()))
    for frame in extra:
        one = attach_one_row(one, frame)
    names = list(checks) + [c for frame in extra for c in frame.columns]
    return _as_rows(one, names)


def panel_quality_checks(
    panel: DataFrame,
    register: DataFrame,
    allowed_row_counts: tuple[int, ...] = DEFAULT_ALLOWED_ROW_COUNTS,
    first: int = 2013,
    last: int = 2025,
) -> DataFrame:
    """Row count, nulls, registered names, year coverage, signs, ranges and order."""
    doubles = _double_columns(panel)
    checks: dict[str, Column] = {"row_count": check_row_count(allowed_row_counts)}
    for c in PANEL_COLUMNS:
        checks[f"not_null:{c}"] = check_not_null(c, c in doubles)
    checks["year_coverage"] = check_period_coverage(F.col("year"), list(range(first, last + 1)))
    for c in ["total_employed", "manufacturing_employed", "healthcare_employed"]:
        checks[f"positive:{c}"] = check_positive(c, c in doubles)
    for c, lo, hi in [("manufacturing_share", 0, 100), ("healthcare_share", 0, 100), ("old_age_dependency_ratio", 20, 60)]:
        checks[f"range:{c}"] = check_range(c, lo, hi)
    for c in ["manufacturing_employed", "healthcare_employed"]:
        checks[f"order:{c}"] = check_column_order(c, "total_employed")
    unknown = check_accepted_values(panel, "region", register, "area_name", "accepted_values:region")
    return run_checks(panel, checks, [unknown])


MART_CHECKS = [
    "not_null:transformed_labour.year",
    "not_null:transformed_labour.region",
    "not_null:transformed_labour.total_employed",
    "not_null:recovery_scores.region",
    "not_null:recovery_scores.recovery_score",
    "not_null:recovery_scores.shock_magnitude",
    "unique:recovery_scores.region",
]


def mart_schema_tests(panel: DataFrame, scores: DataFrame) -> DataFrame:
    """Six not-null tests and region uniqueness on the published panel and scores."""
    panel_nulls = panel.agg(
        *(check_not_null(c).alias(f"not_null:transformed_labour.{c}") for c in ["year", "region", "total_employed"])
    )
    score_nulls = scores.agg(
        *(
            check_not_null(c).alias(f"not_null:recovery_scores.{c}")
            for c in ["region", "recovery_score", "shock_magnitude"]
        )
    )
    unique = check_unique(scores, "region", "unique:recovery_scores.region")
    return _as_rows(attach_one_row(attach_one_row(panel_nulls, score_nulls), unique), MART_CHECKS)


def forecast_quality_checks(forecast: DataFrame, expected_years: tuple[int, ...] = (2026, 2027, 2028)) -> DataFrame:
    """Forecast rows exist, cover the expected years, are positive and ordered."""
    flagged = _holds(F.col("is_forecast"))
    checks = {
        "any_forecast": check_any_row(flagged),
        "forecast_years": check_period_coverage(F.when(flagged, F.col("year")), list(expected_years)),
        "positive:yhat": check_positive("yhat"),
        "positive:yhat_lower": check_positive("yhat_lower"),
        "order:interval": check_column_order("yhat_lower", "yhat", "yhat_upper"),
    }
    return run_checks(forecast, checks)

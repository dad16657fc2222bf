"""Numeric expressions: unit scaling, exact percentages, rounding and signs.

Raw figures are persons in thousands with one decimal. They are scaled to
whole persons row by row, before any sum, so that sums do not depend on the
order of addition.

Percentages come in two flavours:

* ``exact_percent`` works on decimals: the quotient is exact to 15 digits and
  is rounded to two decimals with halves away from zero. ``0.125`` becomes
  ``0.13``. A zero or null denominator gives null instead of an error.
* ``binary_percent`` works on doubles and rounds with ``rint`` (halves to
  even on the binary value), as an in-memory float pipeline does. A zero
  denominator gives an infinity, or NaN for ``0 / 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts are cast to this type before exact division: 19 integer digits hold
# any 64-bit count and leave room for 15 fractional digits in the quotient.
COUNT_DECIMAL = "decimal(19,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_years(first: int, last: int) -> list[str]:
    """The decimal texts of the years ``first`` to ``last``, both included."""
    return [str(y) for y in range(first, last + 1)]


def in_window(year_text: Column | str, first: int = 2013, last: int = 2025) -> Column:
    """Filter predicate: the year text is exactly one of the window years.

    No trimming: ``'2019*'``, ``' 2019'`` and ``'Notes'`` are outside, and a
    null year gives null, which a filter drops. A bare ``IN`` list on the
    text column reaches the Parquet scan as a pushed filter, so rows of other
    years are skipped by row-group statistics. The column is cast to text,
    which is a no-op for text and makes an integer year column work too.
    """
    return _col(year_text).cast("string").isin(window_years(first, last))


def is_window_year(year_text: Column | str, first: int = 2013, last: int = 2025) -> Column:
    """Like :func:`in_window` but never null, for counting: null years are outside."""
    return F.coalesce(in_window(year_text, first, last), F.lit(False))


def to_persons(thousands: Column | str, rounding: str = "nearest") -> Column:
    """Thousands with one decimal to whole persons, as a 64-bit integer.

    ``nearest`` rounds halves to even (``64.1 * 1000`` is 64100);
    ``truncate`` cuts toward zero (64099), as a plain integer cast does.
    """
    scaled = _col(thousands) * F.lit(1000)
    if rounding == "nearest":
        return F.rint(scaled).cast("long")
    if rounding == "truncate":
        return scaled.cast("long")
    raise ValueError(f"unknown rounding {rounding!r}")


def exact_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator``, exact, rounded to 2 decimals.

    Halves round away from zero. Null when the denominator is 0 or null or the
    numerator is null. Returned as a double.
    """
    n = _col(numerator).cast(COUNT_DECIMAL) * F.lit(100)
    d = _col(denominator).cast(COUNT_DECIMAL)
    return F.round(F.try_divide(n, d), 2).cast("double")


def exact_mean_2dp(values: Column | str) -> Column:
    """Aggregate: exact mean of two-decimal values, rounded to 2 decimals.

    Halves round away from zero; nulls are skipped and the result is null
    when there is no value. The values are summed as whole hundredths and
    the rounded quotient is taken in integer arithmetic, so the result is
    exact however many rows (repeats included) a group holds.
    """
    hundredths = F.round(_col(values) * F.lit(100)).cast("long")
    total, n = F.sum(hundredths), F.count(hundredths)
    # Halves away from zero: (2|S| + n) div (2n), with the sign of S.
    magnitude = F.call_function("div", F.lit(2) * F.abs(total) + n, F.lit(2) * n)
    return F.when(n > 0, (F.signum(total) * magnitude) / F.lit(100.0)).cast("double")


def rint_2dp(value: Column | str) -> Column:
    """Round a double to 2 decimals as ``rint(v * 100) / 100``.

    This is NumPy's rounding: halves to even on the binary value, so 1.015
    gives 1.01. Infinities and NaN pass through.
    """
    return F.rint(_col(value) * F.lit(100.0)) / F.lit(100.0)


def binary_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` in doubles, rounded by :func:`rint_2dp`.

    Division by zero gives an infinity, or NaN for ``0 / 0``; a null operand
    gives null. IEEE division is written out so ANSI mode does not raise.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    inf = F.lit(float("inf"))
    quotient = (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, inf)
        .when(n < 0, -inf)
        .otherwise(F.lit(float("nan")))
    )
    return rint_2dp(quotient * F.lit(100.0))


def round_to_count(value: Column | str) -> Column:
    """Round a double to a whole count, halves to even, as a 64-bit integer."""
    return F.rint(_col(value)).cast("long")


def year_start(year: Column | str) -> Column:
    """1 January of an integer year, as a date."""
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def sign_class(value: Column | str, zero_is: str) -> Column:
    """Label a score ``gain`` or ``loss``.

    With ``zero_is="gain"`` only a value below zero is a loss, so 0, null and
    NaN are gains (the shock colouring). With ``zero_is="loss"`` only a value
    above zero is a gain, so 0, null and NaN are losses (the recovery
    colouring). NaN compares greater than any number in Spark, so it is
    tested explicitly.
    """
    v = _col(value)
    finite = ~F.isnan(v)
    if zero_is == "gain":
        loss = F.coalesce(finite & (v < 0), F.lit(False))
        return F.when(loss, F.lit("loss")).otherwise(F.lit("gain"))
    if zero_is == "loss":
        gain = F.coalesce(finite & (v > 0), F.lit(False))
        return F.when(gain, F.lit("gain")).otherwise(F.lit("loss"))
    raise ValueError(f"unknown zero_is {zero_is!r}")

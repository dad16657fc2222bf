"""Label cleaning: region names, area codes, sector classes and age buckets.

Every function returns a Spark ``Column`` so the logic stays inside the JVM
and whole-stage code generation; nothing here runs Python per row.

Two rule sets exist for sectors, ages and trimming. The *scheduled* rules are
the defaults used by the published tables. The *legacy* rules reproduce the
older in-memory transformation, which used looser keyword tests and trimmed
all whitespace; they stay reachable through ``rule="legacy"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords tested against the upper-cased economic-section label, in order;
# the first one found decides the class.
SECTOR_KEYWORDS_SCHEDULED = (("MANUFACTUR", "manufacturing"), ("HEALTH", "healthcare"))
SECTOR_KEYWORDS_LEGACY = (("MANUFACTURING", "manufacturing"), ("HEALTH", "healthcare"))
SECTOR_CLASSES = ("manufacturing", "healthcare", "other")

# The two age-band labels the scheduled rule recognises exactly; any other
# label, including 'Total' and null, counts as working age.
AGE_BAND_UNDER_15 = "Under 15 years"
AGE_BAND_OVER_65 = "65 years and older"
AGE_BUCKETS = ("under_15", "working_age", "over_65")

# The seven age bands of the population export, youngest first.
AGE_BANDS = (
    "Under 15 years",
    "15 to 24 years",
    "25 to 34 years",
    "35 to 44 years",
    "45 to 54 years",
    "55 to 64 years",
    "65 years and older",
)

# Python's str.strip() whitespace: Unicode White_Space plus the ASCII
# separators U+001C to U+001F.
_ALL_WHITESPACE = r"[\s\x{1C}-\x{1F}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_name(area: Column | str, rule: str = "scheduled") -> Column:
    """The entity name of an area label: the text before the first ``<``.

    ``Vienna <AT13>`` becomes ``Vienna``; a label without ``<`` is kept whole.
    The scheduled rule strips only U+0020 spaces at both ends, so tabs and
    no-break spaces survive; the legacy rule strips every kind of whitespace.
    """
    head = F.substring_index(_col(area), "<", 1)
    if rule == "scheduled":
        return F.trim(head)
    if rule == "legacy":
        return F.regexp_replace(head, rf"(?U)^{_ALL_WHITESPACE}+|{_ALL_WHITESPACE}+$", "")
    raise ValueError(f"unknown rule {rule!r}")


def comparable_name(name: Column | str) -> Column:
    """A name as it is compared: no white space at its ends, lower case, umlauts written out."""
    bare = F.regexp_replace(_col(name), rf"(?U)^{_ALL_WHITESPACE}+|{_ALL_WHITESPACE}+$", "")
    plain = F.lower(bare)
    for umlaut, written in (("ä", "ae"), ("ö", "oe"), ("ü", "ue")):
        plain = F.replace(plain, F.lit(umlaut), F.lit(written))
    return plain


def area_code(area: Column | str) -> Column:
    """The code inside an area label: after the first ``<`` up to the next ``>``.

    Runs to the end of the text when there is no ``>``; null without ``<``.
    """
    a = _col(area)
    pos = F.instr(a, "<")
    rest = F.when(pos > 0, a.substr(pos + 1, F.length(a)))
    return F.substring_index(rest, ">", 1)


def sector_class(label: Column | str, rule: str = "scheduled") -> Column:
    """Classify an economic-section label as manufacturing, healthcare or other.

    The label is upper-cased and tested for each keyword in turn; a label
    matching none, or a null label, is ``other``.
    """
    keywords = {"scheduled": SECTOR_KEYWORDS_SCHEDULED, "legacy": SECTOR_KEYWORDS_LEGACY}[rule]
    up = F.upper(_col(label))
    expr = None
    for keyword, cls in keywords:
        cond = F.coalesce(up.contains(keyword), F.lit(False))
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr.otherwise(F.lit("other"))


def age_bucket(band: Column | str, rule: str = "scheduled") -> Column:
    """Map an age-band label to ``under_15``, ``working_age`` or ``over_65``.

    Scheduled: exact, case-sensitive equality with the two edge bands.
    Legacy: the lower-cased label containing ``under 15``, else ``65``.
    """
    b = _col(band)
    if rule == "scheduled":
        under, over = b == F.lit(AGE_BAND_UNDER_15), b == F.lit(AGE_BAND_OVER_65)
    elif rule == "legacy":
        low = F.lower(b)
        under, over = low.contains("under 15"), low.contains("65")
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return (
        F.when(F.coalesce(under, F.lit(False)), F.lit("under_15"))
        .when(F.coalesce(over, F.lit(False)), F.lit("over_65"))
        .otherwise(F.lit("working_age"))
    )

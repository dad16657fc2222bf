"""Column expressions for labels and numbers; see :mod:`.labels` and :mod:`.numbers`."""

from .labels import (
    AGE_BANDS,
    AGE_BUCKETS,
    SECTOR_CLASSES,
    age_bucket,
    area_code,
    comparable_name,
    region_name,
    sector_class,
)
from .numbers import (
    binary_percent,
    exact_mean_2dp,
    exact_percent,
    in_window,
    is_window_year,
    rint_2dp,
    round_to_count,
    sign_class,
    to_persons,
    window_years,
    year_start,
)

__all__ = [
    "AGE_BANDS",
    "AGE_BUCKETS",
    "SECTOR_CLASSES",
    "age_bucket",
    "area_code",
    "binary_percent",
    "comparable_name",
    "exact_mean_2dp",
    "exact_percent",
    "in_window",
    "is_window_year",
    "region_name",
    "rint_2dp",
    "round_to_count",
    "sector_class",
    "sign_class",
    "to_persons",
    "window_years",
    "year_start",
]

"""Reference SQL for the deterministic jobs, written for DuckDB.

Each constant computes what the job of the same name in :mod:`.jobs`
returns, over the input tables registered as views under their table names.
They serve as independent oracles in the tests: the SQL is written from the
definitions, not generated from the Spark plans.

Two arithmetic details differ between the engines and are handled here:

* DuckDB divides decimals as doubles, so exact two-decimal percentages are
  computed in integer hundredths: for ``d > 0`` the rounded value of
  ``100 * n / d`` is ``sign(n) * ((20000 * |n| + d) // (2 * d))`` hundredths.
* Persons are ``round_even(number * 1000)``; the legacy path truncates.
"""

from __future__ import annotations

from ..operators.forecast import T975, Z975

WINDOW = "(" + ", ".join(f"'{y}'" for y in range(2013, 2026)) + ")"

REGION = "trim(split_part({a}, '<', 1), ' ')"
# Whitespace as Python's str.strip() sees it.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
LEGACY_REGION = "regexp_replace(split_part({a}, '<', 1), '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _region(a: str = "area") -> str:
    return REGION.format(a=a)


def _legacy_region(a: str = "area") -> str:
    return LEGACY_REGION.replace("{a}", a)


def _pct(n: str, d: str) -> str:
    """Exact ``100 * n / d`` rounded half away from zero, as a double."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(sign(CAST({n} AS HUGEINT)) * ((20000 * abs(CAST({n} AS HUGEINT)) + CAST({d} AS HUGEINT)) "
        f"// (2 * CAST({d} AS HUGEINT))) AS DOUBLE) / 100.0 END)"
    )


def _mean2(x: str) -> str:
    """Exact mean of two-decimal values rounded half away from zero."""
    h = f"CAST(round({x} * 100) AS HUGEINT)"
    s, c = f"sum({h})", f"count({x})"
    return (
        f"(CASE WHEN {c} = 0 THEN NULL ELSE CAST(sign({s}) * ((2 * abs({s}) + {c}) // (2 * {c})) AS DOUBLE) / 100.0 END)"
    )


def _binary_pct(n: str, d: str) -> str:
    """``n / d * 100`` in doubles, IEEE on zero, then ``rint(v * 100) / 100``."""
    nn, dd = f"CAST({n} AS DOUBLE)", f"CAST({d} AS DOUBLE)"
    q = (
        f"(CASE WHEN {nn} IS NULL OR {dd} IS NULL THEN NULL WHEN {dd} <> 0 THEN {nn} / {dd} "
        f"WHEN {nn} > 0 THEN CAST('inf' AS DOUBLE) WHEN {nn} < 0 THEN CAST('-inf' AS DOUBLE) "
        f"ELSE CAST('nan' AS DOUBLE) END)"
    )
    return f"(round_even({q} * 100 * 100, 0) / 100)"


SECTOR_SQL_CLASS = (
    "CASE WHEN contains(upper(sector_label), 'MANUFACTUR') THEN 'manufacturing' "
    "WHEN contains(upper(sector_label), 'HEALTH') THEN 'healthcare' ELSE 'other' END"
)
SECTOR_LEGACY_CLASS = (
    "CASE WHEN contains(upper(sector_label), 'MANUFACTURING') THEN 'manufacturing' "
    "WHEN contains(upper(sector_label), 'HEALTH') THEN 'healthcare' ELSE 'other' END"
)
AGE_SQL_CLASS = (
    "CASE WHEN age_band = 'Under 15 years' THEN 'under_15' "
    "WHEN age_band = '65 years and older' THEN 'over_65' ELSE 'working_age' END"
)
AGE_LEGACY_CLASS = (
    "CASE WHEN contains(lower(age_band), 'under 15') THEN 'under_15' "
    "WHEN contains(lower(age_band), '65') THEN 'over_65' ELSE 'working_age' END"
)

PERSONS = "CAST(round_even(number * 1000, 0) AS BIGINT)"
LEGACY_PERSONS = "CAST(trunc(number * 1000) AS BIGINT)"


def _staging_ctes(legacy: bool = False) -> str:
    region = _legacy_region() if legacy else _region()
    persons = LEGACY_PERSONS if legacy else PERSONS
    sector = SECTOR_LEGACY_CLASS if legacy else SECTOR_SQL_CLASS
    age = AGE_LEGACY_CLASS if legacy else AGE_SQL_CLASS
    keep = " AND number IS NOT NULL" if legacy else ""
    return f"""
stg_totals AS (
  SELECT CAST(year AS INTEGER) AS year, {region} AS region, {persons} AS total_employed
  FROM raw_total_employment WHERE year IN {WINDOW}{keep}
),
sector_rows AS (
  SELECT CAST(year AS INTEGER) AS year, {region} AS region, {persons} AS persons, {sector} AS cls
  FROM raw_sector_employment WHERE year IN {WINDOW}{keep}
),
stg_sectors AS (
  SELECT year, region,
    CAST(sum(CASE WHEN cls = 'manufacturing' THEN persons END) AS BIGINT) AS manufacturing_employed,
    CAST(sum(CASE WHEN cls = 'healthcare' THEN persons END) AS BIGINT) AS healthcare_employed
  FROM sector_rows GROUP BY year, region
),
age_rows AS (
  SELECT CAST(year AS INTEGER) AS year, {region} AS region, {persons} AS persons, {age} AS bucket
  FROM raw_age_demographics WHERE year IN {WINDOW}{keep}
),
stg_demographics AS (
  SELECT year, region,
    CAST(sum(CASE WHEN bucket = 'under_15' THEN persons END) AS BIGINT) AS pop_under_15,
    CAST(sum(CASE WHEN bucket = 'working_age' THEN persons END) AS BIGINT) AS pop_working_age,
    CAST(sum(CASE WHEN bucket = 'over_65' THEN persons END) AS BIGINT) AS pop_over_65
  FROM age_rows GROUP BY year, region
)"""


def _panel_cte(name: str = "panel", legacy: bool = False) -> str:
    pct = _binary_pct if legacy else _pct
    return f"""
{name} AS (
  SELECT t.year, t.region, t.total_employed, s.manufacturing_employed, s.healthcare_employed,
    {pct('s.manufacturing_employed', 't.total_employed')} AS manufacturing_share,
    {pct('s.healthcare_employed', 't.total_employed')} AS healthcare_share,
    d.pop_under_15, d.pop_working_age, d.pop_over_65,
    {pct('d.pop_over_65', 'd.pop_working_age')} AS old_age_dependency_ratio
  FROM stg_totals t
  JOIN stg_sectors s ON s.year = t.year AND s.region = t.region
  JOIN stg_demographics d ON d.year = t.year AND d.region = t.region
)"""


PANEL_PRELUDE = "WITH" + _staging_ctes() + "," + _panel_cte()

SCORES_CTE = f"""
scores AS (
  SELECT region,
    max(CASE WHEN year = 2019 THEN total_employed END) AS employed_2019,
    max(CASE WHEN year = 2020 THEN total_employed END) AS employed_2020,
    max(CASE WHEN year = 2023 THEN total_employed END) AS employed_2023,
    {_mean2('old_age_dependency_ratio')} AS old_age_dependency_ratio,
    {_mean2('manufacturing_share')} AS manufacturing_share,
    {_mean2('healthcare_share')} AS healthcare_share
  FROM panel GROUP BY region
),
scored AS (
  SELECT region, employed_2019, employed_2020, employed_2023,
    old_age_dependency_ratio, manufacturing_share, healthcare_share,
    {_pct('employed_2020 - employed_2019', 'employed_2019')} AS shock_magnitude,
    {_pct('employed_2023 - employed_2019', 'employed_2019')} AS recovery_score
  FROM scores
)"""


def _rebound_cte(panel: str = "panel") -> str:
    return f"""
rebound AS (
  SELECT b.region, b.total_employed AS employed_2019, s.total_employed AS employed_2020,
    r.total_employed AS employed_2023,
    b.old_age_dependency_ratio, b.manufacturing_share, b.healthcare_share,
    {_binary_pct('s.total_employed - b.total_employed', 'b.total_employed')} AS shock_magnitude,
    {_binary_pct('r.total_employed - s.total_employed', 'b.total_employed')} AS recovery_score
  FROM (SELECT * FROM {panel} WHERE year = 2019) b
  JOIN (SELECT * FROM {panel} WHERE year = 2020) s ON s.region = b.region
  JOIN (SELECT * FROM {panel} WHERE year = 2023) r ON r.region = b.region
)"""


SCORES_PRELUDE = PANEL_PRELUDE + "," + SCORES_CTE
REBOUND_PRELUDE = PANEL_PRELUDE + "," + _rebound_cte()

STAGE_TOTALS_SQL = "WITH" + _staging_ctes() + "\nSELECT year, region, total_employed FROM stg_totals"
STAGE_SECTORS_SQL = "WITH" + _staging_ctes() + "\nSELECT * FROM stg_sectors"
STAGE_DEMOGRAPHICS_SQL = "WITH" + _staging_ctes() + "\nSELECT * FROM stg_demographics"

POPULATION_BY_BUCKET_SQL = (
    "WITH"
    + _staging_ctes()
    + "\nSELECT year, region, bucket AS age_bucket, CAST(sum(persons) AS BIGINT) AS population "
    "FROM age_rows GROUP BY year, region, bucket"
)

SECTOR_PIVOT_OBSERVED_SQL = (
    "WITH"
    + _staging_ctes()
    + """
SELECT year, region,
  CAST(sum(CASE WHEN cls = 'manufacturing' THEN persons END) AS BIGINT) AS manufacturing,
  CAST(sum(CASE WHEN cls = 'healthcare' THEN persons END) AS BIGINT) AS healthcare,
  CAST(sum(CASE WHEN cls = 'other' THEN persons END) AS BIGINT) AS other
FROM sector_rows GROUP BY year, region"""
)

BUILD_PANEL_SQL = PANEL_PRELUDE + "\nSELECT * FROM panel"
LEGACY_PANEL_SQL = "WITH" + _staging_ctes(legacy=True) + "," + _panel_cte(legacy=True) + "\nSELECT * FROM panel"
RECOVERY_SCORES_SQL = SCORES_PRELUDE + "\nSELECT * FROM scored"
REBOUND_SCORES_SQL = REBOUND_PRELUDE + "\nSELECT * FROM rebound"
LEGACY_TRANSFORM_RUN_SQL = (
    "WITH" + _staging_ctes(legacy=True) + "," + _panel_cte(legacy=True) + "," + _rebound_cte() + "\nSELECT * FROM rebound"
)

LIST_REGIONS_SQL = (
    SCORES_PRELUDE
    + """
SELECT CAST(row_number() OVER (ORDER BY recovery_score DESC NULLS FIRST, region ASC) AS INTEGER) AS rank,
  region, recovery_score, shock_magnitude, old_age_dependency_ratio, manufacturing_share, healthcare_share
FROM scored"""
)

PERIOD_SNAPSHOT_SQL = (
    PANEL_PRELUDE
    + """
SELECT region, total_employed AS employed, old_age_dependency_ratio, manufacturing_share, healthcare_share
FROM panel WHERE year = 2019"""
)

SECTOR_SHARE_MEDIANS_SQL = (
    PANEL_PRELUDE
    + """
SELECT CAST(median(manufacturing_share) AS DOUBLE) AS manufacturing_median,
  CAST(median(healthcare_share) AS DOUBLE) AS healthcare_median
FROM panel WHERE year = 2019"""
)

PANEL_VALUE_BOUNDS_SQL = (
    PANEL_PRELUDE
    + """
SELECT region, min(year) AS first_year, max(year) AS last_year, min(total_employed) AS min_employed,
  max(total_employed) AS max_employed, min(old_age_dependency_ratio) AS min_ratio,
  max(old_age_dependency_ratio) AS max_ratio
FROM panel GROUP BY region"""
)

SECTOR_COMPOSITION_SQL = (
    PANEL_PRELUDE
    + """
SELECT CAST(row_number() OVER (ORDER BY manufacturing_share DESC NULLS LAST, region ASC,
    healthcare_share DESC NULLS LAST) AS INTEGER) AS rank,
  region, manufacturing_share, healthcare_share
FROM panel WHERE year = 2019"""
)

_COHORT_ORDER = "manufacturing_share DESC NULLS LAST, region ASC, recovery_score ASC NULLS LAST"

TOP_MANUFACTURING_REGIONS_SQL = (
    REBOUND_PRELUDE
    + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_COHORT_ORDER}) AS INTEGER) AS rank,
    region, manufacturing_share, recovery_score FROM rebound
) WHERE rank <= 3"""
)

BOTTOM_MANUFACTURING_REGIONS_SQL = (
    REBOUND_PRELUDE
    + f"""
SELECT rank, region, manufacturing_share, recovery_score FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_COHORT_ORDER}) AS INTEGER) AS rank, count(*) OVER () AS n,
    region, manufacturing_share, recovery_score FROM rebound
) WHERE rank > n - 3"""
)

SCORE_SIGN_CLASSES_SQL = (
    REBOUND_PRELUDE
    + """
SELECT region, shock_magnitude, recovery_score,
  CASE WHEN NOT isnan(shock_magnitude) AND shock_magnitude < 0 THEN 'loss' ELSE 'gain' END AS shock_class,
  CASE WHEN NOT isnan(recovery_score) AND recovery_score > 0 THEN 'gain' ELSE 'loss' END AS recovery_class
FROM rebound"""
)

NATIONAL_SERIES_SQL = (
    PANEL_PRELUDE
    + f"""
, sums AS (
  SELECT year, count(DISTINCT region) AS regions,
    CAST(sum(total_employed) AS BIGINT) AS total_employed,
    CAST(sum(manufacturing_employed) AS BIGINT) AS manufacturing_employed,
    CAST(sum(healthcare_employed) AS BIGINT) AS healthcare_employed,
    CAST(sum(pop_working_age) AS BIGINT) AS pop_working_age,
    CAST(sum(pop_over_65) AS BIGINT) AS pop_over_65
  FROM panel GROUP BY year
)
SELECT year, CAST(regions AS BIGINT) AS regions, total_employed, manufacturing_employed, healthcare_employed,
  pop_working_age, pop_over_65,
  {_pct('manufacturing_employed', 'total_employed')} AS manufacturing_share,
  {_pct('healthcare_employed', 'total_employed')} AS healthcare_share,
  {_pct('pop_over_65', 'pop_working_age')} AS old_age_dependency_ratio
FROM sums"""
)

_LONG_RAW = f"""
long_raw AS (
  SELECT 'raw_total_employment' AS source, year, area, CAST(NULL AS VARCHAR) AS category, number FROM raw_total_employment
  UNION ALL
  SELECT 'raw_sector_employment', year, area, sector_label, number FROM raw_sector_employment
  UNION ALL
  SELECT 'raw_age_demographics', year, area, age_band, number FROM raw_age_demographics
)"""

DROP_METADATA_ROWS_SQL = f"WITH{_LONG_RAW}\nSELECT source, year, area, category, number FROM long_raw WHERE year IN {WINDOW}"

CONFLICTING_RAW_ROWS_SQL = f"""WITH{_LONG_RAW}
SELECT source, year, area, category, count(*) AS rows, count(DISTINCT number) AS distinct_numbers,
  min(number) AS min_number, max(number) AS max_number
FROM long_raw WHERE year IN {WINDOW}
GROUP BY source, year, area, category HAVING count(DISTINCT number) >= 2"""

REGION_LABEL_MAP_SQL = f"""WITH{_LONG_RAW}
SELECT area, {_region()} AS region,
  CASE WHEN strpos(area, '<') > 0 THEN split_part(substr(area, strpos(area, '<') + 1), '>', 1) END AS code,
  count(*) AS rows
FROM long_raw WHERE area IS NOT NULL GROUP BY area"""

_BARE_NAME = "lower(regexp_replace({a}, '^" + _WS + "+|" + _WS + "+$', '', 'g'))"
_SAME_NAME = f"replace(replace(replace({_BARE_NAME}, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue')"

RESOLVE_AREA_LABELS_SQL = f"""WITH{_LONG_RAW},
labels AS (
  SELECT area, count(*) AS rows, {_SAME_NAME.replace("{a}", "area")} AS name,
    CASE WHEN strpos(area, '<') > 0 THEN split_part(substr(area, strpos(area, '<') + 1), '>', 1) END AS code
  FROM long_raw WHERE area IS NOT NULL GROUP BY area),
found AS (
  SELECT l.*, c.area_code AS own_code, c.area_name AS own_name,
    (SELECT count(*) FROM area_register r WHERE {_SAME_NAME.replace("{a}", "r.area_name")} = l.name) AS areas,
    (SELECT min(r.area_code) FROM area_register r WHERE {_SAME_NAME.replace("{a}", "r.area_name")} = l.name) AS name_code
  FROM labels l LEFT JOIN area_register c ON c.area_code = l.code),
decided AS (
  SELECT *, CASE WHEN code IS NOT NULL THEN CASE WHEN own_code IS NULL THEN 'unknown' ELSE 'code' END
    WHEN areas = 0 THEN 'unknown' WHEN areas = 1 THEN 'name' ELSE 'ambiguous' END AS match
  FROM found)
SELECT d.area, d.rows, d.match, r.area_code, r.area_name
FROM decided d LEFT JOIN area_register r
  ON r.area_code = CASE d.match WHEN 'code' THEN d.own_code WHEN 'name' THEN d.name_code END"""

SECTOR_LABEL_CLASSES_SQL = f"""
SELECT sector_label, {SECTOR_SQL_CLASS} AS sql_class,
  CASE WHEN sector_label IS NULL THEN NULL ELSE {SECTOR_LEGACY_CLASS} END AS legacy_class,
  count(*) AS rows
FROM raw_sector_employment WHERE area IS NOT NULL GROUP BY sector_label"""

AGE_BAND_CLASSES_SQL = f"""
SELECT age_band, {AGE_SQL_CLASS} AS sql_class,
  CASE WHEN age_band IS NULL THEN NULL ELSE {AGE_LEGACY_CLASS} END AS legacy_class,
  count(*) AS rows
FROM raw_age_demographics WHERE area IS NOT NULL GROUP BY age_band"""


def _audit_part(table: str) -> str:
    window = f"year IN {WINDOW}"
    return f"""
SELECT '{table}' AS source, count(*) AS rows,
  count(*) FILTER (WHERE area IS NULL) AS footer_rows,
  count(*) FILTER (WHERE {window}) AS window_rows,
  count(*) FILTER (WHERE area IS NOT NULL AND NOT coalesce({window}, false)) AS other_year_rows,
  count(*) FILTER (WHERE {window} AND number IS NULL) AS null_numbers,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  count(*) FILTER (WHERE {window} AND NOT coalesce(contains(area, '<'), false)) AS labels_without_code,
  count(DISTINCT CASE WHEN {window} THEN {_region()} END) AS regions
FROM {table}"""


RAW_INPUT_AUDIT_SQL = "\nUNION ALL".join(
    _audit_part(t) for t in ("raw_total_employment", "raw_sector_employment", "raw_age_demographics")
)

MISSING_YEARS_SQL = (
    PANEL_PRELUDE
    + """
, regions AS (SELECT DISTINCT region FROM panel),
years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2013, 2026))
SELECT r.region, y.year FROM regions r CROSS JOIN years y
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.region = r.region AND p.year = y.year)"""
)

UNKNOWN_REGIONS_SQL = f"""WITH{_LONG_RAW}
, rows AS (SELECT {_region()} AS region, source FROM long_raw WHERE year IN {WINDOW} AND area IS NOT NULL)
SELECT region, count(*) AS rows, list_sort(list_distinct(list(source))) AS sources
FROM rows WHERE region NOT IN (SELECT area_name FROM area_register)
GROUP BY region"""

FORECAST_CALENDAR_SQL = (
    PANEL_PRELUDE
    + """
, history AS (SELECT region, year, true AS is_history FROM panel),
future AS (
  SELECT region, CAST(last + k AS INTEGER) AS year, false AS is_history
  FROM (SELECT region, max(year) AS last FROM panel GROUP BY region), range(1, 4) AS t(k)
)
SELECT region, year, make_date(year, 1, 1) AS ds, is_history
FROM (SELECT * FROM history UNION ALL SELECT * FROM future)"""
)

MART_SCHEMA_TESTS_SQL = (
    SCORES_PRELUDE
    + """
SELECT check_name AS "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
  SELECT 'not_null:transformed_labour.year' AS check_name, count(*) FILTER (WHERE year IS NULL) AS violations FROM panel
  UNION ALL SELECT 'not_null:transformed_labour.region', count(*) FILTER (WHERE region IS NULL) FROM panel
  UNION ALL SELECT 'not_null:transformed_labour.total_employed', count(*) FILTER (WHERE total_employed IS NULL) FROM panel
  UNION ALL SELECT 'not_null:recovery_scores.region', count(*) FILTER (WHERE region IS NULL) FROM scored
  UNION ALL SELECT 'not_null:recovery_scores.recovery_score', count(*) FILTER (WHERE recovery_score IS NULL) FROM scored
  UNION ALL SELECT 'not_null:recovery_scores.shock_magnitude', count(*) FILTER (WHERE shock_magnitude IS NULL) FROM scored
  UNION ALL SELECT 'unique:recovery_scores.region', count(*) FROM (
    SELECT region FROM scored WHERE region IS NOT NULL GROUP BY region HAVING count(*) > 1)
)"""
)

REGION_RECOVERY_SQL = (
    SCORES_PRELUDE
    + """
SELECT * FROM scored WHERE lower(region) = lower('velmora') ORDER BY region LIMIT 1"""
)

MEDIAN_SPLIT_SQL = (
    REBOUND_PRELUDE
    + """
, medians AS (
  SELECT CAST(median(manufacturing_share) AS DOUBLE) AS mm, CAST(median(healthcare_share) AS DOUBLE) AS hm
  FROM panel WHERE year = 2019
)
SELECT region, manufacturing_share, healthcare_share, recovery_score,
  CASE WHEN coalesce(manufacturing_share > mm, false) AND coalesce(healthcare_share > hm, false) THEN 'both'
       WHEN coalesce(manufacturing_share > mm, false) THEN 'manufacturing-heavy'
       WHEN coalesce(healthcare_share > hm, false) THEN 'healthcare-heavy'
       ELSE 'neither' END AS profile
FROM rebound, medians"""
)

_COHORTS = f"""
, ordered AS (
  SELECT row_number() OVER (ORDER BY {_COHORT_ORDER}) AS rank, count(*) OVER () AS n, region, recovery_score
  FROM rebound
),
top_c AS (SELECT * FROM ordered WHERE rank <= 3),
bottom_c AS (SELECT * FROM ordered WHERE rank > n - 3),
summary AS (
  SELECT (SELECT list(region ORDER BY rank) FROM top_c) AS top_regions,
    (SELECT list(region ORDER BY rank) FROM bottom_c) AS bottom_regions,
    (SELECT avg(recovery_score) FROM top_c) AS top_mean,
    (SELECT avg(recovery_score) FROM bottom_c) AS bottom_mean
)"""

COHORT_CONTRAST_SQL = (
    REBOUND_PRELUDE
    + _COHORTS
    + """
SELECT top_regions, bottom_regions, top_mean, bottom_mean, bottom_mean - top_mean AS gap FROM summary"""
)

EXCLUSION_SENSITIVITY_SQL = (
    REBOUND_PRELUDE
    + _COHORTS
    + """
, without AS (
  SELECT CAST(count(*) AS INTEGER) AS bottom_size, avg(recovery_score) AS bottom_mean_without
  FROM bottom_c WHERE region IS DISTINCT FROM 'Velmora'
)
SELECT 'Velmora' AS excluded, bottom_size, bottom_mean_without, bottom_mean_without - top_mean AS gap_without,
  bottom_mean - top_mean AS gap
FROM without, summary"""
)

_VALUE_COLUMNS = [
    "total_employed", "manufacturing_employed", "healthcare_employed", "manufacturing_share", "healthcare_share",
    "pop_under_15", "pop_working_age", "pop_over_65", "old_age_dependency_ratio",
]


def _long(source: str, keys: str = "year, region") -> str:
    return "\nUNION ALL ".join(
        f"SELECT {keys}, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM {source}" for c in _VALUE_COLUMNS
    )


COMPARE_PANEL_PATHS_SQL = (
    "WITH"
    + _staging_ctes()
    + ","
    + _panel_cte("panel")
    + ", "
    + _staging_ctes(legacy=True).replace("stg_totals AS", "l_stg_totals AS", 1)
    .replace("sector_rows", "l_sector_rows")
    .replace("stg_sectors", "l_stg_sectors")
    .replace("age_rows", "l_age_rows")
    .replace("stg_demographics", "l_stg_demographics")
    + ","
    + _panel_cte("legacy", legacy=True)
    .replace("FROM stg_totals t", "FROM l_stg_totals t")
    .replace("JOIN stg_sectors s", "JOIN l_stg_sectors s")
    .replace("JOIN stg_demographics d", "JOIN l_stg_demographics d")
    + f"""
, a1 AS (SELECT * FROM panel WHERE (year, region) IN (SELECT (year, region) FROM panel GROUP BY ALL HAVING count(*) = 1)),
b1 AS (SELECT * FROM legacy WHERE (year, region) IN (SELECT (year, region) FROM legacy GROUP BY ALL HAVING count(*) = 1)),
la AS ({_long('a1')}),
lb AS ({_long('b1')})
SELECT la.year, la.region, la."column", la.value AS sql_value, lb.value AS legacy_value
FROM la JOIN lb ON la.year = lb.year AND la.region = lb.region AND la."column" = lb."column"
WHERE NOT (la.value IS NOT DISTINCT FROM lb.value)
  AND NOT (la.value IS NOT NULL AND lb.value IS NOT NULL AND isnan(la.value) AND isnan(lb.value))"""
)

COMPARE_SCORE_PATHS_SQL = (
    SCORES_PRELUDE
    + ","
    + _rebound_cte()
    + """
, s1 AS (SELECT region, any_value(shock_magnitude) AS shock_magnitude, any_value(recovery_score) AS sql_recovery
         FROM scored GROUP BY region HAVING count(*) = 1),
r1 AS (SELECT region, any_value(recovery_score) AS legacy_recovery FROM rebound GROUP BY region HAVING count(*) = 1),
both_paths AS (
  SELECT s1.region, shock_magnitude, sql_recovery, legacy_recovery, legacy_recovery - sql_recovery AS difference
  FROM s1 JOIN r1 ON s1.region = r1.region
)
SELECT region, shock_magnitude, sql_recovery, legacy_recovery, difference,
  CAST(rank() OVER (ORDER BY sql_recovery DESC NULLS LAST) AS INTEGER) AS sql_rank,
  CAST(rank() OVER (ORDER BY legacy_recovery DESC NULLS LAST) AS INTEGER) AS legacy_rank
FROM both_paths"""
)


def _bad(c: str, ok: str) -> str:
    return f"count(*) FILTER (WHERE NOT coalesce({c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND ({ok}), false))"


PANEL_QUALITY_CHECKS_SQL = (
    PANEL_PRELUDE
    + """
, checks AS (
  SELECT 'row_count' AS name, CASE WHEN count(*) IN (26, 117) THEN 0 ELSE 1 END AS v FROM panel
  UNION ALL SELECT 'not_null:year', count(*) FILTER (WHERE year IS NULL) FROM panel
  UNION ALL SELECT 'not_null:region', count(*) FILTER (WHERE region IS NULL) FROM panel
"""
    + "".join(
        f"  UNION ALL SELECT 'not_null:{c}', count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c.endswith(("share", "ratio")) else "")
        + ") FROM panel\n"
        for c in _VALUE_COLUMNS
    )
    + """  UNION ALL SELECT 'accepted_values:region', count(*) FROM panel
    WHERE NOT EXISTS (SELECT 1 FROM area_register r WHERE r.area_name = panel.region)
  UNION ALL SELECT 'year_coverage',
    (SELECT count(*) FROM range(2013, 2026) t(y) WHERE y NOT IN (SELECT year FROM panel))
    + (SELECT count(DISTINCT year) FROM panel WHERE year NOT BETWEEN 2013 AND 2025)
"""
    + "".join(f"  UNION ALL SELECT 'positive:{c}', {_bad(c, c + ' > 0')} FROM panel\n"
              for c in ["total_employed", "manufacturing_employed", "healthcare_employed"])
    + "".join(f"  UNION ALL SELECT 'range:{c}', {_bad(c, f'{c} BETWEEN {lo} AND {hi}')} FROM panel\n"
              for c, lo, hi in [("manufacturing_share", 0, 100), ("healthcare_share", 0, 100),
                                ("old_age_dependency_ratio", 20, 60)])
    + "".join(
        f"  UNION ALL SELECT 'order:{c}', count(*) FILTER (WHERE NOT coalesce({c} <= total_employed, false)) FROM panel\n"
        for c in ["manufacturing_employed", "healthcare_employed"]
    )
    + """)
SELECT name AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM checks"""
)

PROFILE_PANEL_COLUMNS_SQL = (
    PANEL_PRELUDE
    + f"""
, long AS ({_long('panel')})
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM long GROUP BY "column"
"""
)

_FIT_ROWS = """
, fit_rows AS (
  SELECT predictor, x, CAST(recovery_score AS DOUBLE) AS y FROM (
    SELECT 'old_age_dependency_ratio' AS predictor, old_age_dependency_ratio AS x, recovery_score FROM rebound
    UNION ALL SELECT 'manufacturing_share', manufacturing_share, recovery_score FROM rebound
    UNION ALL SELECT 'healthcare_share', healthcare_share, recovery_score FROM rebound
  ) WHERE x IS NOT NULL AND recovery_score IS NOT NULL AND isfinite(x) AND isfinite(recovery_score)
),
fits AS (
  SELECT p.predictor, count(f.x) AS n, regr_slope(f.y, f.x) AS slope, regr_intercept(f.y, f.x) AS intercept,
    min(f.x) AS lo, max(f.x) AS hi
  FROM (VALUES ('old_age_dependency_ratio'), ('manufacturing_share'), ('healthcare_share')) p(predictor)
  LEFT JOIN fit_rows f ON f.predictor = p.predictor GROUP BY p.predictor
),
kept AS (
  SELECT predictor, n,
    CASE WHEN n >= 2 AND hi > lo THEN slope END AS slope, CASE WHEN n >= 2 AND hi > lo THEN intercept END AS intercept,
    lo, hi FROM fits
)"""

RECOVERY_TREND_FITS_SQL = REBOUND_PRELUDE + _FIT_ROWS + "\nSELECT predictor, n, slope, intercept FROM kept"

TREND_LINE_POINTS_SQL = (
    REBOUND_PRELUDE
    + _FIT_ROWS
    + """
, pts AS (SELECT predictor, CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 99 AS x, slope, intercept
          FROM kept, range(0, 100) t(i) WHERE slope IS NOT NULL)
SELECT predictor, i, x, slope * x + intercept AS y FROM pts"""
)

_YEARLY = """
, yearly AS (SELECT region, year, max(total_employed) AS employed FROM panel GROUP BY region, year),
based AS (
  SELECT y.*, b.employed AS base FROM yearly y
  LEFT JOIN (SELECT region, employed FROM yearly WHERE year = 2019) b ON b.region = y.region
)"""

EMPLOYMENT_INDEX_SQL = (
    PANEL_PRELUDE + _YEARLY + f"\nSELECT region, year, employed, {_pct('employed', 'base')} AS employment_index FROM based"
)

RECOVERY_YEAR_SQL = (
    PANEL_PRELUDE
    + _YEARLY
    + """
SELECT region, max(base) AS employed_2019,
  CAST(min(CASE WHEN year > 2020 AND employed >= base THEN year END) AS INTEGER) AS recovery_year,
  CAST(min(CASE WHEN year > 2020 AND employed >= base THEN year END) - 2020 AS INTEGER) AS years_to_recover
FROM based GROUP BY region"""
)

DEPENDENCY_QUARTILE_RECOVERY_SQL = (
    SCORES_PRELUDE
    + """
, rows AS (SELECT * FROM scored WHERE old_age_dependency_ratio IS NOT NULL),
q AS (
  SELECT quantile_cont(old_age_dependency_ratio, 0.25) AS q1, quantile_cont(old_age_dependency_ratio, 0.5) AS q2,
    quantile_cont(old_age_dependency_ratio, 0.75) AS q3 FROM rows
),
tagged AS (
  SELECT rows.*, CAST(CASE WHEN old_age_dependency_ratio <= q1 THEN 1 WHEN old_age_dependency_ratio <= q2 THEN 2
    WHEN old_age_dependency_ratio <= q3 THEN 3 ELSE 4 END AS INTEGER) AS quartile FROM rows, q
)
SELECT quartile, count(*) AS regions, min(old_age_dependency_ratio) AS min_ratio,
  max(old_age_dependency_ratio) AS max_ratio, avg(shock_magnitude) AS mean_shock, avg(recovery_score) AS mean_recovery
FROM tagged GROUP BY quartile"""
)


def _t975(dof: str) -> str:
    """Student's t 97.5% point: a table to 30 degrees of freedom, then Cornish-Fisher."""
    z = Z975
    g = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    d = f"CAST({dof} AS DOUBLE)"
    expansion = f"({z!r} + {g[0]!r} / {d} + {g[1]!r} / ({d} * {d}) + {g[2]!r} / ({d} * {d} * {d}) + {g[3]!r} / ({d} * {d} * {d} * {d}))"
    table = "[" + ", ".join(repr(v) for v in T975) + "]"
    return f"(CASE WHEN {dof} <= 30 THEN {table}[CAST({dof} AS INTEGER)] ELSE {expansion} END)"


def _round_half_even(num: str, den: str) -> str:
    """``num / den`` (``den > 0``, integers) rounded half to even, exactly."""
    q = f"(CASE WHEN ({num}) >= 0 THEN ({num}) // ({den}) ELSE -((-({num}) + ({den}) - 1) // ({den})) END)"
    r = f"(({num}) - {q} * ({den}))"
    return (
        f"(CASE WHEN 2 * {r} > ({den}) THEN {q} + 1 WHEN 2 * {r} < ({den}) THEN {q} "
        f"WHEN (({q} % 2) + 2) % 2 = 1 THEN {q} + 1 ELSE {q} END)"
    )


def linear_forecast_sql(series_ctes: str, key: str, calendar_source: str) -> str:
    """Straight-line forecast over ``series(key, year, y)`` with integral ``y``.

    History rows come from ``calendar_source``. The fitted value is the exact
    rational from integer sums, rounded half to even in integers.
    """
    h = "HUGEINT"
    num = (
        f"(h.sv * h.det + h.slope_num * (CAST(h.n AS {h}) * CAST(c.year AS {h}) - h.sx))"
    )
    den = f"(CAST(h.n AS {h}) * h.det)"
    return f"""{series_ctes},
fits AS (
  SELECT {key}, count(*) AS n, avg(year) AS xbar, regr_sxx(y, year) AS sxx, regr_sxy(y, year) AS sxy,
    regr_syy(y, year) AS syy,
    sum(CAST(year AS {h})) AS sx, sum(CAST(y AS {h})) AS sv,
    sum(CAST(year AS {h}) * CAST(year AS {h})) AS sxx_raw, sum(CAST(year AS {h}) * CAST(y AS {h})) AS sxv_raw
  FROM series WHERE y IS NOT NULL GROUP BY {key} HAVING regr_sxx(y, year) > 0
),
halves AS (
  SELECT {key}, n, xbar, sxx, sx, sv,
    CAST(n AS {h}) * sxx_raw - sx * sx AS det, CAST(n AS {h}) * sxv_raw - sx * sv AS slope_num,
    CASE WHEN n - 2 > 0 THEN {_t975('n - 2')} * sqrt(greatest(syy - sxy * sxy / sxx, 0.0) / (n - 2)) ELSE 0.0 END AS half
  FROM fits
),
calendar AS (
  SELECT {key}, year FROM {calendar_source}
  UNION ALL
  SELECT {key}, CAST(last + k AS INTEGER) FROM (SELECT {key}, max(year) AS last FROM {calendar_source} GROUP BY {key}),
    range(1, 4) AS t(k)
),
points AS (
  SELECT c.year, c.{key}, {_round_half_even(num, den)} AS yhat_count,
    CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) AS yhat,
    h.half * sqrt(1 + 1 / CAST(h.n AS DOUBLE) + (c.year - h.xbar) * (c.year - h.xbar) / h.sxx) AS width
  FROM calendar c JOIN halves h ON c.{key} = h.{key}
)
SELECT year, {key}, CAST(yhat_count AS BIGINT) AS yhat,
  CAST(round_even(yhat - width, 0) AS BIGINT) AS yhat_lower,
  CAST(round_even(yhat + width, 0) AS BIGINT) AS yhat_upper,
  coalesce(year > (SELECT max(year) FROM {calendar_source}), false) AS is_forecast
FROM points"""


FORECAST_LINEAR_SQL = linear_forecast_sql(
    PANEL_PRELUDE + ", series AS (SELECT region, year, total_employed AS y FROM panel)",
    "region",
    "panel",
)

ORACLES = {
    "stage_totals": STAGE_TOTALS_SQL,
    "stage_sectors": STAGE_SECTORS_SQL,
    "stage_demographics": STAGE_DEMOGRAPHICS_SQL,
    "population_by_bucket": POPULATION_BY_BUCKET_SQL,
    "sector_pivot_observed": SECTOR_PIVOT_OBSERVED_SQL,
    "build_panel": BUILD_PANEL_SQL,
    "legacy_panel": LEGACY_PANEL_SQL,
    "recovery_scores": RECOVERY_SCORES_SQL,
    "rebound_scores": REBOUND_SCORES_SQL,
    "legacy_transform_run": LEGACY_TRANSFORM_RUN_SQL,
    "list_regions": LIST_REGIONS_SQL,
    "period_snapshot": PERIOD_SNAPSHOT_SQL,
    "sector_share_medians": SECTOR_SHARE_MEDIANS_SQL,
    "panel_value_bounds": PANEL_VALUE_BOUNDS_SQL,
    "sector_composition": SECTOR_COMPOSITION_SQL,
    "top_manufacturing_regions": TOP_MANUFACTURING_REGIONS_SQL,
    "bottom_manufacturing_regions": BOTTOM_MANUFACTURING_REGIONS_SQL,
    "score_sign_classes": SCORE_SIGN_CLASSES_SQL,
    "national_series": NATIONAL_SERIES_SQL,
    "drop_metadata_rows": DROP_METADATA_ROWS_SQL,
    "conflicting_raw_rows": CONFLICTING_RAW_ROWS_SQL,
    "region_label_map": REGION_LABEL_MAP_SQL,
    "resolve_area_labels": RESOLVE_AREA_LABELS_SQL,
    "sector_label_classes": SECTOR_LABEL_CLASSES_SQL,
    "age_band_classes": AGE_BAND_CLASSES_SQL,
    "raw_input_audit": RAW_INPUT_AUDIT_SQL,
    "missing_years": MISSING_YEARS_SQL,
    "unknown_regions": UNKNOWN_REGIONS_SQL,
    "forecast_calendar": FORECAST_CALENDAR_SQL,
    "mart_schema_tests": MART_SCHEMA_TESTS_SQL,
    "region_recovery": REGION_RECOVERY_SQL,
    "forecast_linear": FORECAST_LINEAR_SQL,
    "median_split": MEDIAN_SPLIT_SQL,
    "cohort_contrast": COHORT_CONTRAST_SQL,
    "exclusion_sensitivity": EXCLUSION_SENSITIVITY_SQL,
    "compare_panel_paths": COMPARE_PANEL_PATHS_SQL,
    "compare_score_paths": COMPARE_SCORE_PATHS_SQL,
    "panel_quality_checks": PANEL_QUALITY_CHECKS_SQL,
    "profile_panel_columns": PROFILE_PANEL_COLUMNS_SQL,
    "recovery_trend_fits": RECOVERY_TREND_FITS_SQL,
    "trend_line_points": TREND_LINE_POINTS_SQL,
    "employment_index": EMPLOYMENT_INDEX_SQL,
    "recovery_year": RECOVERY_YEAR_SQL,
    "dependency_quartile_recovery": DEPENDENCY_QUARTILE_RECOVERY_SQL,
}

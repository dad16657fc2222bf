"""Batch ingestion and the scheduled refresh.

``ingest_export_folder`` loads a folder of portal exports into the three raw
tables. The CSV files are parsed once: the kept rows are written to one
staging table partitioned by kind, and each raw table is then replaced from
its own partition, so no file is parsed twice. Every write replaces, so a
rerun after a stop gives the same tables, never appended copies.

``monthly_refresh`` is the full scheduled refresh: ingest, rebuild the panel
and the scores, run the seven schema checks on the written tables, and write
the forecast only when all of them pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast, lookups, quality, staging
from ..operators.panel import join_panel
from ..operators.scores import recovery_scores
from ..sources.exports import EXPORT_COLUMNS, as_raw_table, read_export_folder, read_sample_csv, sample_rows
from ..sources.raw import KINDS, RawTables, conform
from ..sources.tables import TableStore
from .jobs import FORECAST_TABLE, PANEL_TABLE, SCORES_TABLE, STAGING_VIEWS, publish_scores_and_forecast

EXPORT_ROWS_TABLE = "export_rows"


def ingest_export_folder(
    spark: SparkSession, folder: str, store: TableStore | None = None, first: int = 2013, last: int = 2025
) -> DataFrame:
    """Load every export below ``folder`` and replace the three raw tables.

    Returns the kept rows: ``kind, year, area, category, number, path``.
    """
    store = store or TableStore(spark)
    rows = store.replace(EXPORT_ROWS_TABLE, read_export_folder(spark, folder, first, last), partition_by=["kind"])
    for kind in KINDS:
        store.replace(kind.table, as_raw_table(rows, kind))
    return rows.select(*EXPORT_COLUMNS)


def stored_raw_tables(store: TableStore) -> RawTables:
    """The raw tables as last written to ``store``."""
    return RawTables(*(store.read(k.table, [f.name for f in k.schema.fields]) for k in KINDS))


def ingest_sample_files(spark: SparkSession, paths: dict[str, str], store: TableStore | None = None) -> DataFrame:
    """Load header-first UTF-8 CSV samples (one path per kind) and replace the raw tables.

    No row is filtered. Returns ``kind, year, area, category, number`` of all
    loaded rows.
    """
    store = store or TableStore(spark)
    tables = read_sample_csv(spark, paths)
    stored = {k.kind: store.replace(k.table, conform(tables[k.kind], k)) for k in KINDS if k.kind in tables}
    return sample_rows(stored)


def monthly_refresh(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Ingest, rebuild panel and scores, check them, and forecast only if all checks pass.

    Returns one row per check: ``check, violations, passed``. A failed check
    leaves the new panel and scores in place but writes no forecast.
    """
    store = store or TableStore(spark)
    ingest_export_folder(spark, folder, store)
    raw = stored_raw_tables(store)
    staged = (staging.stage_totals(raw.total), staging.stage_sectors(raw.sector), staging.stage_demographics(raw.age))
    for name, df in zip(STAGING_VIEWS, staged):
        store.expose(name, df)
    panel = store.replace(PANEL_TABLE, join_panel(*staged))
    scores = store.replace(SCORES_TABLE, recovery_scores(panel))
    checks = quality.mart_schema_tests(panel, scores)
    results = checks.collect()  # seven rows
    if all(r["passed"] for r in results):
        store.replace(FORECAST_TABLE, forecast.forecast_changepoint(panel))
    return spark.createDataFrame(results, checks.schema).select(
        "check", "violations", F.col("passed").cast("boolean")
    )


def lookups_after_refresh(spark: SparkSession, folder: str, exports: str, store: TableStore | None = None) -> DataFrame:
    """What lookups answer for every region once a refresh has run over published tables.

    Scores and forecast are first published from the raw tables of ``folder``;
    then the refresh loads the export files below ``exports`` into the same
    store. Scores are always the refresh's own. Where one of its checks fails it
    writes no forecast, so the earlier one goes on answering.
    """
    store = store or TableStore(spark)
    publish_scores_and_forecast(spark, folder, store)
    monthly_refresh(spark, exports, store)
    return lookups.region_answers(store.read(SCORES_TABLE), store.read(FORECAST_TABLE))

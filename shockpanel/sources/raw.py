"""The three raw statistics tables and their long, source-tagged form.

A raw table is an export as loaded: every column is text except ``number``
(persons in thousands, one decimal). Each table has at most one category
column: the economic section for sector rows, the age band for age rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class RawKind:
    """One raw table: its kind, table name, category column and schema."""

    kind: str
    table: str
    category: str | None
    schema: T.StructType


def _schema(category: str | None, trailing: str) -> T.StructType:
    fields = [
        T.StructField("value_label", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
    if category != "age_band":
        fields.append(T.StructField("labour_status", T.StringType()))
    if category is not None:
        fields.append(T.StructField(category, T.StringType()))
    fields += [
        T.StructField("number", T.DoubleType()),
        T.StructField("annotations", T.StringType()),
        T.StructField(trailing, T.StringType()),
    ]
    return T.StructType(fields)


TOTAL = RawKind("total", "raw_total_employment", None, _schema(None, "unnamed_6"))
SECTOR = RawKind("sector", "raw_sector_employment", "sector_label", _schema("sector_label", "unnamed_7"))
AGE = RawKind("age", "raw_age_demographics", "age_band", _schema("age_band", "unnamed_6"))
KINDS = (TOTAL, SECTOR, AGE)
BY_KIND = {k.kind: k for k in KINDS}
BY_TABLE = {k.table: k for k in KINDS}


@dataclass(frozen=True)
class RawTables:
    """The three raw tables as DataFrames."""

    total: DataFrame
    sector: DataFrame
    age: DataFrame

    def of(self, kind: str) -> DataFrame:
        return {"total": self.total, "sector": self.sector, "age": self.age}[kind]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Scan the three raw tables of a folder."""
    return RawTables(*(read_table(spark, folder, k.table) for k in KINDS))


def conform(df: DataFrame, kind: RawKind) -> DataFrame:
    """Select a raw table's columns in its declared order and types."""
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in kind.schema.fields))


def long_rows(raw: RawTables, source_column: str = "source") -> DataFrame:
    """All rows of the three tables in one shape.

    Columns: ``source`` (table name), ``year`` (text), ``area``, ``category``
    (section, age band, or null for totals) and ``number``. A union of three
    scans; no shuffle.
    """
    parts = []
    for kind in KINDS:
        df = raw.of(kind.kind)
        category = F.col(kind.category) if kind.category else F.lit(None).cast("string")
        parts.append(
            df.select(
                F.lit(kind.table).alias(source_column),
                F.col("year").cast("string").alias("year"),
                F.col("area"),
                category.alias("category"),
                F.col("number").cast("double").alias("number"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

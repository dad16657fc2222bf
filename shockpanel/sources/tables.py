"""Published tables: replace, append and read by name.

A :class:`TableStore` keeps each table as a Parquet directory under one root
and registers it as a temporary view of the same name, so SQL can query the
published layers by name. The root defaults to the session's warehouse
directory, which on a cluster points at shared storage.

Replacing writes the new rows to a folder of their own and then adds one row
to the table ``table_versions`` that names this folder as the current version.
This row has a folder of its own as well, since a write that ends clears the
temporary files of its folder, those of other running writes included. A job that stops at any moment before that row is written leaves the old
version in place, a table can be rebuilt from itself, and running readers keep
the version they began with. Old versions are never removed here.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_TABLE = "table_versions"
_VERSIONS = "name string, number long, version string"


class TableStore:
    """Named Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def path(self, name: str) -> str:
        """The folder of table ``name``: its rows if it only grows, else its versions."""
        return f"{self.root}/{name}"

    def _latest(self, name: str) -> tuple[int, str | None]:
        """Number and folder name of the current version, ``(0, None)`` where the table was never replaced."""
        try:
            log = self.spark.read.schema(_VERSIONS).option("recursiveFileLookup", "true").parquet(self.path(VERSIONS_TABLE))
        except AnalysisException:  # nothing was replaced in this store yet
            return 0, None
        last = log.where(F.col("name") == name).agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
        return (last["number"], last["version"]) if last else (0, None)

    def _current(self, name: str) -> str:
        version = self._latest(name)[1]
        return f"{self.path(name)}/{version}" if version else self.path(name)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with the rows of ``df`` and return the stored table."""
        version = f"version-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").partitionBy(*(partition_by or [])).parquet(f"{self.path(name)}/{version}")
        row = self.spark.createDataFrame([(name, self._latest(name)[0] + 1, version)], _VERSIONS)
        row.coalesce(1).write.parquet(f"{self.path(VERSIONS_TABLE)}/{version}")
        stored = self.spark.read.parquet(f"{self.path(name)}/{version}").select(*df.columns)
        return self.expose(name, stored)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append the rows of ``df`` to table ``name``, creating it if needed."""
        path = self._current(name)
        df.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)
        self.spark.catalog.refreshByPath(path)

    def holds(self, name: str) -> bool:
        """Whether table ``name`` was published here."""
        return self._latest(name)[1] is not None

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The stored rows of table ``name``."""
        df = self.spark.read.parquet(self._current(name))
        return df.select(*columns) if columns else df

    def expose(self, name: str, df: DataFrame) -> DataFrame:
        """Make a result queryable by name without storing it (a view)."""
        df.createOrReplaceTempView(name)
        return df

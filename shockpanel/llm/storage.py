"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shockpanel.operators.ranking import ensure_checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, or the one set on the context where it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        ensure_checkpoint_dir(spark)
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the written table.

    Lineage ends here, so a lost executor costs no earlier work. Unlike a
    checkpoint, the written table is columnar and compressed and Spark knows
    its size: later joins broadcast it only where it is below the session's
    broadcast threshold, and shuffle it otherwise. Every call takes a new
    folder; nothing that exists is replaced or removed.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted

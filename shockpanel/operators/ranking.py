"""Distributed ordering: global row positions, ranks and exact quantiles.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into a
single task. These helpers rank a whole table without that: a range-
partitioned global sort, an id that encodes (partition, position within
partition), a reliable checkpoint so both uses see the same partitions, a
per-partition row count (one row per partition), and a broadcast of the
running offsets. The broadcast side has one row per sort partition, so its
size is bounded by the shuffle partition count, not by the data. Quantiles and
shared ranks count the rows of each distinct value first and sort only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir`` when no directory is set yet.

    When the session names none, checkpoints go below the warehouse
    directory, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(configured)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint directory and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


FEW_ROWS = 1_000_000


def looked_up(df: DataFrame) -> DataFrame:
    """``df``, stored, as the smaller side of a join with many rows.

    With at most a million rows it is sent to every task, so the many rows are
    not shuffled; that size is known only once ``df`` is computed.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= FEW_ROWS else stored


def _sorted_parts(df: DataFrame, order: list[Column], amount: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` in global order, with ``_part`` and ``_row_id``, and per part the ``amount`` of all parts before it."""
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    ids = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())).withColumn("_part", part)
    sums = ids.groupBy("_part").agg(F.sum(amount).cast("long").alias("_n"))
    # One element per sort partition: the running offsets are a prefix sum
    # over a list bounded by the partition count, computed in one task.
    parts = sums.agg(F.sort_array(F.collect_list(F.struct("_part", "_n"))).alias("_parts"))
    offset = lambda i: F.aggregate(F.slice("_parts", 1, i), F.lit(0).cast("long"), lambda acc, q: acc + q["_n"])
    each = F.transform("_parts", lambda p, i: F.struct(p["_part"].alias("_part"), offset(i).alias("_offset")))
    return ids, parts.select(F.inline(each))


def with_position(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the global order ``order``.

    Rows equal in every sort column get distinct, consecutive positions in an
    unspecified order.
    """
    ids, offsets = _sorted_parts(df, order, F.lit(1))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        ids.join(F.broadcast(offsets), "_part")
        .withColumn(position_col, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_offset", "_row_id")
    )


def value_places(df: DataFrame, columns: list[str], order: list[Column]) -> DataFrame:
    """Distinct values with their row counts and places in the global order.

    Returns ``columns``, ``rows`` and ``before``: how many rows of ``df`` have
    a value that comes earlier. Rows are counted before anything is sorted, so
    a value that most rows share is one row here.
    """
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    ids, offsets = _sorted_parts(counts, order, F.col("rows"))
    upto = F.sum("rows").over(Window.partitionBy("_part").orderBy("_row_id"))
    placed = ids.withColumn("_upto", upto).join(F.broadcast(offsets), "_part")
    return materialize(placed.select(*columns, "rows", (F.col("_offset") + F.col("_upto") - F.col("rows")).alias("before")))


def rank_by(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Prepend a 1-based ``rank`` column: the global position in ``order``."""
    ranked = with_position(df, order, rank_col)
    return ranked.select(F.col(rank_col).cast("int").alias(rank_col), *df.columns)


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order statistics.

    For ``n`` non-null values of a group, sorted, the quantile at ``p`` sits
    at zero-based position ``h = (n - 1) * p`` and is
    ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``. Output:
    ``group_col`` plus one double column per name in ``probs``; groups without
    values are absent.
    """
    values = long_df.select(F.col(group_col), F.col(value_col).cast("double").alias("value")).where("value is not null")
    return quantiles_of(value_places(values, [group_col, "value"], [F.col(group_col), F.col("value")]), group_col, probs)


def quantiles_of(places: DataFrame, group_col: str, probs: dict[str, float]) -> DataFrame:
    """:func:`exact_quantiles` from the places of ``group_col`` and ``value``."""
    groups = places.groupBy(group_col).agg(F.min("before").alias("_start"), F.sum("rows").alias("_n"))
    first = F.col("before") - F.col("_start")
    at = lambda place: F.max(F.when((first <= place) & (place < first + F.col("rows")), F.col("value")))
    found, result = [], []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        found += [at(F.floor(h)).alias(f"_low_{name}"), at(F.ceil(h)).alias(f"_high_{name}"), F.max(h - F.floor(h)).alias(f"_part_{name}")]
        low, high, part = (F.col(f"_{c}_{name}") for c in ("low", "high", "part"))
        result.append((low + part * (high - low)).alias(name))
    same = places.withColumnRenamed(group_col, "_group")
    joined = same.join(groups, F.col("_group").eqNullSafe(F.col(group_col)))
    return joined.groupBy(group_col).agg(*found).select(group_col, *result)

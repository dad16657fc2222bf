"""Regions compared with the regions most like them.

The nearest regions are found without comparing all pairs. The space of the
three covariates is divided into cells at every power of two. The smallest cell
around a place that has enough regions tells how far its peers can be at most,
and only cells of that size within this distance are searched. So a place reads
small cells where regions are dense and large ones where they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import materialize
from .scores import COVARIATES

_WHOLE = "decimal(19,0)"


def _hundredths(column: str):
    return F.round(F.col(column) * 100).cast("long")


def _nearest(places: DataFrame, k: int) -> DataFrame:
    """For every place, the ``k`` regions nearest to it, those at the place included: ``place, near``.

    ``places`` has one row per distinct point: ``place`` (its coordinates in
    whole numbers) and ``regions`` (its first ``k`` regions by name).
    """
    axes = range(len(COVARIATES))
    lows_highs = places.agg(*(f(F.col("place")[i]) for i in axes for f in (F.min, F.max))).first()
    low = [lows_highs[2 * i] or 0 for i in axes]
    top = max((lows_highs[2 * i + 1] or 0) - low[i] for i in axes).bit_length()  # one cell holds everything

    cell = F.array(*(F.call_function("shiftright", F.col("place")[i] - F.lit(low[i]), F.col("level")) for i in axes))
    levels = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")
    cells = places.select("place", "regions", levels).withColumn("cell", cell)
    full = cells.groupBy("level", "cell").agg(F.sum(F.size("regions")).alias("held")).where((F.col("held") >= k) | (F.col("level") == top))
    own = cells.join(full, ["level", "cell"]).groupBy("place").agg(F.min("level").alias("level")).withColumn("cell", cell)

    others = cells.withColumnRenamed("place", "other")
    apart = [F.col("place")[i] - F.col("other")[i] for i in axes]
    squares = [d.cast(_WHOLE) * d.cast(_WHOLE) for d in apart]
    distance = sum(squares[1:], squares[0]).alias("distance")
    order = Window.partitionBy("place").orderBy("distance", "r.region")
    first = lambda near: near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)

    inside = own.join(others, ["level", "cell"]).select("place", "level", distance, F.explode("regions").alias("r"))
    reach = (F.floor(F.sqrt(F.max("distance").cast("double"))) + 1).cast("long")
    around = first(inside).groupBy("place").agg(F.first("level").alias("level"), reach.alias("reach"))
    for i in axes:
        ends = (F.call_function("shiftright", F.col("place")[i] - F.lit(low[i]) + r, F.col("level")) for r in (-F.col("reach"), F.col("reach")))
        around = around.withColumn(f"cell_{i}", F.explode(F.sequence(*ends)))
    around = around.withColumn("cell", F.array(*(F.col(f"cell_{i}") for i in axes))).select("place", "reach", "level", "cell")
    found = around.join(others, ["level", "cell"])
    for d in apart:
        found = found.where(F.abs(d) <= F.col("reach"))
    kept = first(found.select("place", distance, F.explode("regions").alias("r")))
    return kept.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("n", "r"))).alias("near"))


def peer_recovery(scores: DataFrame, k: int = 3) -> DataFrame:
    """Each region's recovery against the mean of the ``k`` regions most like it in age and sectors.

    Regions are alike where dependency ratio, manufacturing share and
    healthcare share are close, by the sum of squared differences; ties go to
    the region first by name. Returns ``region, recovery_score, peers`` (nearest
    first), ``peer_mean`` (exact, to 2 decimals, halves away from zero) and
    ``gap``. Regions that lack one of the four values take no part. A region
    without others has no peers, and null for mean and gap.
    """
    place = F.array(*(_hundredths(c) for c in COVARIATES))
    known = scores.select("region", "recovery_score", *COVARIATES).dropna()
    rows = materialize(known.select("region", _hundredths("recovery_score").alias("recovery"), place.alias("place")))
    # A region may be among the nearest to its own place, so one more is looked for.
    rank = F.row_number().over(Window.partitionBy("place").orderBy("region"))
    first = rows.withColumn("n", rank).where(F.col("n") <= k + 1)
    places = first.groupBy("place").agg(F.collect_list(F.struct("region", "recovery")).alias("regions"))
    others = F.filter(F.col("near.r"), lambda r: r["region"] != F.col("region"))
    compared = rows.join(_nearest(places, k + 1), "place").withColumn("peers", F.slice(others, 1, k))
    total = F.aggregate(F.col("peers.recovery"), F.lit(0).cast("long"), lambda a, b: a + b)
    n = F.size("peers")
    magnitude = F.call_function("div", 2 * F.abs(total) + n, 2 * n)
    mean = F.when(n > 0, (F.signum(total) * magnitude).cast("long"))
    return compared.withColumn("mean", mean).select(
        "region",
        (F.col("recovery") / F.lit(100.0)).alias("recovery_score"),
        F.col("peers.region").alias("peers"),
        (F.col("mean") / F.lit(100.0)).alias("peer_mean"),
        ((F.col("recovery") - F.col("mean")) / F.lit(100.0)).alias("gap"),
    )

"""Approximate nearest neighbours over balanced posting lists.

A sample of the vectors is halved again and again by equal numbers, and the
mean of each part is the centroid of a posting list, so lists are of similar
length. Vectors near a border go into several lists. Centroids are found by a
best-first walk over an in-memory graph of near centroids, and a query reads
every list whose centroid is at most a fixed ratio farther than its nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components that are not all zero."""
    value = vector.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


@dataclass
class CentroidGraph:
    """Centroids and, for each, the numbers of those it is tied to."""

    centroids: np.ndarray
    near: np.ndarray

    def within(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, centroid) up to ``ratio`` times the distance of the vector's nearest centroid.

        Walks from one centroid to its neighbours, nearest first, for many
        vectors at once, until none within the ratio is left to visit.
        """
        rows = np.arange(len(vectors))
        far = np.full((len(vectors), len(self.centroids)), np.inf)
        open_ = np.full_like(far, np.inf)
        far[:, 0] = open_[:, 0] = np.linalg.norm(vectors - self.centroids[0], axis=1)
        while True:
            at = open_.argmin(1)
            todo = np.flatnonzero((open_[rows, at] <= ratio * far.min(1)) & np.isfinite(open_[rows, at]))
            if not len(todo):
                return np.nonzero(far <= ratio * far.min(1)[:, None])
            open_[todo, at[todo]] = np.inf
            reach = self.near[at[todo]]
            new = np.isinf(far[todo[:, None], reach])
            r, c = np.broadcast_to(todo[:, None], reach.shape)[new], reach[new]
            far[r, c] = open_[r, c] = np.linalg.norm(vectors[r] - self.centroids[c], axis=1)


def build_graph(sample: np.ndarray, list_count: int, degree: int = 24, refine: int = 4, seed: int = 0) -> CentroidGraph:
    """Centroids of ``list_count`` parts of equal size of the sample, each tied to its nearest ones and to a ring."""
    rng = np.random.default_rng(seed)
    parts = [sample]
    while len(parts) < list_count and min(map(len, parts)) > 1:
        halves = []
        for part in parts:
            ends = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(6):
                order = np.argsort(part @ (ends[1] - ends[0]), kind="stable")
                low, high = part[order[: len(part) // 2]], part[order[len(part) // 2 :]]
                ends = np.stack([low.mean(0), high.mean(0)])
            halves += [low, high]
        parts = halves
    centroids = np.stack([p.mean(0) for p in parts])
    for _ in range(refine):
        nearest = np.concatenate([
            (np.square(centroids).sum(1) - 2 * sample[i : i + 1024] @ centroids.T).argmin(1) for i in range(0, len(sample), 1024)
        ])
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    n = len(centroids)
    near = np.empty((n, min(degree, n) + 1), np.int64)
    for i, c in enumerate(centroids):
        near[i, :-1] = np.argsort(np.linalg.norm(centroids - c, axis=1), kind="stable")[: near.shape[1] - 1]
        near[i, -1] = (i + 1) % n
    return CentroidGraph(centroids, near)


def calibrate(graph: CentroidGraph, sample: np.ndarray, k: int, spread: float, recall: float, queries: int = 400) -> float:
    """The smallest ratio at which the lists read hold ``recall`` of the sample's true nearest neighbours."""
    asked = sample[:: max(1, len(sample) // queries)]
    stored_in = np.zeros((len(sample), len(graph.centroids)), bool)
    for i in range(0, len(sample), 512):
        row, list_ = graph.within(sample[i : i + 512], spread)
        stored_in[row + i, list_] = True
    needed = []
    for q in asked:
        near = np.argsort(-(sample @ q), kind="stable")[: k + 1]
        far = np.linalg.norm(graph.centroids - q, axis=1)
        needed.append(np.where(stored_in[near], far, np.inf).min(1) / max(far.min(), 1e-12))
    return float(np.quantile(np.concatenate(needed), recall)) * (1 + 1e-9)


def _placer(graph: CentroidGraph, ratio: float, longest: float, asking: bool, per_shelf: int, least: int = 0):
    """Rows ``shelf, id, lists, vector`` for the lists that a vector is stored in, or that a query reads.

    These are the lists within the ratio, and the ``least`` nearest in any case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, vectors = part.column(0).to_numpy(), np.stack(part.column(1).to_numpy(zero_copy_only=False))
                lifted = _lifted(vectors, longest, asking)
                row, list_ = graph.within(lifted, ratio)
                if least:
                    far = np.stack([np.linalg.norm(graph.centroids - v, axis=1) for v in lifted])
                    read = far.argsort(1, kind="stable").argsort(1) < least
                    read[row, list_] = True
                    row, list_ = np.nonzero(read)
                frame = pd.DataFrame({"row": row, "list": list_, "shelf": list_ // per_shelf})
                shelves = frame.groupby(["row", "shelf"])["list"].agg(list).reset_index()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shelves["shelf"].to_numpy(), pa.int64()),
                        pa.array(ids[shelves["row"]], pa.int64()),
                        pa.array(shelves["list"].tolist(), pa.list_(pa.int64())),
                        pa.array(list(vectors[shelves["row"]]), pa.list_(pa.float64())),
                    ],
                    ["shelf", "id", "lists", "vector"],
                )

    return run


def _lifted(vectors: np.ndarray, longest: float, asking: bool) -> np.ndarray:
    """Add a component that turns the largest inner product into the smallest distance."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if asking:
        return np.hstack([vectors * (longest / norms), np.zeros_like(norms)])
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - norms**2, 0))])


def _best(k: int):
    """The ``k`` best stored vectors of one block for each query, among those in a list that the query reads."""

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(held):
            held = held.sort_values("id")
            ids, vectors = held["id"].to_numpy(), np.stack(held["vector"])
            lists = np.unique(np.concatenate(list(held["lists"])))
            member = np.stack([np.isin(lists, x) for x in held["lists"]]).astype(np.float32)
            for q in asked.itertuples():
                allowed = (member @ np.isin(lists, q.lists).astype(np.float32) > 0) & (ids != q.id)
                score = np.zeros(len(ids))
                for d, x in enumerate(q.vector):  # one order of summation, so equal vectors get equal scores
                    score += x * vectors[:, d]
                at = np.flatnonzero(allowed)
                at = at[np.argsort(-score[at], kind="stable")[:k]]
                out["query_id"] += [q.id] * len(at)
                out["vec_id"] += ids[at].tolist()
                out["score"] += score[at].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest(
    rows: DataFrame,
    queries: Column,
    k: int = 20,
    recall: float = 0.97,
    list_size: int = 256,
    max_sample: int = 20_000,
    spread: float = 1.02,
    block: int = 8192,
) -> DataFrame:
    """The ``k`` nearest vectors by inner product for the rows where ``queries`` holds.

    ``rows`` has ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id,
    score``, nearest first and ties to the smaller ``vec_id``; a query is no
    candidate for itself. Vectors that are null, all zero or hold a null or
    non-finite component, and rows without an id, take no part. Rows that
    repeat an id count once. All vectors must have one length.

    Centroids are fitted on a hash-chosen sample of about ``max_sample``
    vectors, or all if there are fewer, and every vector is indexed. The ratio
    of lists to read is set on that sample so that the lists hold ``recall`` of
    the true neighbours; how much is read so follows from the data. A query
    whose lists hold fewer than ``k`` vectors reads further ones until it has
    ``k`` or has read all. Lists are
    searched in blocks of bounded size, and long ones are split.
    """
    good = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = stored(
        good.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks"))
        .dropDuplicates(["id"]),
        "vectors",
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    spark = rows.sparkSession
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, max_sample / count)
    picked = vectors.where(F.xxhash64("id") / F.lit(2.0**64) + 0.5 <= share).orderBy("id")
    sample = [r["vector"] for r in picked.select("vector").collect()] or [vectors.first()["vector"]]
    lifted = _lifted(np.array(sample), longest, asking=False)
    graph = build_graph(lifted, max(1, min(count // list_size, len(lifted) // 16)))
    ratio = calibrate(graph, lifted, k, spread, recall)
    per_shelf = max(1, len(graph.centroids) * block // (2 * count))

    place = lambda df, r, asking, least=0: df.select("id", "vector").mapInArrow(
        _placer(graph, r, longest, asking, per_shelf, least), "shelf long, id long, lists array<long>, vector array<double>"
    )
    held = stored(place(vectors, spread, False), "posting-lists")
    asking, least, answers = vectors.where("asks"), 0, None
    while True:
        ranked = stored(_search(held, stored(place(asking, ratio, True, least), "asked-lists"), k, block), "neighbours")
        full = ranked.where(F.col("rank") == min(k, count - 1)).select(F.col("query_id").alias("id"))
        short = asking.join(full, "id", "left_anti")
        if count == 1 or least >= len(graph.centroids) or short.isEmpty():
            return ranked if answers is None else answers.union(ranked)
        settled = ranked.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
        answers = settled if answers is None else answers.union(settled)
        asking, least = stored(short, "short-queries"), max(8, 8 * least)


def _search(held: DataFrame, asked: DataFrame, k: int, block: int) -> DataFrame:
    """The ``k`` best vectors for each query among the lists that it reads."""
    # One row per shelf, at most as many as there are centroids.
    parts = lambda df, name: df.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    sizes = F.broadcast(parts(held, "held_parts").join(parts(asked, "asked_parts"), "shelf"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    held = held.join(sizes, "shelf").withColumn("h", own("held_parts")).withColumn("a", every("asked_parts"))
    asked = asked.join(sizes, "shelf").withColumn("a", own("asked_parts")).withColumn("h", every("held_parts"))
    found = (
        asked.select("shelf", "h", "a", "id", "lists", "vector")
        .groupBy("shelf", "h", "a")
        .cogroup(held.select("shelf", "h", "a", "id", "lists", "vector").groupBy("shelf", "h", "a"))
        .applyInPandas(_best(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

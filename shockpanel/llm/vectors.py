"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of concatenated random projection bits,
orders all vectors by it, and compares each with a bounded window of
followers. Similar vectors share long beginnings of their keys and come to
stand near each other in some pass. Verified pairs of all passes are united.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.operators.ranking import with_position

from .components import connected_components
from .neighbours import usable
from .storage import stored

_KEY_BITS = 62


def _keys(passes: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(_KEY_BITS - 1, -1, -1, dtype=np.int64)
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            keys = []
            for vector in batch.column(1).to_numpy(zero_copy_only=False):
                size = len(vector)
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).standard_normal((passes * _KEY_BITS, size))
                keys.append(((planes[size] @ vector) > 0).reshape(passes, _KEY_BITS) @ weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    return run


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _window_links(threshold: float, window: int):
    """Links that tie together the vectors of one block as its verified pairs do, and how crowded the block is.

    Rows with a null ``b`` give the chance ``missed`` that a vector similar to
    ``a`` stands outside its window in this pass: beyond a window's last vector
    lie only those that share no more of the key than that one does. Windows
    full of similar vectors miss none, as these are tied to each other.
    """
    agree = 1 - math.acos(threshold) / math.pi

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        group, ids, low = frame["group"].to_numpy(), frame["id"].to_numpy(), []
        keys, missed = frame["key"].to_numpy(), np.zeros(len(frame))
        for size in frame["vector"].map(len).unique():
            rows = np.flatnonzero(frame["vector"].map(len) == size)
            unit = _unit(frame["vector"].iloc[rows])
            for step in range(1, min(window, len(rows) - 1) + 1):
                a, b = rows[:-step], rows[step:]
                same = group[a] == group[b]
                near = same & ((unit[:-step] * unit[step:]).sum(1) >= threshold)
                low.append(np.stack([a[near], b[near]], 1))
                if step == window:
                    a, b = a[same & ~near], b[same & ~near]
                    # The exponent of the keys' difference, so the bits up to the first in which they differ.
                    bits = _KEY_BITS + 1 - np.frexp((keys[a] ^ keys[b]).astype(float))[1]
                    missed[a] += (1 - agree**bits) / 2
                    missed[b] += (1 - agree**bits) / 2
        pairs = np.concatenate(low) if low else np.empty((0, 2), int)
        root = np.arange(len(ids))
        while len(pairs) and (root[pairs[:, 0]] != root[pairs[:, 1]]).any():
            least = root[pairs].min(1)
            np.minimum.at(root, pairs[:, 0], least)
            np.minimum.at(root, pairs[:, 1], least)
        tied = root != np.arange(len(ids))
        links = pd.DataFrame({"a": ids[tied], "b": pd.array(ids[root[tied]], "Int64"), "group": group[tied], "missed": 0.0})
        open_ = missed > 0
        crowded = pd.DataFrame({"a": ids[open_], "b": pd.array([None] * open_.sum(), "Int64"), "group": group[open_], "missed": missed[open_]})
        return pd.concat([links, crowded])

    return run


def _count_links(threshold: float):
    """How many vectors of the facing part each vector of a group is linked with."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        unit, part, ids = _unit(frame["vector"]), frame["part"].to_numpy(), frame["id"].to_numpy()
        counts = np.zeros(len(ids), np.int64)
        parts = np.unique(part)
        first, last = np.flatnonzero(part == parts[0]), np.flatnonzero(part == parts[-1])
        if frame["low"].iloc[0] == frame["high"].iloc[0]:
            counts += (unit @ unit.T >= threshold).sum(1) - 1
        elif len(parts) == 2:
            near = unit[first] @ unit[last].T >= threshold
            counts[first], counts[last] = near.sum(1), near.sum(0)
        return pd.DataFrame({"id": ids, "n": counts})

    return run


def _pass_links(vectors: DataFrame, passes: int, threshold: float, window: int, block: int, seed: int) -> DataFrame:
    """What :func:`_window_links` finds in all blocks of ``passes`` passes."""
    keys = vectors.select("id", "vector").mapInArrow(_keys(passes, seed), "id long, keys array<long>")
    entries = keys.join(vectors.select("id", "kind"), "id").select("id", "kind", F.posexplode("keys").alias("pass", "key"))
    ordered = with_position(entries, [F.col(c) for c in ("pass", "kind", "key", "id")], "place")
    at = F.floor((F.col("place") - 1) / block).cast("long")
    # The first rows of a block also close the windows of the block before.
    blocks = F.when(((F.col("place") - 1) % block < window) & (at > 0), F.array(at - 1, at)).otherwise(F.array(at))
    sorted_ = ordered.select("id", "place", "key", F.xxhash64("pass", "kind").alias("group"), F.explode(blocks).alias("block"))
    found = sorted_.join(vectors.select("id", "vector"), "id").groupBy("block").applyInPandas(
        _window_links(threshold, window), "a long, b long, group long, missed double"
    )
    return stored(found, "vector-links")


def near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.93, window: int = 32, recall: float = 0.999, block: int = 2048, seed: int = 0
) -> DataFrame:
    """Group vectors of one label whose cosine similarity is ``threshold`` or more.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    input row: ``vec_id``, ``n_links`` (other vectors of its group linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (it is
    that id). Vectors that are null, all zero or hold a null or non-finite
    component, and those with a null label, link with nothing, nor do vectors
    of different lengths. Rows that repeat an id count as one vector.

    Passes go on until a pair at the threshold stands within a window of some
    pass with probability ``recall``, on average over a label's vectors. The
    first ones are as many as evenly spread vectors need; how crowded the windows
    are is then measured on the keys, and labels whose vectors lie close
    together get more. Links are then counted between all vectors of a group, in
    blocks, so counts do not depend on windows.
    """
    good = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    vectors = stored(
        good.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), F.struct("label", F.size("embedding")).alias("kind"))
        .dropDuplicates(["id"]),
        "vectors",
    )
    largest = vectors.groupBy("kind").count().agg(F.max("count")).first()[0] or 1
    agree = (1 - math.acos(threshold) / math.pi) ** max(0.0, math.log2(largest / window))
    passes = max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(agree, 0.999))))

    sizes = vectors.groupBy("kind").agg(F.count(F.lit(1)).alias("size"))
    rest, done, links, missed = vectors, 0, None, None
    while True:
        found = _pass_links(rest, passes, threshold, window, block, seed + done)
        pairs = found.where("b is not null").select("a", "b")
        links = pairs if links is None else links.union(pairs)
        once = found.where("b is null").groupBy("a", "group").agg(F.least(F.sum("missed"), F.lit(1.0)).alias("m")).groupBy("a")
        # A vector that no pass has shown to be crowded is missed by none.
        now = once.agg(F.count(F.lit(1)).alias("n"), F.exp(F.sum(F.log("m"))).alias("m")).where(F.col("n") == passes).select(F.col("a").alias("id"), "m")
        if missed is not None:
            now = now.join(missed.withColumnRenamed("m", "before"), "id").select("id", (F.col("m") * F.col("before")).alias("m"))
        missed = stored(now, "missed-chances")
        open_ = missed.join(vectors.select("id", "kind"), "id").groupBy("kind").agg(F.sum("m").alias("m")).join(sizes, "kind")
        open_ = stored(open_.where(F.col("m") > (1 - recall) * F.col("size")).select("kind"), "crowded-labels")
        if open_.isEmpty():
            break
        done += passes
        rest, passes = vectors.join(open_, "kind", "left_semi"), min(done, 64)
    groups = stored(connected_components(links), "vector-groups").withColumnRenamed("node", "id")

    parts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    placed = groups.join(parts, "component").withColumn("part", own).join(vectors.select("id", "vector"), "id")
    facing = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    facing = facing.select("component", "id", "part", "vector", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    counts = facing.groupBy("component", "low", "high").applyInPandas(_count_links(threshold), "id long, n long")
    found = groups.join(counts.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").withColumnRenamed("id", "vec_id")
    group = F.coalesce("component", "vec_id")
    return rows.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        group.alias("component_id"),
        F.coalesce(F.col("vec_id") == group, F.lit(True)).alias("kept"),
    )

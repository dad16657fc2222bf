"""Hard negatives for contrastive training: near vectors of another label, not too near.

All vectors are written as blocks of Parquet rows in the order of a Hilbert
curve within each label, and each block's least and greatest value per
dimension form its zone. Interval arithmetic on a zone bounds the inner product
of an anchor with every vector of the block, so an anchor reads only blocks that
may hold one of its positives, and then only blocks that may reach one of the
score windows its positives open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ROWS = 1024  # of a block
_SHELF = 64  # neighbouring blocks that are searched together
_ASKED = 16_384  # anchors that search a shelf together
_SLICE = 2048  # anchors compared with a block at once


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row's cell on a Hilbert curve through all dimensions, as bytes that sort like it.

    ``cells`` holds whole numbers below ``2 ** bits``. This is the transposed
    form of J. Skilling, *Programming the Hilbert curve* (2004), for all rows
    at once.
    """
    x = cells.T.astype(np.uint8 if bits <= 8 else np.uint64)
    for level in range(bits - 1, 0, -1):
        below = x.dtype.type((1 << level) - 1)
        for axis in x:
            high = (axis >> x.dtype.type(level)) & x.dtype.type(1) == 1
            swapped = np.where(high, 0, (x[0] ^ axis) & below).astype(x.dtype)
            x[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> x.dtype.type(level)) & x.dtype.type(1) == 1, x.dtype.type((1 << level) - 1), x.dtype.type(0))
    x ^= turn
    planes = np.stack([(x >> x.dtype.type(b)) & x.dtype.type(1) for b in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).astype(np.uint8).T, axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False))


def _keyed(low: float, high: float, bits: int = 4):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = (_matrix(batch.column("vector")) - low) / (high - low + 1) * (1 << bits)
                yield batch.append_column("key", pa.array(hilbert_keys(cells.astype(np.int64), bits), pa.binary()))

    return run


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole-number vectors, exact as long as they fit 64 bits."""
    reach = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0).astype(float) * a.shape[1]
    if reach < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The extremes of each block's rows in a batch."""
    for batch in batches:
        if batch.num_rows:
            block, kind, vectors = (batch.column("block").to_numpy(), batch.column("kind").to_numpy(), _matrix(batch.column("vector")))
            at = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            extremes = [[f.reduceat(v, at) for f in (np.minimum, np.maximum)] for v in (kind, vectors)]
            columns = [pa.array(block[at]), *map(pa.array, extremes[0]), *(pa.array(list(v)) for v in extremes[1])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "first", "last", "low", "high"])


def _anchors(positives: int):
    """The anchors of each batch, with the score that their positives reach at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False).astype(bool))
            if not len(picked):
                continue
            kind, vectors = batch.column("kind").to_numpy(), _matrix(batch.column("vector"))
            least = []
            for i in range(0, len(picked), 256):
                rows = picked[i : i + 256]
                scores = np.where(kind[rows, None] == kind, products(vectors[rows], vectors), _LOWEST)
                scores[np.arange(len(rows)), rows] = _LOWEST
                take = min(positives, scores.shape[1])
                best = np.partition(scores, scores.shape[1] - take, axis=1)[:, -take]
                least += (best if take == positives else np.full(len(rows), _LOWEST)).tolist()
            part = batch.select(["id", "kind", "vector"]).take(pa.array(picked))
            windows = [pa.array([[x] for x in values], pa.list_(pa.int64())) for values in (least, [_HIGHEST] * len(least))]
            yield pa.RecordBatch.from_arrays([*part.columns, *windows], ["id", "kind", "vector", "least", "most"])

    return run


def _windows(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of every anchor's score windows; missing windows are empty."""
    width = frame["least"].map(len).max()
    least, most = np.full((len(frame), width), _HIGHEST), np.full((len(frame), width), _LOWEST)
    for row, (a, b) in enumerate(zip(frame["least"], frame["most"], strict=True)):
        least[row, : len(a)], most[row, : len(b)] = a, b
    return least, most


def _blocks_to_read(same: bool):
    """For each anchor the blocks whose zones reach one of its windows, by shelf."""

    def run(asked: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(zones):
            low, high = (np.stack(zones[c]).astype(float) for c in ("low", "high"))
            first, last, block = (zones[c].to_numpy() for c in ("first", "last", "block"))
            for i in range(0, len(asked), _SLICE):
                part = asked.iloc[i : i + _SLICE]
                vectors, kind = np.stack(part["vector"]).astype(float), part["kind"].to_numpy()[:, None]
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                # Rounding of the bounds may only widen them.
                top, bottom = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                slack = 1e-9 * (np.abs(top) + np.abs(bottom)) + 1
                least, most = _windows(part)
                reached = np.zeros(top.shape, bool)
                for a, b in zip(least.T[:, :, None], most.T[:, :, None], strict=True):
                    reached |= (top + slack >= a) & (bottom - slack <= b) & (a <= b)
                reached &= (first <= kind) & (kind <= last) if same else (first != kind) | (last != kind)
                row, col = np.nonzero(reached)
                found.append(pd.DataFrame({"id": part["id"].to_numpy()[row], "block": block[col]}))
        if not sum(map(len, found)):
            return pd.DataFrame({"id": [], "shelf": [], "blocks": []}, dtype=object)
        found = pd.concat(found)
        found["shelf"] = found["block"] // _SHELF
        return found.groupby(["id", "shelf"])["block"].agg(list).reset_index(name="blocks")

    return run


class _Best:
    """The ``k`` best rows seen so far for each of ``n`` askers: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int) -> None:
        self.k = k
        self.rows = self.ids = self.scores = np.empty(0, np.int64)
        self.bound, self.last = np.full(n, _LOWEST), np.full(n, _HIGHEST)

    def add(self, asker: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Take the rows ``ids`` where ``fits``, with one line of scores for each asker."""
        bound = self.bound[asker, None]
        row, col = np.nonzero(fits & ((scores > bound) | ((scores == bound) & (ids < self.last[asker, None]))))
        if not len(row):
            return
        rows, every, values = np.r_[self.rows, asker[row]], np.r_[self.ids, ids[col]], np.r_[self.scores, scores[row, col]]
        order = np.lexsort((every, -values, rows))
        rows = rows[order]
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
        order, rows = order[place < self.k], rows[place < self.k]
        self.rows, self.ids, self.scores = rows, every[order], values[order]
        full = place[place < self.k] == self.k - 1
        self.bound[rows[full]], self.last[rows[full]] = self.scores[full], self.ids[full]


def _search(same: bool, k: int):
    """The ``k`` best rows of one shelf in every score window of each anchor."""

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        held = held.sort_values("block", kind="stable")
        blocks = [(block, np.stack(part["vector"]), part["id"].to_numpy(), part["kind"].to_numpy()) for block, part in held.groupby("block")]
        for i in range(0, len(asked), _SLICE):
            part = asked.iloc[i : i + _SLICE]
            ids, kind, vectors = part["id"].to_numpy(), part["kind"].to_numpy(), np.stack(part["vector"])
            least, most = _windows(part)
            wanted = part["blocks"].explode()
            readers = pd.Series(np.repeat(np.arange(len(part)), part["blocks"].map(len)), index=wanted.to_numpy())
            best = [_Best(len(part), k) for _ in least.T]
            for block, rows, row_ids, row_kinds in blocks:
                at = np.atleast_1d(readers.loc[[block]].to_numpy()) if block in readers.index else np.empty(0, int)
                if len(at):
                    scores = products(vectors[at], rows)
                    fits = ((kind[at, None] == row_kinds) == same) & (ids[at, None] != row_ids)
                    for w, window in enumerate(best):
                        window.add(at, scores, row_ids, fits & (scores >= least[at, w, None]) & (scores <= most[at, w, None]))
            for w, window in enumerate(best):
                out.append(pd.DataFrame({"asker": ids[window.rows], "slot": w, "id": window.ids, "score": window.scores}))
        return pd.concat(out) if out else pd.DataFrame({c: np.empty(0, int) for c in ("asker", "slot", "id", "score")})

    return run


def _best_rows(asked: DataFrame, blocks: DataFrame, zones: DataFrame, counts: tuple[int, int], same: bool, k: int) -> DataFrame:
    """Rows ``asker, slot, rank, id, score``: the ``k`` best in each window of ``asked``, read from the blocks that may hold them."""
    parts, sheets = (max(1, -(-n // _ASKED)) for n in counts)
    own = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    zones = zones.withColumn("sheet", own("block", sheets)).withColumn("part", every(parts))
    facing = asked.withColumn("part", own("id", parts)).withColumn("sheet", every(sheets))
    plan = facing.groupBy("part", "sheet").cogroup(zones.groupBy("part", "sheet")).applyInPandas(
        _blocks_to_read(same), "id long, shelf long, blocks array<long>"
    )
    plan = stored(plan.withColumn("part", own("id", parts)), "blocks-to-read")
    read = plan.select(F.col("part").alias("reader"), F.explode("blocks").alias("block")).distinct()
    held = blocks.select("block", "id", "kind", "vector").join(read, "block").withColumn("shelf", F.floor(F.col("block") / _SHELF))
    found = (
        asked.join(plan, "id").groupBy("part", "shelf")
        .cogroup(held.groupBy("reader", "shelf"))
        .applyInPandas(_search(same, k), "asker long, slot int, id long, score long")
    )
    order = Window.partitionBy("asker", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, k: int = 10, easiest: int = 30, hardest: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the ``k`` best-scoring vectors of other labels within a window of scores.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` tells which
    rows are anchors. Components are multiplied by ``scale`` and rounded down,
    and a score is the inner product of these whole numbers, so it is exact; it
    must fit 64 bits. An anchor's positives are its ``positives`` best-scoring
    other rows of the same label. A negative's score lies between ``easiest``
    and ``hardest`` hundredths of the positive's, both included. Ties go to the
    smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; positives without a negative, and anchors without a
    positive, have no row. Rows whose id, label or vector is null, or whose
    vector is empty or holds a null or non-finite component, take no part. Rows
    that repeat an id count once. An empty table gives an empty result. All
    vectors must have one length.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    good = rows.where(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64("label").alias("kind"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )
    good = stored(good.dropDuplicates(["id"]), "vectors")
    low, high, asked_rows, total = good.agg(
        F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count_if("asks"), F.count(F.lit(1))
    ).first()
    keyed = good.mapInArrow(_keyed(float(low or 0), float(high or 0)), "id long, kind long, asks boolean, vector array<long>, key binary")
    # The id of a row begins anew in every task, at a multiple of any block and shelf size.
    block = F.floor(F.monotonically_increasing_id() / _ROWS)
    blocks = stored(keyed.orderBy("kind", "key", "id").drop("key").withColumn("block", block), "blocks")
    parts = blocks.mapInArrow(_zones, "block long, first long, last long, low array<long>, high array<long>")
    # A block's rows reach Python in a few batches.
    merged = lambda name, pick: F.reduce(F.collect_list(name), F.first(name), lambda a, b: F.zip_with(a, b, lambda x, y: pick(x, y))).alias(name)
    zones = stored(
        parts.groupBy("block").agg(F.min("first").alias("first"), F.max("last").alias("last"), merged("low", F.least), merged("high", F.greatest)),
        "zones",
    )
    window = "least array<long>, most array<long>"
    asked = stored(blocks.mapInArrow(_anchors(positives), f"id long, kind long, vector array<long>, {window}"), "anchors")
    counts = (asked_rows, -(-total // _ROWS))
    near = stored(_best_rows(asked, blocks, zones, counts, True, positives).select("asker", "rank", "id", "score"), "positives")

    # Whole numbers n with easiest * score <= 100 * n <= hardest * score.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores")
    windows = near.groupBy(F.col("asker").alias("id")).agg(scores).selectExpr(
        "id",
        f"transform(scores, s -> -((-{easiest} * s - pmod(-{easiest} * s, 100)) div 100)) least",
        f"transform(scores, s -> ({hardest} * s - pmod({hardest} * s, 100)) div 100) most",
    )
    found = _best_rows(stored(asked.drop("least", "most").join(windows, "id"), "windows"), blocks, zones, counts, False, k)
    positive = near.select("asker", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["asker", "slot"]).select(
        F.col("asker").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )

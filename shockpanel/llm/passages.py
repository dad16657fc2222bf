"""Removing long passages that occur again anywhere in a corpus, by external induced sorting of suffixes.

Every window of ``length`` bytes has an anchor: the short run of bytes in it
whose hash is smallest. Equal windows have equal anchors, so the windows of one
anchor are a shard of the corpus that can be searched by itself. Neighbouring
windows with the same anchor are stored as one fragment. Fragments that occur
twice are repeated as a whole; what is left are fragments that have an anchor in
common but differ somewhere.

Those are sorted as suffixes. Spark's sort, which merges runs on disk and so is
the priority queue for shards larger than memory, orders the suffixes that begin
at an anchor. The order of the suffixes that begin a byte earlier is induced from
it: a stable sort by the byte before, with the common prefixes of neighbours
carried along. Going on byte by byte reaches every window, and a window is
repeated if the common prefix with a neighbour is as long as the window. An
anchor with too many different fragments is divided anew by longer anchors; the
longest are whole windows, whose repeats need only be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix, powers, text_chunks
from .storage import free_name, stored

_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_PLACE = np.uint64(0xFFFFFFFF)
_FRAGMENT = "base long, at long, windows int, lead int, anchor long, content long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(back[:last], ahead[width - 1 : width - 1 + last])


def _chunk_fragments(data: np.ndarray, bounds: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """The fragments of a chunk: text, first window, windows, place of the anchor, hashes of anchor and fragment."""
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up)])
    hashes = mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])
    # The first of equal hashes is the anchor, wherever the window stands.
    places = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_sliding_min(places, length - size + 1) & _PLACE).astype(np.int64)
    starts = np.ones(len(anchors) + 1, bool)
    starts[1:-1] = anchors[1:] != anchors[:-1]
    ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])  # behind the last window of each text
    starts[bounds[:-1][bounds[:-1] < len(anchors)]] = True
    starts[ends[ends < len(anchors)]] = True
    first = np.flatnonzero(starts)
    first, after = first[:-1], first[1:]
    text = np.searchsorted(bounds, first, "right") - 1
    inside = first < ends[text]
    first, after, text = first[inside], after[inside], text[inside]
    content = mix((sums[after - 1 + length] - sums[first]) * down[first])
    return text, first, after - first, anchors[first], hashes[anchors[first]], content


def _fragments(length: int, size: int):
    """Rows ``doc, base`` and the columns of ``_FRAGMENT`` for ``doc, base, body``, a part of a text from byte ``base``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases = batch.column("base").to_numpy()
            for row, data, bounds in text_chunks(batch.column("body")):
                if len(data) < length:
                    continue
                text, first, windows, anchor, *hashes = _chunk_fragments(data, bounds, length, size)
                base = bases[row + text]
                columns = [base, base + first - bounds[text], windows.astype(np.int32), (anchor - first).astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(row + text)), *map(pa.array, columns), *(pa.array(h.view(np.int64)) for h in hashes)],
                    ["doc", "base", "at", "windows", "lead", "anchor", "content"],
                )

    return run


def _common_starts(data: np.ndarray, begin: np.ndarray, end: np.ndarray, group: np.ndarray) -> np.ndarray:
    """How many bytes each suffix has in common with the one before it; none across groups."""
    common = np.zeros(len(begin), np.int64)
    rows = np.flatnonzero(group[1:] == group[:-1]) + 1
    reach = np.minimum(end - begin, np.roll(end - begin, 1))
    for i in range(0, len(rows), 16_384):
        at = rows[i : i + 16_384]
        step = np.arange(reach[at].max() + 1)
        here, before = (np.minimum(begin[r, None] + step, len(data) - 1) for r in (at, at - 1))
        differs = (data[here] != data[before]) | (step >= reach[at, None])
        common[at] = differs.argmax(1)
    return common


def repeated_windows(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lead: np.ndarray, group: np.ndarray, length: int):
    """Which windows occur in several fragments: pairs of fragment and window.

    Fragment ``i`` is ``data[begin[i]:end[i]]``, with ``lead[i]`` bytes before
    its anchor. Groups stand together, each in the order of what follows the anchors.
    """
    common = _common_starts(data, begin + lead, end, group)
    order = np.arange(len(begin))
    found, back = [], 0
    while len(order):
        nearest = np.maximum(common, np.append(common[1:], 0))
        hit = order[nearest >= length]
        found.append(np.stack([hit, lead[hit] - back], 1))
        back += 1
        # A suffix stays while going back as far as its fragment does can still make a window of it.
        stay = np.flatnonzero((lead[order] >= back) & (nearest + lead[order] - back + 1 >= length))
        if not len(stay):
            break
        rows = order[stay]
        key = group[rows] * 256 + data[begin[rows] + lead[rows] - back]
        sorted_ = np.argsort(key, kind="stable")
        key, place = key[sorted_], stay[sorted_]
        # The common prefix of new neighbours is the least of all between them in the old order, and the byte before.
        ranges = np.stack([place[:-1] + 1, place[1:] + 1], 1).ravel()
        same = key[1:] == key[:-1]
        least = np.minimum.reduceat(np.append(common, 0), ranges)[::2] if len(ranges) else np.empty(0, np.int64)
        common = np.concatenate([[0], np.where(same, least + 1, 0)])
        order = order[place]
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of at least ``rows`` rows, none of which divides an anchor's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _induced(length: int, rows: int = 20_000):
    """The repeated ranges of fragments that come sorted by anchor and by what follows it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, rows):
            if not table.num_rows:
                continue
            table = table.combine_chunks()
            lead, at = table["lead"].to_numpy().astype(np.int64), table["at"].to_numpy()
            sizes = table["windows"].to_numpy().astype(np.int64) + length - 1
            anchors = table["anchor"].to_numpy()
            group = np.cumsum(np.r_[False, anchors[1:] != anchors[:-1]])
            data = np.frombuffer(b"".join(table["body"].to_pylist()), np.uint8)
            begin = np.cumsum(sizes) - sizes
            found = repeated_windows(data, begin, begin + sizes, lead, group, length)
            row, window = found[np.lexsort((found[:, 1], found[:, 0]))].T
            fresh = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)][: len(row)])
            last = np.append(fresh[1:], len(row))[: len(fresh)] - 1
            yield pa.RecordBatch.from_arrays(
                [
                    table["doc"].combine_chunks().take(pa.array(row[fresh])) if len(row) else table["doc"].combine_chunks().slice(0, 0),
                    pa.array(at[row[fresh]] + window[fresh]),
                    pa.array(at[row[last]] + window[last] + length),
                ],
                ["doc", "start", "stop"],
            )

    return run


def repeated_ranges(pieces: DataFrame, length: int, anchors: tuple[int, ...], crowd: int) -> DataFrame:
    """Rows ``doc, start, stop``: byte ranges that windows occurring several times cover; ranges may overlap.

    ``pieces`` has ``doc``, ``base`` (the byte of the document at which the
    piece begins) and ``body``. ``anchors`` are the anchor sizes to go through;
    the last is ``length``.
    """
    doc = pieces.schema["doc"].dataType.simpleString()
    found = stored(pieces.mapInArrow(_fragments(length, anchors[0]), f"doc {doc}, {_FRAGMENT}"), "fragments")
    one = F.min(F.struct("doc", "base", "at", "windows", "lead")).alias("one")
    kinds = stored(found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), one).select("anchor", "n", "one.*"), "fragment-kinds")
    # Occurrences that are no only ones. Their own places spread them over all tasks, however common a fragment is.
    lone = kinds.where("n = 1").select("doc", "at")
    ranges = found.join(lone, ["doc", "at"], "left_anti").select("doc", F.col("at").alias("start"), (F.col("at") + F.col("windows") + length - 1).alias("stop"))
    if anchors[0] == length:
        return ranges

    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    spans = kinds.join(shared, "anchor").groupBy("doc", "base").agg(F.collect_list(F.struct("anchor", "kinds", "at", "windows", "lead")).alias("spans"))
    cut = F.expr(
        f"transform(spans, s -> struct(s.anchor, s.kinds, s.at, s.windows, s.lead, substring(body, int(s.at - base) + 1, s.windows + {length - 1}) as body))"
    )
    rivals = stored(pieces.join(spans, ["doc", "base"]).select("doc", F.inline(cut)), "rival-fragments")
    ordered = (
        rivals.where(F.col("kinds") <= crowd)
        .repartition("anchor")
        .sortWithinPartitions("anchor", F.expr("substring(body, lead + 1)"))
        .select("doc", "anchor", "at", "windows", "lead", "body")
    )
    ranges = ranges.union(ordered.mapInArrow(_induced(length), f"doc {doc}, start long, stop long"))
    crowded = rivals.where(F.col("kinds") > crowd).select("doc", F.col("at").alias("base"), "body")
    if crowded.isEmpty():
        return ranges
    return ranges.union(repeated_ranges(crowded, length, anchors[1:], crowd))


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without their ranges, and what was taken out."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column("body"), batch.column("ranges").to_pylist(), strict=True):
            text, parts, at, runs = text.as_py() or b"", [], 0, 0
            for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
                if start > at or not runs:
                    parts.append(text[at:start])
                    runs += 1
                at = max(at, stop)
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(len(text) - len(kept[-1]))
            spans.append(runs)
        columns = [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_removed", "n_spans"])


def drop_repeated_passages(
    docs: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    anchor: int = 32,
    crowd: int = 100_000,
) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that begins anywhere else too.

    Texts are UTF-8 bytes, null counts as empty, and matches lie within one
    document. Every occurrence goes, the first as well, and overlaps count: all
    is judged on the input. Returns all columns of ``docs`` but the text, and
    ``kept`` (the bytes left, which may begin or end within a character),
    ``n_removed`` and ``n_spans`` (runs taken out); a column of such a name in
    ``docs`` makes the new one end in ``_``. Rows that repeat are copies of each
    other, so what they hold is repeated. An empty table gives an empty result.

    ``anchor`` and ``crowd`` change only the cost: the size of the first
    anchors, and how many different fragments of an anchor are sorted in one task.
    """
    body = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
    pieces = docs.select(doc.alias("doc"), F.lit(0).cast("long").alias("base"), body.alias("body"))
    sizes = (min(anchor, length), *(s for s in ((anchor + length) // 2,) if anchor < s < length), length)
    ranges = stored(repeated_ranges(pieces.where(F.length("body") >= length), length, tuple(dict.fromkeys(sizes)), crowd), "repeated-ranges")
    gone = ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    rest = [c for c in docs.columns if c != text_column]
    rows = docs.select(doc.alias("doc"), F.struct(*rest).alias("row"), body.alias("body")).join(gone, "doc", "left")
    row = rows.schema["row"].dataType.simpleString()
    out = rows.select("row", "body", "ranges").mapInArrow(_without_ranges, f"row {row}, kept binary, n_removed long, n_spans long")
    return out.select("row.*", *(F.col(c).alias(free_name(docs, c)) for c in ("kept", "n_removed", "n_spans")))

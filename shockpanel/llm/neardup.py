"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is the ``k``
smallest hashes of its set. Inverted lists of each document's rarest retained
values hold every pair that may be similar. In each list every document is
first held against the list's most central member, the one whose retained
values are shared most, and those that miss it against the member nearest to
it. A group of n copies so costs n comparisons per list, not n squared. Then all
pairs of a list that are not united yet are compared. The sketch of the union
estimates each pair's similarity, and pairs that may reach the threshold are
compared on the full shingle sets of both texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import jaccard, shingle_sets
from .storage import stored


def _sketcher(width: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, kept = [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                marks.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                kept.append(s[:k].view(np.int64))
            ends = np.cumsum([0] + [len(s) for s in kept]).astype(np.int32)
            values = np.concatenate(kept) if kept else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "mark", "sketch"],
            )

    return run


def _comparer(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True)
            sizes = np.array([jaccard(a, b) for a, b in sets], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes[:, 0]), pa.array(sizes[:, 1])],
                ["a", "b", "shared", "united"],
            )

    return run


def _shared_values(classes: DataFrame, least: float) -> DataFrame:
    """Rows ``doc, n_shingles, value, held`` for each class's rarest retained values, where other classes hold them too.

    Two sketches that have the share ``least`` of their values in common also
    have one in common among the rarest ``1 - least`` and one more of each.
    """
    entries = classes.select(F.col("rep").alias("doc"), "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    held = entries.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    lists = entries.join(held, "value").groupBy("doc", "n_shingles", "size").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("shared"))
    # Values that no other class holds are the rarest of all.
    rarest = F.floor(F.col("size") * (1 - least) + 1e-6).cast("int") + 1 - (F.col("size") - F.size("shared"))
    return stored(lists.select("doc", "n_shingles", F.inline(F.slice("shared", F.lit(1), F.greatest(rarest, F.lit(0))))), "shared-values")


def _pairs_to_centres(shared: DataFrame) -> DataFrame:
    """Each list's members paired with its most central member: distinct ``a, b``."""
    central = shared.groupBy("doc").agg(F.sum("held").alias("weight"))
    order = F.struct(F.col("weight"), -F.col("doc"))
    centres = shared.join(central, "doc").groupBy("value").agg((-F.max(order)["col2"]).alias("b"))
    return shared.join(centres, "value").where("doc != b").select(F.col("doc").alias("a"), "b").distinct()


def _open_pairs(shared: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """All pairs of a list's members that ``links`` do not tie together: distinct ``a, b``.

    Sets whose sizes differ too much to reach the threshold are not paired.
    """
    groups = connected_components(links).withColumnRenamed("node", "doc")
    grouped = shared.join(groups, "doc", "left").select("value", "doc", "n_shingles", F.coalesce("component", "doc").alias("group"))
    mixed = grouped.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    rest = stored(grouped.join(mixed.select("value"), "value"), "open-lists")
    pairs = rest.toDF("value", "a", "size_a", "group_a").join(rest.toDF("value", "b", "size_b", "group_b"), "value").where("group_a < group_b")
    pairs = pairs.where(F.least("size_a", "size_b") >= (threshold - 1e-9) * F.greatest("size_a", "size_b"))
    return pairs.select("a", "b").distinct()


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """One text for each document of the pairs."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return stored(docs.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text")), "compared-texts")


def _likely(pairs: DataFrame, classes: DataFrame, k: int, least: float) -> DataFrame:
    """The pairs whose similarity, estimated from the sketch of their union, is at least ``least``."""
    sketches = classes.select("rep", "sketch")
    both = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, k)
    common = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), F.col("u"))
    return both.withColumn("u", union).where(F.size(common) >= F.size("u") * least).select("a", "b")


def _compare(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs with the exact sizes of what their sets share and of their union."""
    rows = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return rows.select("a", "b", "text_a", "text_b").mapInArrow(
        _comparer(width), "a long, b long, shared long, united long"
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    k: int = 64,
    steps: int = 1,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id reachable over links, the document's own included) and
    ``kept`` (it is that smallest id). Documents with equal sets are one class
    and never compared with each other. Null and empty texts and texts without
    a word have no shingles and link with nothing. Rows that repeat an id count
    as one document. Other columns are ignored; an empty table gives an empty
    result. Ids must be whole numbers; a row without one links with nothing and
    is kept.

    Documents that miss a centre are compared with the member nearest to it, and
    those that miss that one too with the member nearest to that, ``steps``
    times. After that every likely pair that is still apart is compared, so
    ``steps`` changes the cost and not the result. ``k`` trades speed for recall: two sets at the threshold retain no common
    value, and are missed, with a probability of about ``(1 - threshold) ** k``.
    The estimate lets pairs pass that lie five standard errors below the
    threshold.
    """
    share = Fraction(str(threshold))
    least = max(0.0, threshold - 5 * (threshold * (1 - threshold) / k) ** 0.5)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profiles = stored(
        docs.mapInArrow(_sketcher(width, k), "doc_id long, n_shingles long, mark binary, sketch array<long>"), "sketches"
    )
    known = profiles.where("doc_id is not null and mark is not null")
    classes = stored(known.groupBy("mark").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("r")).select(
        "mark", F.col("r.doc_id").alias("rep"), "r.n_shingles", "r.sketch"), "classes")
    one_each = classes.dropDuplicates(["rep"])
    similar = F.col("shared") * share.denominator >= F.col("united") * share.numerator

    shared = _shared_values(one_each, least)
    likely = stored(_likely(_pairs_to_centres(shared), one_each, k, least), "likely-pairs")
    # The next comparisons pair the same documents anew, so their texts are shuffled once, here.
    texts = _texts(docs, likely)
    tested = stored(_compare(likely, texts, width), "compared")
    links = tested.where(similar).select("a", "b")
    for _ in range(steps):
        order = F.struct(F.col("shared") / F.col("united"), -F.col("a"))
        nearest = tested.groupBy("b").agg(F.max_by("a", order).alias("c"))
        missed = tested.where(~similar).join(nearest, "b").where("a != c").select("a", F.col("c").alias("b")).distinct()
        tested = stored(_compare(_likely(missed, one_each, k, least), texts, width), "compared")
        links = links.union(tested.where(similar).select("a", "b"))
    rest = stored(_likely(_open_pairs(shared, links, threshold), one_each, k, least), "likely-pairs")
    links = links.union(stored(_compare(rest, _texts(docs, rest), width), "compared").where(similar).select("a", "b"))

    same_set = known.join(classes.select("mark", "rep"), "mark").where("doc_id != rep").select("doc_id", "rep")
    found = connected_components(links.union(same_set))
    return (
        profiles.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
        )
    )

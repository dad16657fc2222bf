"""How filters interact: what every filter removes, in every order of applying them.

Documents that fail the same filters are one cell of a count table, so the
corpus is read once, however many orders there are. A walk through all
subsets of the filters in Gray-code order switches one filter on or off at a
time. Each cell keeps a counter of the active filters it fails, and its
documents leave or join the survivors when the counter leaves or reaches zero.
What a step of an order removes is the difference of two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as a character class of regular expressions.
SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Which of four quality filters a text fails; null counts as an empty text.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 2
    in 100 characters are capital letters A to Z. D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeated_texts(profiles: DataFrame) -> DataFrame:
    """Add ``repeated``: a smaller ``id`` has the same ``digest``. Rows without an id are no repeats.

    The first id of every digest is joined back on id and digest together, so
    a digest that many rows share is spread over all tasks.
    """
    firsts = profiles.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return profiles.join(firsts, ["id", "digest"], "left").withColumn("repeated", F.col("id").isNotNull() & F.col("first").isNull()).drop("first")


def surviving(cells: np.ndarray) -> np.ndarray:
    """The survivors of every subset of filters, from counts per set of failed filters.

    ``cells`` has one row per set of failed filters, as a bit mask, and any
    further dimensions; so has the result, per set of active filters.
    """
    size = len(cells)
    failed = np.zeros(size, np.int64)
    masks = np.arange(size)
    running, states, active = cells.sum(0), np.empty_like(cells), 0
    states[0] = running
    for step in range(1, size):
        bit = step & -step  # the one place in which this Gray code differs from the last
        touched = masks[(masks & bit) != 0]
        if active & bit:
            failed[touched] -= 1
            running = running + cells[touched[failed[touched] == 0]].sum(0)
        else:
            running = running - cells[touched[failed[touched] == 0]].sum(0)
            failed[touched] += 1
        active ^= bit
        states[active] = running
    return states


def _order_steps(names: str):
    """All steps of all orders for each row's part and its counts per cell."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    everything = (1 << len(names)) - 1
    orders = ["".join(p) for p in permutations(names)]
    before = np.array([[sum(bits[f] for f in o[:k]) for k in range(len(names))] for o in orders]).ravel()
    own = np.array([[bits[f] for f in o] for o in orders]).ravel()
    labels = np.repeat(orders, len(names))
    steps = np.tile(np.arange(1, len(names) + 1), len(orders))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = np.zeros((1 << len(names), 3), np.int64)
                for cell in cells:
                    counts[cell["mask"]] += [cell["n"], cell["good"], cell["toxic"]]
                left = surviving(counts)
                lost = left[before] - left[before | own]
                removed = lost[:, 0]
                fails = (left[0] - left[own])[:, 0]
                share = {int(b): int(removed[own == b].sum()) for b in bits.values()}
                columns = {
                    "part": pa.array([part] * len(own), pa.string()),
                    "filter_order": pa.array(labels.tolist(), pa.string()),
                    "step": pa.array(steps, pa.int32()),
                    "kept": left[before | own][:, 0],
                    "removed": removed,
                    "redundant": fails - removed,
                    "unique_fails": (left[everything ^ own] - left[everything])[:, 0],
                    "good_lost": lost[:, 1],
                    "toxic_lost": lost[:, 2],
                    "shapley": np.array([share[int(b)] for b in own]),
                }
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})

    return run


def audit_orders(failures: DataFrame, names: str) -> DataFrame:
    """What each filter removes at every step of every order, per part of the corpus.

    ``failures`` has ``part``, one boolean column per letter of ``names``, and
    the booleans ``good`` and ``toxic``; null counts as false. Per part, order
    (``filter_order``, applied left to right) and ``step`` (from 1) the result
    holds the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter but were gone), ``unique_fails`` (they
    fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here), and
    ``shapley``: what the filter removes, summed over all orders. An empty table
    gives an empty result. The orders multiply: use at most eight filters.
    """
    if not 0 < len(names) <= 8:
        raise ValueError(f"{len(names)} filters have {factorial(len(names))} orders; give one to eight")
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).cast("int")
    mask = sum((flag(name) * (1 << i) for i, name in enumerate(names)), F.lit(0))
    cells = failures.groupBy("part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(flag("good")).alias("good"), F.sum(flag("toxic")).alias("toxic")
    )
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts)
    return parts.mapInArrow(_order_steps(names), schema)


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_orders` per source for the filters of :func:`text_failures` and, as E, repeated texts.

    ``docs`` has ``doc_id, text, source``; null sources count as the empty one
    and null texts as empty. E fails where a smaller ``doc_id`` has an identical
    text, removed or not. ``labels`` has ``doc_id, quality, toxic``, where 1
    means yes; documents without labels are neither good nor toxic. A
    document labelled repeatedly is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    profiles = docs.select(
        F.col("doc_id").alias("id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        *(failed.alias(name) for name, failed in text_failures(F.col("text")).items()),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return audit_orders(repeated_texts(profiles).withColumnRenamed("repeated", "E").join(marks, "id", "left"), "ABCDE")

"""Removing repeated passages against a count of all byte strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shockpanel.llm import passages

DOCS = "doc_id long, text string, kept int, at int"


def by_hand(texts, length):
    """Bytes left, bytes removed and runs removed, from every string of ``length`` bytes."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((bytes(b for b, g in zip(text, gone, strict=True) if not g), sum(gone), runs))
    return found


def texts():
    rng = random.Random(5)
    words = ["river", "stone", "Ärger", "ключ", "walk", "of", "a", "blue", "水", "seven"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    shared, long = prose(25), prose(4000)
    found = [None, "", "short", "a" * 500, "ab" * 300, prose(60), long, long[:9000] + "!" + long[9001:]]
    found += [prose(rng.randrange(30)) + shared[rng.randrange(20) :] + prose(rng.randrange(30)) for _ in range(150)]
    found += [prose(50) + found[5][:130] + prose(3), found[5][100:], found[20], found[20], shared + shared]
    return found


@pytest.mark.parametrize(("length", "crowd"), [(120, 100_000), (120, 4), (20, 100_000)])
def test_repeated_bytes_equal_a_count_of_all_strings(spark, length, crowd):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(rows)], DOCS)
    found = passages.drop_repeated_passages(docs, length, anchor=16, crowd=crowd)
    assert found.columns == ["doc_id", "kept", "at", "kept_", "n_removed", "n_spans"]
    assert [(bytes(r[3]), r[4], r[5]) for r in sorted(found.collect())] == by_hand(rows, length)


def test_repeated_rows_and_null_ids_are_copies(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text, 0, 0), (1, text, 0, 0), (None, "x" + text, 0, 0), (None, None, 0, 0)], DOCS)
    assert sorted(r.n_removed for r in passages.drop_repeated_passages(docs).collect()) == [0, len(text), len(text), len(text)]
    assert passages.drop_repeated_passages(docs.limit(0)).collect() == []

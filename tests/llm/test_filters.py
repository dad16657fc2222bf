"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from shockpanel.llm import filters

DOCS = "doc_id long, text string, source string, part string, Repeated int"
LABELS = "doc_id long, quality int, toxic int, part string"


def by_hand(rows, labels):
    """Every order applied to the rows themselves."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    failed = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": i is not None and first[text] < i,
        }
        failed.append((source or "", {name for name, fails in tests.items() if fails}, labels.get(i, (0, 0))))
    found, removed = {}, {}
    for part in {f[0] for f in failed}:
        mine = [f for f in failed if f[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                removed[part, name] = removed.get((part, name), 0) + len(gone)
                fails, only = sum(name in f[1] for f in mine), sum(f[1] == {name} for f in mine)
                good, toxic = (sum(f[2][k] == 1 for f in gone) for k in (0, 1))
                found[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), only, good, toxic]
    return {key: [*values, removed[key[0], key[1][key[2] - 1]]] for key, values in found.items()}


def test_every_order_equals_applying_its_filters(spark):
    many = " ".join(f"w{i}" for i in range(250))
    texts = [many, many, many + " #", "Short TEXT", None, "", "", "a " * 300, "ÄÖ  é" * 90, many.upper(), "x" * 60_000, many + "\x0b\x1c"]
    rows = [(i, text, ["web", None, ""][i % 3]) for i, text in enumerate(texts)] + [(0, many, "web"), (None, many, "web")]
    labels = {0: (1, 0), 1: (1, 1), 2: (0, 1), 7: (None, 1), 99: (1, 1)}
    docs = spark.createDataFrame([(*row, "p", 1) for row in rows], DOCS)
    marks = spark.createDataFrame([(i, *marks, "p") for i, marks in labels.items()], LABELS)
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filters.audit_text_filters(docs, marks).collect()}
    assert found == by_hand(rows, labels)


def test_an_empty_table_has_no_parts(spark):
    empty = filters.audit_text_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert empty.collect() == []

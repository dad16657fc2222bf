"""Near-duplicate documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from shockpanel.llm.neardup import near_duplicates

SCHEMA = "doc_id long, text string, component_id string, Kept int"


def expected(rows, width, percent):
    """Component ids and set sizes by comparing every pair of word-shingle sets."""
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts():
    """Invented word salads: bases, edited copies, exact copies, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 30, 90, 300]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy) if rng.random() < 0.3 else " ".join(copy).upper())
    texts += [None, "", " \n\t", "one", "ONE", "one two", "é É", "É É", "x" * 5000, "a " * 20000, "a " * 20001]
    return [(i * 3 - 40, t, "clash", 7) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_long_revision_chains_stay_whole(spark):
    # An invented history: every revision replaces a few words of the one before.
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    rows = []
    for i in range(200):
        rows.append((i, " ".join(words), "", 0))
        for _ in range(rng.randint(4, 6)):
            words[rng.randrange(300)] = f"w{rng.randrange(10**6)}"
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 3, 85)
    assert {r.component_id for r in got} == {0}


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "", 0), (1, text, "", 0), (None, text, "", 0), (2, text, "", 0)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []

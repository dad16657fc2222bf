"""Training-data operations against brute force, exact round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shockpanel.llm import bytepair, language, licenses, mixing, neighbours, queries, quotes, secrets, vectors

DOCS = "doc_id long, text string, source string, Copy int, lines_removed int"


def documents(spark, texts, source=lambda i: "s"):
    return spark.createDataFrame([(i, t, source(i), 7, 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return bytepair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_pairs_equal_the_tiktoken_library(spark, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, "It's 42  km\n\n to Kраков 🙂!", "x" * 3000, "\x1c\x85 　é é", "abcdefghij" * 400, "it's" * 2]
    coded = documents(spark, texts).select("doc_id", bytepair.encode(F.col("text"), ranks).alias("ids"))
    for row in coded.withColumn("text", bytepair.decode(F.col("ids"), ranks)).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.text == text
    for row in bytepair.round_trip_digests(documents(spark, texts), ranks).collect():
        text = texts[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_decoding_holds_back_unfinished_characters():
    parts = [np.array([0]), np.array([1]), np.array([2])]
    assert list(bytepair.decode_stream(parts, [b"\xf0\x9f", b"\x99\x82a", b"\xc3"])) == ["", "🙂a", "", "�"]


def test_mixing_meets_the_target_shares(spark):
    docs = documents(spark, ["word " * 20] * 4000 + [None, ""], lambda i: None if i % 10 == 0 else "big")
    weights = spark.createDataFrame([(None, 1.0), ("big", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "copy_"]
    counts = {r.source: r["count"] for r in mixed.where("text != ''").groupBy("source").count().collect()}
    assert abs(counts[None] - 2000) < 250 and abs(counts["big"] - 2000) < 250
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rare_languages_are_learned_from_large_tables(spark):
    # Invented words: one language has 3 of 3,003 texts.
    texts = [(f"common words of number {i} written again", "aa") for i in range(3000)] + [(f"żółć gęślą jaźń {i}", "bb") for i in range(3)]
    filters = language.train(spark.createDataFrame(texts, "text string, lang string"), max_rows=100)
    assert filters.identify("gęślą jaźń")[0] == "bb" and filters.identify("written again")[0] == "aa"


def test_pipeline_tokens_decode_to_the_text(spark, monkeypatch):
    docs = documents(spark, ["It's 42  km 🙂", "", None])
    assert [r.decodes for r in corpus_pipeline.tokens(spark, docs, "").orderBy("doc_id").collect()] == [True, True, True]
    monkeypatch.setattr(bytepair, "decode_stream", lambda parts, tokens: iter(["other"]))
    assert not any(r.decodes for r in corpus_pipeline.tokens(spark, docs, "").collect())


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held_out = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in held_out) > 0.97 * len(held_out)


def test_texts_without_letters_have_no_language():
    filters = language.LanguageFilters(["en"], np.zeros(2, np.uint64), np.zeros(1))
    assert [filters.identify(t)[0] for t in (None, "", "12 %", "é")] == ["und", "und", "und", "en"]
    assert language.LanguageFilters([], np.zeros(2, np.uint64), np.zeros(0)).identify("word") == ("und", 0.0)


def test_secrets_equal_a_search_with_positions(spark):
    # All keys below are made up for the test.
    texts = [
        'é API_KEY = "abcd1234efgh" then token=short, AKIAABCDEFGHIJKL12 🙂 ' + "0123456789abcdef" * 3,
        "password: secret: hunter2hunter2", None, "", "AKIA AKIA123", "plain words only",
    ]
    kinds = (("assign", re.compile(secrets.ASSIGN), lambda m: len(m[2]) >= 8), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32))
    for row in secrets.scan_secrets(documents(spark, texts), [0.0] * 128 * 128).collect():
        found = [(m.start(), k, name, m.end()) for k, (name, p, keep) in enumerate(kinds) for m in p.finditer(texts[row.doc_id] or "") if keep(m)]
        want = ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))
        assert row.spans == want and row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()


def test_random_strings_stand_out(spark):
    rng = np.random.default_rng(1)
    key = lambda: "".join(rng.choice(list("ABCDEFGHabcdefgh0123456789xyzXYZ"), 24))
    ordinary = ["configuration_directory_name", "internationalisation_helper", "response_message_handler_type"]
    labelled = spark.createDataFrame([(key(), True) for _ in range(200)] + [(w, False) for w in ordinary * 50], "token string, secret boolean")
    ratios = secrets.train(labelled)
    text = f"see {key()} and response_configuration_name"
    assert secrets.scan_secrets(documents(spark, [text]), ratios).first().spans == "random:4:28"


def test_licence_phrases_and_notices(spark):
    notice = list(licenses.NOTICES)[0]
    texts = ["Under the MIT License. MIT-license; GNU General Public License", notice.replace("free of", "wholly free of").title(), None, "general public", "mité license"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (10, 3, 2, 7, "gpl,mit")
    assert (rows[1].labels, rows[1].n_base) == ("mit-notice", 0) and rows[1].score > 0.9
    assert all(rows[i].labels == "" and rows[i].score == 0 and rows[i].first_word is None for i in (2, 3, 4))


def test_vector_search_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 8))
    made = np.concatenate([base[rng.integers(0, 40, 500)] + 0.1 * rng.standard_normal((500, 8)), base[:1].repeat(60, 0)])
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [None] * 8, 1), (903, [float("nan")] * 8, 1), (904, made[0].tolist(), None)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(made)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")

    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    label = np.arange(len(made)) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert all(found[i].n_links == near[i].sum() - 1 for i in range(len(made)))
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)

    hits = 0
    got = neighbours.nearest(table.where("label is not null"), F.col("vec_id") % 50 == 0, k=5).collect()
    for q in range(0, len(made), 50):
        score = made @ made[q]
        best = [i for i in np.lexsort((np.arange(len(made)), -np.round(score, 9))) if i != q][:5]
        hits += len({r.vec_id for r in got if r.query_id == q} & set(best))
    assert hits >= 0.9 * 5 * len(range(0, len(made), 50))


def test_quoted_messages_form_conversations(spark):
    rows = [  # An invented exchange.
        (1, 1, "user", "Shall we meet?\nThanks"), (2, 2, "assistant", "> Shall we meet?\nYes, at noon.\nThanks"),
        (3, 3, "user", "Fine.\n> Yes,  at NOON.\n> > Shall we meet?"), (4, 4, "user", "> never written"), (5, 5, "user", None), (None, 6, "user", "x"),
    ]
    got = quotes.link_quotations(spark.createDataFrame(rows, "message_id long, sent long, role string, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth, r.parent_id, r.text) for r in got) == [
        (1, 1, 0, None, "Shall we meet?\nThanks"), (2, 1, 1, 1, "Yes, at noon.\nThanks"), (3, 1, 2, 2, "Fine."), (4, 4, 0, None, ""), (5, 5, 0, None, "")]


def test_repeated_messages_stay_in_their_own_conversations(spark):
    # Invented exchanges that begin alike or hold the same short answers.
    rows = []
    for c in range(4):
        question = "How do I reset it?" if c < 2 else f"Question {c}?"
        texts = [question, f"> {question}\nThanks", f"> Thanks\n> > {question}\nBye {c}"]
        rows += [(10 * c + t, t if c >= 2 else 10 * c + t - 100, "user", text) for t, text in enumerate(texts)]
    rows += [(90, 90, "user", "Thanks\nA line of its own"), (91, 91, "user", "Thanks"), (92, 92, "user", "> A line of its own\n> Thanks\n> something left out")]
    got = quotes.link_quotations(spark.createDataFrame(rows, "message_id long, sent long, role string, text string")).collect()
    parents = {r.message_id: r.parent_id for r in got}
    assert parents == {10 * c + t: 10 * c + t - 1 if t else None for c in range(4) for t in range(3)} | {90: None, 91: None, 92: 90}


def test_near_copies_within_a_crowded_label(spark):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    base = unit(unit(rng.standard_normal(64)) + 0.45 * unit(rng.standard_normal((3000, 64))))
    copies = unit(base[:300] + 0.35 * unit(rng.standard_normal((300, 64))))
    made = np.concatenate([base, copies])
    near = np.triu(made @ made.T >= 0.93, 1)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")
    group = {r.vec_id: r.component_id for r in vectors.near_duplicate_vectors(table, window=4).collect()}
    pairs = np.argwhere(near)
    assert len(pairs) > 200 and sum(group[a] == group[b] for a, b in pairs) >= 0.99 * len(pairs)


def test_every_query_gets_all_its_neighbours(spark):
    # Two tight clusters, one with fewer vectors than a query asks for.
    rng = np.random.default_rng(8)
    made = np.concatenate([np.eye(8)[:1] + 0.001 * rng.standard_normal((12, 8)), np.eye(8)[1:2] + 0.001 * rng.standard_normal((800, 8))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") < 20, k=20, list_size=8).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == {i: 20 for i in range(20)}


def test_two_hundred_languages_are_known_from_one_short_text_each(spark):
    rng = random.Random(4)
    words = {f"l{i}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for i in range(200)}
    labelled = [(" ".join(w), lang) for lang, w in words.items()]
    filters = language.train(spark.createDataFrame([*labelled, (None, "l0"), ("text", None)], "text string, lang string"))
    assert len(filters.languages) == 200
    assert all(filters.identify(" ".join(rng.sample(w, 8)))[0] == lang for lang, w in words.items())


def test_copies_follow_the_inverse_distribution(spark):
    """Rates from a fraction to a million, against the distribution summed term by term."""
    from math import exp, lgamma, log

    sizes = {"low": 3000, "high": 3, "huge": 1}
    docs = documents(spark, ["x" * 10] * sum(sizes.values()), lambda i: "low" if i < 3000 else "high" if i < 3003 else "huge")
    weights = spark.createDataFrame([("low", 1.0), ("high", 0.3), ("huge", 9.0)], "source string, weight double")
    rates = mixing._repetition_rates(docs, weights, 40.0, "source", "text").collect()
    total = 40.0 * sum(sizes.values()) / 10.3
    for row in rates:
        rate = total * {"low": 1.0, "high": 0.3, "huge": 9.0}[row.rate_source] / sizes[row.rate_source]
        assert row.rate == pytest.approx(rate)
        upto, wanted = 0.0, []
        for k in range(row.least, row.least + len(row.cdf)):
            upto += exp(k * log(rate) - rate - lgamma(k + 1))
            wanted.append(upto)
        assert np.allclose(row.cdf, wanted, atol=1e-9) and row.cdf[-1] == pytest.approx(1, abs=1e-8)
    copies = {r.source: r["count"] for r in mixing.mix_sources(docs, weights, 40.0).groupBy("source").count().collect()}
    for row in rates:
        mean = row.rate * sizes[row.rate_source]
        assert abs(copies[row.rate_source] - mean) < 6 * mean**0.5

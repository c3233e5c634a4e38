"""Toxicity scores on made-up texts, whose insults are harmless invented words."""

import random

from blotter.llm import toxicity
from blotter.llm.labelled import held_out, training_sample


def edits(a, b):
    """Letters missing, added, replaced or swapped between two words."""
    rows = [list(range(len(b) + 1))]
    for i in range(1, len(a) + 1):
        rows.append([i] + [0] * len(b))
        for j in range(1, len(b) + 1):
            rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]


def test_automaton_finds_what_edit_distance_finds():
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abc") for _ in range(draw.randrange(1, 9)))
    terms = sorted({word() + "$" for _ in range(12)} | {"bbbca"})
    lexicon = toxicity.build_lexicon(terms)
    words = [word() for _ in range(4000)] + ["É", "ab1", "bbbcaé"]
    _, _, found, right = lexicon.scan(", ".join(words).upper())
    for w, k, exact in zip(words, found, right):
        same = {t for t in terms if t == w + "$" or (not t.endswith("$") and w.startswith(t))}
        near = {t for t in terms if t.endswith("$") and len(t) > 5 and t[0] == w[0] and edits(t[:-1], w) == 1}
        assert (terms[k] in (same or near)) if k >= 0 else not (same or near), (w, terms[k])
        assert exact == bool(same)


def test_context_tells_quotation_from_abuse():
    at = lambda text: toxicity.context_factor(text, text.index("blorp"), text.index("blorp") + 5)
    assert at("what a blorp that is") == 1
    assert at("you are a blorp and") == toxicity.DIRECTED
    assert at('they wrote "you are a blorp" to me') == at('"blorp" is a rude name') == at("he called me a blorp") == toxicity.QUOTED


def made_up_texts(draw, n):
    plain = ["river", "stone", "cloud", "walks", "green", "paper", "blarp", "seven", "house", "light"]
    for k in range(n):
        toxic = k % 4 == 0
        words = [draw.choice(plain) + draw.choice(["", "s", "ing"]) for _ in range(draw.randrange(20, 60))]
        for _ in range(3 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["blorp", "snazzle", "grumf" + draw.choice(["en", "ig", "ota"])]))
        yield k, " ".join(words), int(toxic)


def test_held_out_texts_are_told_apart(spark, work):
    rows = list(made_up_texts(random.Random(4), 600))
    docs = spark.createDataFrame([(k, text, "x", k) for k, text, _ in rows] + [(900, None, "x", 0), (901, "", "x", 0), (None, "snazzle", "x", 0)],
                                 "doc_id bigint, text string, label string, id bigint")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows] + [(None, 1), (900, None), (901, 0)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels, work)
    assert {"blorp$", "snazzle$"} <= set(model.lexicon.terms)
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(found) == len(rows) + 3
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    aside = {r[0] for r in docs.filter(held_out(docs["doc_id"])).select("doc_id").collect()}
    assert aside == {k for k, r in found.items() if r["held_out"]} and len(aside) > 80
    assert all(found[k]["predicted"] == toxic for k, _, toxic in rows if k in aside)
    assert found[900]["score"] == found[901]["score"] < 0.5
    # Misspelled insults count, and ordinary words that look like one do not.
    scores = model.scores(["river snazle stone blrop cloud blorrp", "river blarp stone blarp cloud blarp"])
    assert scores[0] > 0.5 > scores[1]


def test_without_labels_every_text_gets_one_score(spark, work):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(7, 1)], "doc_id bigint, toxic int")
    for k, table in enumerate((labels, labels.limit(0))):
        model = toxicity.fit_toxicity_model(docs, table, f"{work}-{k}")
        assert len({r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}) == 1
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_sample_is_bounded_and_leaves_held_out_rows(spark):
    docs = spark.createDataFrame([(k, "t") for k in range(400)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    sample, sizes = training_sample(docs, labels, "toxic", 50)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    assert counts == {0: 50, 1: 50} and sum(sizes) == docs.filter(~held_out(docs["doc_id"])).count()

"""Accuracy on held-out texts of a made-up language with a few insults, and defined results for odd rows."""

import random

import pytest

from marketlens.llm import toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)  # made-up words; "grubnik" and "fozzle" play the insults
    word = lambda: "".join(rng.choice(["ta", "ro", "mi", "ken", "su"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(1200):
        words = [word() for _ in range(rng.randint(5, 200))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grubnik!!", "fozzle,"])
        rows.append((i, " ".join(words), rng.choice(["xx", "yy"]), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_held_out_accuracy(spark, corpus):
    learning, held_out = corpus.where("doc_id < 900"), corpus.where("doc_id >= 900")
    model = toxicity.fit(learning.drop("toxic"), learning.select("doc_id", "toxic"), steps=200)
    scored = toxicity.with_score(held_out, model).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    kept = toxicity.drop_toxic(held_out, model)
    assert kept.columns == held_out.columns
    assert kept.where("toxic = 0").count() >= 0.97 * held_out.where("toxic = 0").count()
    assert kept.where("toxic = 1").count() <= 0.1 * held_out.where("toxic = 1").count()
    odd = spark.createDataFrame([(None, None, None, 1.0), (1, "", "xx", 2.0), (1, "ta " * 50_000 + "grubnik", None, 3.0)],
                                "doc_id long, text string, lang string, score double")
    assert sorted(r.score for r in toxicity.drop_toxic(odd, model).collect()) == [1.0, 2.0]


def test_without_documents_nothing_is_toxic(spark, corpus):
    documents, labels = corpus.drop("toxic"), corpus.select("doc_id", "toxic")
    model = toxicity.fit(documents.limit(0), labels)
    assert toxicity.drop_toxic(documents.limit(0), model).count() == 0 and toxicity.drop_toxic(documents.limit(9), model).count() == 9


def test_without_labels_nothing_is_toxic(spark, corpus):
    model = toxicity.fit(corpus.drop("toxic"), corpus.select("doc_id", "toxic").where("toxic = 0"))
    assert toxicity.drop_toxic(corpus.limit(20), model).count() == 20


def test_every_labelled_text_sets_the_thresholds(spark, corpus, monkeypatch):
    counted = []
    original = toxicity._calibrated
    monkeypatch.setattr(toxicity, "_calibrated", lambda model, counts: counted.extend(counts) or original(model, counts))
    for size in (100, 4000):  # most texts stay outside the training set, then none
        counted.clear()
        toxicity.fit(corpus.drop("toxic"), corpus.select("doc_id", "toxic"), sample_per_label=size, steps=5)
        assert sum(r.n for r in counted) == 1200 and sum(r.n for r in counted if r.y == 1) == corpus.where("toxic = 1").count()

"""Held-out accuracy of the fitted text models on invented texts, and their odd inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablelearn.llm import language_id, line_quality, pseudo_likelihood, toxicity
from tests.llm.corpora import SYLLABLES, prose

ODD = [(901, None, "x", 1), (902, "", "x", 1), (903, "12 %%\n", "x", 1)]
SCHEMA = "doc_id long, text string, language string, quality_score int"


def test_language_of_held_out_and_mixed_texts():
    rng = random.Random(1)
    make = lambda n: [(prose(rng, rng.randint(5, 120), x), x) for x in SYLLABLES for _ in range(n)]
    texts, names = zip(*make(60), strict=True)
    model = language_id.fit(list(texts), list(names))
    texts, names = zip(*make(20), strict=True)
    found, scores = language_id.predict(model, list(texts))
    assert np.mean(found == np.array(names)) > 0.97
    assert ((scores >= 0) & (scores <= 1)).all()
    words, probabilities = language_id.label_words(model, [prose(rng, 60, "en") + " " + prose(rng, 60, "de")])
    named = np.array(model.languages)[probabilities.argmax(axis=1)]
    assert (named[:55] == "en").mean() > 0.95
    assert (named[-55:] == "de").mean() > 0.95


def test_language_column(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 50, x), x) for i, x in enumerate([*SYLLABLES] * 20)]
    model = language_id.fit_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r.doc_id: r.language for r in language_id.identify(spark.createDataFrame([(1, rows[1][1], "x", 1), *ODD], SCHEMA), model).collect()}
    assert found[1].name == "de"
    assert all((found[i].name, found[i].score) == ("und", 0.0) for i in (901, 902, 903))
    untaught = language_id.fit([], [])
    assert language_id.predict(untaught, ["a b"])[0].tolist() == ["und"]


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults with varying endings.
    rng = random.Random(3)

    def made(n):
        for i in range(n):
            words = prose(rng, rng.randint(5, 150)).split(" ")
            if i % 4 == 0:
                words.insert(rng.randrange(len(words)), "zorgbl" + rng.choice(["", "a", "ing", "er", "est", "ly"]))
            yield " ".join(words), int(i % 4 == 0)

    texts, labels = zip(*made(800), strict=True)
    model = toxicity.fit(list(texts), np.array(labels), ["en"] * len(texts))
    texts, labels = zip(*made(200), strict=True)
    assert np.mean((toxicity.predict(model, list(texts)) >= 0.5) == np.array(labels)) > 0.97
    found = toxicity.score_toxicity(spark.createDataFrame(ODD, SCHEMA), model).collect()
    assert len({r.toxicity for r in found}) == 1 and found[0].toxicity < 0.5
    assert np.isfinite(toxicity.predict(toxicity.fit([], np.array([]), []), ["a", ""])).all()


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)

    def made(n):
        for i in range(n):
            lines = prose(rng, rng.randint(20, 200)).split("\n")
            if i % 3 == 0:
                lines[1:] = [" | ".join(x.split(" ")) + " ###" for x in lines[1:]]
            yield "\n".join(lines), int(i % 3 != 0)

    texts, labels = zip(*made(300), strict=True)
    model = line_quality.fit(list(texts), np.array(labels))
    texts, labels = zip(*made(100), strict=True)
    found = line_quality.predict(model, list(texts)) >= line_quality.GOOD_SCORE
    assert np.mean(found == np.array(labels)) > 0.97
    rows = line_quality.score_quality(spark.createDataFrame(ODD, SCHEMA), model).collect()
    assert len(rows) == 3 and all(0 <= r.quality_score <= 1 for r in rows)
    assert np.isfinite(line_quality.predict(line_quality.fit([], np.array([])), ["a", ""])).all()


def test_pseudo_likelihood_sums_to_one_and_prefers_the_corpus_order(spark):
    rng = random.Random(5)
    chain = {w: rng.choices([f"{a}{b}" for a in "bcdfg" for b in "aeiou"], k=2) for w in [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]}

    def sentence(n):
        out = ["ba"]
        while len(out) < n:
            out.append(rng.choice(chain[out[-1]]))
        return out

    docs = [(i, " ".join(sentence(400))) for i in range(150)]
    ordered = sentence(400)
    mixed = rng.sample(ordered, len(ordered))
    rows = [*docs, (700, " ".join(ordered)), (701, " ".join(mixed)), (901, None), (902, ""), (903, "1 2")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pseudo_likelihood.score_likelihood(frame).collect()}
    assert found[700].n_words == 400
    assert found[700].log_likelihood > found[701].log_likelihood + 50
    assert all((found[i].n_words, found[i].log_likelihood, found[i].mean_log_likelihood) == (0, 0.0, None) for i in (901, 902, 903))

    counts = pseudo_likelihood.count_words(frame)
    assert counts.sum() == 152 * 400
    words = pseudo_likelihood.vocabulary(counts)
    shares = np.bincount(words.output, np.exp(words.share.astype(float)), pseudo_likelihood.OUTPUTS)
    assert shares == pytest.approx(1, abs=1e-3)
    assert pseudo_likelihood.score_likelihood(frame.limit(0)).count() == 0

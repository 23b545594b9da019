"""Labels the words of a text by language with a linear-chain conditional random field.

Word scores come from hashed affixes, letter trigrams and whole words (the lexicon);
transitions between languages are learned as well, so a text may switch languages and short
ambiguous words follow their neighbours.  Weights are fitted in NumPy on a bounded sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.chains import marginals
from tablelearn.llm.sampling import bounded, held_out
from tablelearn.llm.text_udfs import text_udf
from tablelearn.llm.word_arrays import (
    Words, affix_hashes, slots, split_words, trigram_hashes, word_hashes,
)
from tablelearn.workspace import read_table

UNDETERMINED = "und"
#: Labelled documents that the weights are fitted on, about.
MAX_TRAINING_DOCS = 3_000
#: Rows of the weight table: two to this power.
TABLE_BITS = 16
AFFIX = 3
EPOCHS = 2
#: Words of one language in a row, at most, in the spliced chains that transitions are learned from.
RUN = 100
CHAIN_WORDS = 20_000


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  #: table rows by languages
    transitions: np.ndarray


def _word_slots(words: Words) -> np.ndarray:
    """Table rows of each word's lexicon and affix features, a column per feature."""
    hashes = [word_hashes(words), *affix_hashes(words, AFFIX), *affix_hashes(words, AFFIX, suffix=True)]
    return np.stack([slots(h, salt, TABLE_BITS) for salt, h in enumerate(hashes, 1)], axis=1)


def _scores(weights: np.ndarray, word_slots: np.ndarray, trigram_slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.add.reduceat(weights[trigram_slots], starts, axis=0)
    for column in word_slots.T:
        out += weights[column]
    return out


def fit(texts: list[str], languages: list[str], seed: int = 1) -> LanguageModel:
    """Fits the field on whole texts, each word labelled with the language of its text.

    A text has one label, so runs of words from different texts are spliced into chains;
    their joints show the field what a switch looks like.
    """
    names = sorted(set(languages))
    k, rows = len(names), 1 << TABLE_BITS
    weights, transitions = np.zeros((rows, k), np.float32), np.zeros((k, k))
    words = split_words(texts)
    n = len(words.starts)
    if not n:
        return LanguageModel(names, weights, transitions)
    label = np.repeat([names.index(x) for x in languages], words.per_text)
    word_slots, trigram_slots = _word_slots(words), slots(trigram_hashes(words), 0, TABLE_BITS)
    text = np.repeat(np.arange(len(texts)), words.per_text)
    place = np.arange(n) - np.repeat(np.cumsum(words.per_text) - words.per_text, words.per_text)
    run = np.unique(text * (n // RUN + 1) + place // RUN, return_inverse=True)[1]
    rng = np.random.default_rng(seed)
    squares, transition_squares = np.full((rows, k), 1e-3), np.full((k, k), 1e-3)
    for _ in range(EPOCHS):
        order = np.argsort(rng.permutation(run.max() + 1)[run], kind="stable")
        for at in range(0, n, CHAIN_WORDS):
            chosen = order[at : at + CHAIN_WORDS]
            lengths = words.lengths[chosen]
            starts = np.cumsum(lengths) - lengths
            letters = np.arange(lengths.sum()) + np.repeat(words.starts[chosen] - starts, lengths)
            near, far = trigram_slots[letters], word_slots[chosen]
            truth = label[chosen]
            expected, pairs = marginals(_scores(weights, far, near, starts), np.array([len(chosen)]), transitions)
            error = -expected
            error[np.arange(len(chosen)), truth] += 1
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[:-1], truth[1:]), 1)
            places = np.concatenate([near, far.T.ravel()])
            for j in range(k):
                parts = np.concatenate([np.repeat(error[:, j], lengths), np.tile(error[:, j], far.shape[1])])
                gradient = np.bincount(places, parts, rows) / len(chosen)
                squares[:, j] += gradient**2
                weights[:, j] += 0.2 * gradient / np.sqrt(squares[:, j])
            gradient = (seen - pairs) / len(chosen)
            transition_squares += gradient**2
            transitions += 0.5 * gradient / np.sqrt(transition_squares)
    return LanguageModel(names, weights, transitions)


def label_words(model: LanguageModel, texts: list[str]) -> tuple[Words, np.ndarray]:
    """The words of the texts and the probability of each language for every word."""
    words = split_words(texts)
    if not len(words.starts) or not model.languages:
        return words, np.zeros((len(words.starts), len(model.languages)))
    scores = _scores(model.weights, _word_slots(words), slots(trigram_hashes(words), 0, TABLE_BITS), words.starts)
    return words, marginals(scores, words.per_text, model.transitions)[0]


def predict(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The language with most letters in each text, and its share of them."""
    words, probabilities = label_words(model, texts)
    text = np.repeat(np.arange(len(texts)), words.per_text)
    mass = np.stack(
        [np.bincount(text, p * words.lengths, len(texts)) for p in probabilities.T] or [np.zeros(len(texts))], axis=1
    )
    total = mass.sum(axis=1)
    named = np.array([*model.languages, UNDETERMINED], object)
    best = np.where(total > 0, mass.argmax(axis=1), len(named) - 1)
    return named[best], mass.max(axis=1) / np.maximum(total, 1e-9)


def fit_documents(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Fits on about ``max_docs`` of the rows that have text and lang."""
    rows = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sample = bounded(rows, max_docs, "doc_id").toPandas().sort_values(["doc_id", "text", "lang"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``language``, a struct of name and score, to every row of ``docs``.

    A text that is null or has no letter, and any text under a model fitted on nothing, is
    ``und`` with score 0.  Ties go to the alphabetically first language.  An existing column
    of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> pd.DataFrame:
        names, shares = predict(shared.value, texts)
        return pd.DataFrame({"name": names, "score": shares})

    return docs.withColumn("language", text_udf(score, "name string, score double")("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_documents(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"),
        F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"),
    )

"""Scores document quality from its lines, labelled good or bad by a conditional random field.

Each line is described by counted features, its own and those of the lines next to it; the
field adds how likely good and bad lines follow each other.  A document's score is the
length-weighted probability that its lines are good.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.chains import marginals
from tablelearn.llm.sampling import bounded, held_out
from tablelearn.llm.text_udfs import text_udf
from tablelearn.llm.word_arrays import split_words, word_hashes
from tablelearn.workspace import read_table

#: Labelled documents that the field is fitted on, about.
MAX_TRAINING_DOCS = 5_000
#: Bounds between the bins of a feature.
BOUNDS = 16
EPOCHS = 60
BAD, GOOD = 0, 1
#: Score from which a document counts as good.
GOOD_SCORE = 0.3


class QualityModel(NamedTuple):
    edges: np.ndarray  #: upper bounds of the bins of each line feature
    weights: np.ndarray  #: line (before, itself, after), feature, bin, label
    transitions: np.ndarray
    power: float  #: raises the share of good text so that the best cut lies at GOOD_SCORE


@functools.cache
def _character_kinds() -> np.ndarray:
    """1 for lower-case and other letters, 2 for capitals, 3 for digits, 4 for blanks, else 0."""
    kind = lambda c: 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 0
    return np.fromiter((kind(chr(i)) for i in range(0x110000)), np.int8, 0x110000)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features per line, the number of lines of each text and the length of each line."""
    by_text = [t.split("\n") for t in texts]
    per_text = np.array([len(x) for x in by_text], int)
    lines = [line for x in by_text for line in x]
    lengths = np.array([len(x) for x in lines], int)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    line = np.repeat(np.arange(len(lines)), lengths)
    counts = np.bincount(line * 5 + _character_kinds()[codes], minlength=5 * len(lines)).reshape(-1, 5)
    other, lower, upper, digits, _ = counts.T
    letters = lower + upper

    words = split_words(lines)
    hashes, n_words = word_hashes(words), words.per_text
    word_line = np.repeat(np.arange(len(lines)), n_words)
    order = np.lexsort((hashes, word_line))
    again = (np.diff(hashes[order]) == 0) & (np.diff(word_line[order]) == 0)
    repeats = np.bincount(word_line[order][1:][again], minlength=len(lines))

    some = np.maximum(n_words, 1)
    features = np.stack(
        [
            lengths, n_words, letters / some, other / some, digits / np.maximum(lengths, 1),
            upper / np.maximum(letters, 1), repeats / some,
        ],
        axis=1,
    )
    return features, per_text, lengths


def _bins(edges: np.ndarray, features: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Bins of the features of the line before, the line itself and the line after."""
    own = np.stack([np.searchsorted(e, f) for e, f in zip(edges, features.T, strict=True)], axis=1)
    last = np.cumsum(per_text) - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[last - per_text + 1], after[last] = BOUNDS + 1, BOUNDS + 1  # a bin of its own: no such line
    return np.stack([before, own, after], axis=1)


def _scores(weights: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return sum(
        weights[i, j][bins[:, i, j]] for i in range(bins.shape[1]) for j in range(bins.shape[2])
    )


def _good_share(model: QualityModel, texts: list[str]) -> np.ndarray:
    features, per_text, lengths = line_features(texts)
    good = marginals(_scores(model.weights, _bins(model.edges, features, per_text)), per_text, model.transitions)[0]
    text, weight = np.repeat(np.arange(len(texts)), per_text), lengths + 1
    return np.bincount(text, good[:, GOOD] * weight, len(texts)) / np.bincount(text, weight, len(texts))


def fit(texts: list[str], quality: np.ndarray) -> QualityModel:
    """Fits the field on whole texts, whose lines all take the label of their text."""
    quality = np.asarray(quality, int)
    if not len(texts):
        edges = np.zeros((7, BOUNDS))
        return QualityModel(edges, np.zeros((3, 7, BOUNDS + 2, 2)), np.zeros((2, 2)), 1.0)
    features, per_text, _ = line_features(texts)
    label = np.repeat(quality, per_text)
    # Bad lines are rare, so each label's lines give half of the bounds.
    inner_quantiles = np.linspace(0, 1, BOUNDS // 2 + 2)[1:-1]
    halves = [features[label == k] if (label == k).any() else features for k in (BAD, GOOD)]
    edges = np.sort(np.concatenate([np.quantile(h, inner_quantiles, axis=0) for h in halves]).T, axis=1)
    bins = _bins(edges, features, per_text)
    # Both labels weigh the same in total, and within a label each text weighs the same.
    weight = 0.5 / np.maximum(np.bincount(quality, minlength=2), 1)[label] / np.repeat(per_text, per_text)
    inner = np.delete(np.arange(len(label)), np.cumsum(per_text) - per_text)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    weights, transitions = np.zeros((*bins.shape[1:], BOUNDS + 2, 2)), np.zeros((2, 2))
    squares, transition_squares = np.full(weights.shape, 1e-8), 1e-8
    for _ in range(EPOCHS):
        expected, pairs = marginals(_scores(weights, bins), per_text, transitions)
        error = np.eye(2)[label] - expected
        gradient = np.zeros_like(weights)
        for i, j in np.ndindex(*bins.shape[1:]):
            for k in (BAD, GOOD):
                gradient[i, j, :, k] = np.bincount(bins[:, i, j], error[:, k] * weight, BOUNDS + 2)
        gradient -= 1e-4 * weights
        squares += gradient**2
        weights += 0.3 * gradient / np.sqrt(squares)
        gradient = (seen - pairs) / len(label) - 1e-3 * transitions
        transition_squares = transition_squares + gradient**2
        transitions += 0.1 * gradient / np.sqrt(transition_squares)
    model = QualityModel(edges, weights, transitions, 1.0)
    cut = _best_cut(_good_share(model, texts), quality)
    return model._replace(power=float(np.log(GOOD_SCORE) / np.log(cut)))


def _best_cut(shares: np.ndarray, quality: np.ndarray) -> float:
    """The share, between 0.05 and 0.95, that separates good from bad with fewest errors."""
    cuts = np.linspace(0.05, 0.95, 91)
    wrong = np.array([((shares >= c) != quality).sum() for c in cuts])
    return float(np.median(cuts[wrong == wrong.min()]))


def predict(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Quality score of each text, from 0 to 1."""
    return np.clip(_good_share(model, texts), 0, 1) ** model.power


def fit_documents(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fits on about ``max_docs`` labelled documents; ``labels`` has doc_id and quality."""
    chosen = bounded(labels.select("doc_id", "quality").dropna(), max_docs, "doc_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropna(subset=["text"])
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``quality_score`` (0 to 1) to every row, replacing a column of that name.

    A null text counts as one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"score": predict(shared.value, texts)})

    return docs.withColumn("quality_score", text_udf(score, "score double")("text")["score"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_documents(docs, labels.where(~held_out()))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )

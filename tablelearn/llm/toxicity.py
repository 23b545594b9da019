"""Scores texts for toxicity with a small convolutional network over hashed word embeddings.

A word's vector is the sum of the vectors of the word and of its prefixes, so inflected forms
of an insult are near each other.  Filters of several widths slide over the words and the
strongest response of each filter anywhere in the text is kept, so one phrase in a very long
text counts.  The network is fitted in NumPy on a bounded sample; the decision threshold is
set for each language, which is itself guessed from the words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.sampling import bounded, held_out
from tablelearn.llm.text_udfs import text_udf
from tablelearn.llm.word_arrays import affix_hashes, slots, split_words, word_hashes
from tablelearn.workspace import read_table

#: Labelled documents that the network is fitted on, about.
MAX_TRAINING_DOCS = 5_000
TABLE_BITS = 16
DIMENSIONS = 12
PREFIXES = (3, 4, 5, 6)
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
EPOCHS = 6
#: Sample texts handled at once, to bound the memory of a fit.
PART = 100
#: Texts that say nothing about a word, added to each class when its first coordinate is set.
PRIOR = 4.0


class ToxicityModel(NamedTuple):
    vectors: np.ndarray  #: table rows by dimensions
    filters: np.ndarray  #: dimensions by (width, place in the window, filter)
    bias: np.ndarray  #: one for each filter of each width
    output: np.ndarray  #: weight of each filter's strongest response, then a constant
    language_words: np.ndarray  #: table rows by languages
    thresholds: np.ndarray  #: log-odds from which a text counts as toxic, by language


def _word_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and its prefixes, and the number of words of each text."""
    words = split_words(texts)
    prefixes = affix_hashes(words, max(PREFIXES))
    hashes = [word_hashes(words), *(prefixes[n - 1] for n in PREFIXES)]
    return np.stack([slots(h, salt, TABLE_BITS) for salt, h in enumerate(hashes, 1)], axis=1), words.per_text


def _padded(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words, and of the texts' starts, when empty places follow each text."""
    gap = max(WIDTHS)
    starts = np.cumsum(per_text + gap) - per_text - gap
    return np.arange(per_text.sum()) + np.repeat(np.arange(len(starts)) * gap, per_text), starts


def _responses(model: ToxicityModel, vectors: np.ndarray) -> np.ndarray:
    """Response of every filter to the window that begins at each place."""
    taps, out, at = vectors @ model.filters, [], 0
    for width in WIDTHS:
        total = taps[:, at : at + FILTERS].copy()
        for j in range(1, width):
            total[:-j] += taps[j:, at + j * FILTERS : at + (j + 1) * FILTERS]
        out.append(total)
        at += width * FILTERS
    return np.maximum(np.concatenate(out, axis=1) + model.bias, 0)


def _placed_vectors(table: np.ndarray, word_slots: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    vectors = table[word_slots[:, 0]]
    for column in word_slots.T[1:]:
        vectors += table[column]
    out = np.zeros((size, table.shape[1]), np.float32)
    out[place] = vectors
    return out


def _log_odds(model: ToxicityModel, word_slots: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    place, starts = _padded(per_text)
    size = len(place) + max(WIDTHS) * len(starts)
    responses = _responses(model, _placed_vectors(model.vectors, word_slots, place, size))
    return np.maximum.reduceat(responses, starts, axis=0) @ model.output[:-1] + model.output[-1]


def _language(model: ToxicityModel, word_slots: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Index of the language that the words of each text speak for."""
    sums = np.zeros((len(per_text) + 1, model.language_words.shape[1]))
    text = np.repeat(np.arange(len(per_text)), per_text)
    for j in range(sums.shape[1]):
        sums[:, j] = np.bincount(text, model.language_words[word_slots[:, 0], j], len(sums))
    return sums[:-1].argmax(axis=1)


def _texts_with(word_slots: np.ndarray, per_text: np.ndarray, kind: np.ndarray, kinds: int) -> np.ndarray:
    """Number of texts of each kind that hold each table row."""
    out = np.zeros((1 << TABLE_BITS, kinds))
    for end, n, k in zip(np.cumsum(per_text), per_text, kind, strict=True):
        out[np.unique(word_slots[end - n : end]), k] += 1
    return out


def fit(texts: list[str], toxic: np.ndarray, languages: list[str], seed: int = 1) -> ToxicityModel:
    """Fits network, language lexicon and thresholds; every fifth text only sets thresholds."""
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, float)
    parts = [_word_slots(texts[i : i + PART]) for i in range(0, len(texts), PART)] or [_word_slots([])]
    word_slots, per_text = (np.concatenate(x) for x in zip(*parts, strict=True))
    learns = np.arange(len(texts)) % 5 != 0
    names = sorted(set(languages)) or [""]
    language = np.array([names.index(x) for x in languages], int)

    with_word = _texts_with(word_slots, per_text, language, len(names))
    shares = (with_word + 0.5) / (with_word.sum(axis=0) + 0.5 * len(with_word))
    language_words = (np.log(shares) - np.log(shares).mean(axis=1, keepdims=True)).astype(np.float32)

    share = toxic[learns].sum() / max(learns.sum(), 1)
    kind = np.where(learns, toxic.astype(int), 2)
    in_good, in_bad, _ = _texts_with(word_slots, per_text, kind, 3).T
    lift = (in_bad + PRIOR * share + 1e-6) / (in_bad + in_good + PRIOR) / (share + 1e-6)

    n_filters = FILTERS * len(WIDTHS)
    vectors = rng.normal(0, 0.05, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = np.log(lift)
    filters = rng.normal(0, 0.2, (DIMENSIONS, FILTERS * sum(WIDTHS))).astype(np.float32)
    filters[0] = np.abs(filters[0])
    model = ToxicityModel(
        vectors, filters, np.full(n_filters, -0.1, np.float32),
        np.append(np.full(n_filters, 0.1), -1.0), language_words, np.zeros(len(names)),
    )
    _train(model, word_slots, per_text, np.flatnonzero(learns), toxic, rng)

    log_odds = np.concatenate([_log_odds(model, *part) for part in parts])
    guessed = np.concatenate([_language(model, *part) for part in parts])
    for i in range(len(names)):
        chosen = ~learns & (guessed == i)
        model.thresholds[i] = _threshold(log_odds[chosen], toxic[chosen])
    return model


def _threshold(log_odds: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with fewest errors, in the middle of the gap where it lies; 0 without both classes."""
    if len(set(toxic)) < 2:
        return 0.0
    order = np.argsort(log_odds)
    values, truth = log_odds[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(truth)]) + (1 - truth).sum() - np.concatenate([[0], np.cumsum(1 - truth)])
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    middles, gaps = (edges[1:] + edges[:-1]) / 2, np.diff(edges)
    best = np.flatnonzero(errors == errors.min())
    return float(middles[best[gaps[best].argmax()]])


def _train(
    model: ToxicityModel, word_slots: np.ndarray, per_text: np.ndarray, chosen: np.ndarray, toxic: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Adaptive gradient steps on single texts; only the strongest windows carry gradients."""
    first = np.cumsum(per_text) - per_text
    squares = [np.full(x.shape, 1e-2, np.float32) for x in (model.vectors, model.filters, model.bias, model.output)]
    column = np.cumsum([0, *(w * FILTERS for w in WIDTHS)])

    def move(which: int, at: object, gradient: np.ndarray, rate: float) -> None:
        squares[which][at] += gradient**2
        model[which][at] -= rate * gradient / np.sqrt(squares[which][at])

    for _ in range(EPOCHS):
        for i in rng.permutation(chosen):
            own = word_slots[first[i] : first[i] + per_text[i]]
            vectors = _placed_vectors(model.vectors, own, np.arange(len(own)), len(own) + max(WIDTHS))
            responses = _responses(model, vectors)
            peaks = responses.argmax(axis=0)
            pooled = responses[peaks, np.arange(len(peaks))]
            score = pooled @ model.output[:-1] + model.output[-1]
            error = 1 / (1 + np.exp(-score)) - toxic[i]
            if abs(error) < 0.01:
                continue
            back = error * model.output[:-1] * (pooled > 0)
            move(3, slice(None), error * np.append(pooled, 1.0), 0.05)
            move(2, slice(None), back.astype(np.float32), 0.02)
            by_filter, by_word = np.zeros_like(model.filters), np.zeros_like(vectors)
            for w, width in enumerate(WIDTHS):
                part = slice(w * FILTERS, (w + 1) * FILTERS)
                for j in range(width):
                    taps = slice(column[w] + j * FILTERS, column[w] + (j + 1) * FILTERS)
                    at = np.minimum(peaks[part] + j, len(vectors) - 1)
                    by_filter[:, taps] = vectors[at].T * back[part]
                    np.add.at(by_word, at, back[part][:, None] * model.filters[:, taps].T)
            move(1, slice(None), by_filter, 0.02)
            touched = np.flatnonzero(by_word[: len(own)].any(axis=1))
            for at, gradient in zip(own[touched], by_word[touched], strict=True):
                move(0, at, gradient, 0.02)


def fit_documents(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fits on about ``max_docs`` labelled documents; ``labels`` has doc_id and toxic."""
    chosen = bounded(labels.select("doc_id", "toxic").dropna(), max_docs, "doc_id")
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").dropna(subset=["text"])
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy(), sample["lang"].fillna("").tolist())


def predict(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """Probability-like score of each text; 0.5 lies at its language's threshold."""
    words = _word_slots(texts)
    excess = _log_odds(model, *words) - model.thresholds[_language(model, *words)]
    return 1 / (1 + np.exp(-excess))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to every row, replacing a column of that name.

    A null text, an empty one and one without letters score alike: as a text without insults.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"score": predict(shared.value, texts)})

    return docs.withColumn("toxicity", text_udf(score, "score double")("text")["score"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_documents(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )

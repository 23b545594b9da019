"""Scores documents by masked pseudo-likelihood under a language model fitted on the same corpus.

A small window network predicts every word from the words on both sides of it; a document's
score is the sum of the log-probabilities of its words.  A frequent word is an output of the
network by itself.  Others share an output with the words of the same ending, within which
their probability follows from their count in the whole corpus.

The network is fitted on masked words of every document: each task trains on its own texts
from common parameters, and Spark averages the results of all tasks, round by round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.text_udfs import batched, let_workers_import, text_udf
from tablelearn.llm.word_arrays import affix_hashes, slots, split_words, word_hashes
from tablelearn.workspace import read_table

#: Frequent words with an output of their own, and groups of endings for all others.
FREQUENT, ENDING_BITS = 192, 6
#: Words of an ending are told apart by so many bits of their hash.
WORD_BITS = 12
OUTPUTS = FREQUENT + (1 << ENDING_BITS)
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 24
#: Rounds of training, each on its own part of the documents, and one in how many words is masked.
ROUNDS, MASKED = 3, 8
STEP, BATCH = 0.1, 1024


class Vocabulary(NamedTuple):
    """For every word bucket, its output and the log of its share of that output."""

    output: np.ndarray
    share: np.ndarray


class Network(NamedTuple):
    context: np.ndarray  #: offset, output of the word there (the last one: none), hidden unit
    decode: np.ndarray  #: hidden unit, output
    bias: np.ndarray  #: output


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and the number of words of each text."""
    words = split_words(texts)
    ending = slots(affix_hashes(words, 2, suffix=True)[1], 1, ENDING_BITS)
    return (ending << WORD_BITS) + slots(word_hashes(words), 2, WORD_BITS), words.per_text


def count_words(docs: DataFrame) -> np.ndarray:
    """How often each bucket's words occur in the whole corpus; the number of buckets is fixed."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in batched(frame["text"]):
                bucket, n = np.unique(word_buckets(texts)[0], return_counts=True)
                yield pd.DataFrame({"bucket": bucket, "n": n})

    let_workers_import()
    counted = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows, out = counted.toPandas(), np.zeros(1 << (ENDING_BITS + WORD_BITS))
    out[rows["bucket"].to_numpy(int)] = rows["n"]
    return out


def vocabulary(counts: np.ndarray) -> Vocabulary:
    """Gives the most frequent buckets their own outputs and shares out the others."""
    output = FREQUENT + (np.arange(len(counts)) >> WORD_BITS)
    top = np.argsort(-counts, kind="stable")[:FREQUENT]
    smooth = counts + 0.5
    output[top] = np.arange(len(top))
    totals = np.bincount(output, smooth, OUTPUTS)
    return Vocabulary(output.astype(np.int32), np.log(smooth / totals[output]).astype(np.float32))


def _contexts(output: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Outputs of the words around each word; beyond a text's ends there is none."""
    gap = max(OFFSETS)
    place = np.arange(len(output)) + gap * (1 + np.repeat(np.arange(len(per_text)), per_text))
    padded = np.full(len(output) + gap * (len(per_text) + 1), OUTPUTS)
    padded[place] = output
    return np.stack([padded[place + o] for o in OFFSETS])


def _forward(net: Network, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden units and log-probabilities of all outputs."""
    hidden = np.tanh(sum(table[words] for table, words in zip(net.context, contexts, strict=True)))
    scores = hidden @ net.decode + net.bias
    scores -= scores.max(axis=1, keepdims=True)
    return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _train(net: Network, squares: Network, contexts: np.ndarray, truth: np.ndarray) -> None:
    """One adaptive gradient step on some masked words, in place."""
    hidden, log_p = _forward(net, contexts)
    error = np.exp(log_p)
    error[np.arange(len(truth)), truth] -= 1
    error /= len(truth)
    back = (error @ net.decode.T) * (1 - hidden**2)
    by_context = np.zeros_like(net.context)
    for table, words in zip(by_context, contexts, strict=True):
        np.add.at(table, words, back)
    for value, square, gradient in zip(net, squares, (by_context, hidden.T @ error, error.sum(axis=0)), strict=True):
        square += gradient**2
        value -= STEP * gradient / np.sqrt(square)


def _flat(net: Network) -> np.ndarray:
    return np.concatenate([x.ravel() for x in net])


def _shaped(flat: np.ndarray) -> Network:
    shapes = [(len(OFFSETS), OUTPUTS + 1, HIDDEN), (HIDDEN, OUTPUTS), (OUTPUTS,)]
    parts = np.split(flat.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
    return Network(*(p.reshape(s) for p, s in zip(parts, shapes, strict=True)))


def fit(docs: DataFrame, words: Vocabulary, seed: int = 1) -> Network:
    """Fits the network on masked words of all documents, in ``ROUNDS`` rounds."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    size = len(OFFSETS) * (OUTPUTS + 1) * HIDDEN + HIDDEN * OUTPUTS + OUTPUTS
    flat = np.random.default_rng(seed).normal(0, 0.1, size)
    let_workers_import()
    for turn in range(ROUNDS):
        start = docs.sparkSession.sparkContext.broadcast(flat)

        def train(frames: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            net, n = _shaped(start.value), 0
            squares = _shaped(np.full(size, 1e-6))
            for frame in frames:
                for texts in batched(frame["text"]):
                    bucket, per_text = word_buckets(texts)
                    output = shared.value.output[bucket]
                    masked = np.random.default_rng(len(bucket)).permutation(len(bucket))[: -(-len(bucket) // MASKED)]
                    contexts = _contexts(output, per_text)
                    for at in range(0, len(masked), BATCH):
                        chosen = masked[at : at + BATCH]
                        _train(net, squares, contexts[:, chosen], output[chosen])
                    n += len(masked)
            if n:
                yield pd.DataFrame({"place": np.arange(size), "total": _flat(net) * float(n), "n": float(n)})

        part = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        means = part.mapInPandas(train, "place int, total double, n double").groupBy("place").agg(
            (F.sum("total") / F.sum("n")).alias("mean")
        ).toPandas()
        flat[means["place"].to_numpy(int)] = means["mean"]
    return _shaped(flat)


def log_likelihoods(net: Network, words: Vocabulary, texts: list[str]) -> pd.DataFrame:
    """Number of words of each text and the sum of their log-probabilities."""
    bucket, per_text = word_buckets(texts)
    output = words.output[bucket]
    contexts, log_p = _contexts(output, per_text), words.share[bucket].astype(float)
    for at in range(0, len(bucket), 16 * BATCH):
        part = slice(at, at + 16 * BATCH)
        log_p[part] += _forward(net, contexts[:, part])[1][np.arange(len(output[part])), output[part]]
    text = np.repeat(np.arange(len(texts)), per_text)
    return pd.DataFrame({"n_words": per_text, "log_likelihood": np.bincount(text, log_p, len(texts))})


def score_likelihood(docs: DataFrame) -> DataFrame:
    """Returns doc_id, n_words, log_likelihood and its mean per word for every document.

    A null text and one without letters have no words, a sum of 0 and a null mean.  Repeated
    rows stay repeated and count as often in the corpus.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    words = vocabulary(count_words(texts))
    shared = docs.sparkSession.sparkContext.broadcast((fit(texts, words), words))
    score = text_udf(lambda part: log_likelihoods(*shared.value, part), "n_words long, log_likelihood double")
    return texts.select("doc_id", score("text").alias("s")).select(
        "doc_id", "s.*", F.expr("s.log_likelihood / nullif(s.n_words, 0)").alias("mean_log_likelihood")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document's words can be told from those around them."""
    return score_likelihood(read_table(spark, data_dir, "documents"))

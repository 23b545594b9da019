"""Chain inference, components, word arrays and shingles against plain versions."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pandas as pd

from tablelearn.llm.chains import marginals
from tablelearn.llm.components import connected_components
from tablelearn.llm.near_duplicates import _sketch
from tablelearn.llm.shingles import one_permutation_sketches, shingle_sets
from tablelearn.llm.text_udfs import batched
from tablelearn.llm.word_arrays import split_words


def plain_marginals(scores, transitions):
    """Forward-backward, one item after the other."""
    n, k = scores.shape
    step, forward = np.exp(transitions), np.zeros((n, k))
    message = np.full(k, 1 / k)
    for t in range(n):
        message = (message @ step) * np.exp(scores[t])
        forward[t] = message = message / message.sum()
    out, message = np.zeros((n, k)), np.ones(k)
    for t in reversed(range(n)):
        out[t] = forward[t] * message / (forward[t] * message).sum()
        message = step @ (np.exp(scores[t]) * message)
        message /= message.sum()
    return out


def test_marginals_equal_those_of_single_steps():
    rng = np.random.default_rng(0)
    lengths, transitions = np.array([1, 63, 0, 64, 65, 300, 2]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3)) * 2
    found, at = marginals(scores, lengths, transitions)[0], 0
    for n in lengths:
        if n:
            assert np.allclose(found[at : at + n], plain_marginals(scores[at : at + n], transitions), atol=1e-4)
        at += n
    assert marginals(np.zeros((0, 3)), np.array([0]), transitions)[0].shape == (0, 3)


def test_components_equal_a_search(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    pairs += [(1000, i) for i in range(1001, 1100)] + [(i, i + 1) for i in range(2000, 2060)] + [(5, 5), (None, 7)]
    least = {x: x for p in pairs for x in p if x is not None}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if a is not None and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    linked = {x for a, b in pairs if a is not None and a != b for x in (a, b)}
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {x: least[x] for x in linked}
    assert len(rows) == len(linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shingles_are_five_word_windows():
    texts = ["A b c d e f a b c d e", "a  B", "", " \t\n", "é É a b c d", "x " * 50, "a\x0bb\x0cc d e f g h"]
    for text, found in zip(texts, shingle_sets(texts), strict=True):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        wanted = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        assert len(found) == len(wanted), text
    same = shingle_sets(["a b c", "A  b\nC", "a b", "a b c d e", "a b c d e f"])
    assert (same[0] == same[1]).all()
    assert same[0][0] != same[2][0]
    assert np.isin(same[3], same[4]).all()


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for n in (8, 600):
        share = []
        for _ in range(40):
            values = np.unique(rng.integers(0, 1 << 63, n * 5 // 4, np.uint64) * np.uint64(2))
            common = len(values) * 3 // 5
            pick = rng.permutation(len(values))
            a, b = np.sort(values[pick[: common + n // 4]]), np.sort(values[np.r_[pick[:common], pick[common + n // 4 :]]])
            one, other = one_permutation_sketches([a, b], 72)
            share.append((one == other).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
        assert abs(np.mean(share)) < 0.06
    assert (one_permutation_sketches([np.zeros(0, np.uint64)], 8) == 0).all()


def test_words_are_runs_of_letters():
    texts = ["Ab1cd, É!", "", "12 3", "x", "ça-va"]
    words = split_words(texts)
    assert words.per_text.tolist() == [3, 0, 0, 1, 2]
    spelled = ["".join(map(chr, words.letters[s : s + n])) for s, n in zip(words.starts, words.lengths, strict=True)]
    assert spelled == ["ab", "cd", "é", "x", "ça", "va"]


def test_sketches_of_many_texts_take_little_memory():
    # Made-up texts, two million characters in all.
    column = pd.Series([" ".join(f"word{i * j % 977}" for i in range(300)) for j in range(1, 901)])
    tracemalloc.start()
    for texts in batched(column):
        _sketch(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6

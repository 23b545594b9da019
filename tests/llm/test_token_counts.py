"""Prefix token counts against the tokenizers library, and what follows from them."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tablelearn.llm.token_counts import FILE, PrefixCounter, count_tokens, read_vocabulary, truncated
from tests.llm.corpora import prose

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "'", "'s", "'re", "12", ".", ",", "é", "日", "😀", "　", "\x00", "<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


@pytest.fixture(scope="module")
def library(path):
    loaded = Tokenizer.from_file(path)
    return lambda text: len(loaded.encode(text, add_special_tokens=False).ids)


def test_every_prefix_has_the_count_of_the_library(path, library):
    rng = random.Random(1)
    counter = PrefixCounter(read_vocabulary(path))
    for text in ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(1500)]:
        assert counter.counts(text).tolist() == [library(text[: i + 1]) for i in range(len(text))], text


def test_documents_and_budgets(spark, path, library):
    rng = random.Random(2)
    texts = [None, "", " ", "x" * 5000, "a b " * 200_000, *(prose(rng, 40 * i, x) for i in range(1, 9) for x in ("en", "de", "fr"))]
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i % 20, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    vocabulary = read_vocabulary(path)
    found = count_tokens(docs, vocabulary, limit=100).collect()
    want = [(i % 20, len((t or "").encode()), library(t or ""), library(t or "") > 100) for i, t in enumerate(texts)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0

    short = truncated(docs.where("length(text) < 9000"), vocabulary, budget=30)
    assert short.columns == docs.columns
    whole = {i % 20: t for i, t in enumerate(texts) if t and len(t) < 9000}
    for row in short.where("text != ''").collect():
        full = next(t for t in texts if t and t.startswith(row.text) and len(t) < 9000)
        assert library(row.text) <= 30 and row.doc_id in whole
        assert all(library(full[:n]) > 30 for n in range(len(row.text) + 1, min(len(full), len(row.text) + 50)))

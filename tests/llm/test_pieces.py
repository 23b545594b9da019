"""Piece encoding against the sentencepiece library and against all segmentations."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from tablelearn.llm.pieces import FILE, Coder, Vocabulary, encode_documents, read_vocabulary
from tests.llm.corpora import prose

TEXTS = [
    "", " ", "   ", "a", "a ", "  Hello  wörld\n\tThe ü 😀 a", "é\x01b\r\n", "a" * 70, "x" * 3000 + " " + "ab" * 900,
    "        def f(x):\n            return   1", "日本語 中文 한국어", "ﬁ Å e\u0301",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def test_merged_vocabulary_equals_the_library(path):
    rng = random.Random(1)
    library, coder = sentencepiece.SentencePieceProcessor(model_file=path), Coder(read_vocabulary(path))
    drawn = ["".join(rng.choices("abcdeinorst  üé.,-=\n", k=rng.randrange(40))) for _ in range(2000)]
    texts = [*TEXTS, *drawn, *(prose(rng, 300, x) for x in ("en", "de", "fr"))]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text
        assert coder.decode(ids) == text


def test_unigram_vocabulary_gives_the_best_of_all_segmentations():
    rng = random.Random(2)
    pieces = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab"]
    scores = {p: -rng.random() * 5 for p in pieces}
    coder = Coder(Vocabulary((*pieces, *(bytes([i]) for i in range(256))), (*scores.values(), *[0.0] * 256), merged=False))

    def best(text):
        return max((scores[text[:i]] + best(text[i:]) for i in range(1, len(text) + 1) if text[:i] in scores), default=-1e9) if text else 0

    for _ in range(200):
        text = "".join(rng.choices("abc ", k=rng.randint(1, 9)))
        ids = coder.encode([text])[0]
        assert coder.decode(ids) == text
        assert sum(scores[pieces[i]] for i in ids) == pytest.approx(best("▁" + text.replace(" ", "▁")))


def test_documents_survive_the_round_trip(spark, path):
    texts = [*TEXTS, "▁ written ▁▁ out", None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece_ids int")
    for r in encode_documents(docs, read_vocabulary(path)).collect():
        if texts[r.doc_id] is None:
            assert (r.n_pieces, r.piece_ids, r.restored) == (None, None, None)
        else:
            assert r.restored and r.n_pieces == len(r.piece_ids)
    assert encode_documents(docs.limit(0), read_vocabulary(path)).count() == 0


def test_recurring_words_are_encoded_once(path, monkeypatch):
    monkeypatch.setattr("tablelearn.llm.pieces.CACHED_WORDS", 400)
    coder, encoded = Coder(read_vocabulary(path)), []
    encode_units = coder._encode_units
    monkeypatch.setattr(coder, "_encode_units", lambda units: (encoded.extend(units), encode_units(units)))
    for i in range(20):  # made-up texts: new words outnumber the two that each text has
        coder.encode(["every time " + " ".join(f"w{i}x{j}" for j in range(100))])
    assert encoded.count(" every") == encoded.count(" time") == 1
    assert len(coder.cache) + len(coder.older) <= 2 * 400

"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tablelearn.llm import phrases
from tablelearn.llm.phrases import collocations, frequent_phrases


def counted(rows):
    """Occurrences of all phrases of up to five words, by language; the empty phrase counts words."""
    found = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            if words:
                found[lang or "und", ""] += len(words)
            for size in range(1, 6):
                found.update((lang or "und", " ".join(words[i : i + size])) for i in range(len(words) - size + 1))
    return found


def ranked(found, support, listed):
    frequent = {k: n for k, n in found.items() if n >= support and k[1]}
    rows = {}
    for (lang, phrase), a in frequent.items():
        words, n = phrase.split(" "), found[lang, ""]
        inside = any(
            m == a and lang == other and len(longer) > len(phrase) and f" {phrase} " in f" {longer} " for (other, longer), m in frequent.items()
        )
        if len(words) < 2 or inside:
            continue
        cuts = [(found[lang, " ".join(words[:k])], found[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right, n))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, found in rows.items() for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found)[:listed], 1)
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["a", "B", "c", "É", "new york", "on", "the", "x-1", "\x00", "zz"]
    joints = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ?!"]
    rows = [
        (rng.choice(["en", "en", "en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randint(0, 60))))
        for _ in range(300)
    ]
    hot = [("en", "the same passage again and again and again, in many texts")] * 150
    return [*rows, *hot, ("en", None), ("fr", ""), ("fr", " .. "), ("en", "long text of words " * 20_000)]


@pytest.mark.parametrize("shard_words", [500, 10**6])
def test_equals_counting_everything(spark, texts, shard_words):
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(texts)], "phrase long, text string, lang string, n string")
    found = frequent_phrases(docs.repartition(7), support=12, shard_words=shard_words)
    want = counted(texts)
    assert {(r.lang, r.phrase): r.n for r in found.where("n > 0").collect()} == {k: n for k, n in want.items() if n >= 12 or k[1] == ""}
    assert {tuple(r) for r in collocations(found, listed=40).collect()} == ranked(want, 12, 40)


def test_long_texts_are_cut_after_whole_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "_PART_BYTES", 10)
    parts = [*phrases._parts(b"One, two. three four five six seven; eight")]
    assert len(parts) == 2 and b"".join(parts) == b"one. two. three four five six seven. eight"
    assert all(p.endswith(b".") for p in parts[:-1])


def test_no_shard_is_small():
    texts = [f"word{i} a, b{i % 7} c" for i in range(500)] + ["x " * 700]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 250 + ["en"], "text": pa.array(texts, pa.binary())})
    found = [*phrases.shards([batch, batch], 900)]
    assert len(found) > 5 and all(400 < sum(map(len, s.texts.values())) <= 1700 for s in found)
    spelled = [s.words[w] for s in found for own in s.texts.values() for w in own]
    assert Counter(spelled) == Counter(w.encode() for t in texts * 2 for w in (t.replace(",", " .") + " .").split())


def test_an_empty_table(spark):
    assert collocations(frequent_phrases(spark.createDataFrame([], "lang string, text string"))).count() == 0


def test_products_beyond_64_bits(spark):
    n = 3 * 10**15
    rows = [("en", "", n), ("en", "a", n // 3), ("en", "b", n // 7), ("en", "a b", n // 9)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).first()
    assert found.score == 1000 * (n // 9) * n // ((n // 3) * (n // 7))
